"""Personal data replaced by surrogates that keep a text usable.

Detected entities (addresses, numbers, secrets, names of persons) are collected over
the whole corpus, so an entity gets the same surrogate wherever it appears, in
whatever format it is written. A part of a name stands for the person last called so in
full in the same text, and gets that part of the surrogate. Surrogates come from a keyed hash and keep type,
format, script and gender. A surrogate that two entities would share, or that is a
real entity of the corpus, is drawn again until all are distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from bazaar.llm.storage import stored, use_small_batches

# Given names that mark a person, by script and gender; surrogates come from the same lists.
GIVEN_NAMES = {
    ("latin", "f"): "Alice Anna Clara Elena Emma Julia Laura Maria Marie Nina Olivia Paula Sarah Sofia Susan".split(),
    ("latin", "m"): "Adam Carlos Daniel David Felix Hugo James John Jonas Luis Martin Michael Oliver Peter Thomas".split(),
    ("cyrillic", "f"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Алексей Андрей Дмитрий Иван Михаил Павел Сергей Юрий".split(),
}
# Forms of address that announce a person, by gender.
TITLES = {
    "f": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split(),
    "m": "Mr Herr Monsieur Señor Sr Господин".split(),
    "": "Dr Prof".split(),
}
# Words that come right before a full name.
INTRODUCTIONS = {
    "en": ["Dear", "Hello", "Regards", "Sincerely", "named", "called", "name is"],
    "de": "Lieber Liebe Hallo Grüße namens heiße heißt".split(),
    "fr": "Cher Chère Bonjour Cordialement nommé nommée appelle".split(),
    "es": "Estimado Estimada Hola Atentamente llamado llamada llamo llama".split(),
    "ru": "Уважаемый Уважаемая Здравствуйте зовут".split(),
}
SYLLABLES = {"latin": "bar del fin gor hal ken lor mar nev ros tam vel".split(), "cyrillic": "бар вел гор дан кол лем мар нов рос там".split()}
GENDERS = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}
GENDERS |= {title: gender for gender, titles in TITLES.items() for title in titles}

_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+(?:-[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+)?"
_GIVEN = "|".join(sorted({n for names in GIVEN_NAMES.values() for n in names}))
_TITLED = "|".join(t for titles in TITLES.values() for t in titles)
PERSON = re.compile(rf"(?=[A-ZА-Я])\b(?:(?P<title>{_TITLED})\b\.?[ ](?P<titled>{_NAME}(?:[ ]{_NAME})?)|(?P<named>(?:{_GIVEN})[ ]{_NAME}))")
NAME = re.compile(rf"\b{_NAME}\b")
_OPENING = "|".join(w for words in INTRODUCTIONS.values() for w in words if w[0].isupper())
FULL_NAME = re.compile(rf"(?=[A-ZÀ-ÖØ-ÞА-ЯЁ])\b(?:(?P<opening>{_OPENING})\b,?\s{{1,2}})?(?P<name>{_NAME}[ ](?P<family>{_NAME}))\b")
INTRODUCED = re.compile(rf"\b(?:{'|'.join(w for words in INTRODUCTIONS.values() for w in words)}),?\s{{1,2}}$")
NAME_FIELD = re.compile(r"(?i)\bname[\"']?\s?[:=]\s?[\"']?$")
ADDRESS_NEXT = re.compile(r"[\"']?,?\s{0,2}[<(\[]?(?P<local>[\w.%+-]{1,64})@")
NUMBER = re.compile(
    r"(?=[+(\d])(?<![\w.])(?:"
    r"(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<national>\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\w)|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w))"
    r")"
)
EMAIL_BEFORE = re.compile(r"[\w.%+-]+$")
EMAIL_AFTER = re.compile(r"@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?)+")
SECRET = re.compile(r"[=:]\s{0,3}[\"']?(?P<secret>[A-Za-z0-9_/+-]{16,})")
SECRET_NAME = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)[\"']?\s{0,3}$")
# Fewer digits after a plus sign are an amount, such as "+250 points".
PHONE_DIGITS = 7
# Country code that numbers of this length may start with or leave out.
NATIONAL_DIGITS, OWN_CODE = 10, "1"
BARE_SECRET = re.compile(r"AKIA[A-Z0-9]{16}\b")


def _introduced(text: str) -> Iterator[tuple[int, int, str]]:
    """Full names that the words around them show to be names: an introduction before, or their own address after."""
    for m in FULL_NAME.finditer(text):
        before = text[max(0, m.start("name") - 16) : m.start("name")]
        address = ADDRESS_NEXT.match(text, m.end())
        if m["opening"] or INTRODUCED.search(before) or NAME_FIELD.search(before):
            yield *m.span("name"), m["name"]
        elif address and m["family"].lower() in address["local"].lower():
            yield *m.span("name"), m["name"]


def _find_persons(text: str) -> list[tuple[int, int, str, str]]:
    """Mentions of persons; ``value`` is the fullest name that the text has given by then."""
    named = {start: (end, name, GENDERS.get(name.split(" ")[0], "")) for start, end, name in _introduced(text)}
    for m in PERSON.finditer(text):
        group = "titled" if m["titled"] else "named"
        gender = GENDERS.get(m["title"] or "") or GENDERS.get(m[group].split(" ")[0], "")
        named[m.start(group)] = (m.end(group), m[group], gender)
    if not named:
        return []
    found, known, end = [], {}, 0
    for m in NAME.finditer(text):
        if m.start() < end:
            continue
        if m.start() in named:
            end, name, gender = named[m.start()]
            kind = f"person/{'cyrillic' if name[0] >= 'А' else 'latin'}/{gender}"
            earlier = known.get(name.split(" ")[-1])
            same = earlier and (name == earlier[1] or " " not in name)
            if same and (not gender or earlier[0].endswith(("/", kind[-1]))):
                kind, name = earlier
            for word in name.split(" "):
                known[word] = (kind, name)
        elif m[0] in known:
            end, (kind, name) = m.end(), known[m[0]]
        else:
            continue
        found.append((m.start(), end, kind, name))
    return found


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Entities of a text from left to right, none overlapping: (start, end, kind, value).

    ``value`` is the same for all ways to write an entity: digits alone for numbers,
    lower case for addresses. Persons carry script and gender in their kind.
    """
    found = []
    at = text.find("@")
    while at >= 0:
        before, after = EMAIL_BEFORE.search(text, max(0, at - 64), at), EMAIL_AFTER.match(text, at)
        if before and after:
            found.append((before.start(), after.end(), "email", text[before.start() : after.end()].lower()))
        at = text.find("@", at + 1)
    for m in SECRET.finditer(text):
        if SECRET_NAME.search(text, max(0, m.start() - 24), m.start()):
            found.append((*m.span("secret"), "secret", m["secret"]))
    found += [(*m.span(), "secret", m[0]) for m in BARE_SECRET.finditer(text)]
    for m in NUMBER.finditer(text):
        kind = m.lastgroup
        value = m[0] if kind == "ip" else re.sub(r"\D", "", m[0])
        if kind == "phone" and len(value) == NATIONAL_DIGITS + 1:
            value = value.removeprefix(OWN_CODE)
        if (kind != "phone" or len(value) >= PHONE_DIGITS) and (kind != "card" or luhn_digit(value[:-1]) == value[-1]):
            found.append((*m.span(), kind, value))
    found += _find_persons(text)
    chosen, end = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            chosen.append(entity)
            end = entity[1]
    return chosen


def _digits(key: bytes, *parts: str) -> Iterator[int]:
    """An endless keyed stream of bytes."""
    block = 0
    while True:
        yield from hmac.new(key, "\0".join([*parts, str(block)]).encode(), hashlib.sha256).digest()
        block += 1


def _alike(text: str, stream: Iterator[int], letters: int = 26) -> str:
    """Digits for digits and letters (of the first few in the alphabet) for letters, in the same case; the rest stays."""

    def one(c: str) -> str:
        if c.isdigit():
            return str(next(stream) % 10)
        if c.isalpha():
            letter = chr(ord("a") + next(stream) % letters)
            return letter.upper() if c.isupper() else letter
        return c

    return "".join(map(one, text))


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def draw_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The surrogate of an entity at this attempt; later attempts grow longer, so that free values never run out."""
    stream = _digits(key, kind, value, str(attempt))
    extra = max(0, attempt - 3)
    if kind == "email":
        local, _, domain = value.partition("@")
        name, _, top = domain.rpartition(".")
        return f"{_alike(local + 'x' * extra, stream)}@{_alike(name, stream)}.{top}"
    if kind == "ip" and extra:
        return "2001:db8:" + ":".join(f"{next(stream) * 256 + next(stream):x}" for _ in range(6))
    if kind == "ip":
        return ".".join(str(1 + next(stream) % 254) for _ in range(4))
    if kind == "card":
        body = _alike(value[:-1] + "0" * extra, stream)
        valid = luhn_digit(value[:-1]) == value[-1]
        return body + (luhn_digit(body) if valid else str((int(luhn_digit(body)) + 1 + next(stream) % 9) % 10))
    if kind.startswith("person/"):
        _, script, gender = kind.split("/")
        words = value.split(" ")
        pool = GIVEN_NAMES[script, gender] if gender else GIVEN_NAMES[script, "f"] + GIVEN_NAMES[script, "m"]
        given = [pool[next(stream) % len(pool)]] if len(words) > 1 else []
        family = "".join(SYLLABLES[script][next(stream) % len(SYLLABLES[script])] for _ in range(3 + extra))
        return " ".join([*given, family.capitalize()])
    if kind == "phone":
        return value[:-10] + _alike(value[-10:] + "0" * extra, stream)
    return _alike(value + "0" * extra, stream, 6 if re.fullmatch(r"[0-9a-fA-F]+", value) else 26)


def write_like(mention: str, kind: str, surrogate: str, value: str) -> str:
    """A surrogate in the format of the mention that it replaces."""
    if kind.startswith("person/") and mention != value:
        return surrogate.split(" ")[0 if value.startswith(f"{mention} ") else -1]
    if kind in ("card", "phone", "national"):
        # A country code that the value leaves out stays as written.
        written = [c for c in mention if c.isdigit()]
        digits = iter("".join(written[: len(written) - len(value)]) + surrogate)
        return "".join(next(digits) if c.isdigit() else c for c in mention) + "".join(digits)
    if kind == "email" and mention.isupper():
        return surrogate.upper()
    return surrogate


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, digest, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            row, digest = row.as_py(), digest.as_py()
            out += [(row, digest, *e) for e in find_entities(text.as_py())]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string())
        columns = list(zip(*out, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "digest", "start", "end", "kind", "value"]
        )


@arrow_udf(StringType())
def _replace(texts: pa.Array, entities: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, entities, strict=True):
        text, parts, at = text.as_py(), [], 0
        for e in sorted(found.as_py() or (), key=lambda e: e["start"]):
            parts += [text[at : e["start"]], write_like(text[e["start"] : e["end"]], e["kind"], e["surrogate"], e["value"])]
            at = e["end"]
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(out, pa.string())


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, value), no two alike and none a known entity: (kind, value, surrogate)."""
    secret = key.encode()

    @arrow_udf(StringType())
    def draw(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True)
        return pa.array([draw_surrogate(secret, *row) for row in rows], pa.string())

    # Persons of any gender share one name space.
    space = F.regexp_replace("kind", "^(person).*", "$1").alias("space")
    entities = stored(entities.select("kind", "value", space).distinct(), "entities")
    real = entities.select("space", F.col("value").alias("surrogate")).distinct()
    settled, attempt = None, 0
    pending = entities
    while True:
        drawn = stored(pending.withColumn("surrogate", draw("kind", "value", F.lit(attempt))), "surrogates")
        taken = real if settled is None else real.unionAll(settled.select("space", "surrogate"))
        owners = drawn.groupBy("space", "surrogate").agg(F.min(F.struct("kind", "value")).alias("owner"))
        owners = owners.join(taken, ["space", "surrogate"], "left_anti")
        won = owners.select("space", "surrogate", "owner.*")
        settled = won if settled is None else settled.unionByName(won)
        settled = stored(settled, "surrogates")
        pending = entities.join(settled, ["kind", "value"], "left_anti")
        if pending.isEmpty():
            return settled.select("kind", "value", "surrogate")
        attempt += 1


def replace_private_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with surrogates in the text, and ``n_replaced``.

    ``key`` is a secret: with it, the same entity gets the same first-choice surrogate
    in any corpus. Texts without personal data stay as they are; null texts stay null
    with nothing replaced. Entities are found in whole texts, by form alone. Rows may
    repeat or lack an id. A column named ``n_replaced`` is overwritten.
    """
    use_small_batches(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    source = docs.where(text.isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    mentions = source.mapInArrow(_detect, "id long, digest long, start int, end int, kind string, value string")
    mentions = stored(mentions.distinct(), "mentions")
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)
    entity = F.struct("start", "end", "kind", "surrogate", "value")
    found = mentions.join(surrogates, ["kind", "value"]).groupBy("id", "digest").agg(F.collect_list(entity).alias("entities"))
    # The columns of the documents travel as one, so none of their names can clash.
    rows = docs.drop("n_replaced")
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    same = packed["row"][id_col].cast("long").eqNullSafe(found["id"]) & (F.xxhash64(packed["row"][text_col]) == found["digest"])
    replaced = _replace(F.col("row")[text_col], F.col("entities")).alias(text_col)
    columns = [replaced if c == text_col else F.col("row")[c].alias(c) for c in rows.columns]
    return packed.join(found, same, "left").select(*columns, F.coalesce(F.size("entities"), F.lit(0)).alias("n_replaced"))
