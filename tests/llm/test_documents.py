"""Document operators against plain versions, on small made-up texts: copies, edits,
shared passages, personal data, and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from bazaar.llm import adjacent
from bazaar.llm.adjacent import with_next_text
from bazaar.llm.components import connected_components
from bazaar.llm.fingerprints import GRAM, GUARANTEE, WINDOW, fingerprint, likeness, winnow
from bazaar.llm.language import predict_language, train_language_model
from bazaar.llm.mixing import fit_mixture, probabilities, rake, sample_mixture
from bazaar.llm.near_duplicates import near_duplicates
from bazaar.llm.private_data import assign_surrogates, draw_surrogate, find_entities, luhn_digit, replace_private_data
from bazaar.llm.repeated_passages import factorise, remove_repeated_passages
from bazaar.llm.storage import stored
from bazaar.llm.tokens import Codec, decode_tokens, default_tokenizer, encode_texts

SCHEMA = "doc_id long, text string, lang string, source string, id long, digest string, kept string, anchor long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts, lang="en"):
    rows = [(i, t, lang, f"s{(i or 0) % 3}", 7, "x", "y", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random ones, exact copies, lightly edited copies and shared passages."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(pick.choices(words, k=pick.randint(1, 150))) for _ in range(60)]
    for base in made[:20]:
        made.append(base)
        edited = base.split()
        edited[pick.randrange(len(edited))] = "Changed"
        made.append("  ".join(edited).upper() if pick.random() < 0.3 else " ".join(edited))
        made.append(" ".join(pick.choices(words, k=20) + base.split()[5:70] + pick.choices(words, k=20)))
    made += ["", " \n ", "one", "One", "zwei  Wörter", None, None, "long " * 60_000]
    return list(enumerate(made))


def _components(texts, size, percent):
    sets = {}
    for i, t in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_components_equal_a_plain_search(spark):
    pick = random.Random(8)
    links = [(0, i) for i in range(1, 400)] + [(900, i) for i in range(500, 800)]  # two busy nodes
    links += [(pick.randrange(1000, 1300), pick.randrange(1000, 1300)) for _ in range(150)] + [(7, 7), (3, 0)]
    label = {i: i for pair in links for i in pair if pair[0] != pair[1]}
    for _ in label:
        before = dict(label)
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        table = spark.createDataFrame([*links, (None, 5000), (5001, None)], "a long, b long")
        found = connected_components(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(found) == len(label) and {r["node"]: r["component"] for r in found} == label


def test_near_duplicates_equal_all_pairs(spark, texts):
    found = near_duplicates(_docs(spark, texts), shingle_words=3, similarity_pct=85).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == _components(texts, 3, 85)


def test_a_repeated_id_loses_no_text(spark):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    near = a.replace("a59", "changed")
    docs = _docs(spark, [(3, a), (5, a), (5, b), (5, b), (2, near)])
    found = drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, found)) == [(2, near), (5, b)]


def test_repeated_passages_equal_plain_windows(spark, texts):
    window, first = 30, {}
    split = {i: WORD.findall(t or "") for i, t in texts}
    for i, words in split.items():
        for j in range(len(words) - window + 1):
            first.setdefault(tuple(words[j : j + window]), i)
    expected = {}
    for i, words in split.items():
        gone = set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j : j + window])] < i:
                gone.update(range(j, j + window))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = remove_repeated_passages(_docs(spark, texts), window=window).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_joined_encodings_equal_one_pass():
    path = default_tokenizer()
    with open(path, encoding="utf-8") as file:
        codec = Codec(file.read())
    plain, pick = Tokenizer.from_file(path), random.Random(1)
    pieces = ["a", "ab", " the", "  ", "\n", "'ll", "'s", "1", "é", "漢", "😀", "!!", "<|endoftext|>", "<|end", "x" * 40]
    for _ in range(300):
        text = "".join(pick.choices(pieces[: pick.randint(1, len(pieces))], k=pick.randint(10, 300)))
        step = pick.randint(20, 120)
        joined = codec.join_all([codec.encode(text[i : i + step]) for i in range(0, len(text), step)])
        assert joined.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_long_and_odd_texts_survive_encoding(spark, texts):
    rows = [*texts, (None, "no id"), (3, "y" * 70_000), (3, "y" * 70_000)]
    encoded = stored(encode_texts(_docs(spark, rows), decoded=True), "tokens")
    again = decode_tokens(encoded.select("doc_id", "ids"))
    plain = encode_texts(_docs(spark, rows))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, encoded.collect()))
    assert Counter(map(tuple, plain.collect())) == Counter(map(tuple, encoded.select("doc_id", "ids").collect()))
    decoded = encoded.collect()
    def key(row):
        return row[0] is None, row[0] or 0, row[1]

    assert sorted(((r["doc_id"], r["text"]) for r in decoded), key=key) == sorted(((i, t or "") for i, t in rows), key=key)


def test_languages_are_told_apart(spark):
    pick = random.Random(2)
    kinds = {"en": "the of and ing tion er".split(), "de": "der und ung sch ein ich".split()}
    rows = [(i, "".join(pick.choices([*kinds[k], " "], k=40)), k) for i, k in enumerate(["en", "de"] * 60)]
    model = train_language_model(spark.createDataFrame(rows[:80], "i long, text string, lang string"))
    asked = spark.createDataFrame([*rows[80:], (-1, None, "x"), (-2, "12 !", "x"), (-3, "", "x")], "i long, text string, lang string")
    found = predict_language(asked, model, keep={"i": F.col("i"), "lang": F.col("lang")}).collect()
    assert len(found) == 43 and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["lang_pred"] == (r["lang"] if r["i"] >= 0 else "und") for r in found)


def test_a_score_does_not_depend_on_the_rows_around(spark):
    rows = [("ab ba abba " * 9, "x"), ("ba ab baab é " * 9, "y")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    short = "abé ba éab"
    # Made-up fillers that put the cut between two stretches at each place inside the short text.
    for size in [0, *range((1 << 18) - len(short.encode()) - 1, (1 << 18) + 2)]:
        table = spark.createDataFrame([("z" * size,), (short,)], "text string").coalesce(1)
        score = predict_language(table, model).collect()[1]["score"]
        alone = score if size == 0 else alone
        assert score == pytest.approx(alone, rel=1e-9)



def test_fingerprints_keep_their_guarantee(spark):
    pick = random.Random(3)
    text = "".join(pick.choices("abcdef é", k=3000))
    hashes = set((winnow(text) >> np.uint64(32)).tolist())
    for _ in range(50):
        at = pick.randrange(len(text) - GUARANTEE)
        other = "z" * pick.randint(0, 99) + text[at : at + GUARANTEE] + "q" * pick.randint(0, 99)
        assert hashes & set((winnow(other) >> np.uint64(32)).tolist())
    pairs = spark.createDataFrame([(text, text), (text, None), (None, ""), ("a", "b")], "a string, b string")
    found = pairs.select(fingerprint("a").alias("a"), fingerprint("b").alias("b")).select(likeness("a", "b")).collect()
    assert [r[0] for r in found] == [1.0, 0.0, 1.0, 0.0]


# Made-up personal data.
PRIVATE = 'Mrs. Anna Berg (a.b@mail.example), +1 (523) 555-1055, 4111 1111 1111 1111, 10.2.3.4, token = "0123456789abcdef0123"'


def test_surrogates_keep_type_format_and_reference(spark):
    rows = [(1, PRIVATE), (2, "Call +1 523-555-1055 or write A.B@mail.example"), (3, "in 2018 we sold 1,250"), (4, None), (None, "x@y.example")]
    found = {r["doc_id"]: r for r in replace_private_data(_docs(spark, rows), key="k").collect()}
    assert [found[i]["n_replaced"] for i in (1, 2, 3, 4, None)] == [6, 2, 0, 0, 1]
    assert found[3]["text"] == rows[2][1] and found[4]["text"] is None
    before, after = find_entities(PRIVATE), find_entities(found[1]["text"])
    assert [e[2] for e in before] == [e[2] for e in after]
    assert not {e[3] for e in before} & {e[3] for e in after}
    again = {e[2]: e[3] for e in find_entities(found[2]["text"])}
    first = {e[2]: e[3] for e in after}
    assert again == {"phone": first["phone"], "email": first["email"]}
    card = draw_surrogate(b"k", "card", "4111111111111111", 0)
    assert len(card) == 16 and luhn_digit(card[:-1]) == card[-1]


def test_surrogates_of_short_addresses_stay_distinct(spark):
    texts = [(i, f"{a}@{b}.io") for i, (a, b) in enumerate((a, b) for a in "abcdefgh" for b in "klmnopqr")]
    replaced = [r["text"] for r in replace_private_data(_docs(spark, texts), key="k").collect()]
    assert len(set(replaced)) == 64 and not set(replaced) & {t for _, t in texts}


def test_amounts_are_no_phone_numbers():
    assert not any(find_entities(t) for t in ("+250 points", "+1000 m", "+250  1234567 in all"))
    assert [e[2:] for e in find_entities("+49 30 1234567")] == [("phone", "49301234567")]  # made up


# Made-up persons, none of whose names is in a list of the library.
STRANGERS = ["Robert Brown", "Ingrid Holmqvist", "Tomás Quiroga", "Priya Natarajan", "Геннадий Лосев", "Jean-Luc Perrot", "Aoife Byrne"]


@pytest.mark.parametrize("name", STRANGERS)
@pytest.mark.parametrize("text", [
    "Dear {}, thank you.", "My name is {} and I live here.", "ich heiße {}.", "Je m'appelle {}", "Me llamo {}.", "Меня зовут {}.",
    "Kind Regards,\n{}", 'name: "{}", age: 4', "Write to {} <x.{family}@mail.example>", "a man called {} left",
])
def test_unknown_names_are_found_by_the_words_around(name, text):
    text = text.format(name, family=name.split()[1].lower())
    assert name in [value for _, _, kind, value in find_entities(text) if kind.startswith("person/")]


@pytest.mark.parametrize("text", [
    "The United States and New York signed.", "Die Große Koalition in Baden Baden", "under the Apache License or the General Public",
    "Visit New York (info@mail.example)", "The file name is long. The End.", "He said Hello. World News followed.",
])
def test_other_capitalised_words_stay(text):
    assert find_entities(text.replace("info@mail.example", "")) == []
    assert not [e for e in find_entities(text) if e[2].startswith("person/")]


def test_surrogates_never_run_out(spark):
    taken = [("phone", f"{i:02}") for i in range(60)]  # made up; leaves 40 free values of two digits
    found = assign_surrogates(spark.createDataFrame(taken, "kind string, value string"), "k").collect()
    assert len({r["surrogate"] for r in found}) == 60 and not {r["surrogate"] for r in found} & {v for _, v in taken}


def test_raking_meets_all_margins():
    counts = np.array([10.0, 40.0, 30.0, 20.0])
    classes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weights = rake(counts, classes, [np.array([0.7, 0.3]), np.array([0.6, 0.4])])
    assert np.allclose(np.bincount(classes[0], weights), [0.7, 0.3]) and np.allclose(np.bincount(classes[1], weights), [0.6, 0.4])
    chance = probabilities(counts, weights, 0.5)
    assert chance.max() <= 1 and np.isclose((counts * chance).sum(), 50)


def test_mixture_samples_every_row_once(spark, texts):
    docs = _docs(spark, [*texts, (None, "no id at all")])
    rows = sample_mixture(docs, fit_mixture(docs, share=0.6)).collect()
    assert len(rows) == len(texts) + 1 and all(0 <= r["probability"] <= 1 for r in rows)
    assert all(r["kept"] for r in rows if not r["n_words"])
    total = sum(r["n_words"] for r in rows)
    assert abs(sum(r["n_words"] * r["probability"] for r in rows) - 0.6 * total) < 0.01 * total


def _achieved(docs, column, **targets):
    """Expected share of the kept words by class."""
    rows = sample_mixture(docs, fit_mixture(docs, **targets)).collect()
    sums = Counter()
    for r in rows:
        sums[r[column]] += r["n_words"] * r["probability"]
    return {name: n / sum(sums.values()) for name, n in sums.items()}


def test_mixture_reaches_its_targets(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(50)]
    sources = ["rare"] * 2 + ["big"] * 1000 + [f"s{i}" for i in range(10) for _ in range(200)]
    rows = [(i, " ".join(pick.choices(words, k=20)), "de" if i % 5 == 0 else "en", s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    wanted = {"rare": 0.002, "big": 0.2} | {f"s{i}": 0.0798 for i in range(10)}
    found = _achieved(docs, "source", source_targets=wanted)
    assert all(abs(found[name] - share) < 1e-3 * share for name, share in wanted.items())
    found = _achieved(docs, "lang", lang_targets={"de": 0.5, "en": 0.5})
    assert abs(found["de"] - 0.5) < 1e-3
    smoothed = {"de": 0.2**0.7, "en": 0.8**0.7}
    assert abs(_achieved(docs, "lang")["de"] - smoothed["de"] / sum(smoothed.values())) < 1e-3


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, [])
    model = train_language_model(docs)
    assert model.languages == ()
    found = [
        near_duplicates(docs),
        remove_repeated_passages(docs),
        encode_texts(docs),
        predict_language(docs, model),
        replace_private_data(docs, key="k"),
        sample_mixture(docs, fit_mixture(docs)),
    ]
    assert [df.count() for df in found] == [0] * 6


def test_passages_of_repeated_ids_are_judged_by_text(spark):
    pick = random.Random(9)
    passage, other, own = (" ".join(pick.choices("abcdefghij", k=n)) for n in (60, 70, 80))
    rows = [(1, passage), (2, "short"), (2, f"x {passage}"), (3, f"{passage} y"), (3, own), (3, own), (4, other), (4, f"{other} {own}")]
    found = sorted((r["doc_id"], r["kept_text"]) for r in remove_repeated_passages(_docs(spark, rows)).collect())
    assert found == sorted([(1, passage), (2, "short"), (2, "x"), (3, "y"), (3, own), (3, own), (4, other), (4, other)])


def test_factors_are_greedy_and_cover_what_the_block_has():
    block = np.array([1, 2, 3, 4, 9, 2, 7])
    assert factorise(np.array([2, 3, 4, 8, 8, 2, 7, 1]), block) == [(0, 3, 1), (3, 5, -1), (5, 6, 1), (6, 7, 6), (7, 8, 0)]
    assert factorise(block, block) == [(0, 7, 0)] and factorise(np.array([5]), block) == [(0, 1, -1)]


def test_short_texts_stay_alike_when_a_quarter_is_edited(spark):
    pick = random.Random(12)
    made = ["".join(pick.choices("abcdefgh ", k=size)) for size in (60, 100, 200) for _ in range(60)]
    pairs = spark.createDataFrame([(t, t[: -len(t) // 4] + "z" * (len(t) // 4)) for t in made], "a string, b string")
    found = pairs.select(likeness(fingerprint("a"), fingerprint("b")).alias("near")).toPandas()["near"]
    assert (found > 0).mean() >= 0.98 and found.mean() > 0.4


def test_chosen_grams_are_the_rightmost_smallest_of_each_window():
    text = "".join(random.Random(13).choices("ab", k=300))
    # The hash of every gram, by fingerprinting it alone.
    ranks = [int(winnow(text[i : i + GRAM])[0] >> np.uint64(32)) for i in range(len(text) - GRAM + 1)]
    windows = [range(i, i + WINDOW) for i in range(len(ranks) - WINDOW + 1)]
    chosen = {min(window, key=lambda i: (ranks[i], -i)) for window in windows}
    assert [int(c & np.uint64(0xFFFFFFFF)) for c in winnow(text)] == sorted(chosen)


def test_next_texts_follow_ids_with_gaps(spark, monkeypatch):
    monkeypatch.setattr(adjacent, "DOCUMENTS_PER_STRETCH", 5)
    ids = [*range(0, 60, 3), 10**12, 10**12 + 1, -7]
    docs = spark.createDataFrame([(i, f"t{i}" if i else None) for i in ids], "doc_id long, text string")
    order = sorted(ids)
    text = {i: f"t{i}" if i else "" for i in ids}
    expected = {(i, text[i], text[order[(n + 1) % len(order)]]) for n, i in enumerate(order)}
    assert {tuple(r) for r in with_next_text(docs).collect()} == expected
    assert [tuple(r) for r in with_next_text(docs.where("doc_id = 3")).collect()] == [(3, "t3", "t3")]
    assert with_next_text(docs.where("false")).count() == 0
