"""How much the sources of each language differ in the words they use.

Every source is compared with every other one of its language over the language's
whole vocabulary. That is a cube of (source, source, term), and the work is cut along
all three axes: a task owns a block of sources, another block of sources and a block
of terms. It gets the word counts of both blocks for its terms, sums the divergence of
each pair over them, and the partial sums are added along the term axis. No task ever
holds a whole vocabulary or a whole source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored, use_small_batches

SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 4096
# A term counts for a language once this many of its documents have it.
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are whole numbers of parts per this many, so that results are exact.
SCALE = 1_000_000_000
# Terms that a task counts before it hands them on, and bytes of a text that it splits at a time.
HELD_TERMS = 500_000
STRETCH = 1 << 20

# ASCII letters in lower case; bytes from 0x80 on belong to other letters and stay; all else parts terms.
_FOLDED = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, stretch by stretch."""
    text = text.translate(_FOLDED)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + STRETCH)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _table(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (uses, documents) in found.items():
        # The empty term stands for the source itself, which may have no other.
        words = [b"", *uses]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(words), pa.string()),
                pa.array([source] * len(words), pa.string()),
                pa.array(words, pa.binary()).cast(pa.string()),
                pa.array([0, *uses.values()], pa.int64()),
                pa.array([0, *(documents[w] for w in uses)], pa.int64()),
            ],
            ["lang", "source", "term", "uses", "documents"],
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        langs, sources, texts = (batch.column(i) for i in range(3))
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts.cast(pa.large_binary())):
            uses, documents = found[lang, source]
            before, seen = len(uses), set()
            for words in terms(text.as_py()):
                uses.update(words)
                seen.update(words)
            documents.update(seen)
            held += len(uses) - before
            if held > HELD_TERMS:
                yield from _table(found)
                found.clear()
                held = 0
    yield from _table(found)


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Uses of each kept term in each source: (lang, source, term, uses, lang_uses, first).

    ``first`` marks one row of each (lang, term). Every source has one more row with the
    empty term and no uses. Nulls count as empty strings.
    """
    use_small_batches(docs.sparkSession)
    read = docs.select(*(F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (lang_col, source_col, text_col)))
    counts = (
        read.mapInArrow(_count, "lang string, source string, term string, uses long, documents long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    )
    everywhere = Window.partitionBy("lang", "term")
    return (
        counts.withColumn("first", (F.row_number().over(everywhere.orderBy("source")) == 1) & (F.col("term") != ""))
        .withColumn("lang_uses", F.sum("uses").over(everywhere))
        .withColumn("lang_documents", F.sum("documents").over(everywhere))
        .where((F.col("lang_documents") >= MIN_DOCUMENTS) | (F.col("term") == ""))
        .select("lang", "source", "term", "uses", "lang_uses", "first")
    )


def share(uses: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term in parts per ``SCALE``, at least 1, in exact arithmetic."""
    above = (uses + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(11,0)")
    below = F.greatest(total + vocabulary, F.lit(1)).cast("decimal(20,0)")
    return F.floor((above - above % below) / below).cast("long") + 1


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q) in whole numbers."""
    square = (p - q) * (p - q)
    return F.call_function("div", square, q)


def _numbers(count: Column) -> Column:
    """0 to count - 1, as an array."""
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _compare(cell: pa.Table) -> pa.Table:
    """Divergence of each pair of sources over the terms of one cell.

    ``seen`` terms are used by any source of the cell. For each other term of the
    vocabulary the pair would add ``unseen``, so those are only counted.
    """
    lang, left, right = (cell[c][0].as_py() for c in ("lang", "left", "right"))
    names = cell["source"].combine_chunks().dictionary_encode()
    words = cell["term"].combine_chunks().dictionary_encode()
    source, sources = names.indices.to_numpy(), names.dictionary.to_pylist()
    word, shares = words.indices.to_numpy(), cell["share"].to_numpy()
    block = np.zeros(len(sources), dtype=np.int64)
    block[source] = cell["block"].to_numpy()
    own = np.array([w == "" for w in words.dictionary.to_pylist()])
    absent = np.ones(len(sources), dtype=np.int64)
    roster = own[word]
    absent[source[roster]] = shares[roster]
    table = np.repeat(absent[:, None], len(own), axis=1)
    table[source, word] = shares
    table = table[:, ~own]
    found = []
    for a, name in enumerate(sources):
        partners = np.flatnonzero(block == (right if block[a] == left else left))
        partners = partners[partners != a]
        q, q0 = table[partners], absent[partners]
        sums = ((table[a] - q) ** 2 // q).sum(axis=1)
        found += zip([name] * len(partners), partners, sums, (absent[a] - q0) ** 2 // q0)
    own_names, partners, sums, unseen = zip(*found) if found else ((), (), (), ())
    return pa.table(
        {
            "lang": pa.array([lang] * len(found), pa.string()),
            "source": pa.array(own_names, pa.string()),
            "item": pa.array([sources[i] for i in partners], pa.string()),
            "value": pa.array(sums, pa.int64()),
            "seen": pa.array([table.shape[1]] * len(found), pa.int64()),
            "unseen": pa.array(unseen, pa.int64()),
        }
    )


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Where each source stands apart: (lang, source, part, item, value, rank).

    Part ``pair`` has a row for every other source of the language with the divergence
    from it; part ``term`` the ``TOP_TERMS`` terms that the source uses more than its
    language does. Rank 1 is the largest value, ties go to the smaller item. A term is a
    run of letters with A-Z in lower case and must occur in ``MIN_DOCUMENTS`` documents
    of the language. Null texts, languages and sources count as empty strings; a source
    without terms is compared all the same. An empty table gives no rows.
    """
    counts = stored(term_counts(docs, text_col, lang_col, source_col), "source-terms")
    totals = counts.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = counts.groupBy("lang").agg(
        F.sum("uses").alias("lang_total"),
        F.count_if("first").alias("vocabulary"),
        F.count_if(F.col("term") == "").alias("sources"),
    )
    shares = (
        counts.join(totals, ["lang", "source"])
        .join(langs, "lang")
        .withColumn("share", share(F.col("uses"), F.col("total"), F.col("vocabulary")))
    )

    usual = share(F.col("lang_uses"), F.col("lang_total"), F.col("vocabulary"))
    telling = (
        shares.where("uses > 0")
        .withColumn("usual", usual)
        .where("share > usual")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                divergence(F.col("share"), F.col("usual")).alias("value"))
    )

    groups = F.ceil(F.col("sources") / SOURCES_PER_BLOCK).cast("long")
    slices = F.greatest(F.ceil(F.col("vocabulary") / TERMS_PER_BLOCK).cast("long"), F.lit(1))
    cells = (
        shares.withColumn("block", F.pmod(F.xxhash64("source"), groups))
        # The row of the source itself goes to all slices: its share of a term that it lacks is needed there.
        .withColumn("slice", F.explode(F.when(F.col("term") == "", _numbers(slices)).otherwise(F.array(F.pmod(F.xxhash64("term"), slices)))))
        .withColumn("other", F.explode(_numbers(groups)))
        .select("lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "slice",
                "block", "source", "term", "share")
    )
    partial = cells.groupBy("lang", "left", "right", "slice").applyInArrow(
        _compare, "lang string, source string, item string, value long, seen long, unseen long"
    )
    pairs = (
        partial.groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("unseen").alias("unseen"))
        .join(langs.select("lang", "vocabulary"), "lang")
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                (F.col("value") + (F.col("vocabulary") - F.col("seen")) * F.col("unseen")).alias("value"))
    )

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    top = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return ranked.unionAll(top)
