"""Quality scores, hard negatives and source divergence against plain versions, on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import hard_negatives, source_divergence
from bazaar.llm.hard_negatives import cells_by_bound, mine_hard_negatives
from bazaar.llm.quality import FEATURES, FactorisationMachine, features, score_quality, train_quality_model

# Source divergence -------------------------------------------------------------


def plain_divergence(rows):
    """The same result by whole vocabularies in dictionaries."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found]
        uses[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    result = set()
    for lang in {lang for lang, _ in uses}:
        kept = sorted(t for t, n in documents[lang].items() if n >= 3)
        own = {s: c for (of, s), c in uses.items() if of == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return [1 + 10**9 * (counts[t] + 1) // total for t in kept]

        usual = shares(sum(own.values(), Counter()))
        for source, counts in own.items():
            p = shares(counts)
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p, shares(own[o]))), o.encode()) for o in own if o != source]
            marks = [(-((a - b) ** 2 // b), t.encode()) for t, a, b in zip(kept, p, usual) if counts[t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:200])):
                result |= {(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return result


@pytest.mark.parametrize("blocks", [(32, 4096), (2, 3)])
def test_divergence_equals_whole_vocabularies(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", blocks[0])
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", blocks[1])
    random = np.random.default_rng(1)
    words = ["Tea", "TEA", "é", "É", "x1y", "日本", "_a", "the", "of", "old", "new", "sea"]
    rows = [
        (" ".join(random.choice(words, 9, p=random.dirichlet(np.ones(12)))), random.choice(["en", "fr"]), f"s{random.integers(7)}")
        for _ in range(60)
    ]
    rows += [(None, "en", "silent"), ("tea tea", None, None), ("", "xx", "alone"), ("123", "xx", "other")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1))
    found = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows)
    assert source_divergence.source_divergence(docs.where("false")).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "STRETCH", 4)
    text = "One two-three 4 été".encode()
    assert sum(source_divergence.terms(text), []) == [b"one", b"two", b"three", "été".encode()]


# Hard negatives ----------------------------------------------------------------


def plain_negatives(rows):
    """The same result by comparing every anchor with every row."""
    used = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[1])]
    ids, labels = np.array([r[0] for r in used]), np.array([r[2] for r in used])
    vectors = np.floor(256 * np.array([r[1] for r in used])).astype(np.int64)
    result = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            for rank, n in enumerate(fit[:5]):
                result.add(tuple(map(int, (ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]))))
    return result


@pytest.mark.parametrize("block", [16_384, 40])
def test_negatives_equal_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    random = np.random.default_rng(2)
    centres = random.standard_normal((6, 9))
    vectors = centres[random.integers(6, size=400)] + random.standard_normal((400, 9)) * 0.3
    vectors[50:150] = vectors[3]  # copies tie, and fill a cell beyond one block
    rows = [(i, v.tolist(), int(random.integers(3))) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (510, [1.0] * 9, None), (520, [float("nan")] + [1.0] * 8, 1), (530, [None] * 9, 1), (None, [1.0] * 9, 1)]
    table = spark.createDataFrame(rows + odd + [(540, [0.0] * 9, 2)], "vec_id long, embedding array<double>, label int")
    found = mine_hard_negatives(table.withColumn("block", F.lit(0)), F.col("vec_id") % 10 == 0, F.col("label"))
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives([*rows, (540, [0.0] * 9, 2)])
    assert mine_hard_negatives(table.where("false"), F.lit(True), F.col("label")).count() == 0


def test_cells_come_by_falling_bound():
    first, second = np.array([1.0, 5.0, 3.0]), np.array([0.0, 2.5])
    found = list(cells_by_bound(first, second))
    assert [b for *_, b in found] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for i, j, _ in found}) == 6


# Quality -----------------------------------------------------------------------


def test_margin_equals_the_sum_over_all_pairs():
    random = np.random.default_rng(3)
    x = (random.random((4, FEATURES)) * (random.random((4, FEATURES)) < 0.005)).astype(np.float64)
    model = FactorisationMachine(np.array([0.3]), random.standard_normal(FEATURES), random.standard_normal((FEATURES, 3)))
    for row, margin in zip(x, model.margin(x), strict=True):
        some = np.flatnonzero(row)
        pairs = sum(model.factors[i] @ model.factors[j] * row[i] * row[j] for i in some for j in some if i < j)
        assert abs(margin - (0.3 + row @ model.weights + pairs)) < 1e-6
    assert [len(x) for x in features(pa.array([None, "", "a b"]))] == [3]


def test_quality_of_unseen_texts(spark):
    random = np.random.default_rng(4)
    words = np.array("a light wind moved over the quiet harbour while two boats came home with their catch".split())

    def text(good: bool) -> str:
        chosen = random.choice(words, random.integers(5, 80))
        return " ".join(chosen) + "." if good else " ".join(w.upper() + "!!" for w in chosen)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)] + [(900, None, None), (901, "", None), (902, "z" * 2_000_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("score", F.lit("taken"))
    model = train_quality_model(docs, docs.where("doc_id % 4 != 2"))
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, model, keep={"doc_id": F.col("doc_id")}).collect()}
    unseen = [i for i in range(400) if i % 4 == 2]
    assert sum((found[i] >= 0.7) == (i % 3 > 0) for i in unseen) >= 0.95 * len(unseen)
    assert len(found) == 403 and all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]
    untaught = train_quality_model(docs, docs.where("false"))
    assert {r["score"] for r in score_quality(docs.where("doc_id = 901"), untaught).collect()} == {0.5}
    assert score_quality(docs.where("false"), model).count() == 0
