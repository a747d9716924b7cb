"""Mixing sources to target weights by iterative proportional fitting.

Words are counted for every combination of source, language and topic. The counts
are raked: scaled to the target share of each source, then of each language and
topic, again and again until all three hold. Documents are then sampled with the
probability that their combination needs. Sources can be many, so their factors are
found in the tasks, and only the sums by language and topic reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.storage import stored, use_small_batches
from bazaar.llm.words import mix, word_hashes

FEATURES = 32
TOPICS = 8
SMOOTHING = 0.7
# Without a given target no class gets more than this multiple of its share: sampling lifts a class
# only by dropping others, and a source of one document must not cost most of the corpus.
MOST_LIFT = 2.0
SWEEPS = 200
# Rounds over all sources, each a Spark job, at most; a share within TOLERANCE of its target is met.
ROUNDS, TOLERANCE = 40, 2e-4
# Shares of all words to keep that are tried at once, from the most that a single class allows downwards.
TRIED = 0.93 ** np.arange(60)


@dataclass(frozen=True)
class Mixture:
    """A document is kept with the factor of its source times that of its language and topic, at most 1."""

    centres: np.ndarray
    languages: dict[str, int]
    factors: np.ndarray  # of language number * TOPICS + topic
    sources: DataFrame  # (source, factor)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word counts, and unit vectors of words hashed to a few signed dimensions."""
    words, first = word_hashes(texts, fold_case=True)
    counts = np.diff(first)
    spread = mix(words)
    place = np.repeat(np.arange(len(counts)), counts) * FEATURES + (spread % np.uint64(FEATURES)).astype(np.int64)
    sign = (spread >> np.uint64(63)).astype(np.float64) * 2 - 1
    vectors = np.bincount(place, sign, len(counts) * FEATURES).reshape(-1, FEATURES)
    return counts, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, vectors = _features(batch.column(0))
        columns = [batch.column(1), batch.column(2), pa.array(counts, pa.int64()), pa.array(vectors.tolist(), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["source", "lang", "n_words", "features"])


def rake(counts: np.ndarray, classes: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Weights near ``counts`` whose sum over each class of each margin is its target share.

    ``classes`` holds, per margin, the class number of every cell. Targets of classes
    without any count are spread over the others.
    """
    weights = counts / max(counts.sum(), 1e-300)
    for _ in range(SWEEPS):
        start = weights
        for own, target in zip(classes, targets, strict=True):
            held = np.bincount(own, weights, len(target))
            wanted = np.where(held > 0, target, 0)
            factor = np.divide(wanted / max(wanted.sum(), 1e-300), held, out=np.zeros(len(target)), where=held > 0)
            weights = weights * factor[own]
        if np.abs(weights - start).max(initial=0) < 1e-12:
            break
    return weights


def _scale(counts: np.ndarray, need: np.ndarray, share: float) -> float:
    """The factor on all needs with which ``share`` of all words is kept, none more than once."""
    low, high = 0.0, 1 / max(need[need > 0].min(initial=1.0), 1e-300)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if (counts * np.minimum(1, need * middle)).sum() < share * counts.sum() else (low, middle)
    return high


def probabilities(counts: np.ndarray, weights: np.ndarray, share: float) -> np.ndarray:
    """Sampling probabilities in proportion to weight per word that keep ``share`` of all words.

    Cells that need more than all their documents keep them all.
    """
    need = np.divide(weights, counts, out=np.zeros(len(counts)), where=counts > 0)
    return np.minimum(1, need * _scale(counts, need, share))


def _targets(names: list, held: np.ndarray, target: Mapping | None, smoothed: float) -> np.ndarray:
    """Target shares of classes that hold these shares; ``smoothed`` is the sum of all smoothed shares."""
    if target is None:
        return np.minimum(held**SMOOTHING / smoothed, held * MOST_LIFT)
    return np.array([target.get(name, 0.0) for name in names], dtype=float)


def _source_factors(batch: pa.RecordBatch, factors: np.ndarray, words: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The factor of each source, and of all their cells: language and topic, words, and need.

    With it, a source keeps its target share of ``words``, though no cell can keep more
    than it has (a need above 1 counts as 1). A source with too few words keeps all.
    """
    cells, rows = batch.column(2), batch.num_rows
    own = np.repeat(np.arange(rows), cells.value_lengths().to_numpy())
    pair, counts = (cells.flatten().field(i).to_numpy() for i in range(2))
    wanted = batch.column(1).to_numpy() * words
    whole = np.zeros(len(own), dtype=bool)
    while True:
        left = wanted - np.bincount(own, counts * whole, rows)
        free = np.bincount(own, counts * factors[pair] * ~whole, rows)
        found = np.where(wanted > 0, 1e100, 0.0)
        np.divide(np.maximum(left, 0), free, out=found, where=free > 0)
        need = found[own] * factors[pair]
        more = whole | (need >= 1)
        if np.array_equal(more, whole):
            return found, pair, counts, need
        whole = more


def _fit_factors(profiles: DataFrame, classes: list[np.ndarray], targets: list[np.ndarray], words: np.ndarray) -> tuple[np.ndarray, float]:
    """Factors of languages and topics that, with those of the sources, meet all targets, and the words kept.

    ``words`` are the amounts to try, falling; the largest that meets the targets is taken, or
    comes as near to them as any if they contradict each other.
    """
    factors, missed = np.ones((len(words), len(classes[0]))), np.full(len(words), np.inf)
    for _ in range(ROUNDS):

        def weigh(batches: Iterator[pa.RecordBatch], factors: np.ndarray = factors) -> Iterator[pa.RecordBatch]:
            total = np.zeros(factors.shape)
            for batch in batches:
                for i, amount in enumerate(words):
                    _, pair, counts, need = _source_factors(batch, factors[i], amount)
                    total[i] += np.bincount(pair, counts * np.minimum(need, 1), factors.shape[1])
            pairs = np.flatnonzero(total.any(axis=0))
            columns = [np.repeat(np.arange(len(words)), len(pairs)), np.tile(pairs, len(words)), total[:, pairs].reshape(-1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["trial", "pair", "weight"])

        sums = profiles.mapInArrow(weigh, "trial long, pair long, weight double").groupBy("trial", "pair").agg(F.sum("weight").alias("weight"))
        sums = sums.toPandas()
        reached = np.zeros(factors.shape)
        reached[sums["trial"], sums["pair"]] = sums["weight"]
        before, missed, tried = missed, np.zeros(len(words)), factors
        factors = factors.copy()
        for i, amount in enumerate(words):
            shares = reached[i] / max(reached[i].sum(), 1e-300)
            short = 1 - reached[i].sum() / amount
            off = [np.abs(np.bincount(own, shares, len(t)) - t).max() for own, t in zip(classes, targets, strict=True)]
            missed[i] = max(short, *off)
            raked = rake(shares, classes, targets)
            factors[i] *= np.divide(raked, shares, out=np.zeros(len(shares)), where=shares > 0)
            factors[i] /= max(factors[i].max(), 1e-300)
        if ((missed < TOLERANCE) | (missed > 0.99 * before)).all():
            break
    best = int(np.argmax(missed <= max(TOLERANCE, 1.05 * missed.min())))
    return tried[best], float(words[best])


def _needs(factors: np.ndarray, words: float):
    """Words and need of every cell, and the need in steps of a thousandth."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, counts, need = _source_factors(batch, factors, words)
            counts, need = counts[need > 0], need[need > 0]
            steps = np.round(np.log(need) * 1000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(counts), pa.array(need)], ["step", "n", "need"])

    return run


def fit_mixture(
    docs: DataFrame,
    share: float | None = None,
    source_targets: Mapping[str, float] | None = None,
    lang_targets: Mapping[str, float] | None = None,
    topic_targets: Mapping[int, float] | None = None,
    seed: int = 7,
) -> Mixture:
    """Sampling probability of every source, language and topic, from word counts of all documents.

    Topics are clusters of hashed word vectors. Targets are shares of the words kept;
    without them, each class gets its own share to the power SMOOTHING, which lifts
    small ones, up to MOST_LIFT times (topics: inside each language). Null is a class named "". As many words are kept
    as the targets allow. A given ``share`` of all words is kept instead, if need be at
    the cost of the targets.
    """
    use_small_batches(docs.sparkSession)
    named = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")])
    measured = stored(named.mapInArrow(_measure, "source string, lang string, n_words long, features array<double>"), "measures")
    measured = measured.where("n_words > 0")
    points = measured.select(array_to_vector("features").alias("features"))
    if points.isEmpty():
        return Mixture(np.zeros((1, FEATURES)), {}, np.ones(0), docs.sparkSession.createDataFrame([], "source string, factor double"))
    centres = np.array(KMeans(k=TOPICS, seed=seed, maxIter=10).fit(points).clusterCenters())

    def with_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(3).flatten().to_numpy().reshape(-1, FEATURES)
            topics = pa.array(_nearest(vectors, centres), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], topics], ["source", "lang", "n_words", "topic"])

    cells = measured.mapInArrow(with_topic, "source string, lang string, n_words long, topic int")
    cells = stored(cells.groupBy("source", "lang", "topic").agg(F.sum("n_words").alias("n")), "cells")
    known = cells.groupBy("lang", "topic").agg(F.sum("n").alias("n")).toPandas()
    names, lang = np.unique(known["lang"].to_numpy(dtype=str), return_inverse=True)
    languages = {name: i for i, name in enumerate(names.tolist())}
    total = float(known["n"].sum())
    classes = [np.repeat(np.arange(len(names)), TOPICS), np.tile(np.arange(TOPICS), len(names))]
    table = np.zeros((len(names), TOPICS))
    table[lang, known["topic"]] = known["n"] / total
    shares = [table.sum(axis=1), table.sum(axis=0)]
    wanted = _targets(names.tolist(), shares[0], lang_targets, (shares[0] ** SMOOTHING).sum())
    targets = [wanted / max(wanted.sum(), 1e-300)]
    if topic_targets is None:
        # Topics follow languages closely, so they are smoothed inside each: on their own, they would contradict its target.
        inside = table / shares[0][:, None]
        inside = _targets([], inside, None, (inside**SMOOTHING).sum(axis=1, keepdims=True))
        wanted = targets[0] @ (inside / inside.sum(axis=1, keepdims=True))
    else:
        wanted = np.where(shares[1] > 0, _targets(list(range(TOPICS)), shares[1], topic_targets, 1.0), 0)
    targets.append(wanted / max(wanted.sum(), 1e-300))

    sources = cells.groupBy("source").agg(F.sum("n").alias("n"), F.collect_list(F.struct("lang", "topic", "n")).alias("cells"))
    smoothed = sources.agg(F.sum(F.pow(F.col("n") / total, F.lit(SMOOTHING)))).first()[0]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = _targets(batch.column(0).to_pylist(), batch.column(1).to_numpy() / total, source_targets, smoothed)
            held = [[(languages[c["lang"]] * TOPICS + c["topic"], float(c["n"])) for c in row] for row in batch.column(2).to_pylist()]
            kind = pa.list_(pa.struct([("pair", pa.int32()), ("n", pa.float64())]))
            held = pa.array([[{"pair": pair, "n": n} for pair, n in row] for row in held], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(wanted), held], ["source", "wanted", "cells"])

    profiles = stored(sources.mapInArrow(profile, "source string, wanted double, cells array<struct<pair: int, n: double>>"), "profiles")
    summed = profiles.agg(F.sum("wanted")).first()[0] or 1.0
    profiles = profiles.withColumn("wanted", F.col("wanted") / summed)
    if share is None:
        most = min((held / t)[t > 0].min(initial=1.0) for held, t in zip(shares, targets, strict=True))
        least = F.min(F.expr("aggregate(cells.n, 0D, (a, b) -> a + b)") / F.col("wanted"))
        most = min(most, (profiles.where("wanted > 0").agg(least).first()[0] or total) / total)
        factors, words = _fit_factors(profiles, classes, targets, most * total * TRIED)
        scale = 1.0
    else:
        factors, words = _fit_factors(profiles, classes, targets, np.array([share * total]))
        needs = profiles.mapInArrow(_needs(factors, words), "step long, n double, need double")
        needs = needs.groupBy("step").agg(F.sum("n").alias("n"), F.max("need").alias("need")).toPandas()
        scale = _scale(needs["n"].to_numpy(), needs["need"].to_numpy(), share)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _source_factors(batch, factors, words)[0] * scale
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["source", "factor"])

    return Mixture(centres, languages, factors, stored(profiles.mapInArrow(solve, "source string, factor double"), "factors"))


def sample_mixture(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """The columns of ``docs`` and, for each row, ``topic``, ``n_words``, ``probability`` and ``kept``.

    ``docs`` has ``text``, ``source`` and ``lang``. A draw depends on id, text and seed alone,
    so it repeats exactly. Texts without words weigh nothing and are kept, as are those of
    a source or language that the mixture was not fitted on. Columns that already have
    one of the new names are replaced.
    """
    use_small_batches(docs.sparkSession)
    new = ["topic", "n_words", "probability", "kept"]
    docs = docs.drop(*new)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col("text")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    names = docs.columns
    centres, languages, factors = mixture.centres, mixture.languages, mixture.factors

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, text, langs, drawn, of_source = batch.columns
            counts, vectors = _features(text)
            topics = _nearest(vectors, centres)
            wanted = np.ones(batch.num_rows)
            for i, (lang, factor) in enumerate(zip(langs.to_pylist(), of_source.to_pylist(), strict=True)):
                if counts[i] and factor is not None and lang in languages:
                    wanted[i] = min(1.0, factor * factors[languages[lang] * TOPICS + topics[i]])
            made = [pa.array(topics, pa.int32()), pa.array(counts, pa.int64()), pa.array(wanted), pa.array(drawn.to_numpy() < wanted)]
            yield pa.RecordBatch.from_arrays([row, text, *made], ["row", "text", *new])

    source, lang = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "lang"))
    # The other columns of the documents travel as one, so none of their names can clash.
    row = F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("row")
    packed = docs.select(row, F.col("text"), source.alias("of"), lang.alias("lang"), draw.alias("draw"))
    marked = packed.join(mixture.sources, F.col("of") == F.col("source"), "left").select("row", "text", "lang", "draw", "factor")
    made = T.StructType.fromDDL("topic int, n_words long, probability double, kept boolean")
    chosen = marked.mapInArrow(choose, T.StructType([marked.schema["row"], marked.schema["text"], *made]))
    return chosen.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in names], *new)
