"""Text quality: a factorisation machine over words, structure and length.

Features of a text are its words, hashed into buckets, and measures of its structure
(capitals, symbols, digits, repeated words, line and sentence lengths, size), each cut
into steps. Every pair of features interacts through low-rank factors. The sum over all
pairs equals half of (square of the sum - sum of the squares) along each factor, so
scoring a text takes time in proportion to its features, not to their pairs.

The model is fitted to a bounded sample of labelled texts and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import use_small_batches
from bazaar.llm.words import STRETCH, text_buffer, word_hashes

WORD_BUCKETS = 1 << 12
FACTORS = 8
# Labelled texts that the model is fitted to, at most.
SAMPLE = 10_000
EPOCHS, BATCH, RATE, DECAY = 20, 128, 0.02, 1e-4
# Texts whose word table is built at a time.
ROWS = 256

# Steps of a share between 0 and 1, and of a size.
SHARES = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.22, 0.3, 0.45, 0.6, 0.8])
SIZES = np.array([1, 3, 6, 12, 25, 50, 100, 200, 500, 2000, 10000])
STEPS = len(SHARES) + 1

CAPITAL, LETTER, DIGIT, SPACE, LINE, STOP, SYMBOL = range(7)
_KINDS = np.full(256, SYMBOL, dtype=np.uint8)
_KINDS[0x80:] = LETTER
for _kind, _members in (
    (CAPITAL, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (LETTER, b"abcdefghijklmnopqrstuvwxyz"),
    (DIGIT, b"0123456789"),
    (SPACE, b" \t"),
    (LINE, b"\n\r\v\f"),
    (STOP, b".,;:'\"-()?"),
):
    _KINDS[np.frombuffer(_members, dtype=np.uint8)] = _kind


def _kind_counts(column: pa.Array) -> np.ndarray:
    """Bytes of each kind in each text."""
    data, offsets = text_buffer(column)
    counts = np.zeros(len(column) * 7, dtype=np.int64)
    for at in range(0, len(data), STRETCH):
        kinds = _KINDS[data[at : at + STRETCH]]
        rows = np.repeat(np.arange(len(column)), np.diff(np.clip(offsets, at, at + len(kinds))))
        counts += np.bincount(rows * 7 + kinds, minlength=len(counts))
    return counts.reshape(-1, 7)


def _measures(column: pa.Array, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Step of each structure measure for each text: (texts, measures)."""
    counts = _kind_counts(column)
    n_words = np.diff(starts)
    size = np.maximum(counts.sum(axis=1), 1)
    letters = np.maximum(counts[:, CAPITAL] + counts[:, LETTER], 1)
    row = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((words, row))
    fresh = np.ones(len(words), dtype=bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (row[1:] != row[:-1])
    distinct = np.bincount(row[fresh], minlength=len(n_words))
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    repeats = np.bincount(row[same], minlength=len(n_words))
    some = np.maximum(n_words, 1)
    shares = [
        counts[:, CAPITAL] / letters,
        counts[:, SYMBOL] / size,
        counts[:, DIGIT] / size,
        counts[:, STOP] / size,
        counts[:, SPACE] / size,
        distinct / some,
        repeats / some,
    ]
    sizes = [n_words, n_words / (counts[:, LINE] + 1), letters / some]
    steps = [np.searchsorted(SHARES, x, side="right") for x in shares]
    return np.column_stack([*steps, *(np.searchsorted(SIZES, x, side="right") for x in sizes)])


MEASURES = 10
FEATURES = WORD_BUCKETS + MEASURES * STEPS


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Feature rows of a text column, some texts at a time; null counts as empty.

    Word counts are damped by a square root and scaled to length 1, measures are 0 or 1.
    """
    for at in range(0, len(column), ROWS):
        part = column.slice(at, ROWS)
        words, starts = word_hashes(part, fold_case=True)
        row = np.repeat(np.arange(len(part)), np.diff(starts))
        bucket = (words >> np.uint64(52)).astype(np.int64)
        uses = np.sqrt(np.bincount(row * WORD_BUCKETS + bucket, minlength=len(part) * WORD_BUCKETS)).reshape(len(part), -1)
        table = np.zeros((len(part), FEATURES), dtype=np.float32)
        table[:, :WORD_BUCKETS] = uses / np.maximum(np.sqrt((uses * uses).sum(axis=1, keepdims=True)), 1)
        steps = _measures(part, words, starts) + np.arange(MEASURES) * STEPS + WORD_BUCKETS
        np.put_along_axis(table, steps, 1, axis=1)
        yield table


@dataclass
class FactorisationMachine:
    bias: np.ndarray  # (1,)
    weights: np.ndarray  # (features,)
    factors: np.ndarray  # (features, FACTORS)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of good quality."""
        sums = x @ self.factors
        pairs = (sums * sums).sum(axis=1) - (x * x) @ (self.factors * self.factors).sum(axis=1)
        return self.bias[0] + x @ self.weights + pairs / 2

    def gradient(self, x: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Slope of the mean log loss along bias, weights and factors."""
        error = ((1 / (1 + np.exp(-self.margin(x))) - label) / len(x)).astype(np.float32)
        pull = x.T @ ((x @ self.factors) * error[:, None])
        return [error.sum(keepdims=True), x.T @ error, pull - self.factors * ((x * x).T @ error)[:, None]]


def fit(x: np.ndarray, label: np.ndarray) -> FactorisationMachine:
    """Fit by Adam steps on small batches, from a fixed start."""
    random = np.random.default_rng(11)
    prior = (label.sum() + 1) / (len(label) + 2)
    model = FactorisationMachine(
        np.array([np.log(prior / (1 - prior))], dtype=np.float32),
        np.zeros(FEATURES, dtype=np.float32),
        (random.standard_normal((FEATURES, FACTORS)) * (0.01 if len(x) else 0)).astype(np.float32),
    )
    values = [model.bias, model.weights, model.factors]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS if len(x) else 0):
        order = random.permutation(len(x))
        for at in range(0, len(x), BATCH):
            rows, step = order[at : at + BATCH], step + 1
            for v, m, s, slope in zip(values, means, squares, model.gradient(x[rows], label[rows]), strict=True):
                slope += DECAY * v
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns before the text, and the non-zero features of the text."""
    for batch in batches:
        at = 0
        for table in features(batch.column("text")):
            row, place = np.nonzero(table)
            offsets = pa.array(np.searchsorted(row, np.arange(len(table) + 1)), pa.int32())
            columns = [
                *batch.slice(at, len(table)).columns[:-1],
                pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(table[row, place], pa.float32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["label", "draw", "places", "amounts"])
            at += len(table)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", text_col: str = "text",
    sample: int = SAMPLE,
) -> FactorisationMachine:
    """Fit the model to the texts of at most ``sample`` labels that are 0 or 1.

    The sample is drawn by a hash of the id, before any text is read. Labels without a
    text are passed over. Without labelled texts every text scores one half.
    """
    use_small_batches(docs.sparkSession)
    key = F.col(f"`{id_col}`")
    drawn = (
        labels.select(key.alias("labelled"), F.col(f"`{label_col}`").cast("int").alias("label"), F.xxhash64(key).alias("draw"))
        .where("labelled is not null and label in (0, 1)")
        .orderBy("draw", "label")
        .limit(sample)
    )
    texts = docs.select(key.alias("id"), F.col(f"`{text_col}`").alias("text"))
    # The sample bounds what is broadcast, and what the driver gets.
    chosen = texts.join(F.broadcast(drawn), F.col("id") == F.col("labelled")).select("label", "draw", "text")
    found = chosen.mapInArrow(_rows, "label int, draw long, places array<int>, amounts array<float>").toArrow()
    found = found.sort_by("draw")
    x = np.zeros((found.num_rows, FEATURES), dtype=np.float32)
    places = found["places"].combine_chunks()
    row = np.repeat(np.arange(len(x)), places.value_lengths().to_numpy(zero_copy_only=False))
    x[row, places.flatten()] = found["amounts"].combine_chunks().flatten()
    return fit(x, found["label"].to_numpy().astype(np.float32))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: FactorisationMachine = model.value
        for batch in batches:
            margins = [fitted.margin(x) for x in features(batch.column(batch.num_columns - 1))]
            score = 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *margins])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])

    return run


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The columns in ``keep`` (name to expression) and ``score``, 0 to 1, for every row.

    Nothing but the text enters a score; null counts as empty. Equal texts score alike.
    """
    use_small_batches(docs.sparkSession)
    chosen = docs.select(*(c.alias(name) for name, c in (keep or {}).items()), F.col(f"`{text_col}`").alias("_scored_text"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), f"{schema}score double")
