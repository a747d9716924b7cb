"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over every labelled document in one
distributed aggregation. The log-probability matrix that results has a fixed
number of rows (hash buckets) and one column per language; it is broadcast and
documents are scored in numpy, a batch at a time, whole texts always.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.storage import use_small_batches
from bazaar.llm.words import text_buffer

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
# The matrix is broadcast; this many languages bound it to 256 MB.
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
STRETCH = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probability: np.ndarray  # (BUCKETS, languages), float32
    log_prior: np.ndarray


@cache
def _folded() -> np.ndarray:
    """Lower-case code of every letter, and a space for all else."""
    table = np.full(0x110000, ord(" "), dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Stretches of a text column: (rows in it, where each starts, folded codes, how many of them are its own).

    A stretch has 256 kB of its own. The letters that follow are there to complete its last
    n-grams, so that no n-gram is lost or counted twice.
    """
    data, offsets = text_buffer(column)

    def next_letter(at: int) -> int:
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        return at

    at = 0
    while at < len(data):
        end = stop = next_letter(min(at + STRETCH, len(data)))
        for _ in range(max(ORDERS) - 1):
            stop = next_letter(min(stop + 1, len(data)))
        piece = data[at:stop]
        codes = _folded()[np.frombuffer(piece.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)]
        chars = np.zeros(len(piece) + 1, dtype=np.int64)
        np.cumsum((piece & 0xC0) != 0x80, out=chars[1:])
        rows = np.arange(np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(offsets, stop, side="left"))
        rows = rows[offsets[rows + 1] > offsets[rows]]
        yield rows, chars[np.maximum(offsets[rows] - at, 0)], codes, int(chars[end - at])
        at = end


def _grams(codes: np.ndarray, starts: np.ndarray, own: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the bucket of the n-gram at each of the ``own`` first positions and whether it counts.

    N-grams of blanks alone, or across two documents, do not count.
    """
    letter = codes != ord(" ")
    border = np.zeros(len(codes) + 1, dtype=bool)
    border[starts] = True
    hashed, some, whole = codes, letter, np.ones(len(codes), dtype=bool)
    for order in range(1, max(ORDERS) + 1):
        if order > 1:
            if len(hashed) < 2:
                return
            ahead = order - 1
            hashed = hashed[:-1] * np.uint32(0x01000193) + codes[ahead:]
            some = some[:-1] | letter[ahead:]
            whole = whole[:-1] & ~border[ahead : len(codes)]
        if order in ORDERS:
            mixed = ((hashed + np.uint32(order)) * np.uint32(0x9E3779B1))[:own]
            yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(16), (some & whole)[:own]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, int] = {}
    totals: list[np.ndarray] = []
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for label in labels:
            if known.setdefault(label, len(known)) == len(totals):
                totals.append(np.zeros(BUCKETS + 1, dtype=np.int64))
            totals[known[label]][BUCKETS] += 1
        language = np.array([known[label] for label in labels], dtype=np.int64)
        for rows, starts, codes, own in _pieces(batch.column(0)):
            of = np.repeat(language[rows], np.diff(np.append(starts, len(codes))))
            for grams, valid in _grams(codes, starts, own):
                for label in np.unique(language[rows]):
                    chosen = grams[valid & (of[: len(grams)] == label)]
                    totals[label][:BUCKETS] += np.bincount(chosen, minlength=BUCKETS)
    for label, index in known.items():
        seen = np.flatnonzero(totals[index])
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(seen)), pa.array(seen, pa.int32()), pa.array(totals[index][seen], pa.int64())],
            ["lang", "bucket", "n"],
        )


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on every row that has a text and a language.

    Only the summed counts reach the driver: at most one row per language and
    bucket. Without any labelled text the model knows no language.
    """
    use_small_batches(docs.sparkSession)
    labelled = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    counts = labelled.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.orderBy("lang", "bucket").limit(MAX_LANGUAGES * (BUCKETS + 1) + 1).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages among the labels")
    matrix = np.zeros((BUCKETS + 1, len(languages)))
    matrix[found["bucket"].to_numpy(dtype=int), np.searchsorted(languages, found["lang"].to_numpy(dtype=str))] = found["n"]
    grams, documents = matrix[:BUCKETS] + 0.5, matrix[BUCKETS]
    return LanguageModel(
        languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(documents / max(documents.sum(), 1))
    )


def _scorer(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: LanguageModel = model.value
        width = len(fitted.languages)
        chunk = max(1, 1_000_000 // max(width, 1))
        for batch in batches:
            total = np.tile(fitted.log_prior, (batch.num_rows, 1))
            lettered = np.zeros(batch.num_rows, dtype=bool)
            for rows, starts, codes, own in _pieces(batch.column(batch.num_columns - 1)):
                lettered[rows] |= np.logical_or.reduceat(codes != ord(" "), starts)
                for grams, valid in _grams(codes, starts, own):
                    positions = np.flatnonzero(valid)
                    for at in range(0, len(positions) if width else 0, chunk):
                        part = positions[at : at + chunk]
                        owner = np.searchsorted(starts, part, side="right") - 1
                        first = np.flatnonzero(np.diff(owner, prepend=-1))
                        scores = np.add.reduceat(fitted.log_probability[grams[part]], first, axis=0, dtype=np.float64)
                        total[rows[owner[first]]] += scores
            known = lettered & (width > 0)
            label, score = np.full(batch.num_rows, UNDETERMINED, dtype=object), np.zeros(batch.num_rows)
            if known.any():
                best = total[known].max(axis=1, keepdims=True)
                score[known] = 1 / np.exp(total[known] - best).sum(axis=1)
                label[known] = np.array(fitted.languages, dtype=object)[total[known].argmax(axis=1)]
            kept = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(label, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"]
            )

    return run


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The columns in ``keep`` (name to expression), the text, ``lang_pred`` and ``score`` for every row.

    ``score`` is the posterior probability of the predicted language. A text that
    is null or has no letter gets ``und`` and score 0, as does every text when the
    model knows no language. Nothing but the text enters a prediction.
    """
    use_small_batches(docs.sparkSession)
    columns = [c.alias(name) for name, c in (keep or {}).items()]
    chosen = docs.select(*columns, F.col(f"`{text_col}`").alias("text"))
    schema = T.StructType([*chosen.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    matrix = docs.sparkSession.sparkContext.broadcast(model)
    return chosen.mapInArrow(_scorer(matrix), schema)
