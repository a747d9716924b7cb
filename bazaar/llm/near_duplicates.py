"""Near-duplicate documents: min-max hashing finds candidates, full shingle sets decide.

Every document is the set of its distinct word shingles. Each hash permutation
gives two signature values, the smallest and the largest hashed shingle, so a
signature of 2n values costs n evaluations; either value agrees between two
documents with a probability equal to their Jaccard similarity. Bands of
signature values put similar documents into common buckets. Buckets joined over
shared documents form clusters, and inside each cluster every two different
shingle sets are compared exactly, in blocks of bounded size that never leave
their task as pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.storage import stored, use_small_batches
from bazaar.llm.words import mix, sequence_hashes, word_hashes

ROWS_PER_BAND = 6
MISSED_LINKS = 1e-5
# A block of documents that one task compares: at most this many sets and shingles in all.
BLOCK_SETS, BLOCK_SHINGLES = 1500, 1_000_000


def band_count(similarity_pct: int, rows: int = ROWS_PER_BAND, missed: float = MISSED_LINKS) -> int:
    """Bands needed so that a pair at the threshold shares no bucket with probability ``missed`` at most."""
    return math.ceil(math.log(missed) / math.log1p(-((similarity_pct / 100) ** rows)))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text shorter than a shingle is one shingle."""
    words, first = word_hashes(texts, fold_case=True)
    shingles = sequence_hashes(words, size)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= size:
            yield np.unique(shingles[start : end - size + 1])
        elif end > start:
            yield mix(sequence_hashes(words[start:end], int(end - start)) + np.uint64(end - start))
        else:
            yield words[:0]


def _signatures(size: int, bands: int, rows: int):
    seeds = mix(np.arange(1, bands * rows + 2, dtype=np.uint64))
    factors, shifts = seeds[0::2] | np.uint64(1), seeds[1::2]
    n = (bands * rows + 1) // 2
    weights = mix(np.arange(1, rows + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)
    salt = np.arange(bands, dtype=np.uint64)

    def bands_of(shingles: np.ndarray) -> np.ndarray:
        values = np.empty((n, 2), dtype=np.uint64)
        low, high = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64), np.zeros(n, dtype=np.uint64)
        for at in range(0, len(shingles), 4096):
            hashed = factors[:n, None] * shingles[None, at : at + 4096] + shifts[:n, None]
            np.minimum(low, hashed.min(axis=1), out=low)
            np.maximum(high, hashed.max(axis=1), out=high)
        values[:, 0], values[:, 1] = low, high
        rows_of = values.reshape(-1)[: bands * rows].reshape(bands, rows)
        return mix((mix(rows_of) * weights).sum(axis=1, dtype=np.uint64) + salt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signed = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signed.append(bands_of(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column(2), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], ["part", "id", "shingles"])

    return run


def linked_labels(ids: np.ndarray, sets: list[np.ndarray], similarity_pct: int) -> np.ndarray:
    """For each set, the smallest id among the sets that it reaches over links in this block."""
    sizes = np.array([len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[column] > 1
    row, column = row[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, 4_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.float64) >= similarity_pct * union
    left, right = np.nonzero(linked)
    labels = ids.copy()
    while True:
        lowest = labels.copy()
        np.minimum.at(lowest, left, labels[right])
        if np.array_equal(lowest, labels):
            return labels
        labels = lowest


def _links(similarity_pct: int):
    """Stream documents sorted by block; hold one block at a time."""

    def solve(ids: list[int], sets: list[bytes]) -> tuple[list[int], np.ndarray]:
        return ids, linked_labels(np.array(ids, dtype=np.int64), [np.frombuffer(s, dtype=np.uint64) for s in sets], similarity_pct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, sets = None, [], []
        for batch in batches:
            found_ids, found = [], []
            for key, doc, shingles in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if key != part and ids:
                    done = solve(ids, sets)
                    found_ids += done[0]
                    found += done[1].tolist()
                    ids, sets = [], []
                part = key
                ids.append(doc)
                sets.append(shingles)
            yield pa.RecordBatch.from_arrays([pa.array(found_ids, pa.int64()), pa.array(found, pa.int64())], ["a", "b"])
        if ids:
            done = solve(ids, sets)
            yield pa.RecordBatch.from_arrays([pa.array(done[0], pa.int64()), pa.array(done[1], pa.int64())], ["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity_pct: int = 80
) -> DataFrame:
    """Group documents whose shingle sets are linked: (id, n_shingles, component_id, kept), a row per input row.

    Two documents are linked when 100 * intersection >= similarity_pct * union of
    their sets; a component is everything reachable over links, named by its
    smallest id, and ``kept`` marks that document. A text without words (null,
    empty, blanks) is linked with nothing and kept. An id should name one text: rows
    that repeat it with other texts are linked as one document, but each has the flags of
    its own text. A row without an id joins no group, gets a null component and is kept.
    Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    bands = band_count(similarity_pct)
    signed = source.mapInArrow(
        _signatures(shingle_words, bands, ROWS_PER_BAND), "id long, n_shingles long, digest binary, bands array<long>"
    )
    signed = stored(signed, "signatures")
    # Equal sets are one class from here on, however many copies there are.
    classes = (
        signed.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    classes = stored(classes, "classes")
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    shared = buckets.join(centres.drop("n"), "bucket").where("id != centre").select("id", "centre")
    clusters = connected_components(shared)

    members = clusters.join(classes.select(F.col("id").alias("node"), "n"), "node")
    sizes = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(sizes.select("component", blocks.alias("blocks")), "component").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = placed.select("node", "component", "own", other).select(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "node"
    )
    texts = source.join(placed.withColumnRenamed("node", "id"), "id")
    sets = texts.select("part", "id", "text").mapInArrow(_sets(shingle_words), "part long, id long, shingles binary")
    links = sets.repartition("part").sortWithinPartitions("part").mapInArrow(_links(similarity_pct), "a long, b long")
    components = connected_components(links)

    joined = classes.select("digest", F.col("id").alias("node")).join(components, "node", "left")
    named = joined.select("digest", F.coalesce("component", "node").alias("component_id"))
    result = signed.drop("bands").join(named, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
    return result.select(
        id_col,
        "n_shingles",
        F.when(F.col(f"`{id_col}`").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col(f"`{id_col}`") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
