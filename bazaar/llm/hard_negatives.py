"""Hard negatives for contrastive training, mined through an inverted multi-index.

Both halves of a vector have a codebook of their own, and a pair of codewords forms a
cell. The score of a cell's vectors against an anchor cannot exceed the sum of two half
scores: that of the codeword plus what the radius around it allows. A search visits
cells by that sum, highest first, and stops once no unvisited cell can change the answer,
so its results are exact.

Cells are packed into blocks of bounded size. An anchor first searches the most promising
block, then only blocks that can still hold one of its positives, and last those that
reach down into the window in which its negatives lie.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

CODEWORDS = 16
# Vectors that the codebooks are fitted to; every vector is indexed.
SAMPLE = 20_000
BLOCK_VECTORS, BLOCK_ANCHORS = 16_384, 4_096
# Whole-number components are held to this size, so that a score fits into 64 bits.
LARGEST = 1 << 26
# No score lies outside this range.
ANY = 1 << 62


def fit_codebook(points: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Codewords of one half space, by k-means from a fixed start."""
    distinct = np.unique(points, axis=0)
    words = distinct[np.random.default_rng(12).permutation(len(distinct))[:CODEWORDS]]
    for _ in range(rounds if len(points) else 0):
        nearest = assign(points, words)[0]
        for i in np.unique(nearest):
            words[i] = points[nearest == i].mean(axis=0)
    return words


def assign(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each point and the distance to it."""
    square = (points * points).sum(axis=1)[:, None] - 2 * points @ words.T + (words * words).sum(axis=1)
    nearest = square.argmin(axis=1)
    gap = points - words[nearest]
    return nearest, np.sqrt((gap * gap).sum(axis=1))


@dataclass
class MultiIndex:
    """Codebooks and radii of both halves, and the blocks that hold each cell."""

    words: tuple[np.ndarray, np.ndarray]
    radii: np.ndarray  # (2, CODEWORDS)
    blocks: np.ndarray  # (cells, 3): cell, first block, number of blocks

    @property
    def width(self) -> int:
        return sum(words.shape[1] for words in self.words)

    def half_bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For both halves, the most that a vector of each codeword can score: (anchors, codewords)."""
        halves = np.array_split(anchors, 2, axis=1)
        bounds = []
        for half, words, radii in zip(halves, self.words, self.radii, strict=True):
            length = np.sqrt((half * half).sum(axis=1))[:, None]
            # A hair more, so that rounding never hides a vector.
            reach = length * radii[: len(words)] * (1 + 1e-9) + 1e-6 * (1 + length)
            bounds.append(half @ words.T + reach)
        return bounds

    def block_bounds(self, anchors: np.ndarray) -> np.ndarray:
        """The most that a vector of each block can score: (anchors, blocks)."""
        first, second = self.half_bounds(anchors)
        cell, start, count = self.blocks.T
        bounds = np.full((len(anchors), int((start + count).max(initial=0))), -np.inf)
        for c, at, n in zip(cell, start, count, strict=True):
            reach = first[:, c // CODEWORDS] + second[:, c % CODEWORDS]
            for block in range(at, at + n):
                np.maximum(bounds[:, block], reach, out=bounds[:, block])
        return bounds


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Pairs (i, j) by first[i] + second[j], highest first: the multi-sequence algorithm."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    heap, seen = [(-(first[rows[0]] + second[columns[0]]), 0, 0)], {(0, 0)}
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield int(rows[i]), int(columns[j]), -bound
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(rows) and step[1] < len(columns) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (-(first[rows[step[0]]] + second[columns[step[1]]]), *step))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= kth)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class _Windows:
    """What one anchor still looks for: the k best scores inside each of some windows."""

    def __init__(self, windows: list[tuple[int, int]], k: int):
        self.windows, self.k = windows, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for at, (low, high) in enumerate(self.windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                held = self.found[at]
                merged = np.concatenate([held[0], scores[inside]]), np.concatenate([held[1], ids[inside]])
                best = _best(*merged, self.k)
                self.found[at] = merged[0][best], merged[1][best]

    def certified(self, bound: float) -> bool:
        """True if no vector with a score of ``bound`` or less can still enter a window."""
        return all(
            bound < low or (len(scores) == self.k and bound < scores[-1])
            for (low, _), (scores, _) in zip(self.windows, self.found, strict=True)
        )


def _search(index, same_label: bool, k: int):
    """Searches one block for a group of its anchors."""

    def run(block: pa.Table) -> pa.Table:
        fitted: MultiIndex = index.value
        asked = block["asked"].to_numpy()
        ids, labels, cells = (block[c].to_numpy() for c in ("id", "label", "cell"))
        vectors = _matrix(block["vector"].combine_chunks(), fitted.width)
        exact = np.float64 if np.abs(vectors).max(initial=0) ** 2 * vectors.shape[1] < 2**53 else np.int64
        vectors = vectors.astype(exact)
        order = np.flatnonzero(~asked)
        order = order[np.argsort(cells[order], kind="stable")]
        present, starts = np.unique(cells[order], return_index=True)
        ends = dict(zip(present.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)]), strict=True))
        rows, columns = np.unique(present // CODEWORDS), np.unique(present % CODEWORDS)
        own_ids, own_labels, own_vectors = ids[order], labels[order], vectors[order]
        windows = block["windows"].to_pylist()
        asking = np.flatnonzero(asked)
        first, second = fitted.half_bounds(vectors[asking].astype(np.float64))
        found = []
        for at, anchor in enumerate(asking if len(order) else []):
            search = _Windows([(w["low"], w["high"]) for w in windows[anchor]], k)
            for i, j, bound in cells_by_bound(first[at, rows], second[at, columns]):
                if search.certified(bound):
                    break
                start, end = ends.get(int(rows[i] * CODEWORDS + columns[j]), (0, 0))
                if start == end:
                    continue
                scores = (own_vectors[start:end] @ vectors[anchor]).astype(np.int64)
                chosen = (own_labels[start:end] == labels[anchor]) == same_label
                chosen &= own_ids[start:end] != ids[anchor]
                search.take(scores[chosen], own_ids[start:end][chosen])
            for window, (scores, partners) in zip(windows[anchor], search.found, strict=True):
                found += [(ids[anchor], window["positive"], window["high"], i, s) for i, s in zip(partners, scores)]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        names = ("anchor_id", "positive_id", "positive_score", "id", "score")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    return run


WINDOWS = "array<struct<positive:bigint,low:bigint,high:bigint>>"
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _cells(words: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), sum(w.shape[1] for w in words)).astype(np.float64)
            (i, far_i), (j, far_j) = (assign(p, w) for p, w in zip(np.array_split(points, 2, axis=1), words))
            columns = [pa.array(i * CODEWORDS + j, pa.int64()), pa.array(far_i), pa.array(far_j)]
            names = [*batch.schema.names, "cell", "far_i", "far_j"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    return run


def _ask(index, shares: int, home: bool | None):
    """Copies anchors to the blocks that can reach the lowest score they look for.

    With ``home`` only to the most promising block, with its opposite to all others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: MultiIndex = index.value
        for batch in batches:
            anchors = _matrix(batch.column("vector"), fitted.width).astype(np.float64)
            bounds = fitted.block_bounds(anchors)
            reached = bounds >= batch.column("lowest").to_numpy()[:, None]
            if home is not None:
                best = np.arange(bounds.shape[1]) == bounds.argmax(axis=1)[:, None]
                reached &= best == home
            anchor, block = np.nonzero(reached)
            taken = batch.select(["id", "label", "vector", "windows"]).take(pa.array(anchor))
            share = batch.column("id").to_numpy()[anchor] % shares
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(block, pa.int64()), pa.array(share, pa.int64())],
                [*taken.schema.names, "block", "share"],
            )

    return run


def _usable_rows(vectors: DataFrame, is_anchor: Column, label: Column, id_col: str, vector_col: str) -> DataFrame:
    """Rows that take part, with components floor(256 * x)."""
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        label.cast("long").alias("label"),
        vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)

    def whole(x: Column) -> Column:
        scaled = F.greatest(F.least(x.cast("double") * 256, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
        return F.floor(scaled)

    return rows.withColumn("vector", F.transform("vector", whole))


def build_index(rows: DataFrame) -> tuple[DataFrame, MultiIndex]:
    """The rows with the cell and block of each, stored, and the index over them.

    The driver sees ``SAMPLE`` vectors and one row per cell.
    """
    spark = rows.sparkSession
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    words = tuple(fit_codebook(half) for half in np.array_split(_matrix(sample, width).astype(np.float64), 2, axis=1))
    kinds = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, cell long, far_i double, far_j double"
    celled = stored(rows.mapInArrow(_cells(words), kinds), "vector-cells")
    cells = celled.groupBy("cell").agg(F.count("*"), F.max("far_i"), F.max("far_j")).orderBy("cell").collect()
    radii = np.zeros((2, CODEWORDS))
    blocks, following, room = [], 0, 0
    for cell, count, far_i, far_j in cells:
        i, j = divmod(cell, CODEWORDS)
        radii[0, i], radii[1, j] = max(radii[0, i], far_i), max(radii[1, j], far_j)
        if count <= room:
            blocks.append((cell, following - 1, 1))
            room -= count
        else:  # a new block, or several for a large cell
            parts = -(-count // BLOCK_VECTORS)
            blocks.append((cell, following, parts))
            following, room = following + parts, BLOCK_VECTORS - count
    places = spark.createDataFrame(blocks, "cell long, first long, parts long")
    dealt = celled.join(F.broadcast(places), "cell")  # CODEWORDS ** 2 rows at most
    block = F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))
    index = MultiIndex(words, radii, np.array(blocks, dtype=np.int64).reshape(-1, 3))
    return dealt.select("id", "label", "vector", "anchor", "cell", block.alias("block")), index


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    lowest_pct: int = 80,
) -> DataFrame:
    """The hardest negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, both scores).

    Components are scaled by 256 and rounded down; a score is the exact inner product of
    two such vectors. The positives of an anchor are its ``positives`` best other rows
    of the same label. The negatives of a positive are the best rows of other labels that
    score no more than it does, and no less than ``lowest_pct`` percent of that. Ties go
    to the smaller id. Rows without id, label or vector, or with a component that is null
    or not finite, take no part; shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    rows, index = build_index(_usable_rows(vectors, is_anchor, label, id_col, vector_col))
    shared = spark.sparkContext.broadcast(index)
    anchors = rows.where("anchor").select("id", "label", "vector")
    shares = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    kinds = f"id long, label long, vector array<bigint>, windows {WINDOWS}, block long, share long"
    # Every vector meets each share of the anchors that ask for its block.
    held = rows.select("id", "label", "vector", F.lit(None).cast(WINDOWS).alias("windows"), "block", "cell",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"))

    def search(asking: DataFrame, same_label: bool, k: int, home: bool | None = None) -> DataFrame:
        asked = asking.select("id", "label", "vector", "windows", "lowest").mapInArrow(_ask(shared, shares, home), kinds)
        both = held.withColumn("asked", F.lit(False)).unionByName(
            asked.withColumns({"asked": F.lit(True), "cell": F.lit(0).cast("long")})
        )
        return both.groupBy("block", "share").applyInArrow(_search(shared, same_label, k), FOUND)

    anything = F.array(F.struct(F.lit(0).alias("positive"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high"))).cast(WINDOWS)
    wanted = anchors.withColumn("windows", anything)
    near = stored(search(wanted.withColumn("lowest", F.lit(-float("inf"))), True, positives, home=True), "near-positives")
    reached = near.groupBy("anchor_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    lowest = F.when(F.col("n") >= positives, F.col("least").cast("double")).otherwise(-float("inf"))
    others = wanted.join(reached, wanted["id"] == reached["anchor_id"], "left").withColumn("lowest", lowest)
    found = near.unionAll(search(others, True, positives, home=False))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)

    # The least whole number that is lowest_pct percent of the positive's score or more.
    low = F.ceil(F.col("score").cast("decimal(20,0)") * lowest_pct / 100).cast("long")
    window = F.struct(F.col("id").alias("positive"), low.alias("low"), F.col("score").alias("high"))
    asking = chosen.where(low <= F.col("score")).groupBy("anchor_id").agg(
        F.collect_list(window).cast(WINDOWS).alias("windows"), F.min(low).cast("double").alias("lowest")
    )
    hard = search(anchors.join(asking, anchors["id"] == asking["anchor_id"]), False, negatives)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
