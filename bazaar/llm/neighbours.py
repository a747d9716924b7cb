"""Approximate nearest neighbours by inner product, found in a stable random projection.

Vectors are split into bands of similar length. In a band they are scaled and given one
more component, so that the largest inner product becomes the smallest distance. A few
Gaussian (2-stable) projections then keep the law of distances: the squared projected
distance of a pair, over its squared true distance, follows a chi-square law. Each band
has a kd-tree over its projected points. A query starts in the nearest leaves and takes
further projected neighbours ring by ring, nearest first, measures them exactly, and stops
when the chi-square law says that a closer vector would have appeared already. Bands are
searched from the longest vectors down, and left out once their longest cannot compete.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 16
CONFIDENCE = 0.95
LEAF, FIRST_LEAVES = 64, 4
# Shares of the squared distance within which neighbours can lie, by ring.
RINGS = (0.45, 0.75, 1.0)
# Vectors of a band are at most this many times as long as others; the last band takes all shorter ones.
BAND_RATIO, BANDS = 1.25, 8
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1024


def chi_square_quantile(share: float, freedom: int) -> float:
    """Value that a chi-square variable with an even number of degrees stays under with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))
        low, high = ((low + high) / 2, high) if below < share else (low, (low + high) / 2)
    return low


@dataclass
class KdTree:
    order: np.ndarray  # points, leaf after leaf
    bounds: np.ndarray  # where each leaf starts, and the end
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> KdTree:
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            own = todo.pop()
            if len(own) <= LEAF:
                leaves.append(own)
                continue
            part = points[own]
            axis = np.argmax(part.max(axis=0) - part.min(axis=0))
            halves = np.argpartition(part[:, axis], len(own) // 2)
            todo += [own[halves[len(own) // 2 :]], own[halves[: len(own) // 2]]]
        bounds = np.cumsum([0, *map(len, leaves)])
        order = np.concatenate(leaves)
        boxed = points[order]
        return KdTree(order, bounds, np.minimum.reduceat(boxed, bounds[:-1]), np.maximum.reduceat(boxed, bounds[:-1]))

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to the box of each leaf."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (gap * gap).sum(axis=1)


@dataclass
class Band:
    """Vectors of similar length, leaf after leaf of a kd-tree over their projections."""

    ids: np.ndarray
    vectors: np.ndarray
    scaled: np.ndarray  # the same over the longest one, in single precision
    longest: float
    tree: KdTree
    leaf: np.ndarray  # of each vector
    points: np.ndarray  # projected, in single precision
    squares: np.ndarray  # of the lengths of the points

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> Band:
        longest = float(lengths.max()) * (1 + 1e-12)
        scaled = vectors / longest
        last = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        points = np.column_stack([scaled, last]) @ directions
        tree = KdTree.build(points)
        leaf = np.repeat(np.arange(len(tree.low)), np.diff(tree.bounds))
        order = tree.order
        points = points[order].astype(np.float32)
        squares = (points * points).sum(axis=1)
        return Band(ids[order], vectors[order], scaled[order].astype(np.float32), longest, tree, leaf, points, squares)


class Nearest:
    """The k best candidates of a query so far, and how many it has measured."""

    def __init__(self, query_id: int, query: np.ndarray, k: int):
        self.query_id, self.query, self.k = query_id, query, k
        self.length = math.sqrt((query * query).sum())
        self.direction = (query / self.length).astype(np.float32)
        self.scores, self.ids, self.measured = np.zeros(0), np.zeros(0, dtype=np.int64), 0

    @property
    def kth(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -math.inf

    def measure(self, band: Band, rows: np.ndarray) -> None:
        self.measured += len(rows)
        if len(self.scores) == self.k:
            # Single precision passes over most of them; the rest are measured in double.
            least = self.kth / (band.longest * self.length) - 1e-5
            rows = rows[band.scaled[rows] @ self.direction >= least]
        rows = rows[band.ids[rows] != self.query_id]
        scores = np.concatenate([self.scores, (band.vectors[rows] * self.query).sum(axis=1)])
        ids = np.concatenate([self.ids, band.ids[rows]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]

    def search(self, band: Band, directions: np.ndarray, limit: float) -> None:
        if self.kth > band.longest * self.length:
            return
        point = (self.query / self.length) @ directions[:-1]
        boxes = band.tree.distances(point)
        first = np.zeros(len(boxes), dtype=bool)
        first[np.argsort(boxes, kind="stable")[:FIRST_LEAVES]] = True
        self.measure(band, np.flatnonzero(first[band.leaf]))

        def reach() -> float:
            # A hair more than the bound, so that rounding loses no tie.
            return limit * (max(2 - 2 * self.kth / (band.longest * self.length), 0) + 1e-12)

        far = band.squares - 2 * (band.points @ point.astype(np.float32)) + np.float32((point * point).sum())
        far[(first | (boxes > reach()))[band.leaf]] = -math.inf  # passed over
        done = -math.inf
        for ring in RINGS:
            edge = reach() * ring
            self.measure(band, np.flatnonzero((far > done) & (far <= edge)))
            done = max(done, edge)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[Nearest]:
    """The k best candidates found for each query."""
    directions = np.random.default_rng(20).standard_normal((vectors.shape[1] + 1, PROJECTED))
    limit = chi_square_quantile(CONFIDENCE, PROJECTED)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    band = np.minimum(np.log(lengths.max() / lengths) / math.log(BAND_RATIO), BANDS - 1).astype(int)
    bands = [Band.build(ids[band == b], vectors[band == b], lengths[band == b], directions) for b in np.unique(band)]
    found = [Nearest(int(i), query, k) for i, query in zip(query_ids, queries, strict=True)]
    for nearest in found:
        for part in bands:
            nearest.search(part, directions, limit)
    return found


def _search(k: int):
    def run(block: pa.Table) -> pa.Table:
        asked = block["asked"].to_numpy()
        ids = block["id"].to_numpy()
        values = block["vector"].combine_chunks()
        vectors = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        found = []
        if asked.any() and not asked.all():
            for near in search_block(ids[~asked], vectors[~asked], ids[asked], vectors[asked], k):
                found += [(near.query_id, int(i), float(score)) for i, score in zip(near.ids, near.scores, strict=True)]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "id", "score"), columns, kinds, strict=True)})

    return run


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20
) -> DataFrame:
    """The k nearest rows of every query row: (query_id, rank, id, score).

    ``is_query`` picks the queries among the rows; every other row is a candidate for
    each of them. Nearest is the largest inner product, in double precision; ties go
    to the smaller id. Vectors that are null, zero or not finite take no part, nor do
    rows without an id; vectors of another length than the query are no candidates.
    With k or fewer candidates all are returned. Candidates and queries meet in
    blocks of bounded size. Rows that repeat an id count once each as candidates, but
    never for their own id.
    """
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{vector_col}`").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    # Of equal vectors only the k + 1 smallest ids can ever be among the k nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    candidates = rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place")
    count, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    across, down = max(1, -(-count // BLOCK_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))

    def dealt(part: DataFrame, query: bool) -> DataFrame:
        own, other = (down, across) if query else (across, down)
        part = part.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own))).withColumn("asked", F.lit(query))
        part = part.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
        row, column = ("own", "other") if query else ("other", "own")
        return part.select(F.col(row).cast("long").alias("row"), F.col(column).cast("long").alias("column"), F.size("vector").alias("length"), "id", "vector", "asked")

    blocks = dealt(candidates, False).unionAll(dealt(rows.where("asked"), True)).groupBy("row", "column", "length")
    found = blocks.applyInArrow(_search(k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
