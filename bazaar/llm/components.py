"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored


def with_smallest(links: DataFrame, most: int) -> DataFrame:
    """Every link (u, v) with ``m``, the smallest v that its u is linked to.

    The links of one u meet in one task only up to ``most`` of them. There can be no more
    busier nodes than links / ``most``, so these few are sent to all tasks instead.
    """
    found = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    busy = F.broadcast(found.where(F.col("n") > most).drop("n"))
    rest = links.join(busy.select("u"), "u", "left_anti")
    return links.join(busy, "u").unionAll(rest.join(found.where(F.col("n") <= most).drop("n"), "u"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component), named by its smallest node.

    ``links`` has two long columns, (a, b); links to oneself and null ends are
    ignored. Alternates the large-star and small-star steps, which only ever need
    the smallest neighbour of a node, until nothing changes; the number of rounds
    grows with the logarithm of the graph. Each step is written to the shared
    folder. A table without links gives no rows.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = stored(edges, "components")
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Twice the links that a task gets if all get the same.
        most = 1 + 4 * edges.count() // tasks
        large = with_smallest(both, most).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = stored(large.where("u > v").distinct(), "components")
        small = with_smallest(large, most)
        kept = small.select("u", F.col("m").alias("v"))
        moved = small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.unionAll(kept).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
