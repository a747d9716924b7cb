"""Each document beside the next one, without one task that sees all of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

DOCUMENTS_PER_STRETCH = 1000
MOST_STRETCHES = 10_000


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and text of each document, and ``next_text`` of the one that follows by id; the first follows the last.

    Ids are unique; null texts count as empty. Documents are dealt into stretches of about
    equally many, whatever gaps their ids have. Each stretch also gets the first document
    of the one after it, so no task needs more than its stretch and texts are shuffled once.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    parts = min(MOST_STRETCHES, 1 + docs.count() // DOCUMENTS_PER_STRETCH)
    cuts = docs.approxQuantile("id", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    bounds = np.unique(np.array(cuts, dtype=np.float64))

    @arrow_udf(IntegerType())
    def stretch(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    dealt = docs.withColumns({"stretch": stretch("id"), "guest": F.lit(False)})
    # One row per stretch.
    firsts = sorted(tuple(r) for r in dealt.groupBy("stretch").agg(F.min("id")).collect())
    if firsts:
        home = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
        places = F.create_map(*[F.lit(x) for pair in home.items() for x in pair])
        guests = docs.where(F.col("id").isin(list(home))).withColumns({"stretch": places[F.col("id")], "guest": F.lit(True)})
        dealt = dealt.unionByName(guests)
    order = Window.partitionBy("stretch").orderBy("guest", "id")
    following = dealt.withColumn("next_text", F.lead("text").over(order)).where("NOT guest")
    return following.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "next_text")
