"""What buyers say: review scores by delivery, and the words that mark complaints."""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exact_mean, is_late_delivery, month_label, parse_int, rounded_pct
from bazaar.operators.orders import DELIVERED

# Scores up to this one count as low.
LOW_SCORE = 2


def review_delivery_scores(order_reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Reviews of delivered orders per purchase month, late and on-time deliveries apart.

    A review counts once under each distinct (month, lateness) of its order's rows, so
    repeated order rows repeat no review.
    """
    deliveries = stg_orders.where(F.col("order_status") == DELIVERED).select(
        "order_id",
        month_label("purchased_at").alias("order_month"),
        is_late_delivery("delivered_to_customer_at", "estimated_delivery_at").alias("is_late_delivery"),
    ).distinct()
    reviews = order_reviews.select("order_id", parse_int("review_score").alias("score"))
    low, count = F.count_if(F.col("score") <= LOW_SCORE), F.count(F.lit(1))
    return reviews.join(deliveries, "order_id").groupBy("order_month", "is_late_delivery").agg(
        count.alias("reviews"),
        exact_mean(F.sum("score"), F.count("score")).alias("avg_review_score"),
        low.alias("low_scores"),
        rounded_pct(low, count).alias("low_score_pct"),
    )


# A letter, then letters and combining marks.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column as its distinct words: lower case, then composed, so accents have one encoding."""
    for batch in batches:
        words = [
            sorted({normalize("NFC", word.lower()) for word in WORD.findall(text)}) for text in batch.column("text").to_pylist()
        ]
        columns = [*batch.columns[:-1], pa.array(words, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["order_id", "low", "words"])


def complaint_words(order_reviews: DataFrame, stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per product category and word of its reviews: how much more often low scores come with it.

    A review belongs once to each category of its order's products. A lift above 1 marks a
    complaint. Only splitting texts into words needs Python, since Spark cannot compose accents.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    read = order_reviews.select("order_id", (parse_int("review_score") <= LOW_SCORE).alias("low"), text.alias("text"))
    worded = read.where("text != ''").mapInArrow(_words, "order_id string, low boolean, words array<string>").where(F.size("words") > 0)
    catalog = stg_products.select("product_id", "category_portuguese").distinct()
    categories = stg_items.select("order_id", "product_id").distinct().join(catalog, "product_id")
    placed = worded.join(categories.select("order_id", "category_portuguese").distinct(), "order_id")
    # The empty word stands for the whole category, so reviews are read once.
    every = F.explode(F.concat(F.array(F.lit("")), "words")).alias("word")
    counts = placed.select("category_portuguese", "low", every).groupBy("category_portuguese", "word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews")
    )
    usual = counts.where("word = ''").select("category_portuguese", (F.col("low_reviews") / F.col("reviews")).alias("usual"))
    lift = F.try_divide(F.col("low_reviews") / F.col("reviews"), F.col("usual"))
    return counts.where("word != ''").join(usual, "category_portuguese").select(
        "category_portuguese", "word", "reviews", "low_reviews", lift.alias("lift")
    )
