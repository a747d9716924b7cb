"""Corpus jobs: each takes a Spark session and the folder holding the corpus tables
(one ``<table>.parquet`` dataset per table) and returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.chat import read_conversations
from bazaar.llm.hard_negatives import mine_hard_negatives
from bazaar.llm.language import predict_language, train_language_model
from bazaar.llm.mixing import fit_mixture, sample_mixture
from bazaar.llm.near_duplicates import near_duplicates
from bazaar.llm.neighbours import nearest_neighbours
from bazaar.llm.private_data import replace_private_data
from bazaar.llm.quality import score_quality, train_quality_model
from bazaar.llm.repeated_passages import remove_repeated_passages
from bazaar.llm.source_divergence import source_divergence
from bazaar.llm.tokens import encode_texts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded: token count, digests of the ids and of the decoded text."""
    encoded = encode_texts(_table(spark, root, "documents"), decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one to keep."""
    return near_duplicates(_table(spark, root, "documents"), shingle_words=3, similarity_pct=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document keeps once passages of 50 words that earlier documents have are gone."""
    found = remove_repeated_passages(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that has seen three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = predict_language(docs, model, keep={"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.select("doc_id", "held_out", "lang_pred", "score")


def surrogate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were."""
    replaced = replace_private_data(_table(spark, root, "documents"), key="corpus")
    return replaced.select("doc_id", "text", "n_replaced")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document under balanced sources, languages and topics, and the draw."""
    docs = _table(spark, root, "documents")
    return sample_mixture(docs, fit_mixture(docs)).select(
        "doc_id", "source", "lang", "topic", "n_words", "probability", "kept"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of conversations as their formatted strings give them back."""
    read = read_conversations(formatted)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "tree",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that has seen the labels of three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_quality_model(docs, _table(spark, root, "labels").where(~held_out))
    found = score_quality(docs, model, keep={"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector has its label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, label)


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each."""
    return source_divergence(_table(spark, root, "documents"))
