"""From raw documents to training tokens: five stages, each written and read again.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Each stage
takes (spark, docs, root) and returns the documents it keeps with the same columns;
the last one returns their tokens.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.language import UNDETERMINED, predict_language, train_language_model
from bazaar.llm.mixing import fit_mixture, sample_mixture
from bazaar.llm.near_duplicates import near_duplicates
from bazaar.llm.private_data import replace_private_data
from bazaar.llm.storage import stored
from bazaar.llm.tokens import encode_texts

# The secret that surrogates are drawn with. Set one to get the same surrogates in every run;
# without it each run draws its own and forgets it.
KEY_VARIABLE = "CORPUS_SURROGATE_KEY"
# A prediction replaces the label of a text of this many characters if it is this sure.
SURE, LEAST_CHARS = 0.9999, 200


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter; name the language of the others.

    A label stays unless the text is long enough to tell and the model is sure of another
    language. If no document has a label, there is nothing to learn from: languages stay
    unnamed and only texts without letters go.
    """
    model = train_language_model(docs)
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    found = predict_language(docs, model, keep={"row": rest})
    lettered = F.col("text").rlike(r"\p{L}") if not model.languages else F.col("lang_pred") != UNDETERMINED
    sure = (F.col("score") >= SURE) & (F.length("text") >= LEAST_CHARS)
    lang = F.when(sure | F.col("row.lang").isNull(), F.nullif("lang_pred", F.lit(UNDETERMINED))).otherwise(F.col("row.lang"))
    named = {"text": F.col("text"), "lang": lang}
    columns = [named.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    return found.where(lettered).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the row with the smallest id of each group of texts that share 80% of their five-word shingles.

    Equal texts are one text, of which the first row is looked at. Texts get numbers of
    their own, since an id may repeat with another text.
    """
    row = F.struct("doc_id", *[F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")])
    # Grouped by two hashes of 64 bits: a text stands for another only if both agree.
    key = [F.xxhash64("text").alias("first_hash"), F.xxhash64(F.lit(1), F.reverse("text")).alias("second_hash")]
    texts = docs.groupBy(*key).agg(F.min(F.struct(row.alias("row"), "text")).alias("found"))
    texts = stored(texts.select(F.monotonically_increasing_id().alias("number"), "found.*"), "distinct-texts")
    groups = near_duplicates(texts, id_col="number").select("number", "component_id")
    first = F.min(F.struct("doc_id", "number")).alias("first")
    kept = texts.select("row.doc_id", "number").join(groups, "number").groupBy("component_id").agg(first).select("first.number")
    columns = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return texts.join(kept, "number", "left_semi").select(*columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    replaced = replace_private_data(docs, key=os.environ.get(KEY_VARIABLE) or secrets.token_hex(32))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target weights."""
    return sample_mixture(docs, fit_mixture(docs)).where("kept").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return encode_texts(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("private data", hide_private_data),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
