"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder), works on every document that the one
before it kept, and returns a DataFrame. ``run`` writes each result as Parquet
to the session's shared scratch folder and hands it on from there, so a lost
executor costs one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import mixing, near_duplicates, pieces, quality, queries, secret_scan
from chainlens.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(docs, queries.table(spark, folder, "labels"))
    scored = quality.with_quality(docs.select(COLUMNS), model, score_col="_score")
    return scored.filter(F.col("_score") >= queries.QUALITY_THRESHOLD).drop("_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs.select(COLUMNS))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    masked = secret_scan.without_secrets(docs.select(COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    sized = docs.select(*COLUMNS).withColumns({"id": F.col("doc_id"), "size": mixing.word_count(F.col("text"))})
    mix = mixing.mixture(sized, queries.MIX_WEIGHTS, queries.MIX_SHARE)
    return (mixing.with_copies(sized, mix).filter("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their piece ids, as a trainer reads them."""
    vocabulary = pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    return pieces.with_ids(docs.select("doc_id", "source", "text"), vocabulary).select("doc_id", "source", "ids")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("mixture", mixed_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the whole corpus in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
