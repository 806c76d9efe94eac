"""Corpus operations over the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (centroids, codebooks, mixing, near_duplicates, pieces, quality, repetition, secret_scan,
                           top_inner_products, url_filter, warc)
from chainlens.llm.bounded import read_bounded
from chainlens.session import scratch_path

MIX_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
# A document scored below this is more likely junk than the labels' good texts ever are.
QUALITY_THRESHOLD = 0.3
VOCABULARY = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The classifier, fitted on labelled documents that are not held out."""
    return quality.fit_quality_model(docs, labels.filter(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it passes the threshold."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    return (quality.with_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash and near-duplicate class of every document."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the pattern-based ones."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return (secret_scan.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", count("assign"), count("access"), count("hex"),
                    F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                    listed(F.col("secrets")).alias("spans")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    docs = table(spark, folder, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.mixture(sizes, MIX_WEIGHTS, MIX_SHARE)
    return (mixing.with_copies(sizes, mix)
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    vocabulary = pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (pieces.with_round_trip(docs, vocabulary)
            .select("doc_id", F.size("round_trip.ids").cast("bigint").alias("n_tokens"),
                    F.sha2(F.array_join("round_trip.ids", ",").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(F.col("round_trip.decoded").cast("binary"), 256).alias("decoded_sha256")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, make those seekable, and read every record back through the index."""
    pages = table(spark, folder, "pages")
    written, seekable = scratch_path(spark, "archives"), scratch_path(spark, "seekable-archives")
    warc.write_archives(pages, written)
    found = warc.read_records(warc.normalise(spark, written, seekable))

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    response = F.col("record_type") == "response"
    return found.select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(response, warc.base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", top_inner_products.scaled_floor(F.col("embedding")).alias("embedding"))
    return (top_inner_products.top_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)
            .select("query_id", "rank", "vec_id", "score"))


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.with_verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, how far it is off, and how far all vectors with the same label are."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", "label", top_inner_products.scaled_floor(F.col("embedding"), 256.0).alias("embedding"))
    coded, books = codebooks.compressed(vectors)
    path = scratch_path(spark, "label-errors")
    coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).write.parquet(path)
    return (coded.join(spark.read.parquet(path), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(_numbers_sha256(books.entries)).alias("codebooks_sha256")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, with the inertia of that cluster and of all."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", top_inner_products.scaled_floor(F.col("embedding")).alias("embedding"))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found, centres = centroids.clustered(vectors, drawn)
    sums = read_bounded(found.groupBy("cluster").agg(F.sum("distance").alias("inertia")), len(centres))
    own = np.zeros(len(centres), np.int64)
    own[sums["cluster"].to_numpy()] = sums["inertia"].to_numpy()
    per_cluster = spark.createDataFrame(
        [(c, int(own[c]), int(own.sum()), _numbers_sha256(centre)) for c, centre in enumerate(centres)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (found.join(F.broadcast(per_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def _numbers_sha256(values: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, values.ravel().tolist())).encode()).hexdigest()


# The shortest text worth keeping, and the share of its words that may be in repeated windows, in percent.
LEAST_WORDS, MOST_REPEATED = 20, 30


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What every document consists of, and whether it is long and varied enough to keep."""
    measured = repetition.with_measures(table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (measured.select("doc_id", "measures.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~repetition.too_repetitive(F.struct("*")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))
