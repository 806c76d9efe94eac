"""Month-partitioned Parquet tables with keyed upserts.

:func:`upsert` merges a batch into a table keyed by some columns: a key in
both takes the batch's row, new keys are inserted and nothing is deleted.
Only the month partitions that the batch touches are rewritten, using
Spark's dynamic partition overwrite, so the cost follows the batch rather
than the table. The rewritten partitions are first staged in the shared
checkpoint folder, because a job cannot overwrite the files it is reading.
Merging the same batch again rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from chainlens.functions.columns import month_start
from chainlens.session import scratch_folder


# Ledger rows are mostly hex and Base58 digits, which only codecs with entropy coding make smaller.
COMPRESSION = "zstd"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def write_by_month(df: DataFrame, path: str, time_column: str = "block_time") -> None:
    """Write a ledger table partitioned by the UTC month of ``time_column``.

    Rows are rebalanced on the month first, so adaptive execution splits a
    large month over several tasks and files instead of one.
    """
    with_month = df if "month" in df.columns else df.withColumn(
        "month", month_start(F.col(time_column)))
    (with_month.hint("rebalance", "month").write.mode("overwrite")
     .partitionBy("month").parquet(path, compression=COMPRESSION))


def read_by_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned table with its known schema (plus ``month``).

    The schema is given rather than inferred, so a table written from no rows
    (a folder without data files) reads as empty instead of failing.
    """
    full = StructType(list(schema.fields) + [StructField("month", DateType())])
    return spark.read.schema(full).parquet(path).select(*full.fieldNames())


def _write_partitions(df: DataFrame, path: str, partition: str) -> None:
    (df.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path, compression=COMPRESSION))


def upsert(batch: DataFrame, path: str, key: list[str], time_column: str = "block_time"
           ) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` keyed by ``key``; returns the merged table.

    The table is partitioned by ``month`` = UTC month of ``time_column``. Of batch
    rows with one key, the earliest stays, then the smallest by the other columns.
    A merge reads the keys of the whole table, and rewrites the months that the
    batch touches. The returned DataFrame reads the files as written; a later upsert
    replaces files of the months it touches, so read the table again after it.
    """
    spark = batch.sparkSession
    with scratch_folder(spark, "upsert-repeated") as repeated, scratch_folder(spark, "upsert-batch") as staged:
        # Whole rows are wide, so only those are grouped whose key may come more than once.
        batch.groupBy(_hashed(key)).count().filter("count > 1").select("_hash").write.parquet(repeated)
        incoming = _one_row_per_key(batch, spark.read.schema("_hash bigint").parquet(repeated), key, time_column)
        if table_exists(spark, path):
            incoming.write.parquet(staged, compression=COMPRESSION)
            _merge(spark, spark.read.schema(incoming.schema).parquet(staged), path, key, batch.schema)
        else:
            _write_partitions(incoming, path, "month")
    return read_by_month(spark, path, batch.schema)


def _hashed(key: list[str]) -> Column:
    return F.xxhash64(*key).alias("_hash")


def _one_row_per_key(batch: DataFrame, repeated: DataFrame, key: list[str], time_column: str) -> DataFrame:
    """The rows of ``batch`` with their month, and one row for each key whose hash is in ``repeated``."""
    rest = [c for c in batch.columns if c != time_column]
    survivor = F.min(F.struct(time_column, *rest)).alias("_row")
    hashed = batch.select("*", _hashed(key))
    several = (hashed.join(repeated, "_hash", "left_semi").groupBy(*[F.col(c).alias(f"_key_{c}") for c in key])
               .agg(survivor).select("_row.*").select(*batch.columns))
    return (hashed.join(repeated, "_hash", "left_anti").select(*batch.columns).unionByName(several)
            .withColumn("month", month_start(F.col(time_column))))


def _merge(spark: SparkSession, incoming: DataFrame, path: str, key: list[str],
           schema: StructType) -> None:
    """Put ``incoming``, one row per key with its month, in place of the table's rows of its keys."""
    existing = read_by_month(spark, path, schema)
    keys = incoming.select(*key)
    # Hashes that are equal by chance only add a month that is rewritten as it is.
    replaced = existing.select("month", _hashed(key)).join(incoming.select(_hashed(key)), "_hash", "left_semi")
    with scratch_folder(spark, "upsert-touched") as found:
        incoming.select("month").unionByName(replaced.select("month")).distinct().write.parquet(found)
        _rewrite(spark, incoming, existing, keys, spark.read.schema("month date").parquet(found), path, key)


def _rewrite(spark: SparkSession, incoming: DataFrame, existing: DataFrame, keys: DataFrame,
             touched: DataFrame, path: str, key: list[str]) -> None:
    # ``touched`` has at most one row per month, so broadcasting it is bounded.
    kept = (existing.join(F.broadcast(touched), "month", "left_semi").join(keys, key, "left_anti")
            .select(*existing.columns))
    with scratch_folder(spark, "upsert-months") as staged:
        kept.unionByName(incoming).write.parquet(staged, compression=COMPRESSION)
        months = spark.read.schema(incoming.schema).parquet(staged)
        emptied = touched.join(months.select("month").distinct(), "month", "left_anti")
        if emptied.isEmpty():
            _write_partitions(months, path, "month")
            return
    # A key moved out of a month that is now empty; dynamic overwrite cannot
    # empty a partition, so the whole table is rewritten from a staged copy.
    with scratch_folder(spark, "upsert-table") as staged:
        others = existing.join(keys, key, "left_anti").select(*existing.columns)
        others.unionByName(incoming).write.parquet(staged, compression=COMPRESSION)
        (spark.read.schema(incoming.schema).parquet(staged).hint("rebalance", "month")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month").parquet(path, compression=COMPRESSION))
