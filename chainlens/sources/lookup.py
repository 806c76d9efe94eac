"""Histories of single addresses, from a table laid out to be searched by address.

:func:`write_histories` deals addresses out to folders by a hash and sorts each
file by address, with Bloom filters beside the data. :func:`address_lookup`
computes the folders of the given addresses and reads no other. Within those,
Parquet skips the parts of files whose range or filter excludes an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.coins import OUTPUT_KEY

FOLDERS = 256
HISTORY = "address string, tx_hash string, block_time timestamp, received_sat bigint, spent_sat bigint, folder int"


def _folder(folders: int) -> Column:
    return F.pmod(F.xxhash64("address"), F.lit(folders)).cast("int").alias("folder")


def address_histories(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(address, tx_hash, block_time, received_sat, spent_sat): what each transaction moved for each known address.

    ``block_time`` is the earliest known for the transaction. An output that two
    transactions spend counts for both.
    """
    outputs = outputs.select(*OUTPUT_KEY, "block_time", "address", "value_sat").distinct()
    known = outputs.filter(F.col("address").isNotNull())
    spends = inputs.select(F.col("tx_hash").alias("spender"), F.col("prev_tx_hash").alias("tx_hash"),
                           F.col("prev_index").alias("output_index")).distinct()
    none = F.lit(0).cast("bigint")
    received = known.select("address", "tx_hash", F.col("value_sat").alias("received_sat"), none.alias("spent_sat"))
    spent = (spends.join(known.drop("block_time"), OUTPUT_KEY)
             .select("address", F.col("spender").alias("tx_hash"), none.alias("received_sat"), F.col("value_sat").alias("spent_sat")))
    times = (outputs.select("tx_hash", "block_time").unionByName(inputs.select("tx_hash", "block_time"))
             .groupBy("tx_hash").agg(F.min("block_time").alias("block_time")))
    return (received.unionByName(spent).groupBy("address", "tx_hash")
            .agg(F.sum("received_sat").alias("received_sat"), F.sum("spent_sat").alias("spent_sat"))
            .join(times, "tx_hash").select("address", "tx_hash", "block_time", "received_sat", "spent_sat"))


def write_histories(histories: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Write ``histories`` for :func:`address_lookup`. A folder with a busy address is split over several files."""
    (histories.withColumn("folder", _folder(folders)).hint("rebalance", "folder")
     .sortWithinPartitions("folder", "address").write.partitionBy("folder")
     .option("parquet.bloom.filter.enabled#address", "true").parquet(path))


def address_lookup(spark: SparkSession, path: str, addresses: DataFrame, folders: int = FOLDERS) -> DataFrame:
    """The histories at ``path`` of the given ``addresses``, a table with one column of few rows.

    Spark sends small tables to every task, and uses them to choose the folders before it reads any.
    """
    wanted = addresses.select("address").filter(F.col("address") != "").distinct().select("address", _folder(folders))
    found = spark.read.schema(HISTORY).parquet(path)
    return found.join(wanted, ["folder", "address"]).drop("folder")
