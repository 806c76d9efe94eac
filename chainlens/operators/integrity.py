"""Integrity checks of the ledger tables and de-duplication.

Each check is a set-based query (anti-joins, grouped counts) and the report
puts all of them in one table of (check, violations). Joins against the block
table let adaptive execution choose a broadcast only when its measured size
is under the broadcast threshold; otherwise they shuffle on block_hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chainlens.schemas import TX_COLUMNS
from chainlens.session import cut_lineage

ZERO_HASH = "0" * 64


def distinct_by_hash(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is smallest by the ``order`` columns.

    Nearly all rows with one key are copies. The few keys whose rows differ are
    found on ``key``, ``order`` and a hash of the row alone, which also decides
    between rows that are equal in ``order``. Full rows are then dealt out once,
    by key, and copies are dropped by hashing; they are never sorted. Rows whose
    key is NULL are only compared as a whole.
    """
    place = F.struct(*order, F.xxhash64(*df.columns).alias("_row"))
    several = (df.select(F.col(key).alias("_key"), place.alias("_place")).groupBy("_key")
               .agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
               .filter(F.col("_first") < F.col("_last")).select("_key", "_first"))
    return (df.join(several.hint("shuffle_hash"), F.col(key) == F.col("_key"), "left")
            .filter(F.col("_first").isNull() | (place == F.col("_first")))
            .select(*df.columns).distinct())


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per tx_hash: the row of the earliest block time, then the smallest block_hash."""
    return distinct_by_hash(tx.select(*TX_COLUMNS), "tx_hash", ["block_time", "block_hash"])


def block_tx_counts(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """(block_hash, tx_count, tx_found) for every distinct block."""
    found = (tx.select("block_hash", "tx_hash").distinct()
             .groupBy("block_hash").agg(F.count(F.lit(1)).alias("tx_found")))
    return (blocks.select("block_hash", "tx_count").distinct()
            .join(found, "block_hash", "left")
            .select("block_hash", "tx_count",
                    F.coalesce("tx_found", F.lit(0)).cast("bigint").alias("tx_found")))


def block_tx_count_mismatch(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks whose declared tx_count differs from the distinct transactions present."""
    return block_tx_counts(blocks, tx).filter(F.col("tx_count") != F.col("tx_found"))


def orphan_transactions(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Distinct (tx_hash, block_hash, block_time) whose block_hash names no block."""
    known = blocks.select("block_hash")
    return (tx.join(known, "block_hash", "left_anti")
            .select("tx_hash", "block_hash", "block_time").distinct())


def transactions_in_several_blocks(tx: DataFrame) -> DataFrame:
    """(tx_hash, blocks, first_time, last_time) for hashes found in 2+ distinct blocks."""
    per_block = tx.groupBy("tx_hash", "block_hash").agg(F.min("block_time").alias("_first"),
                                                        F.max("block_time").alias("_last"))
    return (per_block.groupBy("tx_hash")
            .agg(F.count(F.lit(1)).alias("blocks"), F.min("_first").alias("first_time"),
                 F.max("_last").alias("last_time"))
            .filter(F.col("blocks") >= 2))


def blocks_older_than_parent(blocks: DataFrame) -> DataFrame:
    """Blocks timed earlier than their parent, with how far behind in seconds."""
    nodes = blocks.select("block_hash", "prev_hash", "block_time").distinct()
    parents = nodes.select(F.col("block_hash").alias("_parent"),
                           F.col("block_time").alias("parent_time"))
    joined = nodes.join(parents, nodes["prev_hash"] == parents["_parent"])
    return (joined.filter(F.col("parent_time") > F.col("block_time"))
            .select("block_hash", "prev_hash", "block_time", "parent_time",
                    (F.unix_seconds("parent_time") - F.unix_seconds("block_time"))
                    .alias("behind_s")))


def _output_sum(values):
    return F.aggregate(values, F.lit(0).cast(DecimalType(38, 0)),
                       lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast(DecimalType(38, 0)))


def _repeated_rows(df: DataFrame, counts: DataFrame, key: list[str]) -> DataFrame:
    """One row (violations): rows minus distinct rows, comparing all columns.

    ``counts`` holds the rows ``_n`` of each ``key``. Rows equal in all columns
    are equal in ``key``, so full rows are compared only for keys that repeat.
    """
    repeated = counts.filter(F.col("_n") > 1)
    distinct = df.join(repeated.select(*key), key, "left_semi").distinct().agg(
        (-F.count(F.lit(1))).alias("_n"))
    return (repeated.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_n")).unionByName(distinct)
            .agg(F.sum("_n").alias("violations")))


def _value_mismatch():
    paid = F.col("value_sat").cast(DecimalType(38, 0))
    return ((F.size("outputs") != F.size("output_values"))
            | (paid != _output_sum(F.col("output_values"))))


def ledger_integrity_report(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """(check, violations) for the seven integrity rules, every check always present.

    The transactions are grouped once by (tx_hash, block_hash) and that narrow table
    is written out; all checks but the comparison of repeated rows read it.
    """
    key = ["tx_hash", "block_hash"]
    pairs = cut_lineage(tx.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                             F.count_if(_value_mismatch()).alias("_bad")))
    known = blocks.select("block_hash", "prev_hash", "tx_count").distinct()
    per_block = pairs.groupBy("block_hash").agg(F.count(F.lit(1)).alias("_found"),
                                                F.sum("_n").alias("_rows"))
    matched = per_block.join(known.withColumn("_known", F.lit(True)), "block_hash", "full_outer")
    missing = F.col("_known").isNull()
    found = F.coalesce("_found", F.lit(0))
    several = (pairs.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("_blocks"))
               .filter(F.col("_blocks") >= 2))
    parents = known.select(F.col("block_hash").alias("prev_hash"))
    orphans = known.filter(F.col("prev_hash") != ZERO_HASH).join(parents, "prev_hash", "left_anti")
    checks = {
        "repeated_block_rows": _repeated_rows(
            blocks, blocks.groupBy("block_hash").agg(F.count(F.lit(1)).alias("_n")), ["block_hash"]),
        "repeated_tx_rows": _repeated_rows(tx, pairs, key),
        "tx_in_several_blocks": several.agg(F.count(F.lit(1)).alias("violations")),
        "tx_without_block": matched.agg(F.sum(F.when(missing, F.col("_rows"))).alias("violations")),
        "tx_count_mismatch": matched.agg(
            F.count_if(~missing & (F.col("tx_count") != found)).alias("violations")),
        "value_mismatch": pairs.agg(F.sum("_bad").alias("violations")),
        "parent_missing": orphans.agg(F.count(F.lit(1)).alias("violations")),
    }
    rows = [df.select(F.lit(name).alias("check"),
                      F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
            for name, df in checks.items()]
    return reduce(DataFrame.unionByName, rows)
