"""Keyed upserts into month-partitioned tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chainlens.schemas import BLOCKS
from chainlens.sources import tables
from compare import spark_rows


def _blocks(spark, rows):
    # Made-up blocks: (hash, month, day, tx_count).
    return spark.createDataFrame(
        [(h, "p", "m", dt.datetime(2015, month, day), Decimal(1), 1, n) for h, month, day, n in rows],
        BLOCKS)


def test_upsert_prefers_batch_rows_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "blocks")
    tables.upsert(_blocks(spark, [("a", 1, 5, 1), ("b", 2, 5, 1), ("b", 2, 5, 1), ("c", 3, 5, 1)]),
                  path, ["block_hash"])
    batch = _blocks(spark, [("b", 2, 5, 9), ("d", 2, 6, 1), ("e", 4, 1, 1), ("a", 5, 1, 7)])
    merged = spark_rows(tables.upsert(batch, path, ["block_hash"]))
    got = {r.block_hash: (r.tx_count, r.month.isoformat())
           for r in tables.read_by_month(spark, path, BLOCKS).collect()}
    assert got == {"a": (7, "2015-05-01"), "b": (9, "2015-02-01"), "c": (1, "2015-03-01"),
                   "d": (1, "2015-02-01"), "e": (1, "2015-04-01")}
    assert tables.read_by_month(spark, path, BLOCKS).count() == 5
    again = tables.upsert(batch, path, ["block_hash"])
    assert spark_rows(again) == merged


def test_month_tables_read_back_even_when_empty(spark, tmp_path):
    path = str(tmp_path / "empty")
    tables.write_by_month(_blocks(spark, []), path)
    assert tables.read_by_month(spark, path, BLOCKS).count() == 0
    tables.write_by_month(_blocks(spark, [("a", 1, 5, 1)]), path)
    assert [r.month.isoformat() for r in tables.read_by_month(spark, path, BLOCKS).collect()] == [
        "2015-01-01"]


def test_upsert_of_one_key_in_two_months_keeps_the_earliest(spark, tmp_path):
    path = str(tmp_path / "blocks")
    tables.upsert(_blocks(spark, [("a", 1, 5, 1), ("z", 3, 5, 1), ("y", 4, 5, 1)]), path, ["block_hash"])
    tables.upsert(_blocks(spark, [("a", 3, 7, 5), ("a", 2, 7, 6)]), path, ["block_hash"])
    got = {r.block_hash: (r.tx_count, r.month.month)
           for r in tables.read_by_month(spark, path, BLOCKS).collect()}
    assert got == {"a": (6, 2), "z": (1, 3), "y": (1, 4)}


def test_only_rows_of_repeated_keys_are_grouped(spark):
    rows = _blocks(spark, [("a", 1, 5, 1), ("b", 2, 5, 3), ("b", 2, 5, 2), ("c", 3, 5, 1)])
    repeated = rows.filter("block_hash = 'b'").select(F.xxhash64("block_hash").alias("_hash")).distinct()
    got = tables._one_row_per_key(rows, repeated, ["block_hash"], "block_time")
    assert sorted((r.block_hash, r.tx_count) for r in got.collect()) == [("a", 1), ("b", 2), ("c", 1)]
    alone = tables._one_row_per_key(rows, repeated.limit(0), ["block_hash"], "block_time")
    assert alone.count() == 4
