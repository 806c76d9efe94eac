"""Typed schemas of the ledger tables and of address events."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

WORK_TYPE = DecimalType(38, 0)
BTC_TYPE = DecimalType(38, 8)

BLOCKS = StructType([
    StructField("block_hash", StringType()),
    StructField("prev_hash", StringType()),
    StructField("merkle_root", StringType()),
    StructField("block_time", TimestampType()),
    StructField("work", WORK_TYPE),
    StructField("version", LongType()),
    StructField("tx_count", IntegerType()),
])

TRANSACTIONS = StructType([
    StructField("tx_hash", StringType()),
    StructField("block_hash", StringType()),
    StructField("block_time", TimestampType()),
    StructField("value_sat", LongType()),
    StructField("size_bytes", IntegerType()),
    StructField("is_coinbase", BooleanType()),
    StructField("inputs", ArrayType(StringType())),
    StructField("outputs", ArrayType(StringType())),
    StructField("output_values", ArrayType(LongType())),
])

COIN_INPUTS = StructType([
    StructField("tx_hash", StringType()),
    StructField("input_index", LongType()),
    StructField("block_time", TimestampType()),
    StructField("prev_tx_hash", StringType()),
    StructField("prev_index", LongType()),
])

# Lines of text exports with the file they stand in.
LINES = StructType([StructField("file", StringType()), StructField("line", StringType())])

BLOCK_COLUMNS = [f.name for f in BLOCKS.fields]
TX_COLUMNS = [f.name for f in TRANSACTIONS.fields]

EVENTS = StructType([
    StructField("address", StringType()),
    StructField("block_time", TimestampType()),
    StructField("direction", StringType()),
])

# Direction labels of address events.
SPEND = "spend"
RECEIVE = "receive"
