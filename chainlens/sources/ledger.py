"""Readers for the Parquet ledger tables kept in one folder.

A ledger folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files): ``chain_blocks``, ``chain_tx``,
``block_files``, ``block_lines``, ``tx_lines`` and ``series_lines``.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.schemas import BLOCK_COLUMNS, TX_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a ledger folder."""
    return folder.rstrip("/") + f"/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded block table, columns in their documented order."""
    return read_table(spark, folder, "chain_blocks").select(*BLOCK_COLUMNS)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded transaction table, columns in their documented order."""
    return read_table(spark, folder, "chain_tx").select(*TX_COLUMNS)


def read_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw block files as a table of (path, modification_time, length, content)."""
    return read_table(spark, folder, "block_files")


def read_block_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw block files straight from a folder of ``blk*.dat`` files, one row per file."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "blk*.dat")
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A (file, line) table of exported text lines."""
    return read_table(spark, folder, name).select("file", "line")
