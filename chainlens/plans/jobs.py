"""End-to-end jobs: read tables or text, compute, and write result files.

Each job writes its outputs under a destination folder and returns its typed
result read back from what it wrote, so a caller that collects the result
does not recompute the job. Outputs are overwritten, so rerunning a job on
the same input leaves the same files.

Destination layout (per job):
    overview/             'Blocks: N' / 'Transactions: N' report (one file)
    new_addresses/        '(MM yyyy,count)' series (one file)
    address_use/          '(use_count,addresses)' histogram (one file)
    address_use_stats/    'Label: value' statistics (one file)
    rejected/             quarantined text lines: file, line, reason
    transactions/, blocks/  typed Parquet tables partitioned by month
    result.parquet        the typed result that the job returns
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators import activity, addresses, events
from chainlens.schemas import BLOCK_COLUMNS, BLOCKS, COIN_INPUTS, TRANSACTIONS, TX_COLUMNS
from chainlens.session import ensure_utc, scratch_folder
from chainlens.sources import blockfiles, series, text
from chainlens.sources.tables import read_by_month, write_by_month


def _sub(dst: str, name: str) -> str:
    return dst.rstrip("/") + "/" + name


def keep_result(df: DataFrame, dst: str) -> DataFrame:
    """Write a typed result under ``dst`` and return it read back."""
    path = _sub(dst, "result.parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------- overview

def run_overview(blocks: DataFrame, tx: DataFrame, dst: str) -> DataFrame:
    """Count blocks and transactions and write the two-line overview report."""
    ensure_utc(blocks.sparkSession)
    result = keep_result(activity.ledger_overview(blocks, tx), dst)
    series.write_report(result, series.OVERVIEW_LABELS, _sub(dst, "overview"))
    return result


def run_new_addresses(tx: DataFrame, dst: str) -> DataFrame:
    """Count addresses by the month they were first paid and write the series file."""
    ensure_utc(tx.sparkSession)
    first_seen = addresses.address_first_seen(events.output_address_events(tx))
    result = keep_result(activity.new_addresses_per_month(first_seen), dst)
    series.write_new_addresses_series(result, _sub(dst, "new_addresses"))
    return result


def run_address_use(tx: DataFrame, dst: str, same_time: bool = True) -> DataFrame:
    """Write the use-count histogram and the six address-use statistics.

    Both outputs come from one per-address profile, persisted for the two
    writes so the events are scanned and shuffled once.
    """
    ensure_utc(tx.sparkSession)
    profile = addresses.address_profile(events.address_events(tx), same_time)
    profile = profile.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        histogram = (profile.groupBy("use_count").count()
                     .withColumnRenamed("count", "addresses"))
        series.write_histogram(histogram, _sub(dst, "address_use"))
        result = keep_result(addresses.address_statistics_from_profile(profile), dst)
    finally:
        profile.unpersist()
    series.write_report(result, series.ADDRESS_USE_LABELS, _sub(dst, "address_use_stats"))
    return result


# --------------------------------------------------------------------------- text import

def _quarantine(parsed: DataFrame, dst: str, source: str | None = None) -> None:
    text.rejected_rows(parsed, source).write.mode("overwrite").parquet(_sub(dst, "rejected"))


def run_import_transactions(lines: DataFrame, dst: str) -> DataFrame:
    """Parse transaction lines; write the typed table by month and the quarantine."""
    ensure_utc(lines.sparkSession)
    parsed = text.parse_transaction_lines(lines)
    _quarantine(parsed, dst)
    write_by_month(text.valid_rows(parsed, TX_COLUMNS), _sub(dst, "transactions"))
    return read_by_month(lines.sparkSession, _sub(dst, "transactions"), TRANSACTIONS)


def run_import_blocks(lines: DataFrame, dst: str) -> DataFrame:
    """Parse block lines; write the typed table by month and the quarantine."""
    ensure_utc(lines.sparkSession)
    parsed = text.parse_block_lines(lines)
    _quarantine(parsed, dst)
    write_by_month(text.valid_rows(parsed, BLOCK_COLUMNS), _sub(dst, "blocks"))
    return read_by_month(lines.sparkSession, _sub(dst, "blocks"), BLOCKS)


def run_export_transactions(tx: DataFrame, dst: str) -> DataFrame:
    """Write transactions as 9-field text lines, one folder per month; returns (month, line)."""
    ensure_utc(tx.sparkSession)
    path = _sub(dst, "transactions")
    text.write_transactions_text(tx, path)
    return _read_lines_by_month(tx.sparkSession, path)


def run_export_blocks(blocks: DataFrame, dst: str) -> DataFrame:
    """Write blocks as 7-field text lines, one folder per month; returns (month, line)."""
    ensure_utc(blocks.sparkSession)
    path = _sub(dst, "blocks")
    text.write_blocks_text(blocks, path)
    return _read_lines_by_month(blocks.sparkSession, path)


def _read_lines_by_month(spark, path: str) -> DataFrame:
    lines = spark.read.schema("value string, month date").text(path)
    return lines.select("month", lines["value"].alias("line"))


# --------------------------------------------------------------------------- jobs on text

def _imported(lines: DataFrame, dst: str) -> DataFrame:
    return run_import_transactions(lines, _sub(dst, "import")).select(*TX_COLUMNS)


def run_overview_from_text(block_lines: DataFrame, tx_lines: DataFrame, dst: str) -> DataFrame:
    """Overview of the text exports: valid lines counted, invalid lines quarantined."""
    ensure_utc(block_lines.sparkSession)
    blocks_parsed = text.parse_block_lines(block_lines)
    tx_parsed = text.parse_transaction_lines(tx_lines)
    text.rejected_text_lines(block_lines, tx_lines).write.mode("overwrite").parquet(
        _sub(dst, "rejected"))
    result = keep_result(activity.ledger_overview(
        text.valid_rows(blocks_parsed, BLOCK_COLUMNS), text.valid_rows(tx_parsed, TX_COLUMNS)), dst)
    series.write_report(result, series.OVERVIEW_LABELS, _sub(dst, "overview"))
    return result


def run_text_export_check(block_lines: DataFrame, tx_lines: DataFrame, dst: str,
                          strict: bool = False) -> DataFrame:
    """Count valid and invalid lines per export file, and quarantine the invalid ones.

    With ``strict`` an invalid line fails the job once the quarantine is written.
    """
    text.rejected_text_lines(block_lines, tx_lines).write.mode("overwrite").parquet(
        _sub(dst, "rejected"))
    result = keep_result(
        text.checked_lines("block_lines", text.parse_block_lines(block_lines)).unionByName(
            text.checked_lines("tx_lines", text.parse_transaction_lines(tx_lines))), dst)
    if strict and not result.filter(F.col("invalid_lines") > 0).isEmpty():
        raise ValueError(f"invalid lines in the text exports, listed in {_sub(dst, 'rejected')}")
    return result


def run_distinct_imported_transactions(tx_lines: DataFrame, dst: str) -> DataFrame:
    """Import transaction lines, quarantine invalid ones, keep one row per tx_hash.

    Writes ``rejected/`` and ``transactions/`` (the de-duplicated table) and
    returns the table read back.
    """
    ensure_utc(tx_lines.sparkSession)
    spark, path = tx_lines.sparkSession, _sub(dst, "transactions")
    # The rows are read twice to drop repeats, the lines only once.
    with scratch_folder(spark, "parsed-lines") as parsed:
        text.parse_transaction_lines(tx_lines).write.parquet(parsed)
        _quarantine(spark.read.parquet(parsed), dst)
        text.distinct_parsed_transactions(spark.read.parquet(parsed)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_new_addresses_from_text(tx_lines: DataFrame, dst: str) -> DataFrame:
    """New-address series from the transaction text export."""
    tx = _imported(tx_lines, dst)
    return run_new_addresses(tx, dst)


def run_address_use_from_text(tx_lines: DataFrame, dst: str) -> DataFrame:
    """Address-use histogram and statistics from the transaction text export."""
    tx = _imported(tx_lines, dst)
    return run_address_use(tx, dst)


# --------------------------------------------------------------------------- ingest

def run_ingest(files: DataFrame, dst: str, allow_witness: bool = False) -> DataFrame:
    """Decode block files into month-partitioned tables and the monthly activity series.

    Writes ``decoded/`` (one row per framed record, nested transactions),
    ``blocks/`` and ``transactions/`` partitioned by month, ``rejected/``
    (path, offset, reason), ``activity-by-month/`` (one series file) and
    returns the monthly activity. The decoded records are written once and the
    tables derived from that copy, so the Python decoding runs once per record.
    Files not named blk*.dat are ignored; outputs are overwritten on rerun.
    """
    spark = files.sparkSession
    ensure_utc(spark)
    decoded_path = _sub(dst, "decoded")
    with scratch_folder(spark, "block-files") as spread:
        blockfiles.decode_block_files(blockfiles.one_file_per_task(files, spread), allow_witness).write.mode(
            "overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    write_by_month(blockfiles.decoded_blocks(decoded).drop("path", "offset"), _sub(dst, "blocks"))
    write_by_month(blockfiles.decoded_transactions(decoded), _sub(dst, "transactions"))
    blockfiles.rejected_records(decoded).write.mode("overwrite").parquet(_sub(dst, "rejected"))
    result = keep_result(blockfiles.decoded_monthly_activity(decoded), dst)
    series.write_monthly_activity_series(result, _sub(dst, "activity-by-month"))
    return result


def run_ingest_coins(files: DataFrame, dst: str) -> DataFrame:
    """Decode block files into tables of outputs and of the inputs that spend them; returns the inputs.

    Writes ``coin_inputs/`` and ``coin_outputs/`` partitioned by month, which
    fees, balances and unspent outputs are derived from, and ``rejected/``
    (path, offset, reason). Each record is decoded once. Records that repeat
    give rows that repeat.
    """
    spark = files.sparkSession
    ensure_utc(spark)
    with scratch_folder(spark, "block-files") as spread, scratch_folder(spark, "decoded") as kept:
        blockfiles.decode_block_files(blockfiles.one_file_per_task(files, spread)).write.parquet(kept)
        decoded = spark.read.parquet(kept)
        write_by_month(blockfiles.coin_inputs(decoded), _sub(dst, "coin_inputs"))
        write_by_month(blockfiles.coin_outputs(decoded), _sub(dst, "coin_outputs"))
        blockfiles.rejected_records(decoded).write.mode("overwrite").parquet(_sub(dst, "rejected"))
    return spark.read.schema(COIN_INPUTS).parquet(_sub(dst, "coin_inputs")).drop("month")
