"""Comma-separated text exports of the block and transaction tables.

Line layouts (no header, no quoting):

* block: block_hash, prev_hash, merkle_root, time, work, version, tx_count
* transaction: tx_hash, block_hash, time, value_sat, size_bytes, is_coinbase,
  inputs, outputs, output_values

Times read like 'Sat Mar 04 07:12:09 UTC 2017'. Lists are colon-joined with the
word ``null`` for an unknown address. Work is written exactly when exporting;
older exports wrapped it to a signed 64-bit value, which is kept as read.

Parsing is a single projection of built-in expressions. Every line gets either
its typed fields or a short rejection reason, so a reader can split valid rows
from the quarantine without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chainlens.functions.columns import (format_block_time, month_start, pack_list,
                                         parse_block_time, unpack_list)
from chainlens.operators.integrity import distinct_by_hash
from chainlens.schemas import BLOCK_COLUMNS, TX_COLUMNS

TX_FIELDS = 9
BLOCK_FIELDS = 7
INTEGER_PATTERN = r"^-?[0-9]+$"


def _fields(line: Column) -> Column:
    """Drop one trailing carriage return, split on commas, trim blanks around each field."""
    return F.transform(F.split(F.regexp_replace(line, "\r\\z", ""), ",", -1), lambda f: F.trim(f))


def _integer(text: Column, type_name: str) -> Column:
    """The field as an integer of ``type_name``, NULL unless it is an in-range integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    return reason


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """(file, line, <9 typed fields>, month, reason); reason is NULL for a valid line."""
    f = F.col("_f")
    n = F.size(f)
    values_text = unpack_list(F.get(f, 8))
    values = F.transform(values_text, lambda v: _integer(v, "bigint"))
    bad_values = F.exists(F.arrays_zip(values_text.alias("t"), values.alias("v")),
                          lambda p: p["t"].isNotNull() & p["v"].isNull())
    parsed = lines.select("file", "line", _fields(F.col("line")).alias("_f")).select(
        "file", "line", "_f",
        F.when(n == TX_FIELDS, F.get(f, 0)).alias("tx_hash"),
        F.when(n == TX_FIELDS, F.get(f, 1)).alias("block_hash"),
        F.when(n == TX_FIELDS, parse_block_time(F.get(f, 2))).alias("block_time"),
        F.when(n == TX_FIELDS, _integer(F.get(f, 3), "bigint")).alias("value_sat"),
        F.when(n == TX_FIELDS, _integer(F.get(f, 4), "int")).alias("size_bytes"),
        F.when(n == TX_FIELDS, F.when(F.get(f, 5) == "true", True)
               .when(F.get(f, 5) == "false", False)).alias("is_coinbase"),
        F.when(n == TX_FIELDS, unpack_list(F.get(f, 6))).alias("inputs"),
        F.when(n == TX_FIELDS, unpack_list(F.get(f, 7))).alias("outputs"),
        F.when(n == TX_FIELDS, values).alias("output_values"),
        F.when(n == TX_FIELDS, bad_values).alias("_bad_values"))
    reason = _first_failure([
        (F.trim(F.regexp_replace("line", "\r\\z", "")) == "", "empty line"),
        (n != TX_FIELDS, "expected 9 fields"),
        (F.col("block_time").isNull(), "unreadable time"),
        (F.col("value_sat").isNull(), "value_sat is not an integer in range"),
        (F.col("size_bytes").isNull(), "size_bytes is not an integer in range"),
        (F.col("is_coinbase").isNull(), "is_coinbase is not true or false"),
        (F.col("_bad_values"), "output_values holds a non-integer"),
        (F.size("outputs") != F.size("output_values"),
         "outputs and output_values differ in length"),
    ])
    return parsed.select("file", "line", *TX_COLUMNS,
                         month_start(F.col("block_time")).alias("month"), reason.alias("reason"))


def parse_block_lines(lines: DataFrame) -> DataFrame:
    """(file, line, <7 typed fields>, month, reason); reason is NULL for a valid line.

    work keeps the value as written, negative or wrapped values included.
    """
    f = F.col("_f")
    n = F.size(f)
    work_ok = F.get(f, 4).rlike(r"^-?[0-9]{1,38}$")
    parsed = lines.select("file", "line", _fields(F.col("line")).alias("_f")).select(
        "file", "line", "_f",
        F.when(n == BLOCK_FIELDS, F.get(f, 0)).alias("block_hash"),
        F.when(n == BLOCK_FIELDS, F.get(f, 1)).alias("prev_hash"),
        F.when(n == BLOCK_FIELDS, F.get(f, 2)).alias("merkle_root"),
        F.when(n == BLOCK_FIELDS, parse_block_time(F.get(f, 3))).alias("block_time"),
        F.when((n == BLOCK_FIELDS) & work_ok, F.get(f, 4).try_cast(DecimalType(38, 0)))
        .alias("work"),
        F.when(n == BLOCK_FIELDS, _integer(F.get(f, 5), "bigint")).alias("version"),
        F.when(n == BLOCK_FIELDS, _integer(F.get(f, 6), "int")).alias("tx_count"))
    reason = _first_failure([
        (F.trim(F.regexp_replace("line", "\r\\z", "")) == "", "empty line"),
        (n != BLOCK_FIELDS, "expected 7 fields"),
        (F.col("block_time").isNull(), "unreadable time"),
        (F.col("work").isNull(), "work is not an integer"),
        (F.col("version").isNull(), "version is not a 64-bit integer"),
        (F.col("tx_count").isNull(), "tx_count is not a 32-bit integer"),
    ])
    return parsed.select("file", "line", *BLOCK_COLUMNS,
                         month_start(F.col("block_time")).alias("month"), reason.alias("reason"))


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows of the lines that parsed, with their month."""
    return parsed.filter(F.col("reason").isNull()).select(*columns, "month")


def rejected_rows(parsed: DataFrame, source: str | None = None) -> DataFrame:
    """(source, file, line, reason) of the lines that did not parse."""
    cols = ([F.lit(source).alias("source")] if source else []) + ["file", "line", "reason"]
    return parsed.filter(F.col("reason").isNotNull()).select(*cols)


def _imported(parsed: DataFrame, columns: list[str], quarantine: str | None) -> DataFrame:
    """The typed rows; an invalid line fails the job, or goes to ``quarantine`` if that is given."""
    if quarantine is not None:
        rejected_rows(parsed).write.mode("overwrite").parquet(quarantine)
        return valid_rows(parsed, columns)
    message = F.concat(F.lit("invalid line in "), F.col("file"), F.lit(" ("), F.col("reason"),
                       F.lit("): "), F.substring("line", 1, 200))
    valid = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))
    return parsed.filter(valid).select(*columns, "month")


def import_transactions(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Typed transactions plus month from (file, line) rows.

    An invalid line fails the job that reads the result. With ``quarantine``, a
    path, invalid lines are written there as (file, line, reason) instead.
    """
    return _imported(parse_transaction_lines(lines), TX_COLUMNS, quarantine)


def import_blocks(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Typed blocks plus month from (file, line) rows; invalid lines as in import_transactions."""
    return _imported(parse_block_lines(lines), BLOCK_COLUMNS, quarantine)


def rejected_text_lines(block_lines: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """(source, file, line, reason) for every block or transaction line that does not parse."""
    return (rejected_rows(parse_block_lines(block_lines), "block_lines")
            .unionByName(rejected_rows(parse_transaction_lines(tx_lines), "tx_lines")))


def _export_lines(spark, folder: str, stem: str) -> DataFrame:
    """(file, line) rows of ``stem-*`` flat files and ``stem/month=.../`` folders under ``folder``."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))
    return lines.filter(F.col("file").rlike(f"/{stem}(-[^/]*|/.*)$"))


def read_blocks_text(spark, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed blocks plus month from a folder of block text exports.

    An invalid line fails the job, or is written to ``quarantine`` if that is given.
    """
    return import_blocks(_export_lines(spark, folder, "blocks"), quarantine)


def read_transactions_text(spark, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed transactions plus month from a folder of text exports; invalid lines as for blocks."""
    return import_transactions(_export_lines(spark, folder, "transactions"), quarantine)


# --------------------------------------------------------------------------- export

def transaction_lines(tx: DataFrame) -> DataFrame:
    """(month, line): one 9-field text line per transaction row."""
    line = F.concat_ws(",", "tx_hash", "block_hash", format_block_time(F.col("block_time")),
                       F.col("value_sat").cast("string"), F.col("size_bytes").cast("string"),
                       F.col("is_coinbase").cast("string"), pack_list(F.col("inputs")),
                       pack_list(F.col("outputs")), pack_list(F.col("output_values")))
    return tx.select(month_start(F.col("block_time")).alias("month"), line.alias("line"))


def block_lines(blocks: DataFrame) -> DataFrame:
    """(month, line): one 7-field text line per block row; work written exactly."""
    line = F.concat_ws(",", "block_hash", "prev_hash", "merkle_root",
                       format_block_time(F.col("block_time")), F.col("work").cast("string"),
                       F.col("version").cast("string"), F.col("tx_count").cast("string"))
    return blocks.select(month_start(F.col("block_time")).alias("month"), line.alias("line"))


def write_lines_by_month(lines: DataFrame, path: str) -> None:
    """Write (month, line) rows as text files, one folder ``month=yyyy-MM-dd`` per month.

    Rows are rebalanced on month first so a large month is split across several
    files rather than written by one task.
    """
    (lines.hint("rebalance", "month").write.mode("overwrite")
     .partitionBy("month").text(path))


def checked_lines(source: str, parsed: DataFrame) -> DataFrame:
    """(source, file, lines, valid_lines, invalid_lines) for every file of parsed lines."""
    return (parsed.groupBy(F.lit(source).alias("source"), "file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("reason").isNull()).alias("valid_lines"),
                 F.count_if(F.col("reason").isNotNull()).alias("invalid_lines")))


def distinct_parsed_transactions(parsed: DataFrame) -> DataFrame:
    """One valid parsed transaction per tx_hash.

    Among valid lines with one hash it keeps the earliest block_time, then the
    smallest block_hash, then the smallest original line.
    """
    valid = parsed.filter(F.col("reason").isNull()).select(*TX_COLUMNS, "line")
    return distinct_by_hash(valid, "tx_hash", ["block_time", "block_hash", "line"]).select(*TX_COLUMNS)


def distinct_imported_transactions(lines: DataFrame) -> DataFrame:
    """One parsed transaction per tx_hash from (file, line) rows."""
    return distinct_parsed_transactions(parse_transaction_lines(lines))


def write_transactions_text(tx: DataFrame, path: str) -> None:
    """Export transactions as 9-field text lines, one folder per month."""
    write_lines_by_month(transaction_lines(tx), path)


def write_blocks_text(blocks: DataFrame, path: str) -> None:
    """Export blocks as 7-field text lines, one folder per month."""
    write_lines_by_month(block_lines(blocks), path)
