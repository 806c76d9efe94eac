"""Small result files: monthly series and 'Label: value' reports.

Results are aggregates of a few hundred rows at most, so they are written as
a single file from one partition. Larger tables are never written this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import month_label, month_key, parse_month

# A number wrapped in a call-like form, e.g. 'f(2893475.36857364)': the number in the parentheses.
WRAPPED_NUMBER_PATTERN = r"\(\s*([-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?)\s*\)$"

# Labels of the overview and address-use reports, in the order they are written.
OVERVIEW_LABELS = [("Blocks", "blocks"), ("Transactions", "transactions")]
ADDRESS_USE_LABELS = [
    ("Unique Addresses", "unique_addresses", ""),
    ("Single Use Addresses", "single_use", ""),
    ("Avg Times Address Used", "avg_uses", ""),
    ("Avg Times Address Used (omitting single use addresses)", "avg_uses_reused", ""),
    ("Avg Time Between Address Reuse", "avg_reuse_s", "s"),
    ("Avg Time Before First Spend", "avg_hold_s", "s"),
]


def _single_file(lines: DataFrame, path: str) -> None:
    lines.coalesce(1).write.mode("overwrite").text(path)


def series_lines(series: DataFrame, key: Column, values: list[str], tuples: bool = True,
                 order: str = "month") -> DataFrame:
    """(line) rows '(key,v1,...)' (or bare 'key,v1,...') for a small series, in key order."""
    body = F.concat_ws(",", key.cast("string"), *[F.col(v).cast("string") for v in values])
    line = F.concat(F.lit("("), body, F.lit(")")) if tuples else body
    return series.select(order, line.alias("value")).orderBy(order).select("value")


def write_new_addresses_series(per_month: DataFrame, path: str) -> None:
    """Write '(MM yyyy,count)' lines, in month order, as one file."""
    lines = series_lines(per_month, month_label(F.col("month")), ["new_addresses"])
    _single_file(lines, path)


def write_monthly_activity_series(monthly: DataFrame, path: str, tuples: bool = True) -> None:
    """Write '(yyyy-M,blocks,transactions,volume)' lines, in month order, as one file.

    With ``tuples=False`` the lines are written bare, without the parentheses.
    """
    lines = series_lines(monthly, month_key(F.col("month")),
                         ["blocks", "transactions", "volume_btc"], tuples=tuples)
    _single_file(lines, path)


def write_histogram(distribution: DataFrame, path: str) -> None:
    """Write '(use_count,addresses)' lines, in use-count order, as one file."""
    lines = series_lines(distribution, F.col("use_count"), ["addresses"], order="use_count")
    _single_file(lines, path)


def report_lines(row: DataFrame, labels: list[tuple]) -> DataFrame:
    """'Label: value' lines from a one-row DataFrame; a third label item is a unit suffix."""
    parts = []
    for i, item in enumerate(labels):
        label, column = item[0], item[1]
        unit = item[2] if len(item) > 2 else ""
        text = F.concat(F.lit(f"{label}: "), F.coalesce(F.col(column).cast("string"),
                                                        F.lit("NULL")), F.lit(unit))
        parts.append(F.struct(F.lit(i).alias("i"), text.alias("value")))
    return row.select(F.inline(F.array(*parts))).orderBy("i").select("value")


def write_report(row: DataFrame, labels: list[tuple], path: str) -> None:
    """Write a one-row result as 'Label: value' lines in one file."""
    _single_file(report_lines(row, labels), path)


def read_result_series(lines: DataFrame) -> DataFrame:
    """(file, month, new_addresses, blocks, transactions, volume) from published series lines.

    Empty lines and headers (whose first field is not a month label) are
    dropped; one enclosing pair of parentheses is optional. A volume written
    with a wrapper around the number (such as ``f(123.4)``) is read as the number.
    """
    text = F.trim(F.col("line"))
    inner = F.when(text.startswith("(") & text.endswith(")"),
                   F.expr("substring(trim(line), 2, length(trim(line)) - 2)")).otherwise(text)
    fields = F.transform(F.split(inner, ",", -1), lambda f: F.trim(f))
    is_new = F.col("file").endswith("new_addresses.txt")

    def number(i: int, type_name: str) -> Column:
        field = F.get(F.col("_f"), i)
        return F.when(field.rlike(r"^-?[0-9]+$"), field.try_cast(type_name))

    volume_text = F.get(F.col("_f"), 3)
    volume = F.coalesce(volume_text.try_cast("double"),
                        F.regexp_extract(volume_text, WRAPPED_NUMBER_PATTERN, 1).try_cast("double"))
    parsed = lines.select("file", fields.alias("_f")).withColumn(
        "month", parse_month(F.get(F.col("_f"), 0)))
    return (parsed.filter(F.col("month").isNotNull())
            .select("file", "month",
                    F.when(is_new, number(1, "bigint")).alias("new_addresses"),
                    F.when(~is_new, number(1, "bigint")).alias("blocks"),
                    F.when(~is_new, number(2, "bigint")).alias("transactions"),
                    F.when(~is_new, volume).alias("volume")))
