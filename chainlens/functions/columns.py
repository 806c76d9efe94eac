"""Column expressions shared by the jobs.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation. Functions that
produce calendar values (months, formatted times) assume a UTC session; the
jobs pin the session time zone with :func:`chainlens.session.ensure_utc`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# English month abbreviations, January first, as written in exported times.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Time-zone abbreviations accepted in exported times, with their offset from
# UTC in seconds: UTC itself and US Central daylight / standard time.
ZONE_OFFSETS_S = {"UTC": 0, "CDT": -5 * 3600, "CST": -6 * 3600}

# Exported time, e.g. 'Sat Mar 04 07:12:09 UTC 2017'. The weekday is not checked.
TIME_TEXT_PATTERN = (r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) "
                     r"(UTC|CDT|CST) ([0-9]{4})$")

# Formats of the exported time and of the legacy 'MM yyyy' month label.
TIME_TEXT_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"
MONTH_LABEL_FORMAT = "MM yyyy"

SATOSHI_PER_BTC = 100_000_000


def _lit_map(mapping: dict) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def parse_block_time(text: Column) -> Column:
    """Parse an exported time such as 'Wed Oct 26 01:20:39 UTC 2016' to a timestamp.

    UTC, CDT and CST are honoured; anything else, or an impossible date, is NULL.
    The result does not depend on the session time zone.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_TEXT_PATTERN, i)

    matched = text.rlike(TIME_TEXT_PATTERN)
    month = _lit_map({name: i + 1 for i, name in enumerate(MONTH_ABBREVIATIONS)})[part(1)]
    wall = F.try_make_timestamp(part(7).cast("int"), month, part(2).cast("int"),
                                part(3).cast("int"), part(4).cast("int"),
                                part(5).cast("int"), F.lit("UTC"))
    offset = _lit_map(ZONE_OFFSETS_S)[part(6)]
    in_range = (part(3).cast("int") < 24) & (part(4).cast("int") < 60) & (part(5).cast("int") < 60)
    return F.when(matched & in_range & wall.isNotNull(),
                  F.timestamp_seconds(F.unix_seconds(wall) - offset))


def format_block_time(ts: Column) -> Column:
    """Render a timestamp as 'Sat Jan 03 18:15:05 UTC 2009' (UTC session)."""
    return F.date_format(ts, TIME_TEXT_FORMAT)


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_key(ts: Column, zero_based: bool = False) -> Column:
    """Unpadded 'year-month' key: '2009-1' for January, or '2009-0' when zero-based."""
    month = F.month(ts) - F.lit(1) if zero_based else F.month(ts)
    return F.concat_ws("-", F.year(ts).cast("string"), month.cast("string"))


def month_label(ts: Column) -> Column:
    """Two-digit month, a blank and the year: '01 2009'."""
    return F.date_format(ts, MONTH_LABEL_FORMAT)


def parse_month(label: Column) -> Column:
    """First day of the month named by 'MM yyyy' or 'yyyy-M' (month one-based, padding optional)."""
    trimmed = F.trim(label)
    label_form = r"^([0-9]{1,2}) ([0-9]{4})$"
    key_form = r"^([0-9]{4})-([0-9]{1,2})$"
    from_label = F.when(trimmed.rlike(label_form), F.try_make_timestamp(
        F.regexp_extract(trimmed, label_form, 2).cast("int"),
        F.regexp_extract(trimmed, label_form, 1).cast("int"), F.lit(1), F.lit(0), F.lit(0),
        F.lit(0), F.lit("UTC")))
    from_key = F.when(trimmed.rlike(key_form), F.try_make_timestamp(
        F.regexp_extract(trimmed, key_form, 1).cast("int"),
        F.regexp_extract(trimmed, key_form, 2).cast("int"), F.lit(1), F.lit(0), F.lit(0),
        F.lit(0), F.lit("UTC")))
    return F.to_date(F.coalesce(from_label, from_key))


def unpack_list(text: Column) -> Column:
    """Colon-joined list to an array; the word 'null' is a NULL element, '' an empty array."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(text, ":"), lambda x: F.when(x != "null", x)))


def pack_list(values: Column) -> Column:
    """Array to a colon-joined list, NULL elements written as 'null' (inverse of unpack_list)."""
    return F.array_join(values.cast("array<string>"), ":", "null")


def to_btc(satoshis: Column) -> Column:
    """Exact satoshis to coins as decimal(38,8); ``satoshis`` is an integral column."""
    return (satoshis.cast(DecimalType(30, 0))
            / F.lit(SATOSHI_PER_BTC).cast(DecimalType(9, 0))).cast(DecimalType(38, 8))


def sum_satoshis(satoshis: Column) -> Column:
    """Overflow-free sum of satoshi amounts, as decimal."""
    return F.sum(satoshis.cast(DecimalType(30, 0)))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def _reversed_bytes(digits: Column) -> Column:
    """Hex digits with their bytes in opposite order."""
    return F.array_join(F.reverse(F.regexp_extract_all(digits, F.lit("(..)"), F.lit(1))), "")


def merkle_root(hashes: Column) -> Column:
    """The root of the hash tree over ``hashes``, in the order given; NULL if there are none.

    Each level replaces two neighbours by the double SHA-256 of both, and pairs
    the last hash of an odd number with itself. Hashes and root are written as
    ids are, with their bytes reversed.
    """
    def level(below: Column) -> Column:
        def parent(i: Column) -> Column:
            pair = F.concat(F.get(below, 2 * i), F.get(below, F.least(2 * i + 1, F.size(below) - 1)))
            return F.sha2(F.unhex(F.sha2(F.unhex(pair), 256)), 256)
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(below) + 1) / 2).cast("int") - 1), parent)

    leaves = F.transform(hashes, _reversed_bytes)
    levels = F.ceil(F.log2(F.size(hashes).cast("double"))).cast("int")
    top = F.when(F.size(hashes) == 1, leaves).otherwise(
        F.aggregate(F.sequence(F.lit(1), levels), leaves, lambda below, _: level(below)))
    return F.when(F.size(hashes) > 0, _reversed_bytes(F.get(top, 0)))
