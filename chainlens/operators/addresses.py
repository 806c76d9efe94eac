"""Address-use analytics over address events.

Scale design
------------
A single address can hold a large share of all events (exchange and pool
addresses). Nothing here gathers one address's events in one task:

* Counts, spans and first-receipt times are plain ``groupBy`` aggregates with
  map-side partial aggregation, so a hot address reaches the shuffle as one
  row per map task.
* Work that needs an address's events in order (numbering, gaps, the first
  spend after the first receipt) runs month by month on the *compressed history*
  ``(address, month, block_time, direction, n)``, which has at most two rows per
  block time. Windows over it are partitioned by address and month, so they hold
  at most the block times of one month. What an address's months need from each
  other is carried by one summary row per address and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import elapsed_seconds, month_start
from chainlens.schemas import RECEIVE, SPEND


def _t():
    return F.unix_seconds(F.col("block_time"))


# --------------------------------------------------------------------------- counts

def address_use_counts(events: DataFrame) -> DataFrame:
    """(address, use_count): events per address, inputs plus outputs."""
    return events.groupBy("address").agg(F.count(F.lit(1)).alias("use_count"))


def use_count_distribution(events: DataFrame) -> DataFrame:
    """(use_count, addresses): how many addresses have each use count."""
    return (address_use_counts(events).groupBy("use_count")
            .agg(F.count(F.lit(1)).alias("addresses")))


def reused_addresses(events: DataFrame) -> DataFrame:
    """Addresses with more than one event, with their use counts."""
    return address_use_counts(events).filter(F.col("use_count") > 1)


def single_use_addresses(events: DataFrame) -> DataFrame:
    """Addresses with exactly one event, of either direction."""
    return address_use_counts(events).filter(F.col("use_count") == 1).select("address")


def top_addresses(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-used addresses: (address, use_count, rank).

    Ties are broken by address. The limit runs as a per-partition top-k before
    a single small merge, so only ``k`` rows per task move.
    """
    top = address_use_counts(events).orderBy(F.desc("use_count"), F.asc("address")).limit(k)
    order = Window.orderBy(F.desc("use_count"), F.asc("address"))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def address_totals_from_counts(counts: DataFrame) -> DataFrame:
    """One row of T, U, S, U - S and T - U from per-address use counts."""
    t = F.coalesce(F.sum("use_count"), F.lit(0)).cast("bigint")
    u = F.count(F.lit(1))
    s = F.count_if(F.col("use_count") == 1)
    return (counts.agg(t.alias("total_uses"), u.alias("unique_addresses"), s.alias("single_use"))
            .select("total_uses", "unique_addresses", "single_use",
                    (F.col("unique_addresses") - F.col("single_use")).alias("multi_use"),
                    (F.col("total_uses") - F.col("unique_addresses")).alias("reuses")))


def address_totals(events: DataFrame) -> DataFrame:
    """total_uses T, unique_addresses U, single_use S, multi_use U - S, reuses T - U."""
    return address_totals_from_counts(address_use_counts(events))


def avg_uses(events: DataFrame) -> DataFrame:
    """avg_uses = T / U and avg_uses_reused = (T - S) / (U - S); NULL on a zero denominator."""
    totals = address_totals(events)
    return totals.select(
        F.try_divide(F.col("total_uses").cast("double"), F.col("unique_addresses")).alias("avg_uses"),
        F.try_divide((F.col("total_uses") - F.col("single_use")).cast("double"),
                     F.col("multi_use")).alias("avg_uses_reused"))


# --------------------------------------------------------------------------- spans

def address_spans(events: DataFrame) -> DataFrame:
    """(address, use_count, span_s): events and last-minus-first event time per address."""
    return (events.groupBy("address")
            .agg(F.count(F.lit(1)).alias("use_count"), F.min(_t()).alias("_first"),
                 F.max(_t()).alias("_last"))
            .select("address", "use_count", (F.col("_last") - F.col("_first")).alias("span_s")))


def address_reuse_span(events: DataFrame) -> DataFrame:
    """(address, span_s) for addresses with two or more events."""
    return address_spans(events).filter(F.col("use_count") > 1).select("address", "span_s")


def avg_time_between_reuse(events: DataFrame) -> DataFrame:
    """Mean over all gaps between consecutive uses: sum of spans / (T - U)."""
    spans = address_spans(events)
    return spans.agg(F.try_divide(F.sum("span_s").cast("double"),
                                  F.sum(F.col("use_count") - 1)).alias("avg_reuse_s"))


# --------------------------------------------------------------------------- histories

def compressed_history(events: DataFrame) -> DataFrame:
    """(address, month, block_time, direction, n): events collapsed to distinct times.

    Grouping on all keys keeps the shuffle balanced even for a hot address, and
    the result has at most two rows per block time per address.
    """
    month = month_start(F.col("block_time")).alias("month")
    return (events.groupBy("address", month, "block_time", "direction")
            .agg(F.count(F.lit(1)).alias("n")))


def _direction_rank(direction):
    """Receipts sort before spends at equal times."""
    return F.when(direction == RECEIVE, F.lit(0)).otherwise(F.lit(1))


def _numbered(runs: DataFrame, *order) -> DataFrame:
    """Runs of events with the number of their last event, ``_end``, and the time before, ``_prev``.

    Runs are numbered within their address and month; the events of earlier
    months and the last time among them come from one row per address and month.
    """
    within = Window.partitionBy("address", "month").orderBy("block_time", *order)
    months = Window.partitionBy("address").orderBy("month")
    earlier = (runs.groupBy("address", "month")
               .agg(F.sum("n").alias("_n"), F.max("block_time").alias("_last"))
               .select("address", "month", (F.sum("_n").over(months) - F.col("_n")).alias("_before"),
                       F.lag("_last").over(months).alias("_last_before")))
    numbered = (runs.withColumn("_end", F.sum("n").over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_prev", F.lag("block_time").over(within)))
    return (numbered.join(earlier, ["address", "month"])
            .withColumn("_end", F.col("_end") + F.col("_before"))
            .withColumn("_prev", F.coalesce("_prev", "_last_before")))


def address_timeline(events: DataFrame) -> DataFrame:
    """Each address's events numbered 1, 2, ... in time order, receipts first at equal times.

    Numbers are assigned to runs of identical events by a running sum over the
    compressed history, then expanded back to one row per event after the runs
    are spread over tasks.
    """
    running = _numbered(compressed_history(events), _direction_rank(F.col("direction")))
    # Each compressed row carries its own range of numbers, so the rows are spread
    # over tasks before expanding: a hot address's events are not emitted by one task.
    return running.hint("rebalance").select(
        "address", "block_time", "direction",
        F.explode(F.sequence(F.col("_end") - F.col("n") + 1, F.col("_end"))).alias("seq"))


def reuse_gaps(events: DataFrame) -> DataFrame:
    """(address, seq, gap_s) for every event but each address's first, in time order.

    Events at one time form a run: its first event is ``gap`` seconds after the
    previous run, the others are 0 seconds apart.
    """
    month = month_start(F.col("block_time")).alias("month")
    runs = _numbered(events.groupBy("address", month, "block_time")
                     .agg(F.count(F.lit(1)).alias("n")))
    start = F.col("_end") - F.col("n") + 1
    rows = runs.hint("rebalance").select(
        "address", F.explode(F.sequence(start, F.col("_end"))).alias("seq"),
        start.alias("_start"), elapsed_seconds(F.col("_prev"), F.col("block_time")).alias("_gap"))
    return (rows.filter(F.col("seq") > 1)
            .select("address", "seq", F.when(F.col("seq") == F.col("_start"), F.col("_gap"))
                    .otherwise(F.lit(0)).cast("bigint").alias("gap_s")))


# --------------------------------------------------------------------------- first spend

def _monthly_profile(events: DataFrame, same_time: bool) -> DataFrame:
    """One row per address and month: uses, first and last time, first receipt and spends.

    ``_spent`` is the month's first spend, ``_spent_after`` its first spend at or
    after (or strictly after) the month's own first receipt.
    """
    month = Window.partitionBy("address", "month")
    receipt = F.when(F.col("direction") == RECEIVE, F.col("block_time"))
    spend = F.when(F.col("direction") == SPEND, F.col("block_time"))
    marked = compressed_history(events).withColumn("_month_receipt", F.min(receipt).over(month))
    after = (spend >= F.col("_month_receipt")) if same_time else (spend > F.col("_month_receipt"))
    return marked.groupBy("address", "month").agg(
        F.sum("n").alias("_n"), F.min("block_time").alias("_first"),
        F.max("block_time").alias("_last"), F.min("_month_receipt").alias("_received"),
        F.min(spend).alias("_spent"), F.min(F.when(after, spend)).alias("_spent_after"))


def address_profile(events: DataFrame, same_time: bool = True) -> DataFrame:
    """One row per address: use_count, span_s, first_received, first_spent, hold_s.

    ``hold_s`` is the time from the first receipt to the earliest spend at or
    after it (``same_time=True``) or strictly after it (``False``); spends
    before the first receipt are ignored. NULL when there is no such spend.

    The history is summed up per address and month first. In the month of the
    first receipt only spends after that receipt count, in later months all do.
    """
    address = Window.partitionBy("address")
    months = _monthly_profile(events, same_time).withColumn(
        "_first_received", F.min("_received").over(address))
    counted = (F.when(F.col("_received") == F.col("_first_received"), F.col("_spent_after"))
               .when(F.col("_first") > F.col("_first_received"), F.col("_spent")))
    profile = months.groupBy("address").agg(
        F.sum("_n").cast("bigint").alias("use_count"), F.min("_first").alias("_first"),
        F.max("_last").alias("_last"), F.min("_received").alias("first_received"),
        F.min(counted).alias("first_spent"))
    return profile.select(
        "address", "use_count", elapsed_seconds(F.col("_first"), F.col("_last")).alias("span_s"),
        "first_received", "first_spent",
        elapsed_seconds(F.col("first_received"), F.col("first_spent")).alias("hold_s"))


def time_to_first_spend(events: DataFrame, same_time: bool = True) -> DataFrame:
    """(address, first_received, first_spent, hold_s) for every address that received."""
    return (address_profile(events, same_time).filter(F.col("first_received").isNotNull())
            .select("address", "first_received", "first_spent", "hold_s"))


def spent_addresses(events: DataFrame, same_time: bool = True) -> DataFrame:
    """(address, hold_s) for addresses that spent at or after their first receipt."""
    return (address_profile(events, same_time).filter(F.col("hold_s").isNotNull())
            .select("address", "hold_s"))


def avg_time_before_first_spend(events: DataFrame, same_time: bool = True) -> DataFrame:
    """Mean hold_s over the addresses that have one; NULL if none."""
    return address_profile(events, same_time).agg(F.avg("hold_s").cast("double").alias("avg_hold_s"))


def address_statistics_from_profile(profile: DataFrame) -> DataFrame:
    """The six published address-use figures in one global aggregate of the profile."""
    agg = profile.agg(
        F.coalesce(F.sum("use_count"), F.lit(0)).cast("bigint").alias("_t"),
        F.count(F.lit(1)).alias("unique_addresses"),
        F.count_if(F.col("use_count") == 1).alias("single_use"),
        F.sum("span_s").alias("_span"),
        F.avg("hold_s").cast("double").alias("avg_hold_s"))
    u, s, t = F.col("unique_addresses"), F.col("single_use"), F.col("_t")
    return agg.select(
        "unique_addresses", "single_use",
        F.try_divide(t.cast("double"), u).alias("avg_uses"),
        F.try_divide((t - s).cast("double"), u - s).alias("avg_uses_reused"),
        F.try_divide(F.col("_span").cast("double"), t - u).alias("avg_reuse_s"),
        "avg_hold_s")


def address_use_statistics(events: DataFrame, same_time: bool = True) -> DataFrame:
    """unique_addresses, single_use, avg_uses, avg_uses_reused, avg_reuse_s, avg_hold_s."""
    return address_statistics_from_profile(address_profile(events, same_time))


# --------------------------------------------------------------------------- first seen

def address_first_seen(receipts: DataFrame) -> DataFrame:
    """(address, first_seen): earliest time each address was paid, from receive events."""
    return receipts.groupBy("address").agg(F.min("block_time").alias("first_seen"))


def activity_sessions(events: DataFrame, gap: str = "24 hours") -> DataFrame:
    """(address, session_start, session_end, uses, spends): the bursts in which each address is used.

    An event less than ``gap`` after the address's last one belongs to the same
    session. Events with one address and time are counted first, so sessions
    are put together from at most one row for each block.
    """
    counts = events.groupBy("address", "block_time").agg(
        F.count(F.lit(1)).alias("_uses"), F.count_if(F.col("direction") == SPEND).alias("_spends"))
    return (counts.groupBy("address", F.session_window("block_time", gap))
            .agg(F.min("block_time").alias("session_start"), F.max("block_time").alias("session_end"),
                 F.sum("_uses").alias("uses"), F.sum("_spends").alias("spends"))
            .select("address", "session_start", "session_end", "uses", "spends"))
