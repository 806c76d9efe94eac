"""Estimates with stated error bounds.

* Distinct counts use mergeable theta sketches (``theta_sketch_agg``) that keep up
  to 2^16 hashes (2^15 for each group): exact up to that many addresses, with a
  relative standard error of 0.4% (0.6%) beyond, a fifth of the 2% (3%) allowed.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) with
  a rank error of 1/accuracy.
* Heavy hitters come from mergeable frequent-item sketches (``approx_top_k``),
  whose error is at most 3.5/16384 of all uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import month_start
from chainlens.operators.addresses import address_profile, address_use_counts

# log2 of the hashes that a distinct-count sketch keeps: over everything, and per group.
SKETCH_LG_K = 16
GROUP_SKETCH_LG_K = 15
# Addresses that a heavy-hitter sketch tracks; its error is then at most 3.5/16384 of all uses.
TRACKED_ITEMS = 12000
QUANTILE_ACCURACY = 10000


def _distinct_estimate(column: str, lg_k: int):
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_k)).cast("bigint")


def approx_distinct_addresses(events: DataFrame) -> DataFrame:
    """One row: approx_unique_addresses, exact while it is small (0 when empty)."""
    estimate = F.coalesce(_distinct_estimate("address", SKETCH_LG_K), F.lit(0))
    return events.agg(estimate.alias("approx_unique_addresses"))


def approx_monthly_active_addresses(events: DataFrame) -> DataFrame:
    """(month, approx_active): distinct addresses per month, exact for small months."""
    return (events.groupBy(month_start(F.col("block_time")).alias("month"))
            .agg(_distinct_estimate("address", GROUP_SKETCH_LG_K).alias("approx_active")))


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """(address, est_uses) for addresses holding at least ``share`` of all events.

    One aggregate: sketches of frequent addresses are merged, never the
    addresses themselves. Estimates are at or above the true count by at most
    3.5/16384 of all events, so no address with ``share`` of them is missed.
    """
    most = int(2 / share)
    top = F.call_function("approx_top_k", "address", F.lit(most), F.lit(TRACKED_ITEMS))
    sketch = events.agg(top.alias("_top"), F.count(F.lit(1)).alias("_total"))
    return (sketch.select("_total", F.inline("_top"))
            .filter(F.col("count") >= F.lit(share) * F.col("_total"))
            .select(F.col("item").alias("address"), F.col("count").alias("est_uses")))


def _quantile_rows(values: DataFrame, column: str, probabilities: list[float],
                   out: str) -> DataFrame:
    summary = values.agg(F.percentile_approx(column, [float(p) for p in probabilities],
                                             QUANTILE_ACCURACY).alias("_q"))
    return summary.select(F.posexplode(F.array(*[F.lit(float(p)) for p in probabilities]))
                          .alias("_i", "p"), "_q").select(
        "p", F.get(F.col("_q"), F.col("_i")).cast("bigint").alias(out))


def hold_time_quantiles(events: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """(p, hold_s): quantiles of time from first receipt to first spend."""
    holds = address_profile(events).filter(F.col("hold_s").isNotNull()).select("hold_s")
    return _quantile_rows(holds, "hold_s", list(probabilities), "hold_s")


def use_count_quantiles(events: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """(p, use_count): quantiles of per-address use counts."""
    return _quantile_rows(address_use_counts(events), "use_count", list(probabilities),
                          "use_count")
