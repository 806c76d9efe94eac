"""Exponential growth trends of monthly series.

A trend ``y = exp(a + b x)`` is fitted by ordinary least squares on
``ln y`` against ``x`` = months since January 2009. The fit needs only the
five moment sums of the monthly rows, so it is one global aggregate over a
series that already has one row per month.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_YEAR = 2009


def months_since_2009(month: Column) -> Column:
    """0 for January 2009, 1 for February 2009, ..."""
    return (F.year(month) - EPOCH_YEAR) * 12 + F.month(month) - 1


def fit_exponential_trend(series: DataFrame, value: str, month: str = "month") -> DataFrame:
    """One row (months, slope, intercept, last_x) of the OLS fit of ln(value) on month index.

    Rows with a non-positive value are skipped, since their logarithm is undefined.
    slope and intercept are NULL with fewer than two months.
    """
    x = months_since_2009(F.col(month)).cast("double")
    y = F.ln(F.col(value).cast("double"))
    points = series.filter(F.col(value) > 0).select(x.alias("x"), y.alias("y"))
    m = points.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                   F.sum(F.col("x") * F.col("x")).alias("sxx"),
                   F.sum(F.col("x") * F.col("y")).alias("sxy"), F.max("x").alias("last_x"))
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    denominator = n * sxx - sx * sx
    slope = F.when((n >= 2) & (denominator != 0), (n * sxy - sx * sy) / denominator)
    return (m.withColumn("slope", slope)
            .withColumn("intercept", F.when(F.col("slope").isNotNull(),
                                            (sy - F.col("slope") * sx) / n))
            .select(F.col("n").cast("bigint").alias("months"), "slope", "intercept",
                    F.col("last_x").cast("int").alias("last_x")))


def growth_trend(series: DataFrame, value: str) -> DataFrame:
    """(months, slope, intercept, doubling_months) of an exponential fit to ``value``."""
    fit = fit_exponential_trend(series, value)
    return fit.select("months", "slope", "intercept",
                      F.when(F.col("slope") > 0, F.lit(math.log(2)) / F.col("slope"))
                      .alias("doubling_months"))


def forecast(series: DataFrame, value: str, horizon: int = 12) -> DataFrame:
    """(month, predicted) for the ``horizon`` months after the last fitted month."""
    fit = fit_exponential_trend(series, value).filter(F.col("slope").isNotNull())
    ahead = fit.select("slope", "intercept", "last_x",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    x = F.col("last_x") + F.col("_step")
    month = F.make_date(F.lit(EPOCH_YEAR) + F.floor(x / 12).cast("int"), (x % 12) + 1, F.lit(1))
    return ahead.select(month.alias("month"),
                        F.exp(F.col("intercept") + F.col("slope") * x.cast("double"))
                        .alias("predicted"))
