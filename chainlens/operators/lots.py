"""Matching what an address spends with what it received, first in, first out.

Laid end to end in time order, the receipts of an address cover the numbers from
0 to all that it received, one for each satoshi, and so do its spends. Both are
cut at the ends of all receipts and spends. Each piece then lies in one receipt
and one spend, and a row-by-row comparison of the two lists is not needed.

Amounts with one address and time are added up first, so the windows over an
address hold at most two rows for each block, however often it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import elapsed_seconds
from chainlens.operators.coins import coins

LONG_TERM_S = 365 * 86400


def matched_lots(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(address, received, spent, sat): how much of what came in at one time went out at another."""
    def moved(time: str, direction: str) -> Column:
        return F.struct(F.col(time).alias("time"), F.lit(direction).alias("direction"))

    known = coins(outputs, inputs).filter(F.col("address").isNotNull() & (F.col("value_sat") > 0))
    flows = (known.select("address", "value_sat", F.inline(F.array(moved("block_time", "in"), moved("spent_time", "out"))))
             .filter(F.col("time").isNotNull())
             .groupBy("address", "direction", "time").agg(F.sum("value_sat").alias("_sat")))
    so_far = Window.partitionBy("address", "direction").orderBy("time")
    by_end = Window.partitionBy("address").orderBy("_end", "direction")
    onward = by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def covering(direction: str) -> Column:
        return F.first(F.when(F.col("direction") == direction, F.col("time")), ignorenulls=True).over(onward)

    return (flows.withColumn("_end", F.sum("_sat").over(so_far))
            .select("address", covering("in").alias("received"), covering("out").alias("spent"),
                    (F.col("_end") - F.lag("_end", 1, 0).over(by_end)).alias("sat"))
            .filter((F.col("sat") > 0) & F.col("spent").isNotNull()))


def fifo_holding_time(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(address, year, spent_sat, long_term_sat, avg_hold_s): what each address spent per year, and how long it was held.

    ``long_term_sat`` was held for more than 365 days. Clocks of blocks differ, so a time held can be negative.
    """
    held = elapsed_seconds(F.col("received"), F.col("spent"))
    weighted = F.col("sat").cast("decimal(19,0)") * held.cast("decimal(18,0)")
    return (matched_lots(outputs, inputs).groupBy("address", F.year("spent").alias("year"))
            .agg(F.sum("sat").alias("spent_sat"),
                 F.sum(F.when(held > LONG_TERM_S, F.col("sat")).otherwise(0)).alias("long_term_sat"),
                 (F.sum(weighted).cast("double") / F.sum("sat")).alias("avg_hold_s")))
