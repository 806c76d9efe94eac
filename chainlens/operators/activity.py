"""Ledger totals and calendar-month series.

Months are UTC calendar months, keyed by their first day (a ``date``).
Every monthly series is one partially aggregated shuffle keyed by month, so
its size is the number of months whatever the size of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import (month_key, month_label, month_start, sum_satoshis,
                                         to_btc)
from chainlens.schemas import RECEIVE, SPEND


def ledger_overview(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """One row (blocks, transactions): row counts, nothing de-duplicated; 0 when empty."""
    tagged = (blocks.select(F.lit(True).alias("_is_block"))
              .unionByName(tx.select(F.lit(False).alias("_is_block"))))
    return tagged.agg(F.count_if(F.col("_is_block")).alias("blocks"),
                      F.count_if(~F.col("_is_block")).alias("transactions"))


def monthly_activity(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """(month, blocks, transactions, volume_btc) for every month with a block or transaction.

    Blocks and transactions are tagged and unioned so both are counted in one
    aggregation; volume is the exact sum of value_sat converted once to coins.
    """
    tagged = (blocks.select(month_start(F.col("block_time")).alias("month"),
                            F.lit(1).alias("_b"), F.lit(0).alias("_t"),
                            F.lit(None).cast("bigint").alias("_v"))
              .unionByName(tx.select(month_start(F.col("block_time")).alias("month"),
                                     F.lit(0).alias("_b"), F.lit(1).alias("_t"),
                                     F.col("value_sat").alias("_v"))))
    return (tagged.groupBy("month")
            .agg(F.sum("_b").cast("bigint").alias("blocks"),
                 F.sum("_t").cast("bigint").alias("transactions"),
                 F.coalesce(sum_satoshis(F.col("_v")), F.lit(0)).alias("_sat"))
            .select("month", "blocks", "transactions", to_btc(F.col("_sat")).alias("volume_btc")))


def cumulative_activity(monthly: DataFrame, partition_by: tuple = (), order_by: str = "month"
                        ) -> DataFrame:
    """Adds running totals cum_blocks, cum_transactions and cum_volume_btc.

    The input is a monthly series, one row per month, so the window runs over a
    small table.
    """
    window = (Window.partitionBy(*partition_by).orderBy(order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "*",
        F.sum("blocks").over(window).cast("bigint").alias("cum_blocks"),
        F.sum("transactions").over(window).cast("bigint").alias("cum_transactions"),
        F.sum("volume_btc").over(window).cast("decimal(38,8)").alias("cum_volume_btc"))


def chronological(series: DataFrame, month: str = "month") -> DataFrame:
    """A monthly series sorted by date (labels such as '10 2013' do not sort by time)."""
    return series.orderBy(month)


def complete_months(series: DataFrame, as_of) -> DataFrame:
    """Rows of a monthly series strictly before the month of ``as_of`` (a Column or value)."""
    cut = F.trunc(F.to_date(as_of if not isinstance(as_of, str) else F.lit(as_of)), "month")
    return series.filter(F.col("month") < cut)


def complete_monthly_activity(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Monthly activity without the unfinished month of the latest block time."""
    as_of = blocks.select(F.max("block_time")).scalar()
    return monthly_activity(blocks, tx).filter(F.col("month") < month_start(as_of))


def month_labels(blocks: DataFrame) -> DataFrame:
    """Legacy keys and label of each month holding blocks, with its block count."""
    counts = (blocks.select(month_start(F.col("block_time")).alias("month"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("blocks")))
    return counts.select("month", month_key(F.col("month"), zero_based=True).alias("key_zero_based"),
                         month_key(F.col("month")).alias("key"),
                         month_label(F.col("month")).alias("label"), "blocks")


def new_addresses_per_month(first_seen: DataFrame) -> DataFrame:
    """(month, new_addresses) from (address, first_seen); empty months are absent."""
    return (first_seen.groupBy(month_start(F.col("first_seen")).alias("month"))
            .agg(F.count(F.lit(1)).alias("new_addresses")))


def cumulative_new_addresses(per_month: DataFrame) -> DataFrame:
    """Adds total_addresses, the running number of addresses ever paid."""
    window = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("month", "new_addresses",
                            F.sum("new_addresses").over(window).cast("bigint")
                            .alias("total_addresses"))


def _monthly_address_flags(events: DataFrame) -> DataFrame:
    """(month, address, received, spent): one row per address active in a month."""
    return (events.groupBy(month_start(F.col("block_time")).alias("month"), "address")
            .agg(F.max(F.col("direction") == RECEIVE).alias("received"),
                 F.max(F.col("direction") == SPEND).alias("spent")))


def monthly_active_addresses(events: DataFrame) -> DataFrame:
    """(month, active_addresses, receiving, spending): distinct addresses per month."""
    return (_monthly_address_flags(events).groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_addresses"),
                 F.count_if("received").alias("receiving"),
                 F.count_if("spent").alias("spending")))


def monthly_address_growth(events: DataFrame) -> DataFrame:
    """(month, active_addresses, new_addresses, new_share) per month with events.

    An address is new in the month of its earliest receipt.
    """
    flags = _monthly_address_flags(events)
    active = flags.groupBy("month").agg(F.count(F.lit(1)).alias("active_addresses"))
    new = (flags.filter("received").groupBy("address").agg(F.min("month").alias("month"))
           .groupBy("month").agg(F.count(F.lit(1)).alias("new_addresses")))
    return (active.join(new, "month", "left")
            .select("month", "active_addresses",
                    F.coalesce("new_addresses", F.lit(0)).cast("bigint").alias("new_addresses"),
                    (F.coalesce("new_addresses", F.lit(0)) / F.col("active_addresses"))
                    .cast("double").alias("new_share")))


def monthly_issuance(tx: DataFrame) -> DataFrame:
    """(month, coinbase_transactions, issued_btc): mining rewards (subsidy plus fees) per month."""
    return (tx.filter(F.col("is_coinbase"))
            .groupBy(month_start(F.col("block_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("coinbase_transactions"),
                 sum_satoshis(F.col("value_sat")).alias("_sat"))
            .select("month", "coinbase_transactions", to_btc(F.col("_sat")).alias("issued_btc")))


def monthly_transaction_sizes(tx: DataFrame) -> DataFrame:
    """(month, transactions, total_bytes, avg_size_bytes, avg_inputs, avg_outputs): block space use."""
    return (tx.groupBy(month_start(F.col("block_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(F.col("size_bytes").cast("bigint")).alias("total_bytes"),
                 F.avg("size_bytes").alias("avg_size_bytes"),
                 F.avg(F.size("inputs")).alias("avg_inputs"),
                 F.avg(F.size("outputs")).alias("avg_outputs")))


def monthly_address_types(tx: DataFrame) -> DataFrame:
    """(month, p2pkh_outputs, p2sh_outputs, other_outputs, p2sh_share) of output slots.

    Addresses starting with '1' are pay-to-pubkey-hash, with '3' pay-to-script-hash;
    undecodable (NULL) outputs count as other. The share is of decodable outputs.
    """
    outputs = tx.select(month_start(F.col("block_time")).alias("month"),
                        F.explode("outputs").alias("address"))
    kind = F.substring("address", 1, 1)
    counts = outputs.groupBy("month").agg(
        F.count_if(kind == "1").alias("p2pkh_outputs"),
        F.count_if(kind == "3").alias("p2sh_outputs"),
        F.count_if(F.col("address").isNull() | ~kind.isin("1", "3")).alias("other_outputs"))
    return counts.select("*", F.try_divide(
        F.col("p2sh_outputs").cast("double"),
        F.col("p2pkh_outputs") + F.col("p2sh_outputs")).alias("p2sh_share"))


def monthly_miner_shares(tx: DataFrame) -> DataFrame:
    """(month, miner, blocks, share): mined blocks per month and the address that each paid most.

    Of equal amounts the first counts. Blocks whose largest output has no known
    address, or that pay nothing, share one row with a NULL miner.
    """
    largest = F.array_position("output_values", F.array_max("output_values")) - 1
    mined = (tx.filter("is_coinbase")
             .select("tx_hash", "block_hash", month_start(F.col("block_time")).alias("month"),
                     F.get("outputs", largest.cast("int")).alias("miner")).distinct()
             .groupBy("month", "miner").agg(F.count(F.lit(1)).alias("blocks")))
    return mined.withColumn("share", F.col("blocks") / F.sum("blocks").over(Window.partitionBy("month")))
