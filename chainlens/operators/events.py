"""Address events: one row per address slot of a transaction.

An event is ``(address, block_time, direction)`` with direction 'spend' for an
input and 'receive' for an output. Events are derived with narrow
transformations (explode / inline) in a single scan of the transactions, so
they never shuffle on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.schemas import RECEIVE, SPEND


def spend_events(tx: DataFrame) -> DataFrame:
    """One spend event per input slot, NULL (undecodable or coinbase) inputs included."""
    return tx.select(F.explode("inputs").alias("address"), "block_time",
                     F.lit(SPEND).alias("direction"))


def receive_events(tx: DataFrame) -> DataFrame:
    """One receive event per output slot, coinbase and undecodable outputs included."""
    return tx.select(F.explode("outputs").alias("address"), "block_time",
                     F.lit(RECEIVE).alias("direction"))


def known_address_events(events: DataFrame) -> DataFrame:
    """Drop events whose address could not be decoded."""
    return events.filter(F.col("address").isNotNull())


def address_events(tx: DataFrame) -> DataFrame:
    """All known-address spend and receive events, in one pass over the transactions.

    Repeated rows and an address repeated within one list each count again.
    NULL elements are removed before the explode, so no row is built for them.
    """
    def tagged(column: str, direction: str):
        return F.transform(F.filter(column, lambda a: a.isNotNull()),
                           lambda a: F.struct(a.alias("address"), F.lit(direction).alias("direction")))

    return (tx.select("block_time", F.inline(F.concat(tagged("inputs", SPEND),
                                                      tagged("outputs", RECEIVE))))
            .select("address", "block_time", "direction"))


def output_address_events(tx: DataFrame) -> DataFrame:
    """Known receive events only (for first-seen and new-address counts)."""
    return tx.select(F.explode(F.filter("outputs", lambda a: a.isNotNull())).alias("address"),
                     "block_time")
