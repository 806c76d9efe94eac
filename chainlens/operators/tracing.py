"""Following coins from double spends through later transactions.

A transaction follows those whose outputs its inputs name. Both jobs start from
the transactions that compete for an output with another one:

* :func:`trace_double_spends` searches outwards from all of them at once. Each
  round takes the transactions found last a few steps further, so a transaction
  is reached on a shortest way first, and its later finds are dropped.
* :func:`coin_taint` passes on amounts instead. The taint of a transaction is
  the average over the coins it takes in, which gives one equation for each.
  Passing taint along one step at a time would take as many rounds as the
  longest chain of payments, which grows with the ledger. :func:`solved_shares`
  cuts the ledger into stretches of time instead, and passes taint on from
  stretch to stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.coins import OUTPUT_KEY
from chainlens.session import ship_package, write_round

# Links between unknown shares that one task solves at a time: some 200 MB.
SMALL_SYSTEM = 500_000
# Changes of a share below this count as none.
SETTLED = 1e-15
# Steps that one round takes.
STEPS_TOGETHER = 4
# Rounds after which the parts found so far are put into one table again.
ROUNDS_TOGETHER = 25


def _spends(inputs: DataFrame) -> DataFrame:
    """(tx_hash, prev_tx_hash, prev_index): which outputs each transaction takes in."""
    return inputs.select("tx_hash", "prev_tx_hash", "prev_index").distinct()


def competing_spenders(inputs: DataFrame) -> DataFrame:
    """(tx_hash) of transactions that name an output which another transaction names too."""
    spends, output = _spends(inputs), ["prev_tx_hash", "prev_index"]
    contested = (spends.groupBy(*output).agg(F.count(F.lit(1)).alias("_spenders"))
                 .filter(F.col("_spenders") > 1).select(*output))
    return spends.join(contested, output, "left_semi").select("tx_hash").distinct()


def trace_double_spends(inputs: DataFrame) -> DataFrame:
    """(tx_hash, hops): fewest steps from a double spend to every transaction that follows one.

    Transactions have long ids here, and steps lie in a table of their own. It
    also holds a step of length 0 from each transaction to itself, so that a join
    keeps what was found and adds what follows.
    """
    names = write_round(inputs.select("tx_hash").distinct().select(F.monotonically_increasing_id().alias("id"), "tx_hash"))
    follows = (inputs.select("tx_hash", "prev_tx_hash").distinct().join(names, "tx_hash")
               .join(names.select(F.col("id").alias("_from"), F.col("tx_hash").alias("prev_tx_hash")), "prev_tx_hash"))
    steps = write_round(follows.select("_from", "id", F.lit(1).alias("_step"))
                        .unionByName(names.select(F.col("id").alias("_from"), "id", F.lit(0).alias("_step"))))
    latest = write_round(competing_spenders(inputs).join(names, "tx_hash").select("id", F.lit(0).cast("bigint").alias("hops")))
    found, hops = latest, 0
    while not latest.filter(F.col("hops") == hops).isEmpty():
        onward = latest.filter(F.col("hops") == hops)
        for _ in range(STEPS_TOGETHER):
            onward = (onward.withColumnRenamed("id", "_from").join(steps, "_from")
                      .groupBy("id").agg(F.min(F.col("hops") + F.col("_step")).alias("hops")))
        latest = write_round(onward.join(found, "id", "left_anti"))
        found, hops = found.unionByName(latest), hops + STEPS_TOGETHER
        if hops % (STEPS_TOGETHER * ROUNDS_TOGETHER) == 0:
            found = write_round(found)
    return found.join(names, "id").select("tx_hash", "hops")


def coin_taint(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(tx_hash, output_index, taint): which share of every output stems from double spends.

    Double spends have taint 1. Any other transaction has the average taint of
    the outputs it spends, weighted by amount, or 0 without known amounts.
    """
    outputs = outputs.distinct()
    sources = write_round(competing_spenders(inputs))
    paid = outputs.select(F.col("tx_hash").alias("prev_tx_hash"), F.col("output_index").alias("prev_index"), "value_sat")
    spends = inputs.groupBy("tx_hash", "prev_tx_hash", "prev_index").agg(F.min("block_time").alias("_time"))
    taken = write_round(spends.join(sources, "tx_hash", "left_anti").join(paid, ["prev_tx_hash", "prev_index"])
                        .groupBy("tx_hash", "prev_tx_hash").agg(F.sum("value_sat").alias("_sat"), F.min("_time").alias("_time")))
    totals = taken.groupBy("tx_hash").agg(F.sum("_sat").alias("_total"), F.min("_time").alias("at")).filter("_total > 0")
    certain = sources.select(F.col("tx_hash").alias("prev_tx_hash"), F.lit(True).alias("_certain"))
    shares = (taken.join(totals, "tx_hash").join(certain, "prev_tx_hash", "left")
              .select(F.col("tx_hash").alias("node"), F.when(F.col("_certain").isNull(), F.col("prev_tx_hash")).alias("of"),
                      (F.col("_sat") / F.col("_total")).alias("share"), "at"))
    taints = solved_shares(shares).unionByName(sources.select(F.col("tx_hash").alias("node"), F.lit(1.0).alias("value")))
    return (outputs.join(taints.withColumnRenamed("node", "tx_hash"), "tx_hash", "left")
            .select(*OUTPUT_KEY, F.coalesce("value", F.lit(0.0)).alias("taint")))


def _merged(terms: DataFrame) -> DataFrame:
    """One term for each pair, and none of a node with itself.

    ``x = s * x + rest`` is ``x = rest / (1 - s)``. If nothing else feeds a node, its smallest value is 0.
    """
    terms = terms.groupBy("node", "of").agg(F.sum("share").alias("share"), F.min("at").alias("at"))
    own = terms.filter(F.col("node") == F.col("of")).select("node", (1 - F.col("share")).alias("_rest"))
    scaled = F.when(F.col("_rest").isNull(), F.col("share")).when(F.col("_rest") > 0, F.col("share") / F.col("_rest"))
    return (terms.filter(F.col("of").isNull() | (F.col("node") != F.col("of"))).join(own, "node", "left")
            .select("node", "of", scaled.alias("share"), "at").filter("share > 0"))


def _solved_stretch(rows: pa.Table) -> pa.Table:
    """Values of the nodes of one stretch, given those of all others as they are known so far.

    Each node has a row that names itself, with the share it has of 1 and its
    value so far. Nodes mostly use earlier ones, so one pass in their order
    settles nearly all.
    """
    node, of, share, value = (rows[name].to_numpy() for name in ("node", "of", "share", "value"))
    order = np.argsort(node, kind="stable")
    node, of, share, value = node[order], of[order], share[order], value[order]
    own = node == of
    nodes, before = node[own], value[own]
    to, by = np.searchsorted(nodes, node), np.minimum(np.searchsorted(nodes, of), len(nodes) - 1)
    inside = ~own & (nodes[by] == of)
    base = np.bincount(to, np.where(own, share, np.where(inside, 0.0, share * value)), len(nodes))
    links = to[inside].tolist(), by[inside].tolist(), share[inside].tolist()
    now, change = before, 1.0
    while change > SETTLED:
        last, found = now.tolist(), base.tolist()
        for t, b, s in zip(*links):
            found[t] += s * (found[b] if b < t else last[b])
        change, now = np.abs(np.array(found) - now).max(), np.array(found)
    return pa.table({"node": nodes, "value": now, "change": np.abs(now - before)})


def solved_shares(terms: DataFrame, small: int = SMALL_SYSTEM) -> DataFrame:
    """(node, value): the smallest values with value = sum of share x value over the terms of each node.

    ``terms`` has (node, of, share), where a NULL ``of`` stands for the value 1
    and a node without terms for 0. The shares of a node add up to 1 at most.
    A column ``at`` tells the time of the node, if there is one.

    Nodes are cut into stretches of time with about ``small`` links each. Every
    round solves all stretches side by side, from the values that the round
    before found in the others, until none changes. As nodes use earlier ones, a
    stretch is settled once those before it are, so there are about as many
    rounds as stretches, however long the chains of nodes are. Circles
    through several stretches take more rounds.
    """
    ship_package(terms.sparkSession)
    terms = write_round(_merged(terms if "at" in terms.columns else terms.withColumn("at", F.lit(0))))
    stretches = terms.count() // small + 1
    # These ids have the number of the stretch in their upper bits.
    names = write_round(terms.groupBy("node").agg(F.min("at").alias("at")).repartitionByRange(stretches, "at", "node")
                        .sortWithinPartitions("at", "node").select(F.monotonically_increasing_id().alias("id"), "node"))
    known = terms.filter(F.col("of").isNull()).select("node", "share")
    own = names.join(known, "node", "left").select("id", F.col("id").alias("of"), F.coalesce("share", F.lit(0.0)).alias("share"))
    links = (terms.join(names, "node").select("id", F.col("of").alias("node"), "share")
             .join(names.withColumnRenamed("id", "of"), "node").select("id", "of", "share"))
    shares = write_round(own.unionByName(links).withColumnRenamed("id", "node"))
    values = shares.filter("node = of").select("node", F.lit(0.0).alias("value"), F.lit(1.0).alias("change"))
    while not values.filter(F.col("change") > SETTLED).isEmpty():
        so_far = values.select(F.col("node").alias("of"), "value")
        values = write_round(shares.join(so_far, "of").groupBy(F.shiftright("node", 33).alias("stretch"))
                             .applyInArrow(_solved_stretch, "node bigint, value double, change double"))
    return values.withColumnRenamed("node", "id").join(names, "id").select("node", "value")
