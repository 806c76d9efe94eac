"""Wallet clustering by common inputs.

Addresses spent together as inputs of one transaction are taken to belong to
one wallet, transitively. The clusters are the connected components of the
graph that links co-spent addresses.

Edges: each transaction links every input address to its *smallest* input
address, found with ``array_min`` inside the row, so a transaction with k
inputs gives k - 1 edges and never all pairs.

Components: the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
grouped minimum and a join on the node, and the edge set shrinks towards one
star per component centred on its smallest address. The rounds stop when
every component is a star, which is checked exactly in one job.

The rounds work on long ids that follow the order of the addresses, so edges
are small and minima are hash-aggregated. A hub address with many neighbours is
reduced by partial aggregation; the minima are written out before they are joined
back, which lets adaptive execution split the hub's side of the join. Every
round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import month_start, sum_satoshis, to_btc
from chainlens.session import cut_lineage


def input_links(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the co-spend graph: nodes (address), edges (a, b) with a > b."""
    spent = (tx.filter(~F.col("is_coinbase"))
             .select(F.array_distinct(F.filter("inputs", lambda a: a.isNotNull())).alias("_in"))
             .filter(F.size("_in") > 0)
             .select("_in", F.array_min("_in").alias("_min")))
    nodes = spent.select(F.explode("_in").alias("address")).distinct()
    edges = (spent.filter(F.size("_in") > 1)
             .select(F.explode("_in").alias("a"), F.col("_min").alias("b"))
             .filter(F.col("a") != F.col("b")).distinct())
    return nodes, edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _normalise(pairs: DataFrame) -> DataFrame:
    return (pairs.filter(F.col("x") != F.col("y"))
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest of u and its neighbours."""
    sym = _both_ways(edges)
    smallest = cut_lineage(sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return _normalise(sym.filter(F.col("v") > F.col("u")).join(smallest, "u")
                      .select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    smallest = cut_lineage(smaller.groupBy("u").agg(F.min("v").alias("m")))
    leaves = smaller.join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    centres = smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalise(leaves.unionByName(centres))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star centred on its smallest node.

    That holds when no centre b of an edge (a, b) has a smaller neighbour and no
    node a has two edges down. Both are checked in one job: offending nodes are
    unioned and the result must be empty. Centres are reduced to one row each
    before the join, so a hub is one row there.
    """
    centres = edges.select(F.col("b").alias("node")).distinct()
    chained = centres.join(edges.select(F.col("a").alias("node")), "node", "left_semi")
    split = (edges.groupBy("a").agg(F.count(F.lit(1)).alias("_down"))
             .filter(F.col("_down") > 1).select(F.col("a").alias("node")))
    return chained.unionByName(split).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(address, cluster): cluster is the smallest address of the address's component.

    ``nodes`` holds each address once; ``edges`` (a, b) link two of them.
    """
    ids = cut_lineage(nodes.orderBy("address")
                      .select(F.monotonically_increasing_id().alias("id"), "address"))
    links = (edges.join(ids.select(F.col("address").alias("a"), F.col("id").alias("x")), "a")
             .join(ids.select(F.col("address").alias("b"), F.col("id").alias("y")), "b"))
    links = cut_lineage(_normalise(links))
    while not _is_star_forest(links):
        links = cut_lineage(_small_star(cut_lineage(_large_star(links))))
    labels = links.select(F.col("a").alias("id"), F.col("b").alias("_centre"))
    centres = ids.select(F.col("id").alias("_centre"), F.col("address").alias("cluster"))
    return (ids.join(labels, "id", "left").withColumn("_centre", F.coalesce("_centre", "id"))
            .join(centres, "_centre").select("address", "cluster"))


def wallet_clusters(tx: DataFrame) -> DataFrame:
    """(address, cluster) for every input address of a non-coinbase transaction."""
    nodes, edges = input_links(tx)
    return connected_components(nodes, edges)


def wallet_cluster_activity(tx: DataFrame) -> DataFrame:
    """(month, cluster, active_wallets, transactions, volume_btc, volume_share) of sending wallets.

    All known inputs of a transaction lie in one cluster, so its smallest input
    address names the sender. Sends are summed per month and address before they
    are joined with the clusters.
    """
    month = month_start(F.col("block_time")).alias("month")
    sender = F.when(~F.col("is_coinbase"), F.array_min(F.filter("inputs", lambda a: a.isNotNull())))
    sent = tx.groupBy(month, sender.alias("address")).agg(
        F.count(F.lit(1)).alias("_n"), sum_satoshis(F.col("value_sat")).alias("_sat"))
    totals = sent.groupBy("month").agg(F.sum("_sat").alias("_month_sat"))
    active = (sent.filter(F.col("address").isNotNull()).join(wallet_clusters(tx), "address")
              .groupBy("month", "cluster")
              .agg(F.sum("_n").alias("transactions"), F.sum("_sat").alias("_sat")))
    wallets = active.groupBy("month").agg(F.count(F.lit(1)).alias("active_wallets"))
    # One row per month on the broadcast side.
    return (active.join(F.broadcast(totals.join(wallets, "month")), "month")
            .select("month", "cluster", "active_wallets", "transactions",
                    to_btc(F.col("_sat")).alias("volume_btc"),
                    F.try_divide(F.col("_sat").cast("double"), F.col("_month_sat").cast("double"))
                    .alias("volume_share")))


def wallet_cluster_sizes(tx: DataFrame) -> DataFrame:
    """(cluster_size, clusters): how many clusters have each size."""
    sizes = wallet_clusters(tx).groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return sizes.groupBy("cluster_size").agg(F.count(F.lit(1)).alias("clusters"))
