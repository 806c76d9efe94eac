"""The payment graph: which address pays which, and what its shape tells.

An address pays another one if a transaction has the first among its inputs and
the second among its outputs. Each such pair is one link, however often and how
much is paid. The jobs here work on long ids instead of addresses, keep links in
a table of their own, and write the result of every round to the shared
checkpoint folder. Busy addresses have very many links; they only meet in sums
and counts that are partially aggregated, and in joins that adaptive execution
can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import write_round

# Share of a rank that is spread evenly, and the relative change at which ranks count as settled.
SPREAD, SETTLED = 0.15, 1e-4
# Rounds that one job takes before its result is written.
ROUNDS_TOGETHER = 4


def payment_graph(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, address) of all known addresses, and (payer, payee) ids of the distinct pairs that pay each other."""
    def known(column: str):
        return F.array_distinct(F.filter(column, lambda a: a.isNotNull()))

    lists = tx.select(known("inputs").alias("_in"), known("outputs").alias("_out"))
    addresses = write_round(lists.select(F.explode(F.array_union("_in", "_out")).alias("address")).distinct()
                            .select(F.monotonically_increasing_id().alias("id"), "address"))
    pairs = (lists.filter(F.size("_out") > 0).select(F.explode("_in").alias("_from"), "_out")
             .select("_from", F.explode("_out").alias("_to")).filter(F.col("_from") != F.col("_to")).distinct())
    payers = addresses.select(F.col("id").alias("payer"), F.col("address").alias("_from"))
    payees = addresses.select(F.col("id").alias("payee"), F.col("address").alias("_to"))
    return addresses, write_round(pairs.join(payers, "_from").join(payees, "_to").select("payer", "payee"))


def address_rank(tx: DataFrame, settled: float = SETTLED) -> DataFrame:
    """(address, rank): importance in the payment graph; all ranks together are 1.

    An address passes 85% of its rank on to those it pays, in equal parts. The
    rest, and the rank of addresses that pay nobody, is spread over all
    addresses. What is spread evenly only scales the solution, so rounds leave
    it out and ranks are divided by their sum at the end. Without it they only
    grow, and are settled once no rank grows by more than ``settled``. Rounds
    hold only addresses that pay and the links between them. All others pass
    nothing on, so their ranks follow at the end.
    """
    addresses, pays = payment_graph(tx)
    payers = write_round(pays.groupBy(F.col("payer").alias("id")).agg(((1 - SPREAD) / F.count(F.lit(1))).alias("_part")))
    among = write_round(pays.join(payers.select(F.col("id").alias("payee")), "payee", "left_semi").select("payer", "payee"))

    def received(links: DataFrame, ranks: DataFrame, rank: str) -> DataFrame:
        given = ranks.select(F.col("id").alias("payer"), (F.col(rank) * F.col("_part")).alias("_given"))
        return links.join(given, "payer").groupBy(F.col("payee").alias("id")).agg(F.sum("_given").alias("_in"))

    risen = (1 + F.coalesce("_in", F.lit(0.0))).alias("rank")
    ranks = payers.select("id", "_part", F.lit(1.0).alias("rank"), F.lit(0.0).alias("_before"))
    while not ranks.filter(F.col("rank") > F.col("_before") * (1 + settled)).isEmpty():
        for _ in range(ROUNDS_TOGETHER):
            ranks = (ranks.select("id", "_part", F.col("rank").alias("_before")).join(received(among, ranks, "rank"), "id", "left")
                     .select("id", "_part", risen, "_before"))
        ranks = write_round(ranks)
    ranks = write_round(addresses.select("id").join(received(pays, ranks, "_before"), "id", "left").select("id", risen))
    total = ranks.agg(F.sum("rank")).scalar()
    return addresses.join(ranks, "id").select("address", (F.col("rank") / total).alias("rank"))


def payment_core(tx: DataFrame) -> DataFrame:
    """(address, core): the largest k such that the address belongs to a group linked k times within itself.

    Removing weakly linked addresses one after another gives the same result in
    very many steps. Here each address starts with its number of links and
    lowers it to the largest k for which at least k neighbours still have k or
    more, until no number falls. Neighbours are counted by their number, so a
    busy address is a few rows. After the first round only addresses are looked
    at of which a neighbour fell below their own number; they soon become few.
    """
    addresses, pays = payment_graph(tx)
    links = write_round(pays.select(F.explode(F.array(
        F.struct(F.col("payer").alias("id"), F.col("payee").alias("other")),
        F.struct(F.col("payee").alias("id"), F.col("payer").alias("other")))).alias("l")).select("l.*").distinct())
    cores = write_round(links.groupBy("id").agg(F.count(F.lit(1)).alias("core")))
    downwards = Window.partitionBy("id").orderBy(F.col("_seen").desc())
    unsure = cores
    while not unsure.isEmpty():
        others = cores.select(F.col("id").alias("other"), F.col("core").alias("_other"))
        counted = (links.join(unsure, "id").join(others, "other")
                   .groupBy("id", "core", F.least("core", "_other").alias("_seen")).agg(F.count(F.lit(1)).alias("_links")))
        supported = F.least("_seen", F.sum("_links").over(downwards))
        lower = counted.select("id", supported.alias("_k")).groupBy("id").agg(F.max("_k").alias("_k"))
        cores = write_round(cores.select("id", F.col("core").alias("_before")).join(lower, "id", "left")
                            .select("id", F.coalesce("_k", "_before").alias("core"), "_before"))
        fell = cores.filter("core < _before").select(F.col("id").alias("other"), F.col("core").alias("_to"), "_before")
        unsure = write_round(links.join(fell, "other").join(cores.select("id", "core"), "id")
                             .filter("core > _to and core <= _before").select("id", "core").distinct())
    return (addresses.join(cores, "id", "left")
            .select("address", F.coalesce("core", F.lit(0)).cast("bigint").alias("core")))


def trading_triangles(tx: DataFrame) -> DataFrame:
    """(address, triangles): in how many circles of three payments each address takes part.

    A circle is found from its member with the fewest links, by joining what
    that one pays with what it is paid, and then looking for the third payment.
    Most links of a busy address lead to less busy ones, so it starts few
    circles, and the joins stay far below the square of its links.
    """
    addresses, pays = payment_graph(tx)
    ends = pays.select(F.explode(F.array("payer", "payee")).alias("id"))
    order = write_round(ends.groupBy("id").agg(F.count(F.lit(1)).alias("_links"))
                        .select("id", F.struct("_links", "id").alias("_rank")))
    ranked = write_round(pays.join(order.withColumnsRenamed({"id": "payer", "_rank": "_payer"}), "payer")
                         .join(order.withColumnsRenamed({"id": "payee", "_rank": "_payee"}), "payee")
                         .select("payer", "payee", (F.col("_payer") < F.col("_payee")).alias("_up")))
    first = ranked.filter("_up").select(F.col("payer").alias("a"), F.col("payee").alias("b"))
    last = ranked.filter("not _up").select(F.col("payee").alias("a"), F.col("payer").alias("c"))
    circles = (first.join(last, "a").filter(F.col("b") != F.col("c"))
               .join(pays.select(F.col("payer").alias("b"), F.col("payee").alias("c")), ["b", "c"], "left_semi"))
    counts = circles.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    return counts.join(addresses, "id").select("address", "triangles")
