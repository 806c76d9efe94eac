"""Wallet clusters against a brute-force union-find; estimates within their bounds."""

import math

import pytest

from chainlens.operators import addresses, approx, clusters
from chainlens.plans import queries


def _union_find_clusters(rows):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for row in rows:
        if row.is_coinbase:
            continue
        inputs = [a for a in row.inputs if a is not None]
        for a in inputs:
            parent.setdefault(a, a)
        for a in inputs[1:]:
            ra, rb = find(a), find(inputs[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    return {a: min(group) for group in members.values() for a in group}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wallet_clusters_match_union_find(spark, data_root, folder):
    tx = queries._tx(spark, f"{data_root}/{folder}")
    want = _union_find_clusters(tx.select("inputs", "is_coinbase").collect())
    got = {r.address: r.cluster for r in clusters.wallet_clusters(tx).collect()}
    assert got == want


def test_cluster_chain_across_transactions(spark):
    # Made-up transactions that chain d-c, c-b, b-a through shared inputs.
    rows = [(["d", "c"], False), (["c", "b"], False), (["b", "a"], False), (["z"], False),
            (["y", None], True)]
    tx = spark.createDataFrame(rows, "inputs array<string>, is_coinbase boolean")
    got = {r.address: r.cluster for r in clusters.wallet_clusters(tx).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "z": "z"}
    sizes = {r.cluster_size: r.clusters for r in clusters.wallet_cluster_sizes(tx).collect()}
    assert sizes == {4: 1, 1: 1}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_bounds(spark, data_root, folder):
    ev = queries._events(spark, f"{data_root}/{folder}")
    exact = ev.select("address").distinct().count()
    estimate = approx.approx_distinct_addresses(ev).first()[0]
    if exact < 1000:
        assert estimate == exact
    assert abs(estimate - exact) <= 0.02 * exact
    monthly_exact = {r.month: r.active_addresses for r in
                     queries.monthly_active_addresses(spark, f"{data_root}/{folder}").collect()}
    for r in approx.approx_monthly_active_addresses(ev).collect():
        truth = monthly_exact[r.month]
        assert r.approx_active == truth if truth < 1000 else abs(r.approx_active - truth) <= 0.03 * truth


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heavy_hitters_and_quantiles(spark, data_root, folder):
    ev = queries._events(spark, f"{data_root}/{folder}")
    counts = {r.address: r.use_count for r in addresses.address_use_counts(ev).collect()}
    total = sum(counts.values())
    hitters = {r.address: r.est_uses for r in approx.heavy_hitters(ev).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * total} <= set(hitters)
    assert all(counts[a] >= 0.005 * total and abs(counts[a] - e) <= 0.001 * total
               for a, e in hitters.items())
    values = sorted(counts.values())
    n = len(values)
    for r in approx.use_count_quantiles(ev).collect():
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.use_count]
        assert any(abs(pos - target) <= 0.001 * n + 1 for pos in positions)
    holds = sorted(h.hold_s for h in addresses.spent_addresses(ev).collect())
    for r in approx.hold_time_quantiles(ev).collect():
        target = math.ceil(r.p * len(holds))
        positions = [i + 1 for i, v in enumerate(holds) if v == r.hold_s]
        assert any(abs(pos - target) <= 0.01 * len(holds) + 1 for pos in positions)


def test_joins_of_a_hub_address_are_split(spark):
    # Made-up links: one address is spent together with every other one.
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        links = spark.range(1, 60000, numPartitions=8).selectExpr("id AS a", "0L AS b")
        star = clusters._large_star(links)
        assert star.count() == 59999
        joined = clusters._both_ways(links).join(
            clusters.cut_lineage(links.selectExpr("b AS u", "0L AS m").distinct()), "u")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
