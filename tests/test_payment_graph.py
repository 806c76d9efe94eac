"""Ranks, cores and circles of a made-up payment graph, against plain versions."""

import collections
import random

import pytest

from chainlens.operators import payments
from chainlens.session import write_round


@pytest.fixture(scope="module")
def graph(spark):
    """A sparse graph, a dense group, a hub linked to everyone, a chain and addresses that pay nobody."""
    rng = random.Random(1)
    rows = [([f"a{rng.randrange(60)}"], [f"a{rng.randrange(60)}", None]) for _ in range(120)]
    rows += [([f"d{i}"], [f"d{j}" for j in range(7)]) for i in range(7)]
    rows += [(["hub"], [f"a{i}" for i in range(60)]), ([f"a{i}" for i in range(0, 60, 3)], ["hub", "hub"])]
    rows += [([f"c{i}"], [f"c{i + 1}"]) for i in range(12)] + [([None], ["miner"]), (["alone"], ["alone"]), ([], [])]
    tx = spark.createDataFrame(rows + rows[:30], "inputs array<string>, outputs array<string>")
    nodes = {a for ins, outs in rows for a in ins + outs if a is not None}
    pays = {(a, b) for ins, outs in rows for a in ins for b in outs if a and b and a != b}
    return tx, nodes, pays


def test_ranks_solve_their_equations(graph):
    tx, nodes, pays = graph
    payees = collections.Counter(a for a, _ in pays)
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        silent = sum(r for a, r in rank.items() if not payees[a])
        after = dict.fromkeys(nodes, (0.15 + 0.85 * silent) / len(nodes))
        for a, b in pays:
            after[b] += 0.85 * rank[a] / payees[a]
        rank = after
    got = {r.address: r["rank"] for r in payments.address_rank(tx).collect()}
    assert got == pytest.approx(rank, rel=5e-4)
    assert sum(got.values()) == pytest.approx(1)


def test_cores_are_what_removing_weak_addresses_leaves(graph):
    tx, nodes, pays = graph
    links = {a: set() for a in nodes}
    for a, b in pays:
        links[a].add(b)
        links[b].add(a)
    core, k = {}, 0
    while links:
        weak = [a for a in links if len(links[a]) <= k]
        k += not weak
        for a in weak:
            core[a] = k
            for b in links.pop(a):
                links[b].discard(a)
    assert {r.address: r.core for r in payments.payment_core(tx).collect()} == core
    assert core["d0"] == 6 and core["miner"] == 0 and core["hub"] < 60


def test_circles_of_three(graph):
    tx, nodes, pays = graph
    counts = collections.Counter()
    for a, b in pays:
        for c in nodes:
            if (b, c) in pays and (c, a) in pays:
                counts[a] += 1
    assert {r.address: r.triangles for r in payments.trading_triangles(tx).collect()} == counts
    assert counts["hub"]


def test_no_payments(spark):
    tx = spark.createDataFrame([([None], [None])], "inputs array<string>, outputs array<string>")
    assert payments.address_rank(tx).count() == 0
    assert payments.payment_core(tx).count() == 0
    assert payments.trading_triangles(tx).count() == 0


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    table = spark.range(10)
    for _ in range(5):
        table = write_round(table.join(table.select("id"), "id"))
    assert table.count() == 10
    assert table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000


def test_rounds_leave_out_addresses_that_pay_nobody(spark, monkeypatch):
    written = []
    monkeypatch.setattr(payments, "write_round", lambda df: written.append(write_round(df)) or written[-1])
    tx = spark.createDataFrame([(["a"], ["b"] + [f"s{i}" for i in range(50)]), (["b"], ["a"])],
                               "inputs array<string>, outputs array<string>")
    assert payments.address_rank(tx).count() == 52
    rounds = [t for t in written if "_before" in t.columns]
    assert rounds and all(t.count() == 2 for t in rounds)
