"""Taint of made-up coins, and of those in the tables, against passing it on step by step."""

import collections
import random

import pytest

from chainlens.operators import tracing
from chainlens.session import write_round


def plain_taint(outputs, inputs):
    values = {(r.tx_hash, r.output_index): r.value_sat for r in outputs}
    spenders, takes = collections.defaultdict(set), collections.defaultdict(set)
    for r in inputs:
        spenders[r.prev_tx_hash, r.prev_index].add(r.tx_hash)
        takes[r.tx_hash].add((r.prev_tx_hash, r.prev_index))
    sources = {t for names in spenders.values() if len(names) > 1 for t in names}
    taint = collections.defaultdict(float, dict.fromkeys(sources, 1.0))
    for _ in range(400):
        for tx in takes.keys() - sources:
            total = sum(values.get(c, 0) for c in takes[tx])
            if total:
                taint[tx] = sum(values.get(c, 0) * taint[c[0]] for c in takes[tx]) / total
    return {key: taint[key[0]] for key in values}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taint_of_the_coin_tables(spark, data_root, folder):
    outputs, inputs = (spark.read.parquet(f"{data_root}/{folder}/coin_{name}.parquet") for name in ("outputs", "inputs"))
    got = {(r.tx_hash, r.output_index): r.taint for r in tracing.coin_taint(outputs, inputs).collect()}
    want = plain_taint(outputs.collect(), inputs.collect())
    assert got == pytest.approx(want, abs=1e-12)
    assert 0 < sum(0 < t < 1 for t in got.values())


@pytest.mark.parametrize("small", [8, tracing.SMALL_SYSTEM])
def test_circles_and_long_chains_are_solved_in_rounds_or_at_once(spark, small):
    rng = random.Random(2)
    terms = [(f"n{i}", f"n{i - 1}", 0.9) for i in range(1, 14)] + [("n0", None, 1.0)]
    terms += [("x", "y", 0.5), ("y", "x", 0.5), ("x", "n3", 0.5), ("y", None, 0.25), ("p", "q", 1.0), ("q", "p", 1.0)]
    terms += [(f"m{i}", f"m{rng.randrange(i)}", 0.3) for i in range(1, 12) for _ in range(3)] + [("m0", "n5", 1.0)]
    values = collections.defaultdict(float)
    for _ in range(300):
        after = collections.defaultdict(float)
        for node, of, share in terms:
            after[node] += share * (values[of] if of else 1.0)
        values = after
    table = spark.createDataFrame(terms, "node string, of string, share double")
    got = {r.node: r.value for r in tracing.solved_shares(table, small).collect()}
    assert {n: got.get(n, 0.0) for n in values} == pytest.approx(values, abs=1e-12)
    assert got.get("p", 0.0) == 0


def test_hops_go_round_a_circle_once(spark):
    rows = [("a", "z", 0), ("b", "z", 0), ("c", "a", 0), ("d", "c", 0), ("a", "d", 5), ("e", "d", 1), ("e", "b", 0), ("u", "v", 0)]
    inputs = spark.createDataFrame(rows + rows[:3], "tx_hash string, prev_tx_hash string, prev_index bigint")
    assert dict(tracing.trace_double_spends(inputs).collect()) == {"a": 0, "b": 0, "c": 1, "e": 1, "d": 2}
    assert tracing.trace_double_spends(inputs.filter("tx_hash = 'u'")).count() == 0


def test_a_dense_ledger_takes_as_many_rounds_as_stretches_of_time(spark, monkeypatch):
    """Made-up payments, each from three of the last forty: far more steps than stretches."""
    rng, written = random.Random(3), []
    monkeypatch.setattr(tracing, "write_round", lambda df: written.append(df) or write_round(df))
    terms = [(f"{rng.random()}-{i}", i) for i in range(1200)]
    names = [name for name, _ in terms]
    rows = [(names[i], names[j], 0.3, i) for i in range(1, 1200) for j in rng.sample(range(max(0, i - 40), i), min(i, 3))]
    rows.append((names[0], None, 1.0, 0))
    want = dict.fromkeys(names, 0.0)
    for node, of, share, _ in sorted(rows, key=lambda r: r[3]):
        want[node] += share * (want[of] if of else 1.0)
    table = spark.createDataFrame(rows, "node string, of string, share double, at int")
    assert {r.node: r.value for r in tracing.solved_shares(table, 1000).collect()} == pytest.approx(want, abs=1e-12)
    assert len(written) <= 3 + 4 + 1


def test_a_round_takes_several_steps_and_writes_ids_alone(spark, monkeypatch):
    written = []
    monkeypatch.setattr(tracing, "write_round", lambda df: written.append(df.columns) or write_round(df))
    rows = [("t0", "z", 0), ("u", "z", 0)] + [(f"t{i}", f"t{i - 1}", 0) for i in range(1, 11)] + [("t9", "t3", 1)]
    inputs = spark.createDataFrame(rows, "tx_hash string, prev_tx_hash string, prev_index bigint")
    want = {"u": 0} | {f"t{i}": i for i in range(9)} | {"t9": 4, "t10": 5}
    assert dict(tracing.trace_double_spends(inputs).collect()) == want
    assert written[3:] == [["id", "hops"]] * 3
