"""A ledger where one address holds about a third of all address uses."""

import datetime as dt
import random

import pytest

from chainlens.operators.reference import reference_sql
from chainlens.plans import queries
from chainlens.schemas import BLOCKS, TRANSACTIONS

SQL = reference_sql()


@pytest.fixture(scope="module")
def hot_ledger(spark, tmp_path_factory):
    # Made-up ledger: "1Hot" is paid in every transaction and spends in many.
    rng = random.Random(3)
    start = dt.datetime(2016, 1, 1)
    rows = []
    for i in range(6000):
        when = start + dt.timedelta(minutes=10 * (i // 20))
        inputs = ["1Hot"] if rng.random() < 0.5 else [f"1In{rng.randrange(3000)}"]
        outputs = ["1Hot", f"1Out{rng.randrange(4000)}"]
        rows.append((f"t{i}", f"b{i // 20}", when, 3, 200, False, inputs, outputs, [1, 2]))
    folder = tmp_path_factory.mktemp("hot-ledger")
    spark.createDataFrame(rows, TRANSACTIONS).repartition(6).write.parquet(
        str(folder / "chain_tx.parquet"))
    spark.createDataFrame([], BLOCKS).write.parquet(str(folder / "chain_blocks.parquet"))
    return str(folder)


def test_hot_address_is_the_heavy_hitter(spark, hot_ledger):
    hitters = {r.address: r.est_uses for r in queries.approx_top_addresses(spark, hot_ledger)
               .collect()}
    exact = {r.address: r.use_count for r in queries.address_use_counts(spark, hot_ledger)
             .collect()}
    total = sum(exact.values())
    assert exact["1Hot"] > total / 3 * 0.9 and "1Hot" in hitters
    assert abs(hitters["1Hot"] - exact["1Hot"]) <= 0.001 * total
