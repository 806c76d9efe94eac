"""Queries over an empty ledger: counts are 0, undefined averages NULL, nothing fails."""

import pytest

from chainlens.plans import queries
from chainlens.schemas import BLOCKS, TRANSACTIONS


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-ledger")
    spark.createDataFrame([], BLOCKS).write.parquet(str(folder / "chain_blocks.parquet"))
    spark.createDataFrame([], TRANSACTIONS).write.parquet(str(folder / "chain_tx.parquet"))
    spark.createDataFrame([], "path string, modification_time timestamp, length bigint, "
                              "content binary").write.parquet(str(folder / "block_files.parquet"))
    for name in ["block_lines", "tx_lines", "series_lines"]:
        spark.createDataFrame([], "file string, line string").write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def test_one_row_results(spark, empty):
    assert tuple(queries.ledger_overview(spark, empty).first()) == (0, 0)
    assert tuple(queries.address_totals(spark, empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(queries.avg_uses(spark, empty).first()) == (None, None)
    assert tuple(queries.address_use_statistics(spark, empty).first()) == (0, 0, None, None, None,
                                                                          None)
    assert tuple(queries.avg_time_between_reuse(spark, empty).first()) == (None,)
    assert tuple(queries.avg_time_before_first_spend(spark, empty).first()) == (None,)
    assert tuple(queries.approx_distinct_addresses(spark, empty).first()) == (0,)
    assert tuple(queries.transaction_growth_trend(spark, empty).first()) == (0, None, None, None)


def test_fixed_rows_and_empty_series(spark, empty):
    assert [(r.p, r.hold_s) for r in queries.approx_hold_time_quantiles(spark, empty).collect()] \
        == [(0.5, None), (0.9, None), (0.99, None)]
    checks = {r.check: r.violations for r in queries.ledger_integrity_report(spark, empty).collect()}
    assert len(checks) == 7 and set(checks.values()) == {0}
    for name in ["monthly_activity", "new_addresses_per_month", "address_growth_forecast",
                 "approx_top_addresses", "block_heights", "main_chain", "wallet_clusters",
                 "address_timeline", "reuse_gaps", "monthly_active_addresses"]:
        assert getattr(queries, name)(spark, empty).count() == 0, name


def test_empty_files_and_text(spark, empty):
    for name in ["split_block_records", "decode_transactions", "rejected_records",
                 "ingest_block_files", "import_transactions_text", "import_blocks_text",
                 "rejected_text_lines", "read_result_series", "distinct_imported_transactions"]:
        assert getattr(queries, name)(spark, empty).count() == 0, name
    assert tuple(queries.overview_from_text(spark, empty).first()) == (0, 0)
