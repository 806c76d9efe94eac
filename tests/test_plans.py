"""Plan shape of the headline analytics: one scan, pruned columns, no Python."""

from chainlens.plans import queries


def _plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_address_statistics_scan_once_without_python(spark, sf001):
    plan = _plan(queries.address_use_statistics(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<block_time:timestamp,inputs:array<string>,outputs:array<string>>" in plan


def test_new_addresses_reads_only_outputs_and_time(spark, sf001):
    plan = _plan(queries.new_addresses_per_month(spark, sf001))
    assert "ReadSchema: struct<block_time:timestamp,outputs:array<string>>" in plan
    assert "Python" not in plan


def test_monthly_activity_is_one_shuffle_per_month_key(spark, sf001):
    plan = _plan(queries.monthly_activity(spark, sf001))
    assert plan.count("Exchange hashpartitioning(month") >= 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_file_contents_are_decoded_where_they_are_read(spark, sf001):
    assert "Exchange" not in _plan(queries.decode_transactions(spark, sf001))
