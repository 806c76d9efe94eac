"""Laws that tie the queries together, and independence from time zone and partitioning."""

import pytest
from pyspark.sql import functions as F

from chainlens.operators import activity, addresses, events
from chainlens.plans import queries
from compare import spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_histogram_and_new_address_laws(spark, folder):
    totals = queries.address_totals(spark, folder).first()
    dist = queries.use_count_distribution(spark, folder).collect()
    assert sum(r.use_count * r.addresses for r in dist) == totals.total_uses
    assert sum(r.addresses for r in dist) == totals.unique_addresses
    outputs = (queries._tx(spark, folder).select(F.explode("outputs").alias("a"))
               .filter("a is not null").distinct().count())
    assert sum(r.new_addresses for r in queries.new_addresses_per_month(spark, folder).collect()) \
        == outputs
    cumulative = queries.cumulative_new_addresses(spark, folder).orderBy("month").collect()
    assert cumulative[-1].total_addresses == outputs


def test_monthly_sums_equal_overview(spark, folder):
    overview = queries.ledger_overview(spark, folder).first()
    monthly = queries.monthly_activity(spark, folder).collect()
    assert sum(r.blocks for r in monthly) == overview.blocks
    assert sum(r.transactions for r in monthly) == overview.transactions
    cumulative = queries.cumulative_activity(spark, folder).orderBy("month").collect()
    assert cumulative[-1].cum_transactions == overview.transactions


def test_average_reuse_time_is_the_mean_gap(spark, folder):
    gaps = queries.reuse_gaps(spark, folder).agg(F.avg("gap_s")).first()[0]
    assert queries.avg_time_between_reuse(spark, folder).first()[0] == pytest.approx(gaps)
    spans = {r.address: r.span_s for r in queries.address_reuse_span(spark, folder).collect()}
    per_address = queries.reuse_gaps(spark, folder).groupBy("address").agg(F.sum("gap_s")).collect()
    assert {r[0]: r[1] for r in per_address} == spans


def test_timeline_numbers_every_event_once(spark, folder):
    timeline = queries.address_timeline(spark, folder)
    counts = {r.address: r.use_count for r in queries.address_use_counts(spark, folder).collect()}
    check = timeline.groupBy("address").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"),
                                            F.max("seq").alias("hi"),
                                            F.countDistinct("seq").alias("d")).collect()
    assert all(r.lo == 1 and r.hi == r.n == r.d == counts[r.address] for r in check)


def test_results_do_not_depend_on_session_time_zone(spark, folder):
    expected = spark_rows(queries.monthly_activity(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert spark_rows(queries.monthly_activity(spark, folder)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_results_do_not_depend_on_partitioning(spark, folder):
    tx = queries._tx(spark, folder)
    ev = events.address_events(tx)
    spread = events.address_events(tx.repartition(13))
    assert spark_rows(addresses.address_use_statistics(spread)) == spark_rows(
        addresses.address_use_statistics(ev))
    blocks = queries._blocks(spark, folder)
    assert spark_rows(activity.monthly_activity(blocks.repartition(5), tx.repartition(7))) == \
        spark_rows(activity.monthly_activity(blocks, tx))
