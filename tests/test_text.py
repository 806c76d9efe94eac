"""Text exports: parsing rules, round trips, and a hand-checked ledger."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlens.operators import activity, addresses, events
from chainlens.plans import queries
from chainlens.sources import series, text
from compare import spark_rows

# A small ledger checked by hand: ties, repeats, NULLs, spend before receipt.
HAND_LEDGER = [
    "t1,b1,Sat Jan 31 23:00:00 UTC 2009,5000000000,134,true,null,A,5000000000",
    "t2,b1,Sat Jan 31 23:00:00 UTC 2009,300,258,false,E,B:null,200:100",
    "t3,b2,Sun Feb 01 01:00:00 UTC 2009,5000000000,258,false,A,C:C,3000000000:2000000000",
    "t4,b2,Sun Feb 01 01:00:00 UTC 2009,3000000000,225,false,C,D,3000000000",
    "t5,b3,Wed Apr 01 01:00:00 UTC 2009,2000000000,400,false,C:F,E:G,1500000000:500000000",
]


def _lines(spark, lines):
    return spark.createDataFrame([("f", line) for line in lines], "file string, line string")


@pytest.fixture(scope="module")
def hand_tx(spark):
    return text.import_transactions(_lines(spark, HAND_LEDGER)).drop("month")


def test_hand_ledger_profile(hand_tx):
    profile = {r.address: r for r in addresses.address_profile(events.address_events(hand_tx))
               .collect()}
    assert {a: r.use_count for a, r in profile.items()} == {
        "A": 2, "B": 1, "C": 4, "D": 1, "E": 2, "F": 1, "G": 1}
    assert profile["A"].span_s == 7200 and profile["A"].hold_s == 7200
    assert profile["C"].span_s == 5097600 and profile["C"].hold_s == 0
    assert profile["E"].span_s == 5104800 and profile["E"].hold_s is None
    strict = {r.address: r.hold_s for r in
              addresses.address_profile(events.address_events(hand_tx), same_time=False).collect()}
    assert strict["C"] == 5097600


def test_hand_ledger_statistics(hand_tx):
    ev = events.address_events(hand_tx)
    stats = addresses.address_use_statistics(ev).first()
    assert (stats.unique_addresses, stats.single_use) == (7, 4)
    assert stats.avg_uses == pytest.approx(12 / 7)
    assert stats.avg_uses_reused == pytest.approx(8 / 3)
    assert stats.avg_reuse_s == pytest.approx(2041920)
    assert stats.avg_hold_s == pytest.approx(3600)
    strict = addresses.address_use_statistics(ev, same_time=False).first()
    assert strict.avg_hold_s == pytest.approx(2552400)
    histogram = {r.use_count: r.addresses for r in addresses.use_count_distribution(ev).collect()}
    assert histogram == {1: 4, 2: 2, 4: 1}


def test_hand_ledger_months(spark, hand_tx):
    blocks = hand_tx.select("block_hash", "block_time").distinct()
    monthly = {r.month.isoformat(): (r.blocks, r.transactions, str(r.volume_btc))
               for r in activity.monthly_activity(blocks, hand_tx).collect()}
    assert monthly == {"2009-01-01": (1, 2, "50.00000300"), "2009-02-01": (1, 2, "80.00000000"),
                       "2009-04-01": (1, 1, "20.00000000")}
    first = addresses.address_first_seen(events.output_address_events(hand_tx))
    new = {r.month.isoformat(): r.new_addresses
           for r in activity.new_addresses_per_month(first).collect()}
    assert new == {"2009-01-01": 2, "2009-02-01": 2, "2009-04-01": 2}


def test_line_rules(spark):
    good = "h,b,Sat Mar 04 07:12:09 UTC 2017,10,200,false,x:null,y:z,4:6"
    lines = [
        good,
        good + "\r",
        "h, b,Sat Mar 04 01:12:09 CST 2017,10,200,false,x:null,y:z,4:6 ",
        "h,b,Sat Mar 04 07:12:09 UTC 2017,NaN,200,false,x,y,4",
        "h,b,Sat Mar 04 07:12:09 UTC 2017,1.5,200,false,x,y,4",
        "h,b,10,200,false,x,y,4",
        "h,b,Sat Mar 04 07:12:09 UTC 2017,10,200,maybe,x,y,4",
        "h,b,Sat Mar 04 07:12:09 UTC 2017,10,200,false,x,y:z,4",
        "h,b,Sat Feb 30 07:12:09 UTC 2017,10,200,false,x,y,4",
        "h,b,Sat Mar 04 07:12:09 UTC 2017,10,200,false,,,",
        "",
    ]
    parsed = text.parse_transaction_lines(_lines(spark, lines)).collect()
    valid = [r for r in parsed if r.reason is None]
    assert len(valid) == 4
    assert all(r.block_time == dt.datetime(2017, 3, 4, 7, 12, 9) for r in valid)
    assert valid[0].inputs == ["x", None] and valid[0].output_values == [4, 6]
    assert valid[-1].inputs == [] and valid[-1].outputs == []
    assert sum(r.reason is not None for r in parsed) == 7


def test_block_lines_keep_wrapped_work(spark):
    line = ("000000000000000002eec3b07facdb475a338ddf00b5d771ae687583319eae65,"
            "000000000000000000609b5f89c999e13e53577f45b333de3003dd6f764c44a0,"
            "2020b99ca4f1fe778d274ec12c95e69a0c9f0ff942badeeaffb5d22782e139f8,"
            "Wed Oct 26 01:20:39 UTC 2016,940796024229891532,536870912,2497")
    rows = text.import_blocks(_lines(spark, [line, line.replace("940796024229891532", "-5")]))
    assert [int(r.work) for r in rows.collect()] == [940796024229891532, -5]


def test_transaction_export_round_trip(spark, sf0001):
    tx = queries._tx(spark, sf0001)
    exported = text.transaction_lines(tx).select(F.lit("f").alias("file"), "line")
    back = text.import_transactions(exported).drop("month")
    assert spark_rows(back) == spark_rows(tx)


def test_block_export_writes_exact_work(spark, sf0001):
    blocks = queries._blocks(spark, sf0001)
    back = text.import_blocks(text.block_lines(blocks).select(F.lit("f").alias("file"), "line"))
    assert spark_rows(back.drop("month")) == spark_rows(blocks)


def test_result_series_lines(spark):
    lines = ["(month year,new_address_count)", "(03 2014,24389)", "", "(year-month,blocks)",
             "(2011-1,3,42,np.float64(2.5))", "2011-02,3,42,7.25"]
    df = spark.createDataFrame([("new_addresses.txt", lines[i]) if i < 3 else
                                ("monthly_activity.txt", lines[i]) for i in range(len(lines))],
                               "file string, line string")
    rows = sorted(series.read_result_series(df).collect(), key=lambda r: r.month)
    assert [(r.month.isoformat(), r.new_addresses, r.blocks, r.volume) for r in rows] == [
        ("2011-01-01", None, 3, 2.5), ("2011-02-01", None, 3, 7.25),
        ("2014-03-01", 24389, None, None)]


def test_report_lines(spark):
    row = spark.createDataFrame([(467890, 212204045)], "blocks bigint, transactions bigint")
    lines = [r.value for r in series.report_lines(row, series.OVERVIEW_LABELS).collect()]
    assert lines == ["Blocks: 467890", "Transactions: 212204045"]


def test_folder_round_trip_of_both_exports(spark, sf0001, tmp_path):
    from chainlens.plans import jobs
    tx = queries._tx(spark, sf0001)
    blocks = queries._blocks(spark, sf0001)
    out = str(tmp_path / "text")
    jobs.run_export_transactions(tx, out)
    jobs.run_export_blocks(blocks, out)
    # Legacy flat files sit beside the month folders; both layouts are read.
    (tmp_path / "text" / "transactions-2009-0-r-00000").write_text(
        "t9,b9,Sat Jan 03 18:15:05 UTC 2009,1,2,true,null,A,1\n")
    back = text.read_transactions_text(spark, out).drop("month")
    extra = text.import_transactions(_lines(spark, [
        "t9,b9,Sat Jan 03 18:15:05 UTC 2009,1,2,true,null,A,1"])).drop("month")
    assert spark_rows(back) == spark_rows(tx.unionByName(extra))
    assert spark_rows(text.read_blocks_text(spark, out).drop("month")) == spark_rows(blocks)


def test_known_address_events_drop_undecodable(spark, hand_tx):
    from chainlens.schemas import EVENTS
    slots = events.spend_events(hand_tx).unionByName(events.receive_events(hand_tx))
    assert [(f.name, f.dataType) for f in slots.schema] == [(f.name, f.dataType) for f in EVENTS]
    known = events.known_address_events(slots)
    assert known.filter("address is null").count() == 0
    assert spark_rows(known) == spark_rows(events.address_events(hand_tx))


def test_daylight_time_and_very_long_lines(spark):
    outputs = ":".join(f"1Made{i:030d}" for i in range(3000))  # made-up addresses
    values = ":".join("1" for _ in range(3000))
    lines = ["h1,b,Sat Jul 04 02:12:09 CDT 2015,3000,200,false,x," + outputs + "," + values,
             "h2,b,Sat Jan 03 18:15:05 UTC 2009,1,2,true,null,y,1"]
    assert len(lines[0]) > 64 * 1024
    rows = {r.tx_hash: r for r in text.import_transactions(_lines(spark, lines)).collect()}
    assert rows["h1"].block_time == dt.datetime(2015, 7, 4, 7, 12, 9)
    assert len(rows["h1"].outputs) == 3000 and rows["h1"].outputs[-1] == f"1Made{2999:030d}"
    back = text.transaction_lines(text.import_transactions(_lines(spark, lines)).drop("month"))
    exported = {line.split(",")[0]: line for line in (r.line for r in back.collect())}
    assert exported["h1"].split(",", 3)[2] == "Sat Jul 04 07:12:09 UTC 2015"
    assert exported["h1"].split(",")[7] == outputs


def test_invalid_lines_fail_or_go_to_the_quarantine(spark, tmp_path):
    # Made-up export folder with one broken line.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "transactions-2017-2-r-00000").write_text(
        "t1,b,Sat Mar 04 07:12:09 UTC 2017,5,100,false,A,B,5\nbroken line\n")
    folder, quarantine = str(tmp_path / "in"), str(tmp_path / "bad")
    with pytest.raises(Exception, match="invalid line in .*transactions-2017-2-r-00000"):
        text.read_transactions_text(spark, folder).collect()
    rows = text.read_transactions_text(spark, folder, quarantine).collect()
    assert [r.tx_hash for r in rows] == ["t1"]
    assert [r.line for r in spark.read.parquet(quarantine).collect()] == ["broken line"]
