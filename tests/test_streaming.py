"""Streaming statistics equal the batch statistics, whatever order rows arrive in."""

import datetime as dt

import pytest
from chainlens.operators import activity, addresses, events
from chainlens.schemas import BLOCKS, LINES, TRANSACTIONS
from chainlens.streaming import ledger_streams as streams
from compare import spark_rows


def _tx(rows):
    base = dt.datetime(2015, 1, 1)
    return [(f"t{i}", "b", base + dt.timedelta(seconds=sec), 1, 100, False, inputs, outputs,
             [1] * len(outputs)) for i, (sec, inputs, outputs) in enumerate(rows)]


def _arriving(spark, folder):
    return streams.arriving_rows(spark, folder, TRANSACTIONS, files_per_batch=1)


def test_late_receipts_update_statistics(spark, tmp_path):
    # Made-up arrivals: X spends before any receipt is seen, then an earlier receipt
    # arrives; Y's first receipt moves earlier, so its earlier spend starts to count.
    files = [
        _tx([(100, ["X"], ["Z"]), (200, [], ["Y"]), (150, ["Y"], ["Z"])]),
        _tx([(50, [], ["X"]), (300, ["Z", "Z"], ["W"])]),
        _tx([(100, [], ["Y"]), (100, ["W"], [None])]),
    ]
    landing = str(tmp_path / "in")
    for rows in files:
        spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.mode("append").parquet(landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.run_address_use_statistics(_arriving(spark, landing), ckpt, out)
    streamed = streams.address_use_statistics_result(spark, out)
    everything = spark.createDataFrame([r for rows in files for r in rows], TRANSACTIONS)
    batch = addresses.address_use_statistics(events.address_events(everything))
    assert spark_rows(streamed) == spark_rows(batch)
    assert streamed.first().avg_hold_s == batch.first().avg_hold_s


def test_continuous_mode_keeps_up_with_arriving_files(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = _tx([(10, [], ["A"]), (20, ["A"], ["B"])])
    spark.createDataFrame(first, TRANSACTIONS).coalesce(1).write.parquet(landing)
    query = streams.run_address_use_counts(_arriving(spark, landing), ckpt, out,
                                           every="1 second")
    try:
        query.processAllAvailable()
        second = _tx([(30, ["B"], ["A", "C"])])
        spark.createDataFrame(second, TRANSACTIONS).coalesce(1).write.mode("append").parquet(
            landing)
        query.processAllAvailable()
    finally:
        query.stop()
    counts = {r.address: r.use_count for r in streams.address_use_counts_result(spark, out)
              .collect()}
    assert counts == {"A": 3, "B": 2, "C": 1}


def test_text_import_resumes_and_names_the_file_of_bad_lines(spark, tmp_path):
    # Made-up export lines, one of them broken, in files that arrive between two runs.
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    good = "t{},b,Sat Mar 04 07:12:09 UTC 2017,5,100,false,A,B,5"
    for batch, line in enumerate([good.format(1), "broken\r", good.format(2)]):
        (spark.createDataFrame([(f"export-{batch}", line)], LINES).coalesce(1)
         .write.mode("append").parquet(landing))
        lines = streams.arriving_rows(spark, landing, LINES, files_per_batch=1)
        streams.run_import_transactions_text(lines, ckpt, out)
    assert sorted(r.tx_hash for r in streams.imported_transactions_result(spark, out).collect()) == [
        "t1", "t2"]
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [(r.file, r.line, r.reason) for r in rejected] == [
        ("export-1", "broken\r", "expected 9 fields")]


# Made-up files of transactions that arrive before and after a stop.
BEFORE = [_tx([(100, ["X"], ["Z"]), (200, [], ["Y"])]), _tx([(50, [], ["X"]), (300, ["Z", "Z"], ["W"])])]
AFTER = [_tx([(40, [], ["Y", "V"]), (100, ["W"], [None])]), _tx([(5_000_000, ["V", "Y"], ["X"])])]
TX_STREAMS = {
    "new addresses": (streams.run_new_addresses, streams.new_addresses_result,
                      lambda tx: activity.new_addresses_per_month(addresses.address_first_seen(events.output_address_events(tx)))),
    "use counts": (streams.run_address_use_counts, streams.address_use_counts_result,
                   lambda tx: addresses.address_use_counts(events.address_events(tx))),
    "use statistics": (streams.run_address_use_statistics, streams.address_use_statistics_result,
                       lambda tx: addresses.address_use_statistics(events.address_events(tx))),
}


def _land(spark, folder, files, schema):
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", TX_STREAMS)
def test_a_restart_loses_and_repeats_nothing(spark, tmp_path, name):
    run, result, batch = TX_STREAMS[name]
    landing, out, progress = (str(tmp_path / folder) for folder in ("in", "out", "progress"))
    for files in (BEFORE, AFTER, []):
        _land(spark, landing, files, TRANSACTIONS)
        run(_arriving(spark, landing), progress, out)
    assert spark_rows(result(spark, out)) == spark_rows(batch(spark.read.schema(TRANSACTIONS).parquet(landing)))


def test_monthly_activity_goes_on_after_a_restart(spark, tmp_path):
    tx_in, blocks_in, out, progress = (str(tmp_path / folder) for folder in ("tx", "blocks", "out", "progress"))
    for number, files in enumerate((BEFORE, AFTER, [])):
        _land(spark, tx_in, files, TRANSACTIONS)
        _land(spark, blocks_in, [[(f"b{number}", "p", "m", dt.datetime(2015, 1 + number, 1), None, 1, 1)]][:len(files)], BLOCKS)
        blocks = streams.arriving_rows(spark, blocks_in, BLOCKS, files_per_batch=1)
        streams.run_monthly_activity(blocks, _arriving(spark, tx_in), progress, out)
    want = activity.monthly_activity(spark.read.schema(BLOCKS).parquet(blocks_in), spark.read.schema(TRANSACTIONS).parquet(tx_in))
    assert spark_rows(streams.monthly_activity_result(spark, out)) == spark_rows(want)


def test_results_read_only_what_came_after_the_last_snapshot(spark, tmp_path, monkeypatch):
    # Made-up arrivals, one file a batch; the stream stops and goes on between them.
    monkeypatch.setattr(streams, "BATCHES_PER_SNAPSHOT", 2)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for n in range(5):
        (spark.createDataFrame(_tx([(n, ["A"], [f"B{n}", "C" if n == 0 else "D"])]), TRANSACTIONS).coalesce(1)
         .write.mode("append").parquet(landing))
        streams.run_address_use_counts(_arriving(spark, landing), ckpt, out)
    result = streams.address_use_counts_result(spark, out)
    assert dict(result.collect()) == {"A": 5, "C": 1, "D": 4, **{f"B{n}": 1 for n in range(5)}}
    # The state is changed behind the stream's back: batches up to the snapshot are no longer looked at.
    changed = spark.createDataFrame([("A", 99)], "address string, use_count bigint")
    streams._write_batch(changed, f"{out}/use_counts", 1)
    assert dict(streams.address_use_counts_result(spark, out).collect())["A"] == 5
    streams._write_batch(changed, f"{out}/use_counts", 4)
    assert dict(streams.address_use_counts_result(spark, out).collect())["A"] == 99


def test_address_statistics_keep_their_state_without_python(spark, tmp_path, capsys):
    landing, out, progress = (str(tmp_path / folder) for folder in ("in", "out", "progress"))
    _land(spark, landing, BEFORE, TRANSACTIONS)
    query = streams.run_address_use_statistics(_arriving(spark, landing), progress, out, every="1 second")
    try:
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan


def test_address_statistics_of_a_stream_without_rows(spark, tmp_path):
    landing, out, progress = (str(tmp_path / folder) for folder in ("in", "out", "progress"))
    _land(spark, landing, [[]], TRANSACTIONS)
    streams.run_address_use_statistics(_arriving(spark, landing), progress, out)
    row = streams.address_use_statistics_result(spark, out).first()
    assert (row.unique_addresses, row.single_use, row.avg_uses, row.avg_hold_s) == (0, 0, None, None)
