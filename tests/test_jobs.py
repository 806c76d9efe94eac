"""End-to-end jobs write files in the published formats."""

import glob
import os
import re
from chainlens.plans import jobs, queries


def _lines(folder):
    files = [f for f in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    with open(files[0]) as handle:
        return handle.read().splitlines()


def test_overview_report_file(spark, sf0001, tmp_path):
    result = jobs.run_overview(queries._blocks(spark, sf0001), queries._tx(spark, sf0001),
                               str(tmp_path)).first()
    assert _lines(tmp_path / "overview") == [f"Blocks: {result.blocks}",
                                             f"Transactions: {result.transactions}"]


def test_new_address_series_file(spark, sf0001, tmp_path):
    rows = jobs.run_new_addresses(queries._tx(spark, sf0001), str(tmp_path)).collect()
    lines = _lines(tmp_path / "new_addresses")
    assert len(lines) == len(rows)
    assert all(re.fullmatch(r"\((0[1-9]|1[0-2]) \d{4},\d+\)", line) for line in lines)
    first = min(rows, key=lambda r: r.month)
    assert lines[0] == f"({first.month:%m %Y},{first.new_addresses})"


def test_address_use_files(spark, sf0001, tmp_path):
    stats = jobs.run_address_use(queries._tx(spark, sf0001), str(tmp_path)).first()
    report = _lines(tmp_path / "address_use_stats")
    assert report[0] == f"Unique Addresses: {stats.unique_addresses}"
    assert report[1] == f"Single Use Addresses: {stats.single_use}"
    assert report[2].startswith("Avg Times Address Used: ")
    assert report[3].startswith("Avg Times Address Used (omitting single use addresses): ")
    assert report[4].startswith("Avg Time Between Address Reuse: ") and report[4].endswith("s")
    assert report[5].startswith("Avg Time Before First Spend: ") and report[5].endswith("s")
    histogram = [tuple(map(int, re.fullmatch(r"\((\d+),(\d+)\)", line).groups()))
                 for line in _lines(tmp_path / "address_use")]
    assert [h[0] for h in histogram] == sorted(h[0] for h in histogram)
    assert sum(h[1] for h in histogram) == stats.unique_addresses


def test_monthly_activity_series_styles(spark, sf0001, tmp_path):
    from chainlens.sources import series
    monthly = queries.monthly_activity(spark, sf0001)
    first = monthly.orderBy("month").first()
    series.write_monthly_activity_series(monthly, str(tmp_path / "tuples"))
    series.write_monthly_activity_series(monthly, str(tmp_path / "plain"), tuples=False)
    key = f"{first.month.year}-{first.month.month}"
    body = f"{key},{first.blocks},{first.transactions},{first.volume_btc}"
    assert _lines(tmp_path / "tuples")[0] == f"({body})"
    assert _lines(tmp_path / "plain")[0] == body
    assert len(_lines(tmp_path / "plain")) == monthly.count()


def test_ingest_writes_rejected_records_and_the_monthly_series(spark, sf0001, tmp_path):
    monthly = jobs.run_ingest(queries.read_block_files(spark, sf0001), str(tmp_path)).collect()
    want = queries.rejected_records(spark, sf0001).count()
    assert want == spark.read.parquet(str(tmp_path / "rejected")).count()
    assert len(_lines(tmp_path / "activity-by-month")) == len(monthly)


def test_addresses_of_decoded_inputs_and_outputs_follow_their_transactions(spark, sf0001):
    txs = queries.decode_transactions(spark, sf0001).collect()
    inputs = queries.input_addresses(spark, sf0001).collect()
    outputs = queries.output_addresses(spark, sf0001).collect()
    assert sorted((r.tx_hash, r.block_hash, r.input_index, str(r.address)) for r in inputs) == sorted(
        (t.tx_hash, t.block_hash, i, str(a)) for t in txs for i, a in enumerate(t.inputs))
    assert sorted((r.tx_hash, r.block_hash, r.output_index, str(r.address), r.value_sat)
                  for r in outputs) == sorted(
        (t.tx_hash, t.block_hash, i, str(a), v) for t in txs
        for i, (a, v) in enumerate(zip(t.outputs, t.output_values)))


def test_export_check_counts_every_line(spark, sf0001, tmp_path):
    checked = queries.text_export_check(spark, sf0001).collect()
    assert sum(r.lines for r in checked) == sum(
        queries.read_lines(spark, sf0001, name).count() for name in ("block_lines", "tx_lines"))
    assert sum(r.invalid_lines for r in checked) == queries.rejected_text_lines(spark, sf0001).count()
    assert all(r.valid_lines + r.invalid_lines == r.lines for r in checked)
