"""Look-ups read the folders of the addresses they ask for, and no other."""

import datetime as dt

from chainlens.sources import lookup


def test_a_lookup_reads_few_folders(spark, tmp_path):
    at = dt.datetime(2016, 5, 1)
    outputs = spark.createDataFrame([(f"t{i}", 0, at, False, f"a{i % 300}", i) for i in range(3000)],
                                    "tx_hash string, output_index bigint, block_time timestamp, "
                                    "is_coinbase boolean, address string, value_sat bigint")
    inputs = spark.createDataFrame([("s", i, at, f"t{i}", 0) for i in range(10)] + [("r", 0, at, "t7", 0)],
                                   "tx_hash string, input_index bigint, block_time timestamp, "
                                   "prev_tx_hash string, prev_index bigint")
    path, wanted = str(tmp_path / "histories"), str(tmp_path / "wanted")
    lookup.write_histories(lookup.address_histories(outputs, inputs), path, folders=64)
    spark.createDataFrame([("a7",), ("a7",), ("unknown",)], "address string").write.parquet(wanted)
    found = lookup.address_lookup(spark, path, spark.read.parquet(wanted), folders=64)
    rows = sorted((r.tx_hash, r.received_sat, r.spent_sat) for r in found.collect())
    assert rows == sorted([(f"t{i}", i, 0) for i in range(7, 3000, 300)] + [("s", 0, 7), ("r", 0, 7)])

    # Files that nobody may read, spoilt for the test: all in folders without a wanted address.
    needed = {f"folder={r.folder}" for r in spark.read.parquet(path).filter("address = 'a7'").select("folder").collect()}
    others = [file for file in (tmp_path / "histories").glob("folder=*/*.parquet") if file.parent.name not in needed]
    for file in others:
        file.write_bytes(b"spoilt")
    spark.createDataFrame([("a7",)], "address string").write.parquet(wanted + "-again")
    again = lookup.address_lookup(spark, path, spark.read.parquet(wanted + "-again"), folders=64)
    assert len(others) > 40 and again.count() == len(rows)
