"""Decoding raw block files into block and transaction tables.

Input is a table of whole files ``(path, content, ...)``: the ``binaryFile``
source over a folder of ``blk*.dat`` files (one task per file), or a stored
table of files. Two Arrow-batched Python steps do the byte work, everything
after them is DataFrame code:

1. :func:`block_records` frames each file into records (one row each).
2. :func:`decode_records` decodes each record into its header fields and a
   nested list of transactions, or a rejection reason.

:func:`decode_block_files` runs both steps in one pass over each file, so the
block bytes cross from the JVM to Python once.

Tables, addresses and monthly activity are then plain projections and
explodes of the decoded rows. Input batches are cut by Spark at
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MiB by default), so a large
file arrives alone in its batch; output batches are flushed at a bounded number
of records or bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import codec
from chainlens.functions.columns import merkle_root, month_start, sum_satoshis, to_btc
from chainlens.session import ship_package

_SAT_SUM = "decimal(30,0)"
BLOCK_FILE_NAME_SQL = r"(^|/)blk[^/]*\.dat$"
# Output batches are flushed at whichever comes first. Decoded transactions take
# some twenty times the memory of their bytes until then.
BATCH_ROWS = 512
BATCH_BYTES = 2 * 1024 * 1024

RECORD_SCHEMA = "path string, offset bigint, length bigint, payload binary, complete boolean"
_RECORD_ARROW = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                           ("payload", pa.binary()), ("complete", pa.bool_())])

TX_STRUCT = ("struct<tx_hash:string, value_sat:bigint, size_bytes:int, is_coinbase:boolean, "
             "inputs:array<string>, outputs:array<string>, output_values:array<bigint>, "
             "spent:array<struct<tx_hash:string, output_index:bigint>>>")
DECODED_SCHEMA = (f"path string, offset bigint, block_hash string, prev_hash string, "
                  f"merkle_root string, block_seconds bigint, bits bigint, work decimal(38,0), "
                  f"version bigint, tx_count int, txs array<{TX_STRUCT}>, reason string")
_TX_ARROW = pa.struct([("tx_hash", pa.string()), ("value_sat", pa.int64()),
                       ("size_bytes", pa.int32()), ("is_coinbase", pa.bool_()),
                       ("inputs", pa.list_(pa.string())), ("outputs", pa.list_(pa.string())),
                       ("output_values", pa.list_(pa.int64())),
                       ("spent", pa.list_(pa.struct([("tx_hash", pa.string()), ("output_index", pa.int64())])))])
_DECODED_ARROW = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("block_hash", pa.string()),
    ("prev_hash", pa.string()), ("merkle_root", pa.string()), ("block_seconds", pa.int64()),
    ("bits", pa.int64()), ("work", pa.decimal128(38, 0)), ("version", pa.int64()),
    ("tx_count", pa.int32()), ("txs", pa.list_(_TX_ARROW)), ("reason", pa.string())])


def one_file_per_task(files: DataFrame, path: str) -> DataFrame:
    """Copy the block files to a table at ``path`` that keeps each in a part of its own.

    A stored table packs many files into one row group, which a single task has
    to read and decode. From the copy each file gets a task, and only small ones
    share it. The ``binaryFile`` source reads a folder of block files that way already.
    """
    block_file_rows(files).write.option("maxRecordsPerFile", 1).parquet(path)
    return files.sparkSession.read.schema("path string, content binary").parquet(path)


def block_file_rows(files: DataFrame) -> DataFrame:
    """Keep files named ``blk*.dat``.

    Files are decoded by the task that reads them, so their contents are never
    shuffled.
    """
    return files.filter(F.col("path").rlike(BLOCK_FILE_NAME_SQL)).select("path", "content")


def _frame_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            for offset, length, complete in codec.scan_records(content):
                payload = content[offset + 8:offset + 8 + length] if complete else None
                rows.append({"path": path, "offset": offset, "length": length,
                             "payload": payload, "complete": complete})
                size += length if complete else 0
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)


def block_records(files: DataFrame) -> DataFrame:
    """(path, offset, length, payload, complete) for every framed record of every blk file.

    Incomplete records (declared length past the end of the file) have a NULL payload.
    """
    ship_package(files.sparkSession)
    return block_file_rows(files).mapInArrow(_frame_files, RECORD_SCHEMA)


def split_block_records(files: DataFrame) -> DataFrame:
    """(path, offset, length, payload): one row per complete framed record."""
    return block_records(files).filter("complete").drop("complete")


def _decoded_row(path: str, offset: int, length: int, payload, complete: bool,
                 allow_witness: bool, with_txs: bool = True) -> dict:
    """One decoded-record row: header fields and transactions, or a rejection reason."""
    row = {"path": path, "offset": offset}
    if not complete:
        row["reason"] = "record runs past the end of the file"
        return row
    try:
        block = codec.parse_block(payload, allow_witness, with_txs)
    except codec.DecodeError as err:
        row["reason"] = str(err)
        return row
    row.update(block_hash=block["block_hash"], prev_hash=block["prev_hash"],
               merkle_root=block["merkle_root"], block_seconds=block["block_time"],
               bits=block["bits"], work=codec.work_decimal(block["bits"]),
               version=block["version"], tx_count=block["tx_count"], txs=block["txs"])
    return row


def _decoder(allow_witness: bool):
    """Decode batches of framed records."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for record in batch.to_pylist():
                rows.append(_decoded_row(record["path"], record["offset"], record["length"],
                                         record["payload"], record["complete"], allow_witness))
                size += record["length"] if record["complete"] else 0
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=_DECODED_ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_DECODED_ARROW)
    return decode


def _file_decoder(allow_witness: bool, with_txs: bool):
    """Frame and decode whole files in one pass, so payload bytes cross to Python once."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                # A view of the batch: large files are not copied.
                view = memoryview(contents[i].as_buffer() or b"").cast("B")
                for offset, length, complete in codec.scan_records(view):
                    payload = view[offset + 8:offset + 8 + length] if complete else None
                    rows.append(_decoded_row(path, offset, length, payload, complete,
                                             allow_witness, with_txs))
                    size += length if complete else 0
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_DECODED_ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_DECODED_ARROW)
    return decode


def decode_records(records: DataFrame, allow_witness: bool = False) -> DataFrame:
    """Decode framed records: block fields and nested transactions, or a rejection reason."""
    ship_package(records.sparkSession)
    decoded = records.mapInArrow(_decoder(allow_witness), DECODED_SCHEMA)
    return decoded.withColumn("block_time", F.timestamp_seconds("block_seconds"))


def decode_block_files(files: DataFrame, allow_witness: bool = False,
                       with_txs: bool = True) -> DataFrame:
    """Frame and decode all blk files; one row per record found (decoded or rejected).

    Without ``with_txs`` the transactions are only checked for their structure:
    ``txs`` is NULL, and no transaction ids or addresses are computed.
    """
    ship_package(files.sparkSession)
    decoded = block_file_rows(files).mapInArrow(_file_decoder(allow_witness, with_txs),
                                                DECODED_SCHEMA)
    return decoded.withColumn("block_time", F.timestamp_seconds("block_seconds"))


def decoded_blocks(decoded: DataFrame) -> DataFrame:
    """(path, offset, block_hash, prev_hash, merkle_root, block_time, work, version, tx_count)."""
    return (decoded.filter(F.col("reason").isNull())
            .select("path", "offset", "block_hash", "prev_hash", "merkle_root", "block_time",
                    "work", "version", "tx_count"))


def decoded_block_work(decoded: DataFrame) -> DataFrame:
    """(path, offset, block_hash, work) of each decodable block."""
    return decoded.filter(F.col("reason").isNull()).select("path", "offset", "block_hash", "work")


def decoded_transactions(decoded: DataFrame) -> DataFrame:
    """The transaction table of the decoded blocks, in the ledger's column order."""
    return (decoded.filter(F.col("reason").isNull())
            .select("block_hash", "block_time", F.explode("txs").alias("tx"))
            .select("tx.tx_hash", "block_hash", "block_time", "tx.value_sat", "tx.size_bytes",
                    "tx.is_coinbase", "tx.inputs", "tx.outputs", "tx.output_values"))


def decoded_inputs(decoded: DataFrame) -> DataFrame:
    """(tx_hash, block_hash, input_index, address): one row per input."""
    txs = (decoded.filter(F.col("reason").isNull())
           .select("block_hash", F.explode("txs").alias("tx")))
    return (txs.select("tx.tx_hash", "block_hash", F.posexplode("tx.inputs").alias("i", "address"))
            .select("tx_hash", "block_hash", F.col("i").cast("int").alias("input_index"),
                    "address"))


def decoded_outputs(decoded: DataFrame) -> DataFrame:
    """(tx_hash, block_hash, output_index, address, value_sat): one row per output."""
    txs = (decoded.filter(F.col("reason").isNull())
           .select("block_hash", F.explode("txs").alias("tx")))
    pairs = F.arrays_zip(F.col("tx.outputs").alias("address"),
                         F.col("tx.output_values").alias("value_sat"))
    return (txs.select("tx.tx_hash", "block_hash", F.posexplode(pairs).alias("i", "o"))
            .select("tx_hash", "block_hash", F.col("i").cast("int").alias("output_index"),
                    "o.address", "o.value_sat"))


def coin_inputs(decoded: DataFrame) -> DataFrame:
    """(tx_hash, input_index, block_time, prev_tx_hash, prev_index): the output that each input spends.

    Inputs of new coins spend none and have no row.
    """
    txs = decoded.filter(F.col("reason").isNull()).select("block_time", F.explode("txs").alias("tx"))
    return (txs.select("tx.tx_hash", "block_time", F.posexplode("tx.spent").alias("i", "s"))
            .filter(F.col("s").isNotNull())
            .select("tx_hash", F.col("i").cast("bigint").alias("input_index"), "block_time",
                    F.col("s.tx_hash").alias("prev_tx_hash"), F.col("s.output_index").alias("prev_index")))


def coin_outputs(decoded: DataFrame) -> DataFrame:
    """(tx_hash, output_index, block_time, is_coinbase, address, value_sat): one row per output."""
    txs = decoded.filter(F.col("reason").isNull()).select("block_time", F.explode("txs").alias("tx"))
    pairs = F.arrays_zip(F.col("tx.outputs").alias("address"), F.col("tx.output_values").alias("value_sat"))
    return (txs.select("tx.tx_hash", "block_time", "tx.is_coinbase", F.posexplode(pairs).alias("i", "o"))
            .select("tx_hash", F.col("i").cast("bigint").alias("output_index"), "block_time", "is_coinbase",
                    "o.address", "o.value_sat"))


def rejected_records(decoded: DataFrame) -> DataFrame:
    """(path, offset, reason) of records that could not be decoded."""
    return decoded.filter(F.col("reason").isNotNull()).select("path", "offset", "reason")


def merkle_root_check(decoded: DataFrame) -> DataFrame:
    """(path, offset, block_hash, header_root, computed_root, intact): whether the transactions are those of the header.

    An altered, missing or moved transaction changes the root computed from
    them. A block without transactions has none and is not intact.
    """
    return (decoded.filter(F.col("reason").isNull())
            .select("path", "offset", "block_hash", F.col("merkle_root").alias("header_root"),
                    merkle_root(F.col("txs.tx_hash")).alias("computed_root"))
            .withColumn("intact", F.coalesce(F.col("header_root") == F.col("computed_root"), F.lit(False))))


def decoded_monthly_activity(decoded: DataFrame) -> DataFrame:
    """(month, blocks, transactions, volume_btc) of the decoded blocks, by header time."""
    per_block = (decoded.filter(F.col("reason").isNull())
                 .select(month_start(F.col("block_time")).alias("month"),
                         F.size("txs").alias("_n"),
                         F.aggregate("txs", F.lit(0).cast(_SAT_SUM),
                             lambda acc, t: (acc + t["value_sat"].cast(_SAT_SUM)).cast(_SAT_SUM)
                             ).alias("_sat")))
    return (per_block.groupBy("month")
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.sum("_n").cast("bigint").alias("transactions"),
                 sum_satoshis(F.col("_sat")).alias("_sat"))
            .select("month", "blocks", "transactions", to_btc(F.col("_sat")).alias("volume_btc")))
