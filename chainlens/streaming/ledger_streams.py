"""Structured Streaming versions of the ingest and the ledger statistics.

Every job takes streaming DataFrames: ledger tables that grow by whole Parquet
files (:func:`arriving_rows`), text exports (:func:`arriving_lines`) or raw block
files (:func:`arriving_block_files`). It keeps its progress and state in a
checkpoint folder, and writes through ``foreachBatch`` into tables whose partitions are
named by the micro-batch id. A batch that is retried after a failure
overwrites its own partitions, so a restart neither loses nor repeats rows;
the file source's checkpoint makes sure each arriving file belongs to exactly
one committed batch.

Aggregating jobs keep their running state in Spark's state store and emit
the rows that changed in each batch (update mode) to a *changelog* table.
The current result is the latest row per key across the changelog, which
:func:`latest` reads. No watermark is set: late rows are never dropped, and
the state is bounded by the number of keys (months or addresses).

Each ``run_*`` function by default processes everything that has arrived and
returns (``availableNow`` trigger); calling it again later resumes from the
checkpoint. With ``every`` (such as ``"1 minute"``) it starts a query that keeps
running at that interval and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.functions.columns import month_start, sum_satoshis, to_btc
from chainlens.operators.addresses import address_statistics_from_profile
from chainlens.operators.events import address_events, output_address_events
from chainlens.schemas import RECEIVE, SPEND, TRANSACTIONS, TX_COLUMNS
from chainlens.sources import blockfiles, text
from chainlens.sources.tables import read_by_month, table_exists

BATCH = "batch_id"
# Files taken into one micro-batch by default: enough to keep a large cluster busy,
# few enough that a batch and its retry stay bounded.
FILES_PER_BATCH = 1000
# Batches of a changelog between two snapshots of its current rows, and the ending of the folder they are kept in.
BATCHES_PER_SNAPSHOT = 50
SNAPSHOTS = "-snapshots"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ADDRESS_USE_SCHEMA = f"address string, spent_s long, uses long, first_s long, last_s long, received_s long, {BATCH} long"


def _sub(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def _write_batch(df: DataFrame, path: str, batch_id: int, partition: str | None = None) -> None:
    """Write one micro-batch into ``path`` so that a retried batch replaces itself.

    With a partition column, rows are rebalanced on it first, so a batch writes a
    few files per partition instead of one per task.
    """
    out = df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    parts = [partition, BATCH] if partition else [BATCH]
    if partition:
        out = out.hint("rebalance", partition)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


# Per-address state can be far larger than memory, so stateful jobs keep it in
# RocksDB with changelog checkpoints unless the session already chose a provider.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DEFAULT_PROVIDER = "HDFSBackedStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB when the session uses the in-memory default."""
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or ""
    if not provider or provider.endswith(_DEFAULT_PROVIDER):
        for key, value in STATE_STORE_CONF.items():
            spark.conf.set(key, value)


def _start(writer, checkpoint: str, every: str | None) -> StreamingQuery | None:
    """Run what has arrived and stop, or with ``every`` keep running at that interval."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def _run(stream: DataFrame, handler, checkpoint: str, every: str | None = None
         ) -> StreamingQuery | None:
    return _start(stream.writeStream.foreachBatch(handler), checkpoint, every)


def _changelog(path: str, key: list[str]):
    def handler(df: DataFrame, batch_id: int) -> None:
        _write_batch(df, path, batch_id)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0 and table_exists(df.sparkSession, path):
            _write_batch(latest(df.sparkSession, path, key, batch_id), path + SNAPSHOTS, batch_id)
    return handler


def latest(spark: SparkSession, path: str, key: list[str], before: int | None = None,
           schema: str | None = None) -> DataFrame:
    """Current rows of a changelog: for each key, its row from the latest batch.

    Every ``BATCHES_PER_SNAPSHOT`` batches the current rows are written as a
    snapshot. Only the newest one (of a batch below ``before``, if given) and the
    batches after it are read, so reading costs the same however long the stream
    has run. Nothing reads the older batches again; they can be deleted. With a
    ``schema``, a changelog that no row has been written to yet reads as empty.
    """
    log = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if table_exists(spark, path + SNAPSHOTS):
        snapshots = spark.read.parquet(path + SNAPSHOTS)
        if before is not None:
            snapshots = snapshots.filter(F.col(BATCH) < before)
        newest = F.coalesce(snapshots.agg(F.max(BATCH)).scalar(), F.lit(-1))
        log = log.filter(F.col(BATCH) > newest).unionByName(snapshots.filter(F.col(BATCH) == newest))
    values = [c for c in log.columns if c not in key and c != BATCH]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return newest.select(*key, "_row.*")


def arriving_rows(spark: SparkSession, path: str, schema,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of the Parquet files at ``path``: a folder that files arrive in, or a glob of files."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def arriving_table(spark: SparkSession, folder: str, name: str, schema,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of table ``name`` of a ledger folder, stored as one file or as a folder of files.

    The braces make the path a glob, which the file source accepts in both cases.
    """
    return arriving_rows(spark, _sub(folder, "{" + name + ".parquet}"), schema, files_per_batch)


def arriving_lines(spark: SparkSession, folder: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """(file, line) rows of the text files in a folder."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def arriving_block_files(spark: SparkSession, folder: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """(path, content) rows of the ``blk*.dat`` files in a folder."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "blk*.dat")
            .option("maxFilesPerTrigger", files_per_batch).load(folder)
            .select("path", "content"))


# --------------------------------------------------------------------------- monthly activity

def run_monthly_activity(blocks: DataFrame, tx: DataFrame, checkpoint: str, out: str,
                         every: str | None = None) -> StreamingQuery | None:
    """Keep (month, blocks, transactions, satoshis) up to date from arriving ledger rows."""
    tagged = (blocks.select(month_start(F.col("block_time")).alias("month"),
                            F.lit(1).alias("_b"), F.lit(0).alias("_t"),
                            F.lit(None).cast("bigint").alias("_v"))
              .unionByName(tx.select(month_start(F.col("block_time")).alias("month"),
                                     F.lit(0).alias("_b"), F.lit(1).alias("_t"),
                                     F.col("value_sat").alias("_v"))))
    totals = tagged.groupBy("month").agg(
        F.sum("_b").cast("bigint").alias("blocks"),
        F.sum("_t").cast("bigint").alias("transactions"),
        F.coalesce(sum_satoshis(F.col("_v")), F.lit(0)).alias("satoshis"))
    return _run_update(totals, _sub(out, "monthly"), ["month"], checkpoint, every)


def _run_update(aggregated: DataFrame, path: str, key: list[str], checkpoint: str,
                every: str | None = None) -> StreamingQuery | None:
    use_disk_state_store(aggregated.sparkSession)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_changelog(path, key))
    return _start(writer, checkpoint, every)


def monthly_activity_result(spark: SparkSession, out: str) -> DataFrame:
    """(month, blocks, transactions, volume_btc) as maintained by :func:`run_monthly_activity`."""
    current = latest(spark, _sub(out, "monthly"), ["month"])
    return current.select("month", "blocks", "transactions",
                          to_btc(F.col("satoshis")).alias("volume_btc"))


# --------------------------------------------------------------------------- addresses

def run_new_addresses(tx: DataFrame, checkpoint: str, out: str,
                      every: str | None = None) -> StreamingQuery | None:
    """Keep each output address's first-seen time; a late row can move it earlier."""
    first = output_address_events(tx).groupBy("address").agg(
        F.min("block_time").alias("first_seen"))
    return _run_update(first, _sub(out, "first_seen"), ["address"], checkpoint, every)


def new_addresses_result(spark: SparkSession, out: str) -> DataFrame:
    """(month, new_addresses) from the maintained first-seen times."""
    first = latest(spark, _sub(out, "first_seen"), ["address"])
    return (first.groupBy(month_start(F.col("first_seen")).alias("month"))
            .agg(F.count(F.lit(1)).alias("new_addresses")))


def run_address_use_counts(tx: DataFrame, checkpoint: str, out: str,
                           every: str | None = None) -> StreamingQuery | None:
    """Keep each address's use count up to date."""
    counts = address_events(tx).groupBy("address").agg(F.count(F.lit(1)).alias("use_count"))
    return _run_update(counts, _sub(out, "use_counts"), ["address"], checkpoint, every)


def address_use_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """(address, use_count) as maintained by :func:`run_address_use_counts`."""
    return latest(spark, _sub(out, "use_counts"), ["address"])


def run_address_use_statistics(tx: DataFrame, checkpoint: str, out: str,
                               every: str | None = None) -> StreamingQuery | None:
    """Keep what the six address-use statistics need of each address up to date.

    The state has a row for each address, with its uses, first and last time and
    first receipt, and one for each time at which it spent. A late receipt can
    move the first receipt back to before any of these spends, so all are kept. They are
    separate rows, which spreads a busy address over the tasks.
    """
    spent = F.when(F.col("direction") == SPEND, F.col("t"))
    events = address_events(tx).withColumn("t", F.unix_seconds("block_time"))
    rows = events.select("address", "t", "direction", F.explode(F.array_distinct(
        F.array(F.lit(None).cast("bigint"), spent))).alias("spent_s"))
    state = rows.groupBy("address", "spent_s").agg(
        F.count(F.lit(1)).alias("uses"), F.min("t").alias("first_s"), F.max("t").alias("last_s"),
        F.min(F.when(F.col("direction") == RECEIVE, F.col("t"))).alias("received_s"))
    return _run_update(state, _sub(out, "address_use"), ["address", "spent_s"], checkpoint, every)


def address_use_statistics_result(spark: SparkSession, out: str) -> DataFrame:
    """The six statistics from the state that :func:`run_address_use_statistics` maintains."""
    current = latest(spark, _sub(out, "address_use"), ["address", "spent_s"], schema=ADDRESS_USE_SCHEMA)
    uses = current.filter(F.col("spent_s").isNull()).drop("spent_s")
    received = uses.filter(F.col("received_s").isNotNull()).select("address", "received_s")
    holds = (current.filter(F.col("spent_s").isNotNull()).select("address", "spent_s").join(received, "address")
             .filter(F.col("spent_s") >= F.col("received_s"))
             .groupBy("address").agg(F.min(F.col("spent_s") - F.col("received_s")).alias("hold_s")))
    return address_statistics_from_profile(uses.join(holds, "address", "left").select(
        F.col("uses").alias("use_count"), (F.col("last_s") - F.col("first_s")).alias("span_s"), "hold_s"))


# --------------------------------------------------------------------------- text and files

def run_import_transactions_text(lines: DataFrame, checkpoint: str, out: str,
                                 every: str | None = None) -> StreamingQuery | None:
    """Parse arriving (file, line) rows; append typed rows by month, quarantine the rest."""
    def handler(df: DataFrame, batch_id: int) -> None:
        parsed = text.parse_transaction_lines(df)
        _write_batch(text.rejected_rows(parsed), _sub(out, "rejected"), batch_id)
        _write_batch(text.valid_rows(parsed, TX_COLUMNS), _sub(out, "transactions"), batch_id,
                     "month")

    return _run(lines, handler, checkpoint, every)


def imported_transactions_result(spark: SparkSession, out: str) -> DataFrame:
    """Typed transactions plus month appended by the text import stream."""
    return read_by_month(spark, _sub(out, "transactions"), TRANSACTIONS)


def run_ingest_block_files(files: DataFrame, checkpoint: str, out: str,
                           every: str | None = None) -> StreamingQuery | None:
    """Decode (path, content) rows of block files; append blocks and transactions by month.

    Each batch is decoded once into ``decoded/``; its tables are read from there.
    """
    def handler(df: DataFrame, batch_id: int) -> None:
        _write_batch(blockfiles.decode_block_files(df), _sub(out, "decoded"), batch_id)
        decoded = df.sparkSession.read.parquet(_sub(out, "decoded")).filter(
            F.col(BATCH) == batch_id).drop(BATCH)
        blocks = blockfiles.decoded_blocks(decoded)
        _write_batch(blocks.withColumn("month", month_start(blocks["block_time"])),
                     _sub(out, "blocks"), batch_id, "month")
        tx = blockfiles.decoded_transactions(decoded)
        _write_batch(tx.withColumn("month", month_start(tx["block_time"])),
                     _sub(out, "transactions"), batch_id, "month")
        _write_batch(blockfiles.rejected_records(decoded), _sub(out, "rejected"), batch_id)

    return _run(files, handler, checkpoint, every)


def ingested_monthly_activity(spark: SparkSession, out: str) -> DataFrame:
    """Monthly activity of everything the streaming ingest decoded so far."""
    return blockfiles.decoded_monthly_activity(spark.read.parquet(_sub(out, "decoded")))
