"""Named queries over a ledger folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the ledger
tables as ``<table>.parquet``, and returns a DataFrame. Reports, imports, exports,
ingest, streams and the chain and wallet graphs run jobs when called.
The functions only wire readers to operators; the operators hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import month_start
from chainlens.operators import (activity, addresses, approx, chain, clusters, coins, events,
                                 integrity, lots, payments, tracing, trends)
from chainlens.plans import jobs
from chainlens.schemas import BLOCKS, LINES, TRANSACTIONS
from chainlens.session import ensure_utc, scratch_path
from chainlens.sources import blockfiles, lookup, series, text
from chainlens.sources.ledger import (read_block_files, read_blocks, read_lines, read_table,
                                      read_transactions)
from chainlens.streaming import ledger_streams as streams


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_transactions(spark, folder)


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_blocks(spark, folder)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return events.address_events(_tx(spark, folder))


# ----------------------------------------------------------------- events

def spend_events(spark: SparkSession, folder: str) -> DataFrame:
    """One spend event per input slot, NULL inputs included."""
    return events.spend_events(_tx(spark, folder))


def receive_events(spark: SparkSession, folder: str) -> DataFrame:
    """One receive event per output slot, NULL outputs included."""
    return events.receive_events(_tx(spark, folder))


def address_events(spark: SparkSession, folder: str) -> DataFrame:
    """All known-address events."""
    return _events(spark, folder)


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of use of each address, with a day or more between them."""
    return addresses.activity_sessions(_events(spark, folder))


# ----------------------------------------------------------------- address use

def address_use_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per address, inputs plus outputs: (address, use_count)."""
    return addresses.address_use_counts(_events(spark, folder))


def use_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many addresses have each use count: (use_count, addresses)."""
    return addresses.use_count_distribution(_events(spark, folder))


def reused_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses used more than once: (address, use_count)."""
    return addresses.reused_addresses(_events(spark, folder))


def single_use_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses used exactly once, in either direction: (address)."""
    return addresses.single_use_addresses(_events(spark, folder))


def spent_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that spent at or after their first receipt: (address, hold_s)."""
    return addresses.spent_addresses(_events(spark, folder))


def address_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's events numbered in time order, receipts first at equal times."""
    return addresses.address_timeline(_events(spark, folder))


def reuse_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between consecutive uses of each address: (address, seq, gap_s)."""
    return addresses.reuse_gaps(_events(spark, folder))


def address_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per address: use_count, span_s, first_received, hold_s."""
    return addresses.address_profile(_events(spark, folder)).drop("first_spent")


def address_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total uses T, unique U, single-use S, multi-use U - S and reuses T - U."""
    return addresses.address_totals(_events(spark, folder))


def avg_uses(spark: SparkSession, folder: str) -> DataFrame:
    """Average uses per address, overall and among reused addresses."""
    return addresses.avg_uses(_events(spark, folder))


def address_reuse_span(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last use time of each reused address: (address, span_s)."""
    return addresses.address_reuse_span(_events(spark, folder))


def avg_time_between_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seconds between consecutive uses, over all reuse gaps."""
    return addresses.avg_time_between_reuse(_events(spark, folder))


def avg_time_before_first_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seconds from first receipt to the first spend at or after it."""
    return addresses.avg_time_before_first_spend(_events(spark, folder))


def address_use_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The six address-use figures: U, S, both averages, reuse time and holding time."""
    return addresses.address_use_statistics(_events(spark, folder))


def address_use_statistics_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The six statistics where a spend at the first receipt's own time does not count."""
    return addresses.address_use_statistics(_events(spark, folder), same_time=False)


def time_to_first_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per receiving address: first receipt, first spend at or after it, seconds between."""
    return addresses.time_to_first_spend(_events(spark, folder))


def time_to_first_spend_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As time_to_first_spend, counting only spends strictly after the first receipt."""
    return addresses.time_to_first_spend(_events(spark, folder), same_time=False)


def top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most-used addresses."""
    return addresses.top_addresses(_events(spark, folder), 100)


def address_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest time each output address was paid: (address, first_seen)."""
    return addresses.address_first_seen(events.output_address_events(_tx(spark, folder)))


# ----------------------------------------------------------------- months

def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks, transactions and exact output volume in coins per UTC month."""
    return activity.monthly_activity(_blocks(spark, folder), _tx(spark, folder))


def cumulative_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity with running totals since the first month."""
    return activity.cumulative_activity(monthly_activity(spark, folder))


def complete_months(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity without the unfinished month of the latest block."""
    return activity.complete_monthly_activity(_blocks(spark, folder), _tx(spark, folder))


def ledger_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the block and transaction tables, nothing de-duplicated."""
    return activity.ledger_overview(_blocks(spark, folder), _tx(spark, folder))


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy zero-based and one-based keys and the MM yyyy label of each month with blocks."""
    return activity.month_labels(_blocks(spark, folder))


def new_addresses_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses first paid in each month (the flagship series)."""
    return activity.chronological(
        activity.new_addresses_per_month(address_first_seen(spark, folder)))


def cumulative_new_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """New addresses per month with the running total of addresses ever paid."""
    per_month = activity.new_addresses_per_month(address_first_seen(spark, folder))
    return activity.cumulative_new_addresses(per_month)


def monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses used, receiving and spending per month."""
    return activity.monthly_active_addresses(_events(spark, folder))


def monthly_address_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, new against active addresses and the share that is new."""
    return activity.monthly_address_growth(_events(spark, folder))


def monthly_issuance(spark: SparkSession, folder: str) -> DataFrame:
    """Coinbase transactions and coins paid to miners per month."""
    return activity.monthly_issuance(_tx(spark, folder))


def monthly_transaction_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count, bytes and average size, inputs and outputs per month."""
    return activity.monthly_transaction_sizes(_tx(spark, folder))


def monthly_block_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Average and longest time between a block and its parent, per month."""
    return chain.monthly_block_intervals(_blocks(spark, folder))


def monthly_address_types(spark: SparkSession, folder: str) -> DataFrame:
    """Output slots per month by address type, with the pay-to-script-hash share."""
    return activity.monthly_address_types(_tx(spark, folder))


def main_chain_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity of the best chain's blocks and their distinct transactions."""
    return chain.main_chain_monthly_activity(_blocks(spark, folder), _tx(spark, folder))


# ----------------------------------------------------------------- trends

def transaction_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential fit to monthly transaction counts, with doubling time."""
    tx = _tx(spark, folder)
    per_month = (tx.groupBy(month_start(F.col("block_time")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("transactions")))
    return trends.growth_trend(per_month, "transactions")


def address_growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """New addresses predicted for the twelve months after the last observed month."""
    per_month = activity.new_addresses_per_month(address_first_seen(spark, folder))
    return (trends.forecast(per_month, "new_addresses", 12)
            .withColumnRenamed("predicted", "predicted_new_addresses"))


# ----------------------------------------------------------------- estimates

def approx_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses (theta sketch, exact when small)."""
    return approx.approx_distinct_addresses(_events(spark, folder))


def approx_monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active addresses per month (exact for small months)."""
    return approx.approx_monthly_active_addresses(_events(spark, folder))


def approx_top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses holding at least 1% of all uses, with estimated use counts."""
    return approx.heavy_hitters(_events(spark, folder), 0.01)


def approx_hold_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of time to first spend."""
    return approx.hold_time_quantiles(_events(spark, folder))


def approx_use_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of per-address use counts, showing how skewed reuse is."""
    return approx.use_count_quantiles(_events(spark, folder))


# ----------------------------------------------------------------- chain structure

def block_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Height and root of every distinct block, following parent links."""
    return chain.block_heights(_blocks(spark, folder))


def chain_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked segment: root, size, greatest height and number of tips."""
    return chain.chain_segments(_blocks(spark, folder))


def fork_points(spark: SparkSession, folder: str) -> DataFrame:
    """Parents with two or more child blocks, and whether the parent is present."""
    return chain.fork_points(_blocks(spark, folder))


def main_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The best tip by cumulative work and all its ancestors, with heights and work."""
    return chain.main_chain(_blocks(spark, folder))


def stale_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks off the best branch of their own segment."""
    return chain.stale_blocks(_blocks(spark, folder))


def stale_block_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's blocks that lie off the best branch of their segment."""
    return chain.stale_block_rate(_blocks(spark, folder))


def transaction_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """How many blocks of the best chain confirm each transaction."""
    return chain.transaction_confirmations(_blocks(spark, folder), _tx(spark, folder))


def monthly_miner_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Which miners found which share of each month's blocks."""
    return activity.monthly_miner_shares(_tx(spark, folder))


def distinct_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per block hash."""
    return chain.distinct_blocks(_blocks(spark, folder))


# ----------------------------------------------------------------- integrity

def distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction hash, from the earliest block."""
    return integrity.distinct_transactions(_tx(spark, folder))


def ledger_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each ledger integrity rule, one row per rule."""
    return integrity.ledger_integrity_report(_blocks(spark, folder), _tx(spark, folder))


def block_tx_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose declared transaction count differs from those present."""
    return integrity.block_tx_count_mismatch(_blocks(spark, folder), _tx(spark, folder))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose block is missing from the block table."""
    return integrity.orphan_transactions(_blocks(spark, folder), _tx(spark, folder))


def transactions_in_several_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction hashes found in two or more blocks."""
    return integrity.transactions_in_several_blocks(_tx(spark, folder))


def blocks_older_than_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks timed earlier than their parent, and by how much."""
    return integrity.blocks_older_than_parent(_blocks(spark, folder))


# ----------------------------------------------------------------- wallets

def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Common-input wallet cluster of every input address."""
    return clusters.wallet_clusters(_tx(spark, folder))


def wallet_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many wallet clusters have each size."""
    return clusters.wallet_cluster_sizes(_tx(spark, folder))


def wallet_cluster_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets sending in each month, with their transactions and share of the volume."""
    return clusters.wallet_cluster_activity(_tx(spark, folder))


# ----------------------------------------------------------------- coins

def _coin_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, folder, "coin_outputs"), read_table(spark, folder, "coin_inputs")


def unspent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs that no input spends: the coins that exist now."""
    return coins.unspent_outputs(*_coin_tables(spark, folder))


def address_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Coins received and held by every known address."""
    return coins.address_balances(*_coin_tables(spark, folder))


def transaction_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts taken in and paid out by each transaction, and the fee between them."""
    return coins.transaction_fees(*_coin_tables(spark, folder))


def invalid_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that spend unknown outputs, spend one twice, or pay out too much."""
    return coins.invalid_spends(*_coin_tables(spark, folder))


def monthly_coin_holding_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long the coins spent in each month had been held, weighted by amount."""
    return coins.monthly_coin_holding_time(*_coin_tables(spark, folder))


def address_balance_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Coins received, spent and held per month and kind of address."""
    return coins.address_balance_flows(*_coin_tables(spark, folder))


def wallet_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Coins held by each likely wallet, and its share of all."""
    return coins.wallet_holdings(*_coin_tables(spark, folder))


def wallet_flows(spark: SparkSession, folder: str) -> DataFrame:
    """What likely wallets pay each other, without change."""
    return coins.wallet_flows(*_coin_tables(spark, folder))


def supply_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """How long the coins in existence at each month's end have been held."""
    return coins.supply_by_age(*_coin_tables(spark, folder))


def fifo_holding_time(spark: SparkSession, folder: str) -> DataFrame:
    """What each address spent per year and how long it had held that, first in, first out."""
    return lots.fifo_holding_time(*_coin_tables(spark, folder))


def trace_double_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction that coins of a double spend reached, and in how many steps."""
    return tracing.trace_double_spends(_coin_tables(spark, folder)[1])


def coin_taint(spark: SparkSession, folder: str) -> DataFrame:
    """Which share of every output stems from double spends."""
    return tracing.coin_taint(*_coin_tables(spark, folder))


# How many addresses are looked up: those with the largest single outputs.
LOOKED_UP = 10


def address_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The full history of the addresses with the largest outputs, from a table laid out for look-ups."""
    outputs, inputs = _coin_tables(spark, folder)
    path = scratch_path(spark, "histories")
    lookup.write_histories(lookup.address_histories(outputs, inputs), path)
    largest = (outputs.filter(F.col("address").isNotNull()).groupBy("address").agg(F.max("value_sat").alias("_sat"))
               .orderBy(F.desc("_sat"), "address").limit(LOOKED_UP))
    wanted = scratch_path(spark, "looked-up")
    largest.select("address").write.parquet(wanted)
    return lookup.address_lookup(spark, path, spark.read.parquet(wanted))


# ----------------------------------------------------------------- payment graph

def address_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How important each address is in the payment graph."""
    return payments.address_rank(_tx(spark, folder))


def payment_core(spark: SparkSession, folder: str) -> DataFrame:
    """How tightly each address is tied into a group that trades within itself."""
    return payments.payment_core(_tx(spark, folder))


def trading_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """In how many circles of three payments each address takes part."""
    return payments.trading_triangles(_tx(spark, folder))


# ----------------------------------------------------------------- reports and text
# Jobs that write files put them in a new folder under the session's shared
# checkpoint folder and return the typed result they wrote.

def overview_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overview counts, also written as a two-line report."""
    return jobs.run_overview(_blocks(spark, folder), _tx(spark, folder),
                             scratch_path(spark, "overview"))


def new_addresses_report(spark: SparkSession, folder: str) -> DataFrame:
    """New addresses per month, also written as a (MM yyyy,count) series."""
    return jobs.run_new_addresses(_tx(spark, folder), scratch_path(spark, "new-addresses"))


def address_use_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six address-use figures, also written with the use-count histogram."""
    return jobs.run_address_use(_tx(spark, folder), scratch_path(spark, "address-use"))


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_lines(spark, folder, name)


def import_transactions_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions from text lines, written by month; invalid lines quarantined."""
    return jobs.run_import_transactions(_lines(spark, folder, "tx_lines"),
                                        scratch_path(spark, "import-tx"))


def import_blocks_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed blocks from text lines (wrapped work kept), written by month; bad lines quarantined."""
    return jobs.run_import_blocks(_lines(spark, folder, "block_lines"),
                                  scratch_path(spark, "import-blocks"))


def export_transactions_text(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions written as 9-field text lines, one folder per month."""
    return jobs.run_export_transactions(_tx(spark, folder), scratch_path(spark, "export-tx"))


def export_blocks_text(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks written as 7-field text lines with exact work, one folder per month."""
    return jobs.run_export_blocks(_blocks(spark, folder), scratch_path(spark, "export-blocks"))


def rejected_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Block and transaction text lines that do not parse, with a reason."""
    return text.rejected_text_lines(_lines(spark, folder, "block_lines"),
                                    _lines(spark, folder, "tx_lines"))


def text_export_check(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid lines of each text export file; invalid lines quarantined."""
    return jobs.run_text_export_check(_lines(spark, folder, "block_lines"),
                                      _lines(spark, folder, "tx_lines"),
                                      scratch_path(spark, "text-check"))


def read_result_series(spark: SparkSession, folder: str) -> DataFrame:
    """Published monthly series lines as typed rows keyed by file and month."""
    return series.read_result_series(_lines(spark, folder, "series_lines"))


def overview_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Overview counts of the valid lines of the text exports."""
    return jobs.run_overview_from_text(_lines(spark, folder, "block_lines"),
                                       _lines(spark, folder, "tx_lines"),
                                       scratch_path(spark, "overview-text"))


def new_addresses_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """New addresses per month from the transaction text export."""
    return jobs.run_new_addresses_from_text(_lines(spark, folder, "tx_lines"),
                                            scratch_path(spark, "new-addresses-text"))


def address_use_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """The six address-use figures from the transaction text export."""
    return jobs.run_address_use_from_text(_lines(spark, folder, "tx_lines"),
                                          scratch_path(spark, "address-use-text"))


def distinct_imported_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One imported transaction per hash, earliest block first; bad lines quarantined."""
    return jobs.run_distinct_imported_transactions(_lines(spark, folder, "tx_lines"),
                                                   scratch_path(spark, "distinct-import"))


# ----------------------------------------------------------------- block files

def _block_files(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return blockfiles.one_file_per_task(read_block_files(spark, folder), scratch_path(spark, "block-files"))


def _decoded(spark: SparkSession, folder: str, with_txs: bool = True) -> DataFrame:
    return blockfiles.decode_block_files(_block_files(spark, folder), with_txs=with_txs)


def split_block_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per framed record of every blk*.dat file."""
    return blockfiles.split_block_records(_block_files(spark, folder))


def decode_block_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every record whose block decodes completely."""
    return blockfiles.decoded_blocks(_decoded(spark, folder, with_txs=False))


def block_work(spark: SparkSession, folder: str) -> DataFrame:
    """Exact proof-of-work of each decodable block."""
    return blockfiles.decoded_block_work(_decoded(spark, folder, with_txs=False))


def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction of every decodable block, with addresses and amounts."""
    return blockfiles.decoded_transactions(_decoded(spark, folder))


def input_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Sender address of each input of every decoded transaction, in order."""
    return blockfiles.decoded_inputs(_decoded(spark, folder))


def output_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient address and amount of each output of every decoded transaction."""
    return blockfiles.decoded_outputs(_decoded(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Block records that do not decode, with path, offset and reason."""
    return blockfiles.rejected_records(_decoded(spark, folder, with_txs=False))


def merkle_root_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the transactions of each decodable block are those that its header names."""
    return blockfiles.merkle_root_check(_decoded(spark, folder))


def ingest_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode block files into month-partitioned tables; returns the monthly activity."""
    ensure_utc(spark)
    return jobs.run_ingest(read_block_files(spark, folder), scratch_path(spark, "ingest"))


def ingest_coin_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Decode block files into linked input and output tables; returns the inputs."""
    ensure_utc(spark)
    return jobs.run_ingest_coins(read_block_files(spark, folder), scratch_path(spark, "ingest-coins"))


# ----------------------------------------------------------------- streams
# Each job reads the stored table as a stream of the files that have arrived, into a
# new folder under the session's shared checkpoint folder, and returns the current result.

def _arriving_tx(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return streams.arriving_table(spark, folder, "chain_tx", TRANSACTIONS)


def stream_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity kept up to date as blocks and transactions arrive."""
    base = scratch_path(spark, "stream-monthly")
    tx = _arriving_tx(spark, folder)
    blocks = streams.arriving_table(spark, folder, "chain_blocks", BLOCKS)
    streams.run_monthly_activity(blocks, tx, base + "/progress", base + "/out")
    return streams.monthly_activity_result(spark, base + "/out")


def stream_new_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """New addresses per month kept up to date as transactions arrive."""
    base = scratch_path(spark, "stream-new-addresses")
    streams.run_new_addresses(_arriving_tx(spark, folder), base + "/progress", base + "/out")
    return streams.new_addresses_result(spark, base + "/out")


def stream_address_use_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Use count of each address kept up to date as transactions arrive."""
    base = scratch_path(spark, "stream-use-counts")
    streams.run_address_use_counts(_arriving_tx(spark, folder), base + "/progress", base + "/out")
    return streams.address_use_counts_result(spark, base + "/out")


def stream_address_use_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The six address-use figures kept up to date as transactions arrive."""
    base = scratch_path(spark, "stream-use-statistics")
    streams.run_address_use_statistics(_arriving_tx(spark, folder), base + "/progress",
                                       base + "/out")
    return streams.address_use_statistics_result(spark, base + "/out")


def stream_import_transactions_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions from arriving text lines; invalid lines quarantined with their file."""
    ensure_utc(spark)
    base = scratch_path(spark, "stream-import")
    lines = streams.arriving_table(spark, folder, "tx_lines", LINES)
    streams.run_import_transactions_text(lines, base + "/progress", base + "/out")
    return streams.imported_transactions_result(spark, base + "/out")
