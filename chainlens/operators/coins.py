"""Coins: transaction outputs, the inputs that spend them, and what follows from both.

``outputs`` rows are keyed by (tx_hash, output_index) and ``inputs`` rows by
(tx_hash, input_index); rows with one key are copies and count once. An input
names the output it spends by (prev_tx_hash, prev_index) and carries no address
or amount of its own.

Inputs are joined with outputs on the output's key, which is unique on one side
and spreads evenly. Sums per address are partially aggregated, so a hot address
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import elapsed_seconds, month_start, sum_satoshis, to_btc
from chainlens.operators.clusters import connected_components
from chainlens.session import cut_lineage

OUTPUT_KEY = ["tx_hash", "output_index"]
INPUT_KEY = ["tx_hash", "input_index"]
SECONDS_PER_DAY = 86400
DAYS_PER_YEAR = 365


def _named_output() -> list:
    return [F.col("prev_tx_hash").alias("tx_hash"), F.col("prev_index").alias("output_index")]


def coins(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Every distinct output with ``spent_time``, the earliest time of an input naming it, or NULL."""
    spent = inputs.groupBy(*_named_output()).agg(F.min("block_time").alias("spent_time"))
    return outputs.distinct().join(spent, OUTPUT_KEY, "left")


def unspent_outputs(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(tx_hash, output_index, block_time, address, value_sat) of outputs that no input names."""
    return (coins(outputs, inputs).filter(F.col("spent_time").isNull())
            .select("tx_hash", "output_index", "block_time", "address", "value_sat"))


def address_balances(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(address, received_sat, balance_sat, unspent_outputs) of every known address."""
    unspent = F.col("spent_time").isNull()
    return (coins(outputs, inputs).filter(F.col("address").isNotNull()).groupBy("address")
            .agg(F.sum("value_sat").alias("received_sat"),
                 F.sum(F.when(unspent, F.col("value_sat")).otherwise(0)).alias("balance_sat"),
                 F.count_if(unspent).alias("unspent_outputs")))


def transaction_fees(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(tx_hash, input_sat, output_sat, fee_sat) of every transaction with inputs.

    An output counts once per transaction that names it. The amounts taken in and
    the fee are NULL when an output that is named is not there.
    """
    paid = outputs.select(*OUTPUT_KEY, "value_sat").distinct()
    named = inputs.select(F.col("tx_hash").alias("spender"), *_named_output()).distinct()
    taken = (named.join(paid, OUTPUT_KEY, "left").groupBy(F.col("spender").alias("tx_hash"))
             .agg(F.when(F.count_if(F.col("value_sat").isNull()) == 0, F.sum("value_sat"))
                  .alias("input_sat")))
    given = paid.groupBy("tx_hash").agg(F.sum("value_sat").alias("output_sat"))
    return (taken.join(given, "tx_hash", "left")
            .select("tx_hash", "input_sat", F.coalesce("output_sat", F.lit(0)).alias("output_sat"))
            .withColumn("fee_sat", F.col("input_sat") - F.col("output_sat")))


def double_spenders(inputs: DataFrame) -> DataFrame:
    """(tx_hash) of transactions with an input whose output another input names too."""
    named = inputs.select(*INPUT_KEY, "prev_tx_hash", "prev_index").distinct()
    output = ["prev_tx_hash", "prev_index"]
    contested = (named.groupBy(*output).agg(F.count(F.lit(1)).alias("_inputs"))
                 .filter(F.col("_inputs") > 1).select(*output))
    return named.join(contested, output, "left_semi").select("tx_hash").distinct()


def invalid_spends(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(tx_hash, rule): transactions that break 'unknown_output', 'double_spend' or 'overspend'."""
    broken = F.when(F.col("input_sat").isNull(), "unknown_output").when(
        F.col("fee_sat") < 0, "overspend")
    return (transaction_fees(outputs, inputs).select("tx_hash", broken.alias("rule"))
            .filter(F.col("rule").isNotNull())
            .unionByName(double_spenders(inputs).withColumn("rule", F.lit("double_spend"))))


def monthly_coin_holding_time(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(month, spent_btc, coin_days, avg_hold_s): how long the coins spent in a month were held.

    Ages are weighted by amount; clocks of blocks differ, so an age can be negative.
    """
    age = elapsed_seconds(F.col("block_time"), F.col("spent_time"))
    held = F.col("value_sat").cast("decimal(19,0)") * age.cast("decimal(18,0)")
    per_month = (coins(outputs, inputs).filter(F.col("spent_time").isNotNull())
                 .groupBy(month_start(F.col("spent_time")).alias("month"))
                 .agg(sum_satoshis(F.col("value_sat")).alias("_sat"), F.sum(held).alias("_held")))
    sat, held_s = F.col("_sat"), F.col("_held").cast("double")
    return per_month.select("month", to_btc(sat).alias("spent_btc"),
                            (held_s / F.lit(1e8) / SECONDS_PER_DAY).alias("coin_days"),
                            F.try_divide(held_s, sat.cast("double")).alias("avg_hold_s"))


def address_balance_flows(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(month, address_class, received_btc, spent_btc, balance_btc): coins held by kind of address."""
    kind = (F.when(F.col("address").startswith("1"), "p2pkh")
            .when(F.col("address").startswith("3"), "p2sh").otherwise("other"))
    received = F.struct(month_start(F.col("block_time")).alias("month"),
                        F.col("value_sat").alias("_in"), F.lit(0).cast("bigint").alias("_out"))
    spent = F.struct(month_start(F.col("spent_time")).alias("month"),
                     F.lit(0).cast("bigint").alias("_in"), F.col("value_sat").alias("_out"))
    flows = (coins(outputs, inputs)
             .select(kind.alias("address_class"), F.inline(F.array(received, spent)))
             .filter(F.col("month").isNotNull()).groupBy("month", "address_class")
             .agg(sum_satoshis(F.col("_in")).alias("_in"), sum_satoshis(F.col("_out")).alias("_out")))
    # One row per month and class is left, so this window stays small.
    so_far = Window.partitionBy("address_class").orderBy("month")
    return flows.select("month", "address_class", to_btc(F.col("_in")).alias("received_btc"),
                        to_btc(F.col("_out")).alias("spent_btc"),
                        to_btc(F.sum(F.col("_in") - F.col("_out")).over(so_far)).alias("balance_btc"))


def _spenders(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(spender, address): the known addresses whose outputs each transaction spends."""
    owners = outputs.filter(F.col("address").isNotNull()).select(*OUTPUT_KEY, "address").distinct()
    return (inputs.select(F.col("tx_hash").alias("spender"), *_named_output()).distinct()
            .join(owners, OUTPUT_KEY).select("spender", "address").distinct())


def _wallets(addresses: DataFrame, spenders: DataFrame) -> DataFrame:
    """(address, cluster): addresses spent together belong to one wallet, named by its smallest address."""
    first = spenders.groupBy("spender").agg(F.min("address").alias("b"))
    links = (spenders.join(first, "spender").filter(F.col("address") != F.col("b"))
             .select(F.col("address").alias("a"), "b").distinct())
    return connected_components(addresses, links)


def wallet_holdings(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(wallet, addresses, balance_sat, share): coins held by each wallet.

    Addresses whose outputs are spent together belong to one wallet, named by its
    smallest address.
    """
    balances = address_balances(outputs, inputs)
    wallets = _wallets(balances.select("address"), _spenders(outputs, inputs))
    held = (balances.join(wallets, "address").groupBy(F.col("cluster").alias("wallet"))
            .agg(F.count(F.lit(1)).alias("addresses"), F.sum("balance_sat").alias("balance_sat")))
    total = balances.agg(F.sum("balance_sat").cast("double")).scalar()
    return held.withColumn("share", F.try_divide(F.col("balance_sat").cast("double"), total))


def wallet_flows(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(payer, payee, transactions, value_sat): coins that wallets pay each other, without change.

    All known addresses that a transaction spends from lie in one wallet, its
    payer, so one of them is enough to find it. Transactions that spend from no
    known address have no payer and are left out, as are outputs without an address.
    """
    paid = outputs.filter(F.col("address").isNotNull()).select(*OUTPUT_KEY, "address", "value_sat").distinct()
    spenders = cut_lineage(_spenders(outputs, inputs))
    wallets = cut_lineage(_wallets(paid.select("address").distinct(), spenders))
    payers = (spenders.groupBy(F.col("spender").alias("tx_hash")).agg(F.min("address").alias("address"))
              .join(wallets, "address").select("tx_hash", F.col("cluster").alias("payer")))
    # What a transaction pays to one address is summed first, so that busy addresses bring fewer rows to the joins.
    per_address = paid.groupBy("tx_hash", "address").agg(F.sum("value_sat").alias("value_sat"))
    return (per_address.join(payers, "tx_hash").join(wallets, "address")
            .filter(F.col("cluster") != F.col("payer"))
            .groupBy("payer", F.col("cluster").alias("payee"), "tx_hash").agg(F.sum("value_sat").alias("value_sat"))
            .groupBy("payer", "payee")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("value_sat").alias("value_sat")))


def supply_by_age(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(month, age_years, value_btc, share): coins in existence at the end of each month, by full years held.

    Months end at midnight, so an output's age in whole days there depends only
    on the first midnight from its own time on. Outputs are therefore summed by
    that day and by the months in which they appear and are spent. Only these
    sums, whose number follows the calendar and not the ledger, are carried
    forward to later months.
    """
    made, spent = month_start(F.col("block_time")), month_start(F.col("spent_time"))
    day = F.to_date(F.col("block_time") + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND"))

    per_change = (coins(outputs, inputs).groupBy(day.alias("day"), made.alias("made"), spent.alias("spent"))
                  .agg(F.count(F.lit(1)).alias("_n"), sum_satoshis(F.col("value_sat")).alias("_sat")))
    # A clock that runs behind can time a spend before the output; such an output is never held at a month's end.
    gone = F.when(F.col("spent").isNotNull(), F.greatest("made", "spent"))
    changes = (per_change.select("day", F.inline(F.array(
        F.struct(F.col("made").alias("month"), F.col("_n"), F.col("_sat")),
        F.struct(gone.alias("month"), (-F.col("_n")).alias("_n"), (-F.col("_sat")).alias("_sat")))))
        .filter(F.col("month").isNotNull()).groupBy("day", "month")
        .agg(F.sum("_n").alias("_n"), F.sum("_sat").alias("_sat")))
    by_month = Window.partitionBy("day").orderBy("month")
    last = outputs.agg(F.max(month_start(F.col("block_time")))).scalar()
    held = (changes.select("day", "month", F.sum("_n").over(by_month).alias("_n"),
                           F.sum("_sat").over(by_month).alias("_sat"),
                           F.add_months(F.lead("month").over(by_month), -1).alias("_until"))
            .withColumn("_until", F.least("_until", last))
            .filter((F.col("_n") > 0) & (F.col("month") <= F.col("_until"))))
    days = F.date_diff(F.add_months("month", 1), F.col("day"))
    ages = (held.select("day", "_n", "_sat", F.explode(
        F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .groupBy("month", F.floor(days / DAYS_PER_YEAR).cast("int").alias("age_years"))
        .agg(F.sum("_sat").alias("_sat")))
    # One row per month and age is left, so this window stays small.
    total = F.sum("_sat").over(Window.partitionBy("month"))
    return ages.select("month", "age_years", to_btc(F.col("_sat")).alias("value_btc"),
                       F.try_divide(F.col("_sat").cast("double"), total.cast("double")).alias("share"))
