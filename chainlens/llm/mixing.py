"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of documents in a fixed random order. A document's
virtual finish time is the number of words its source has sent up to its end,
divided by what the source is to contribute. Taking documents in order of
finish time interleaves the sources in proportion to their targets at every
point, and cutting that order at the budget gives the mixture.

A source may be asked for more words than it has; its documents then come
again, up to ``max_repeats`` times in all.

Running totals over billions of documents are made in two steps: documents are
cut into slots of about ``SLOT_ROWS`` rows by a hash or by finish time, the
slots' sums are accumulated, and each slot then counts on from the sum before
it. No source and no range of finish times has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import scratch_path

SLOT_ROWS = 10_000
LATEST = 2.0


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def shuffle_key(id_col: Column) -> Column:
    """A fixed place in [0, 1) for each id: the order in which a source sends its documents."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit("mix")), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, source_rows, target) for (source, size) rows.

    ``weights`` go round the sources in code-point order, null last. Together
    the targets are ``share`` of all words. No target is above ``max_repeats``
    times its source's size: what a capped source cannot give is shared among
    the others by weight, again and again until none is above its cap.

    That end point is found at once: with sources ordered by cap over weight,
    a source is capped as long as the budget left after the caps before it,
    shared by the weights left, would give it more than its cap. The windows
    here hold one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count(F.lit(1)).alias("source_rows"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    budget = F.sum("source_size").over(everyone) * F.lit(float(share))
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.greatest(F.lit(0.0), left / weight_left)
    ranked = (per_source.withColumns({"weight": weight, "cap": cap}).withColumn("level", level)
              .withColumn("free", F.col("level") * F.col("weight") < F.col("cap")))
    shared = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everyone)["level"]
    target = F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap")))
    return (ranked.select("source", "source_size", "source_rows", target.alias("target"))
            .withColumns({"budget": F.sum("target").over(everyone),
                          "all_rows": F.sum("source_rows").over(everyone)}))


def running_total(rows: DataFrame, keys: list[str], slot: str, order: list, amount: str, name: str) -> DataFrame:
    """``rows`` with the running total of ``amount`` within ``keys``, over slots and then ``order``."""
    slots = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, slot).agg(F.sum(amount).alias("_sum"))
              .select(*[F.col(k).alias(f"_{k}") for k in [*keys, slot]],
                      F.coalesce(F.sum("_sum").over(slots), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, slot]]
    return (rows.withColumn("_within", F.sum(amount).over(within)).join(before, same)
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_before", "_within", *[f"_{k}" for k in [*keys, slot]]))


def mixture(sizes: DataFrame, weights: list[float], share: float, max_repeats: int = 2) -> DataFrame:
    """What each source contributes: its target, and the last document that the mixture takes from it.

    ``sizes`` has (id, source, size). The result has one row per source:
    (source, source_size, target, last), where ``last`` is null or (repeat,
    place, id, size) in the order in which the source sends its documents.
    """
    spark = sizes.sparkSession
    path = scratch_path(spark, "mix")
    sizes.select("id", "source", "size", shuffle_key(F.col("id")).alias("place")).write.parquet(path)
    queued = spark.read.parquet(path)
    targets = source_targets(queued, weights, share, max_repeats)
    kept = scratch_path(spark, "mix-targets")
    targets.write.parquet(kept)
    targets = spark.read.parquet(kept)

    by_source = targets.withColumnRenamed("source", "_source")
    slots = queued.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    slots = slots.withColumn("slot", F.floor(F.col("place") * F.ceil(F.col("source_rows") / SLOT_ROWS)))
    order = ["place", "id", "size"]
    # Documents without words finish together with the one before them and are taken with it. Only the last of
    # each such run goes on, so a source of empty texts does not fill one range of finish time.
    following = F.lead("size", 1, 1).over(Window.partitionBy("source", "slot").orderBy(*order))
    sent = (running_total(slots.withColumn("ends_run", following > 0), ["source"], "slot", order, "size", "sent")
            .filter((F.col("size") > 0) | F.col("ends_run")).drop("ends_run"))

    # The whole order is cut into ranges of finish time, which hold about equally
    # many words each. Every source is due to reach its target at time 1, so what
    # finishes after ``LATEST`` is beyond the budget.
    finish = ((F.col("repeat") - 1) * F.col("source_size") + F.col("sent")) / F.col("target")
    copies = (sent.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(max_repeats))))
              .withColumn("finish", F.when(F.col("target") > 0, finish).otherwise(0.0))
              .filter(F.col("finish") <= LATEST)
              .withColumn("range", F.floor(F.col("finish") * F.ceil(F.col("all_rows") / SLOT_ROWS))))
    merged = running_total(copies, [], "range", ["finish", "source", "repeat", *order], "size", "total")
    last = (merged.filter(F.col("total") <= F.col("budget"))
            .groupBy("source").agg(F.max(F.struct("repeat", *order)).alias("last")))
    chosen = scratch_path(spark, "mix-chosen")
    (by_source.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
     .select(F.col("_source").alias("source"), "source_size", "target", "last").write.parquet(chosen))
    # Read from a table, its size is known, and a small one is sent to the
    # documents instead of the documents being dealt out by source.
    return spark.read.parquet(chosen)


def with_copies(docs: DataFrame, mix: DataFrame, max_repeats: int = 2) -> DataFrame:
    """``docs`` (id, source, size and any more) with its source's row of ``mix`` and the number of ``copies`` taken.

    A source sends its documents in one order, so the last one taken tells for
    every other whether it is in: no document is moved or looked up. Columns of
    ``docs`` named like those of the result are replaced.
    """
    docs = docs.drop("source_size", "target", "last", "copies")
    mix = mix.withColumnRenamed("source", "_source")
    taken = [F.when(F.struct(F.lit(r).alias("repeat"), shuffle_key(F.col("id")).alias("place"), "id", "size")
                    <= F.col("last"), 1).otherwise(0) for r in range(1, max_repeats + 1)]
    return (docs.join(mix, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", sum(taken, F.lit(0))).drop("last"))
