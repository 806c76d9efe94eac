"""Chain structure: parent links, heights, segments, forks and the best chain.

Blocks link to their parent through ``prev_hash``. A block whose parent is not
in the table (the genesis block, or a block after a gap) is a *root* at
height 0, and the blocks reachable from a root form its *segment*.

Following links one block at a time would take as many rounds as the chain
is long. Instead the jobs use *pointer doubling*: each round joins every
unfinished block with the block its pointer names and jumps the pointer to
that block's pointer, so a chain of height h is resolved in about log2(h)
rounds of ordinary equi-joins. Each round writes only the blocks it moved to the
shared checkpoint folder, so plans stay small and a lost executor costs one round.
The pointers of round i name the ancestors 2**i blocks back, and are used again
to collect the ancestors of a tip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chainlens.functions.columns import month_start
from chainlens.operators.activity import monthly_activity
from chainlens.session import cut_lineage

WORK_SUM = DecimalType(38, 0)
# Doubling rounds needed for any chain shorter than 2**64 blocks; more means a cycle.
MAX_ROUNDS = 64


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash (rows sharing a hash are copies)."""
    return blocks.distinct()


def _nodes(blocks: DataFrame) -> DataFrame:
    """(block_hash, prev_hash, work, parent): parent is NULL when prev_hash names no block."""
    nodes = blocks.select("block_hash", "prev_hash", "work").distinct()
    known = nodes.select(F.col("block_hash").alias("_known"))
    return (nodes.join(known, nodes["prev_hash"] == known["_known"], "left")
            .select("block_hash", "prev_hash", "work", F.col("_known").alias("parent")))


def _resolved(blocks: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depths of every distinct block, and the jump tables that led to them.

    Jump table i holds (block_hash, ptr) with ``ptr`` the ancestor 2**i blocks
    back, for every block that has one.
    """
    no_work = F.raise_error(F.concat(F.lit("no work known for block "), F.col("block_hash")))
    start = cut_lineage(_nodes(blocks).select(
        "block_hash", "prev_hash", F.coalesce("parent", "block_hash").alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("d"),
        F.coalesce(F.col("work"), no_work.cast(WORK_SUM)).alias("w"),
        F.col("parent").isNull().alias("done")))
    finished, active, jumps = start.filter("done"), start.filter(~F.col("done")), []
    while not active.isEmpty():
        if len(jumps) == MAX_ROUNDS:
            raise ValueError("parent links form a cycle")
        jumps.append(active.select("block_hash", "ptr"))
        target = finished.unionByName(active).alias("b")
        moved = cut_lineage(active.alias("a").join(target, F.col("a.ptr") == F.col("b.block_hash"))
                            .select("a.block_hash", "a.prev_hash", "b.ptr",
                                    (F.col("a.d") + F.col("b.d")).alias("d"),
                                    (F.col("a.w") + F.col("b.w")).cast(WORK_SUM).alias("w"),
                                    "b.done"))
        finished, active = finished.unionByName(moved.filter("done")), moved.filter(~F.col("done"))
    return finished.select("block_hash", "prev_hash", F.col("ptr").alias("root_hash"),
                           F.col("d").alias("height"), F.col("w").alias("chain_work")), jumps


def block_depths(blocks: DataFrame) -> DataFrame:
    """(block_hash, prev_hash, root_hash, height, chain_work) for every distinct block.

    chain_work is the exact sum of work over the block and all its ancestors. A
    block whose work is unknown fails the job, as no best chain can be told then.
    """
    return _resolved(blocks)[0]


def block_heights(blocks: DataFrame) -> DataFrame:
    """(block_hash, root_hash, height) for every distinct block."""
    return block_depths(blocks).select("block_hash", "root_hash", "height")


def tips(depths: DataFrame) -> DataFrame:
    """Blocks that are no block's parent."""
    parents = depths.select(F.col("prev_hash").alias("_p")).distinct()
    return depths.join(parents, depths["block_hash"] == parents["_p"], "left_anti")


def chain_segments(blocks: DataFrame) -> DataFrame:
    """(root_hash, root_prev_hash, blocks, max_height, tips) per linked segment."""
    depths = block_depths(blocks)
    tip_flags = tips(depths).select("block_hash", F.lit(True).alias("_tip"))
    marked = depths.join(tip_flags, "block_hash", "left")
    summary = marked.groupBy("root_hash").agg(
        F.count(F.lit(1)).alias("blocks"), F.max("height").alias("max_height"),
        F.count_if(F.col("_tip").isNotNull()).alias("tips"),
        F.max(F.when(F.col("height") == 0, F.col("prev_hash"))).alias("root_prev_hash"))
    return summary.select("root_hash", "root_prev_hash", "blocks", "max_height", "tips")


def fork_points(blocks: DataFrame) -> DataFrame:
    """(parent_hash, children, parent_present) for prev_hash values shared by 2+ blocks."""
    nodes = blocks.select("block_hash", "prev_hash").distinct()
    forks = (nodes.groupBy("prev_hash").agg(F.count(F.lit(1)).alias("children"))
             .filter(F.col("children") >= 2))
    known = nodes.select(F.col("block_hash").alias("_known"))
    return (forks.join(known, forks["prev_hash"] == known["_known"], "left")
            .select(F.col("prev_hash").alias("parent_hash"), "children",
                    F.col("_known").isNotNull().alias("parent_present")))


def ancestors(seeds: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """(block_hash, seed): every seed with all its ancestors.

    After applying jump tables 0..i the set holds all ancestors less than
    2**(i+1) blocks back, so the tables together reach every root.
    """
    reached = cut_lineage(seeds.select("block_hash", "seed"))
    for jump in jumps:
        step = reached.join(jump, "block_hash").select(F.col("ptr").alias("block_hash"), "seed")
        reached = cut_lineage(reached.unionByName(step))
    return reached


def _best_tips(depths: DataFrame, by_segment: bool) -> DataFrame:
    key = F.struct((-F.col("chain_work")).alias("neg_work"), F.col("block_hash"))
    if by_segment:
        return (depths.groupBy("root_hash")
                .agg(F.min_by("block_hash", key).alias("block_hash"))
                .select("block_hash", F.col("root_hash").alias("seed")))
    best = depths.orderBy(F.desc("chain_work"), F.asc("block_hash")).limit(1)
    return best.select("block_hash", F.col("root_hash").alias("seed"))


def main_chain(blocks: DataFrame) -> DataFrame:
    """(block_hash, height, chain_work) of the best tip and all its ancestors."""
    depths, jumps = _resolved(blocks)
    branch = ancestors(_best_tips(depths, by_segment=False), jumps)
    return (depths.join(branch.select("block_hash"), "block_hash", "left_semi")
            .select("block_hash", "height", "chain_work"))


def stale_blocks(blocks: DataFrame) -> DataFrame:
    """(block_hash, root_hash, height, chain_work) of blocks off their segment's best branch."""
    depths, jumps = _resolved(blocks)
    branch = ancestors(_best_tips(depths, by_segment=True), jumps)
    return (depths.join(branch.select("block_hash"), "block_hash", "left_anti")
            .select("block_hash", "root_hash", "height", "chain_work"))


def stale_block_rate(blocks: DataFrame) -> DataFrame:
    """(month, blocks, stale_blocks, stale_rate): distinct blocks per month, and those gone stale."""
    stale = stale_blocks(blocks).select("block_hash", F.lit(1).alias("_stale"))
    counts = (blocks.select("block_hash", "block_time").distinct()
              .join(stale, "block_hash", "left")
              .groupBy(month_start(F.col("block_time")).alias("month"))
              .agg(F.count(F.lit(1)).alias("blocks"), F.count("_stale").alias("stale_blocks")))
    return counts.withColumn("stale_rate", F.col("stale_blocks") / F.col("blocks"))


def monthly_block_intervals(blocks: DataFrame) -> DataFrame:
    """(month, intervals, avg_interval_s, max_interval_s) between linked blocks.

    Each distinct block whose parent is in the table gives one interval, its
    time minus its parent's (negative when the child is timed earlier),
    counted in the child's UTC month.
    """
    nodes = blocks.select("block_hash", "prev_hash", "block_time").distinct()
    parents = nodes.select(F.col("block_hash").alias("_parent"),
                           F.col("block_time").alias("_parent_time"))
    linked = nodes.join(parents, nodes["prev_hash"] == parents["_parent"])
    gap = F.unix_seconds("block_time") - F.unix_seconds("_parent_time")
    return (linked.groupBy(month_start(F.col("block_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("intervals"), F.avg(gap).alias("avg_interval_s"),
                 F.max(gap).alias("max_interval_s")))


def main_chain_monthly_activity(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Monthly activity of the best chain only: its blocks and their distinct transactions.

    Stale-fork blocks, repeated rows and transactions of blocks off the best
    chain are left out, so the counts describe the ledger as settled.
    """
    on_chain = main_chain(blocks).select("block_hash")
    chain_blocks = distinct_blocks(blocks).join(on_chain, "block_hash", "left_semi")
    chain_tx = (tx.select("tx_hash", "block_hash", "block_time", "value_sat").distinct()
                .join(on_chain, "block_hash", "left_semi"))
    return monthly_activity(chain_blocks, chain_tx)


def transaction_confirmations(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """(tx_hash, confirmations): blocks of the best chain from the one that holds a transaction up to the tip.

    A transaction in several of them counts from the one furthest from the tip,
    and one in none of them has 0.
    """
    branch = cut_lineage(main_chain(blocks).select("block_hash", "height"))
    depth = branch.agg(F.max("height")).scalar() - F.col("height") + 1
    return (tx.select("tx_hash", "block_hash").distinct()
            .join(branch.select("block_hash", depth.alias("_depth")), "block_hash", "left")
            .groupBy("tx_hash").agg(F.coalesce(F.max("_depth"), F.lit(0)).cast("bigint").alias("confirmations")))
