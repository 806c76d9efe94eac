"""Exact top-k inner-product search by branch and bound over columns of dimensions.

Vectors are stored by dimension, so a block of dimensions of all candidates is
one contiguous matrix. For each query the products are added up block by block.
After each block, what the remaining dimensions can still add is at most the
product of the two remaining lengths (Cauchy-Schwarz); candidates that cannot
reach the k-th best score any more are dropped and the rest are packed
together, so later blocks touch fewer of them. Results are exact.

Queries and candidates are dealt into blocks of bounded size. A block is packed
into one row, in the smallest type of whole number that holds its values, and
only packed blocks are copied. Each pair of blocks is one group of work with at most k results per query, and the best k
of those are the answer. Every query meets every candidate, as an exact search
over a stated set of queries has to, but no pair of rows becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.bounded import read_bounded
from chainlens.session import scratch_path, ship_package

QUERY_BLOCK = 8_192
CANDIDATE_BLOCK = 8_192
# Dimensions added between two prunings.
STEP = 16
# Candidates scored in full first, to have a k-th best score to prune with.
SEED_ROWS = 512


def scaled_floor(vector: Column, factor: float = 64.0) -> Column:
    """The vector with each component x as floor(factor * x); null if it is null or a component is null or not finite."""
    as_double = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(as_double, lambda x: F.floor(x * factor)))


def _columns(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as a (dimensions, rows) matrix; shorter ones are filled up with zeros."""
    arrays = vectors.combine_chunks()
    arrays = pa.concat_arrays(arrays.chunks) if isinstance(arrays, pa.ChunkedArray) else arrays
    sizes = arrays.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(out.T)


def _pack(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    """One row with the ids and the columns of a block, in order of id."""
    rows = rows.sort_by("id")
    columns = _columns(rows["vector"])
    kind = next(t for t in ("int8", "int16", "int32", "int64") if np.abs(columns).max(initial=0) <= np.iinfo(t).max)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "ids": [rows["id"].to_numpy().tobytes()],
                     "kind": [kind], "values": [columns.astype(kind).tobytes()]})


def _unpack(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The (dimensions, rows) matrix and the ids of a packed block."""
    row = block.to_pylist()[0]
    ids = np.frombuffer(row["ids"], np.int64)
    return np.frombuffer(row["values"], row["kind"]).reshape(-1, len(ids)).astype(np.float64), ids


def _rest(columns: np.ndarray) -> np.ndarray:
    """Length of each vector over the dimensions from every block boundary on: (blocks + 1, rows)."""
    squares = [np.square(columns[at:at + STEP]).sum(axis=0) for at in range(0, len(columns), STEP)]
    totals = np.cumsum([*squares, np.zeros(columns.shape[1])][::-1], axis=0)[::-1]
    return np.sqrt(totals)


def best(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
         k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(position of the query, ids, scores) of the k best candidates of each query.

    ``candidates`` must be ordered by id: equal scores go to the smaller one. A
    candidate with the query's own id is left out.
    """
    depth = max(len(queries), len(candidates))
    queries = np.pad(queries, ((0, depth - len(queries)), (0, 0)))
    candidates = np.pad(candidates, ((0, depth - len(candidates)), (0, 0)))
    query_rest, rest = _rest(queries), _rest(candidates)
    seeds = np.linspace(0, len(ids) - 1, min(SEED_ROWS, len(ids)), dtype=np.int64)
    seed_scores = queries.T @ candidates[:, seeds]
    seed_scores[query_ids[:, None] == ids[seeds]] = -np.inf
    for at in range(queries.shape[1]):
        query, row = queries[:, at], seed_scores[at]
        floor = np.partition(row, len(row) - k)[len(row) - k] if len(row) >= k else -np.inf
        floor -= 1e-6 * (1 + abs(floor)) if np.isfinite(floor) else 0
        alive, columns, lengths = ids, candidates, rest
        partial = np.where(ids == query_ids[at], -np.inf, 0.0)
        for block, start in enumerate(range(0, depth, STEP)):
            partial += query[start:start + STEP] @ columns[start:start + STEP]
            keep = partial + query_rest[block + 1, at] * lengths[block + 1] >= floor
            if 2 * np.count_nonzero(keep) < len(keep):
                alive, partial, columns, lengths = alive[keep], partial[keep], columns[:, keep], lengths[:, keep]
        order = np.argsort(-partial, kind="stable")[:k]
        order = order[partial[order] > -np.inf]
        yield at, alive[order], partial[order]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the highest inner product for each query row.

    ``vectors`` holds whole numbers, as ``scaled_floor`` makes them. Queries
    are the rows where ``is_query`` holds; candidates are all rows but those
    with the query's own id. Equal scores are ranked by the smaller id. Rows
    whose vector or id is null take no part. Of queries that repeat an id, the
    smallest vector counts. A query without candidates has no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "vectors")
    (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("query"))
     .filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).write.parquet(path))
    rows = spark.read.parquet(path)
    size = read_bounded(rows.agg(F.count(F.lit(1)), F.count_if("query")), 1)
    candidate_blocks = -(-size[0][0].as_py() // CANDIDATE_BLOCK) or 1
    query_blocks = -(-size[1][0].as_py() // QUERY_BLOCK) or 1

    def packed(rows: DataFrame, blocks: int, *by: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*by), F.lit(blocks)).cast("int")
        return (rows.select(block.alias("block"), "id", "vector").groupBy("block")
                .applyInArrow(_pack, "block int, ids binary, kind string, values binary"))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    distinct = rows.filter("query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = (packed(distinct, query_blocks, "id").withColumnRenamed("block", "q")
               .withColumn("c", every(candidate_blocks)))
    candidates = (packed(rows, candidate_blocks, "id", "vector").withColumnRenamed("block", "c")
                  .withColumn("q", every(query_blocks)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            (wanted, query_ids), (columns, candidate_ids) = _unpack(left), _unpack(right)
            found = [(np.full(len(ids), query_ids[at]), ids, scores.astype(np.int64))
                     for at, ids, scores in best(wanted, query_ids, columns, candidate_ids, k)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    # Packed blocks are small next to the work of searching them, so the number of tasks must not follow their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    queries, candidates = (side.repartition(tasks, "q", "c") for side in (queries, candidates))
    found = (queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
             .applyInArrow(search, "query_id bigint, id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
