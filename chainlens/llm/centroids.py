"""Centroid clustering that looks again only at vectors whose centroid may have changed.

Each vector keeps its distance to its own centroid and a lower bound on its
distance to every other one. As long as the first is smaller, no other centroid
can be nearer, and the vector needs no search.

When centroids move, the bounds have to be loosened. Loosening by the full
length of a move is safe but wasteful, as most moves do not point at the vector.
All vectors of a cluster lie in a sphere around its centroid. Sphere and move
define a plane, and in it the points that come closer to the moved centroid by
``d`` or more lie inside a hyperbola, whose asymptotes leave the middle of the
move at the angle with cosine ``d / length``. So the bound is loosened by the
length times the cosine of the smallest angle at which the sphere is seen from
there: by nothing if the move leads away from the whole sphere, and by the full
length only if it leads into it.

Vectors and centroids are whole numbers and searches compare whole distances,
so the result is that of comparing everything. Each round is one pass over the
vectors; what reaches the driver are one row per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.llm.bounded import read_bounded
from chainlens.llm.vectors import lists, matrix
from chainlens.session import scratch_folder, scratch_path, ship_package

# Bounds are rounded numbers; a vector this close to one is searched for.
ROUNDING = 1e-6
_FOUND = "struct<cluster:int,distance:bigint,bound:double>"


def loosening(centres: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """By how much each move can bring a centroid closer to a point of each sphere: (spheres, centroids)."""
    move = (moved - centres).astype(np.float64)
    length = np.linalg.norm(move, axis=1)
    to_centre = centres[:, None].astype(np.float64) - (centres + moved) / 2
    away = np.linalg.norm(to_centre, axis=2)
    far = away > radii[:, None]
    ahead = (to_centre * move).sum(axis=2) / np.maximum(away * length, 1e-300)
    angle = np.arccos(np.clip(ahead, -1, 1)) - np.arcsin(np.clip(radii[:, None] / np.maximum(away, 1e-300), 0, 1))
    return np.where(far, length * np.cos(np.clip(angle, 0, np.pi / 2)), length)


@dataclass
class Clustering:
    """Centroids, and by how much the bounds of each cluster's vectors are to be loosened since the last round."""

    centroids: np.ndarray
    loosen: np.ndarray

    def assign(self, vectors: np.ndarray, known: np.ndarray,
               bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(cluster, squared distance, bound) of each vector; the lower number if two centroids are equally near."""
        found = known.astype(np.int64)
        distance = np.square(vectors - self.centroids[found]).sum(axis=1)
        bounds = bounds - self.loosen[found]
        open_rows = np.flatnonzero(np.sqrt(distance) * (1 + ROUNDING) + ROUNDING >= bounds)
        if len(open_rows):
            reach = np.stack([np.square(vectors[open_rows] - c).sum(axis=1) for c in self.centroids], axis=1)
            nearest = reach.argmin(axis=1)
            found[open_rows], distance[open_rows] = nearest, reach.min(axis=1)
            reach = reach.astype(np.float64)
            reach[np.arange(len(open_rows)), nearest] = np.inf
            bounds[open_rows] = np.sqrt(reach.min(axis=1)) * (1 - ROUNDING)
        return found, distance, bounds


def _assigned(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    """``vectors`` (_vector, _found and others) with _found for these centroids."""
    shared = vectors.sparkSession.sparkContext.broadcast(clustering)

    @arrow_udf(_FOUND)
    def assign(vector: pa.Array, last: pa.Array) -> pa.Array:
        clusters, distances, bounds = shared.value.assign(
            matrix(vector, shared.value.centroids.shape[1]),
            last.field("cluster").to_numpy(), last.field("bound").to_numpy())
        return pa.StructArray.from_arrays(
            [pa.array(clusters, pa.int32()), pa.array(distances), pa.array(bounds)], ["cluster", "distance", "bound"])

    return vectors.withColumn("_found", assign("_vector", "_found"))


def _moved(assigned: DataFrame, clustering: Clustering) -> Clustering:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    clusters, dimensions = clustering.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        widest = np.zeros(clusters, np.int64)
        for batch in batches:
            at = batch.column("cluster").to_numpy()
            np.add.at(sums, at, matrix(batch.column("_vector"), dimensions))
            np.maximum.at(widest, at, batch.column("distance").to_numpy())
            counts += np.bincount(at, minlength=clusters)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(widest[used]),
                                          lists(sums[used])], ["cluster", "vectors", "widest", "sums"])

    totals = [F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(dimensions)]
    parts = assigned.select("_vector", "_found.cluster", "_found.distance").mapInArrow(
        add_up, "cluster bigint, vectors bigint, widest bigint, sums array<bigint>")
    found = read_bounded(parts.groupBy("cluster").agg(
        F.sum("vectors").alias("vectors"), F.max("widest").alias("widest"), *totals), clusters)
    used = found["cluster"].to_numpy()
    moved, radii = clustering.centroids.copy(), np.zeros(clusters)
    sums = np.stack([found[f"s{d}"].to_numpy() for d in range(dimensions)], axis=1)
    moved[used] = sums // found["vectors"].to_numpy()[:, None]
    radii[used] = np.sqrt(found["widest"].to_numpy()) * (1 + ROUNDING)
    loosen = loosening(clustering.centroids, radii, moved)
    np.fill_diagonal(loosen, 0)
    return Clustering(moved, loosen.max(axis=1, initial=0) * (1 + ROUNDING) + ROUNDING)


def clustered(vectors: DataFrame, order: Column, id_col: str = "vec_id", vector_col: str = "embedding",
              dimensions: int = 64, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``cluster`` and squared ``distance`` instead of the vector, and the centroids.

    ``vectors`` holds whole numbers, below 2**27 in size so that squares and
    sums stay exact. The centroids start as the first vectors in the given
    ``order``, nulls last; of rows that are equal in it, the one with the
    smaller id and then the smaller vector comes first. With fewer vectors
    there are fewer clusters.

    Rows whose vector is null, holds a null or does not have ``dimensions``
    components take no part. Repeated rows count each time. An empty table
    gives an empty result without centroids. All other columns stay, but for
    columns called cluster or distance.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.col(vector_col)
    others = [name for name in vectors.columns if name not in (vector_col, "cluster", "distance")]
    usable = vectors.filter((F.size(whole) == dimensions) & F.forall(whole, lambda x: x.isNotNull()))
    first = read_bounded(usable.orderBy(order.asc_nulls_last(), F.col(id_col).asc_nulls_last(), whole)
                         .select(whole.alias("_vector")).limit(clusters), clusters)["_vector"].to_pylist()
    # Nothing is known of any vector yet: a bound of 0 sends each one to a search.
    unknown = F.struct(F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"), F.lit(0.0).alias("bound"))
    state = usable.select(*others, whole.alias("_vector"), unknown.alias("_found"))
    now = Clustering(np.array(first, np.int64).reshape(len(first), dimensions), np.zeros(len(first)))
    done = scratch_path(spark, "clusters")
    with scratch_folder(spark, "cluster-rounds") as folder:
        for number in range(rounds if first else 0):
            _assigned(state, now).write.parquet(f"{folder}/{number}")
            state = spark.read.parquet(f"{folder}/{number}")
            now = _moved(state, now)
        _assigned(state, now).select(*others, "_found.cluster", "_found.distance").write.parquet(done)
    return spark.read.parquet(done), now.centroids
