"""Vectors compressed to a few bytes, with codebooks fitted by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its place. Fitting alternates between
finding the nearest entries and moving every entry to the mean of its parts.

An entry and the parts assigned to it form a ball. After the entries moved, the
balls tell which comparisons can still matter:

* only an entry whose distance is at most twice the ball's radius can be nearer
  to any part in the ball: these are the ball's neighbours;
* a part closer to its own entry than half the way to the nearest neighbour is
  in the stable core and keeps its entry without a comparison;
* the others lie in rings around the entry: a part in the n-th ring is compared
  with the n nearest neighbours, and no other.

All distances are whole numbers, so the result is that of comparing every part
with every entry. Each round is one pass over the vectors. Sums are added up in
the tasks, and what reaches the driver are one row per entry and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.llm.bounded import read_bounded
from chainlens.llm.vectors import lists, matrix
from chainlens.session import scratch_folder, scratch_path, ship_package

# A code is one byte.
MOST_ENTRIES = 256


def nearest_entries(parts: np.ndarray, entries: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of each part; the lower number if two are equally near.

    ``known`` says in which ball each part is so far. Any ball gives the right
    result, and the last one found the quickest.
    """
    distance = np.square(parts - entries[known]).sum(axis=1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, known, distance)
    between = np.square(entries[:, None] - entries).sum(axis=2)
    np.fill_diagonal(between, -1)
    by_distance = np.argsort(between, axis=1, kind="stable")[:, 1:]
    between = np.take_along_axis(between, by_distance, axis=1)
    # Squared distances: half the way between two entries is a quarter of theirs.
    neighbours = (between <= 4 * radius[:, None]).sum(axis=1)
    ring = np.zeros(len(parts), np.int64)
    for n in range(int(neighbours.max(initial=0))):
        ring += (n < neighbours[known]) & (between[known, n] <= 4 * distance)
    active = np.argsort(-ring, kind="stable")[:np.count_nonzero(ring)]
    best, found = distance.copy(), known.astype(np.int64)
    for n in range(int(ring.max(initial=0))):
        active = active[:np.count_nonzero(ring[active] > n)]
        other = by_distance[known[active], n]
        reach = np.square(parts[active] - entries[other]).sum(axis=1)
        nearer = (reach < best[active]) | ((reach == best[active]) & (other < found[active]))
        best[active[nearer]], found[active[nearer]] = reach[nearer], other[nearer]
    return found, best


@dataclass
class Codebooks:
    """``entries`` (parts, entries, components of a part) as whole numbers."""

    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, vectors: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, squared distance) of each vector, given the codes it had."""
        width = self.entries.shape[2]
        found = [nearest_entries(vectors[:, p * width:(p + 1) * width], entries, known[:, p])
                 for p, entries in enumerate(self.entries)]
        return np.stack([codes for codes, _ in found], axis=1).astype(np.uint8), sum(error for _, error in found)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that stand for ``codes``."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)


def _codes(codes: pa.Array, parts: int) -> np.ndarray:
    joined = b"".join(codes.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, parts)


def _coded(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vectors`` (_vector, _code and others) with the _code and _error that these codebooks give."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("struct<code:binary,error:bigint>")
    def encode(vector: pa.Array, code: pa.Array) -> pa.Array:
        books = shared.value
        codes, errors = books.encode(matrix(vector, books.dimensions), _codes(code, len(books.entries)))
        return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()),
                                           pa.array(errors, pa.int64())], ["code", "error"])

    found = vectors.withColumn("_found", encode("_vector", "_code"))
    return found.withColumns({"_code": F.col("_found.code"), "_error": F.col("_found.error")}).drop("_found")


def _moved(coded: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = codebooks.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            at = (_codes(batch.column("_code"), parts) + np.arange(parts) * entries).ravel()
            np.add.at(sums, at, matrix(batch.column("_vector"), parts * width).reshape(-1, width))
            counts += np.bincount(at, minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), lists(sums[used])],
                                         ["entry", "parts", "sums"])

    totals = [F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(width)]
    found = read_bounded(coded.select("_vector", "_code").mapInArrow(add_up, "entry bigint, parts bigint, sums array<bigint>")
                         .groupBy("entry").agg(F.sum("parts").alias("parts"), *totals), parts * entries)
    moved = codebooks.entries.reshape(-1, width).copy()
    sums = np.stack([found[f"s{d}"].to_numpy() for d in range(width)], axis=1)
    moved[found["entry"].to_numpy()] = sums // found["parts"].to_numpy()[:, None]
    return Codebooks(moved.reshape(codebooks.entries.shape))


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64,
               parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """``vectors`` with ``code`` (a byte per part) and ``error`` instead of the vector, and the codebooks.

    ``vectors`` holds whole numbers, below 2**27 in size so that squares and
    sums stay exact. Codebooks start as the parts of the rows with the smallest
    ids, as many as there are ``entries``; of rows with one id, the smaller
    vectors come first, and rows without an id last. ``error`` is the squared
    distance to what the code stands for.

    Rows whose vector is null, holds a null or does not have ``dimensions``
    components take no part. Repeated rows are coded one by one and count each
    time. An empty table gives an empty result and codebooks without entries.
    All other columns stay, but for columns called code or error.
    """
    if dimensions % parts or not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"{dimensions} components in {parts} parts with {entries} entries each")
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.col(vector_col)
    others = [name for name in vectors.columns if name not in (vector_col, "code", "error")]
    coded = (vectors.filter((F.size(whole) == dimensions) & F.forall(whole, lambda x: x.isNotNull()))
             .select(*others, whole.alias("_vector"), F.lit(bytes(parts)).alias("_code")))
    first = read_bounded(coded.select("_vector", id_col).orderBy(F.col(id_col).asc_nulls_last(), "_vector")
                         .limit(entries), entries)["_vector"].to_pylist()
    start = np.array(first, np.int64).reshape(len(first), parts, dimensions // parts)
    books = Codebooks(start.transpose(1, 0, 2).copy())
    done = scratch_path(spark, "codes")
    with scratch_folder(spark, "vector-codes") as folder:
        for number in range(rounds if first else 0):
            _coded(coded, books).drop("_error").write.parquet(f"{folder}/{number}")
            coded = spark.read.parquet(f"{folder}/{number}")
            books = _moved(coded, books)
        (_coded(coded, books).drop("_vector").withColumnsRenamed({"_code": "code", "_error": "error"})
         .write.parquet(done))
    return spark.read.parquet(done), books
