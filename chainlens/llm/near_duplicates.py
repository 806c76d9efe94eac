"""Near-duplicate documents by SimHash, compared on bit planes.

A fingerprint has a bit set where more than half of the hashes of a text's
word shingles have it set. Documents whose fingerprints differ in few bits are
linked, and each connected group is one class of near-duplicates.

How links are found without comparing everything:

1. Documents with the same fingerprint are one node.
   A thousand exact copies cost as much as one document from here on.
2. The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints that differ
   in at most ``radius`` bits agree on two whole blocks at least, so comparing
   within buckets of equal block pairs misses no link.
3. Within a bucket the fingerprints are stored by bit plane: one long integer
   per bit position, with one bit per fingerprint. Carry-save counters add up
   the differences to one fingerprint for all others at once, and a comparison
   ends as soon as all of them are beyond the radius.
4. A bucket reports a tree over each linked group, not its pairs. A bucket of n
   fingerprints gives fewer than n links however close they are.

A bucket holds distinct fingerprints that agree on about 22 bits. One with more
than ``MOST_MEMBERS`` is cut into parts, and each two parts are compared in a
bucket of their own, so none outgrows a task and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.operators.clusters import connected_components
from chainlens.session import scratch_path, ship_package

BITS = 64
# Fingerprints that are compared in one bucket: under a megabyte, and a few seconds at worst.
MOST_MEMBERS = 50_000


def simhash(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; 0 if it has no words.

    Words are separated by ASCII white space and A-Z are lower-cased. Every
    shingle of ``words`` words counts, repeats included; a shorter text is one
    shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], seed)
                       for a, b in zip(starts, ends[min(words, len(found)) - 1:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


class BitPlanes:
    """Fingerprints stored by bit position: bit i of plane b is bit b of fingerprint i."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints.astype("<u8")
        self.everyone = (1 << len(fingerprints)) - 1
        bits = np.unpackbits(self.fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self._packed = np.packbits(bits.T, axis=1, bitorder="little")
        self._planes: list[int] = []

    def plane(self, position: int) -> int:
        while len(self._planes) <= position:
            self._planes.append(int.from_bytes(self._packed[len(self._planes)].tobytes(), "little"))
        return self._planes[position]

    def within(self, radius: int, fingerprint: int, among: int) -> int:
        """The members of the bit set ``among`` that differ from ``fingerprint`` in at most ``radius`` bits.

        Each column of the counters starts so that difference ``radius + 1``
        carries out of the highest one.
        """
        width = (radius + 1).bit_length()
        start = (1 << width) - 1 - radius
        counters = [self.everyone if start >> k & 1 else 0 for k in range(width)]
        for position in range(BITS):
            carry = self.plane(position)
            if fingerprint >> position & 1:
                carry ^= self.everyone
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
                if not carry:
                    break
            among &= ~carry
            if not among:
                break
        return among


def linked_groups(fingerprints: np.ndarray, radius: int) -> Iterator[list[int]]:
    """Groups of two or more positions that are linked, directly or through others."""
    planes = BitPlanes(fingerprints)
    values = planes.fingerprints.tolist()
    left = planes.everyone
    while left:
        first = (left & -left).bit_length() - 1
        left &= left - 1
        group = [first]
        for member in group:
            if not left:
                break
            near = planes.within(radius, values[member], left)
            left &= ~near
            while near:
                lowest = near & -near
                group.append(lowest.bit_length() - 1)
                near ^= lowest
        if len(group) > 1:
            yield group


def _links(radius: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            content, cuts = members.flatten(), members.offsets.to_numpy() - members.offsets[0].as_py()
            fingerprints = content.field("fingerprint").to_numpy().view(np.uint64)
            nodes = content.field("node").to_numpy()
            a, b = [], []
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                for group in linked_groups(fingerprints[start:end], radius):
                    found = sorted(nodes[start:end][group].tolist())
                    a += found[1:]
                    b += found[:1] * (len(found) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return find


def block_masks(radius: int) -> list[int]:
    """Signed masks of all pairs of ``radius + 2`` blocks that cover 64 bits."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def buckets(nodes: DataFrame, radius: int, most_members: int = MOST_MEMBERS) -> DataFrame:
    """``members``, lists of (fingerprint, node), such that any two linked fingerprints share one.

    ``nodes`` has distinct fingerprints. A list holds about ``most_members`` at most.
    """
    spark = nodes.sparkSession
    keys = F.array(*[F.struct(F.lit(i).cast("tinyint").alias("pair"),
                              F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(block_masks(radius))])
    keyed = nodes.select(F.explode(keys).alias("key"), "fingerprint", "node").select("key.*", "fingerprint", "node")
    path = scratch_path(spark, "large-buckets")
    (keyed.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > most_members)
     .select("pair", "bits", F.ceil(F.col("size") * 2 / most_members).alias("parts")).write.parquet(path))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: other != part)
    shared = F.transform(others, lambda other: F.struct(
        F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high")))
    return (keyed.join(spark.read.parquet(path), ["pair", "bits"], "left")
            .withColumn("parts", F.explode(F.coalesce(shared, whole)))
            .groupBy("pair", "bits", "parts").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
            .filter(F.size("members") > 1).select("members"))


def _classes(docs: DataFrame, id_col: str, text_col: str, words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(id, text, fingerprint) of every row, ``text`` being a hash, and (fingerprint, cluster, component_id)."""
    spark = docs.sparkSession
    ship_package(spark)

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())

    # Hashing is the costly part: its result, 24 bytes a document, is written once.
    path = scratch_path(spark, "simhash")
    docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text"),
                fingerprint(F.col(text_col)).alias("fingerprint")).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = scratch_path(spark, "simhash-distinct")
    marked.groupBy("fingerprint").agg(F.min("id").alias("id")).write.parquet(distinct)
    nodes = spark.read.parquet(distinct)
    links = (buckets(nodes.select("fingerprint", F.col("fingerprint").alias("node")), radius)
             .mapInArrow(_links(radius), "a bigint, b bigint").distinct())
    linked = connected_components(nodes.select(F.col("fingerprint").alias("address")), links)
    named, first = scratch_path(spark, "simhash-classes"), scratch_path(spark, "simhash-first")
    nodes.join(linked.withColumnRenamed("address", "fingerprint"), "fingerprint").write.parquet(named)
    classes = spark.read.parquet(named)
    classes.groupBy("cluster").agg(F.min("id").alias("component_id")).write.parquet(first)
    return marked, classes.drop("id").join(spark.read.parquet(first), "cluster")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, radius: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is the SimHash as a long. ``component_id`` is the smallest
    id that can be reached over links of at most ``radius`` differing bits.

    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other. Rows that repeat an id give a row each, and are linked only
    if their texts are. Rows without an id are linked too but never name a
    class; one without any id has none. An empty table gives an empty result.
    Other columns play no part.
    """
    marked, classes = _classes(docs, id_col, text_col, words, radius)
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: that with the smallest id.

    Rows without an id are compared like any other, under a number made from
    their text. It is above 2**62, so a document with an id is kept before one
    without. Where an id has several texts, each is judged by its own class. Of
    rows equal in id and text, one stays.

    Very many rows may be copies of each other. They are reduced to one in each
    task before anything is dealt out by id, text or fingerprint.
    """
    from_text = F.shiftrightunsigned(F.xxhash64(text_col), 2).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumns({"_id": F.coalesce(F.col(id_col).cast("bigint"), from_text), "_text": F.xxhash64(text_col)})
    marked, classes = _classes(named, "_id", text_col, words, radius)
    first = F.min(F.struct(F.col("id").alias("_id"), F.col("text").alias("_text"))).alias("_first")
    kept = scratch_path(docs.sparkSession, "kept-documents")
    (marked.groupBy("fingerprint").agg(first).join(classes, "fingerprint")
     .groupBy("cluster").agg(F.min("_first").alias("_first")).select("_first.*").write.parquet(kept))
    return (named.dropDuplicates(["_id", "_text"]).join(docs.sparkSession.read.parquet(kept), ["_id", "_text"], "left_semi")
            .select(docs.columns))
