"""Allow and block lists for urls, held in cascades of Bloom filters.

A Bloom filter answers "listed" for every listed key and for a few others. If
all keys that will ever be asked for are known, those few can be found and put
into a second filter, the listed keys that this one wrongly excludes into a
third, and so on until no key is wrong. The cascade then answers exactly for
every key of that universe, in a few bits per listed key, and a corpus is
judged in one pass without a join.

Here the universe is every (host, path) key under which any url of the corpus
could be listed. It is made distinct once; the levels are built from it by
Spark and only their bits go to the driver.

The first filter is made just fine enough that about as many other keys pass as
are listed, however large the corpus, so no later one is larger. Lists that are
too long for one filter are cut into slices by a hash of the key. Each slice has
a cascade of its own and judges the corpus in a pass of its own, so a task only
holds the filters of one slice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.llm.bounded import read_bounded
from chainlens.llm.texts import scramble
from chainlens.session import scratch_path, ship_package

# Two bits for each listed key and hash leave 39% of a filter's bits set.
BITS_PER_HASH, SET_BITS = 2, 0.3935
HASHES = 5
# Words of 64 bits that the first filter of a slice has at most, about: 128 MB.
MOST_WORDS = 1 << 24


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listing_keys(host: str, path: str, labels: int, depth: int) -> list[str]:
    """Every key under which a url could be listed, the longest first.

    A key is the host or a domain above it, of at most ``labels`` labels,
    followed by the path up to one of its first ``depth`` slashes.
    """
    parts, steps = host.split("."), path.split("/", depth)
    hosts = [".".join(parts[-n:]) for n in range(1, min(len(parts), labels) + 1)]
    paths = ["/".join(steps[:n]) + "/" for n in range(1, len(steps))]
    return sorted({h + p for h in hosts for p in paths}, key=lambda key: (-len(key), key))


def key_hashes(keys: list[str]) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for each key."""
    return np.array([xxhash.xxh64_intdigest(key.encode(), 42) for key in keys], np.uint64).view(np.int64)


@dataclass
class Cascade:
    """Bloom filters, with their number of hashes, that hold listed keys and wrongly accepted ones in turn."""

    levels: list[tuple[np.ndarray, int]]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the keys with these 64-bit hashes are listed."""
        listed = np.zeros(len(hashes), bool)
        open_keys = np.arange(len(hashes))
        for level, (words, count) in enumerate(self.levels):
            inside = in_filter(words, hashes[open_keys], level, count)
            listed[open_keys[~inside]] = level % 2 == 1
            open_keys = open_keys[inside]
        listed[open_keys] = len(self.levels) % 2 == 1
        return listed


def _positions(hashes: np.ndarray, level: int, bits: int, count: int) -> np.ndarray:
    """``count`` bit positions per key, other ones on every level."""
    first = scramble(hashes.view(np.uint64) + np.uint64(2 * level + 1))
    second = scramble(first) | np.uint64(1)
    return (first[:, None] + np.arange(count, dtype=np.uint64) * second[:, None]) % np.uint64(bits)


def in_filter(words: np.ndarray, hashes: np.ndarray, level: int, count: int) -> np.ndarray:
    at = _positions(hashes, level, 64 * len(words), count)
    return ((words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def hashes_needed(listed: int, others: int) -> int:
    """How many hashes the first filter needs to let no more of the ``others`` pass than are ``listed``."""
    return max(HASHES, ceil(log(max(others, 1) / max(listed, 1)) / -log(SET_BITS)))


def _count(keys: DataFrame) -> int:
    return read_bounded(keys.agg(F.count(F.lit(1))), 1)[0][0].as_py()


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade that is exact for every ``hash`` in ``universe``.

    Both tables have one column of 64-bit key hashes. ``listed`` may hold
    hashes outside the universe and may repeat them. Levels shrink by the
    filter's error rate, so there are few.
    """
    spark = universe.sparkSession
    ship_package(spark)
    listed = listed.distinct()
    inside, outside = listed, universe.join(listed, "hash", "left_anti").distinct()
    levels: list[tuple[np.ndarray, int]] = []
    while True:
        size = _count(inside)
        if not size and levels:
            return Cascade(levels)
        level, count = len(levels), HASHES if levels or not size else hashes_needed(size, _count(universe))
        size = max(1, -(-size * BITS_PER_HASH * count // 64))

        def mark(batches, level=level, size=size, count=count):
            for batch in batches:
                at = _positions(batch.column(0).to_numpy(), level, 64 * size, count).ravel()
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(
                    np.left_shift(np.uint64(1), at & np.uint64(63)).view(np.int64))], ["word", "bits"])

        marked = inside.mapInArrow(mark, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        found = read_bounded(marked, size)
        words = np.zeros(size, np.uint64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        levels.append((words, count))
        shared = spark.sparkContext.broadcast(words)

        def wrong(batches, level=level, shared=shared, count=count):
            for batch in batches:
                yield batch.filter(pa.array(in_filter(shared.value, batch.column(0).to_numpy(), level, count)))

        path = scratch_path(spark, "cascade")
        outside.mapInArrow(wrong, "hash bigint").write.parquet(path)
        inside, outside = spark.read.schema("hash bigint").parquet(path), inside


def with_verdicts(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict for each url.

    ``rules`` has (host, path, verdict) rows, the verdict allow or block and
    the path from its first slash to its last. A rule fits its host and all
    hosts below it, where the url's path starts with the rule's. The longest
    fitting rule decides; of rules equal in host and path, a block. A url that
    no rule fits, null and malformed ones included, gets ``otherwise``. Columns
    of ``pages`` with these names are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host, path = F.lower("host"), F.col("path")
    keyed = rules.select(F.concat(host, path).alias("key"), "verdict", F.size(F.split(host, r"\.")).alias("labels"),
                         (F.size(F.split(path, "/")) - 1).alias("depth"), path.rlike("^/(.*/)?$").alias("sound"))
    reach = read_bounded(keyed.agg(F.max("labels"), F.max("depth"), F.bool_and("sound")), 1)
    labels, depth, sound = (reach[i][0].as_py() for i in range(3))
    if sound is False:
        raise ValueError("a rule's path must start and end with a slash")
    reach = labels or 1, depth or 1

    @arrow_udf("array<string>")
    def keys(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [listing_keys(h, p, *reach) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.array(found, pa.list_(pa.string()))

    judged = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col)),
                                "_rule": F.lit(None).cast("string"), "_blocked": F.lit(False)})
    kept = scratch_path(spark, "url-keys")
    (judged.select(F.explode(keys("host", "path")).alias("key")).distinct().select(F.xxhash64("key").alias("hash")).write.parquet(kept))
    universe = spark.read.parquet(kept)
    listed = keyed.select("verdict", F.xxhash64("key").alias("hash"))
    total = _count(listed)
    slices = 1 + total * BITS_PER_HASH * (hashes_needed(total, _count(universe)) if total else 0) // (64 * MOST_WORDS)
    for number in range(slices):
        if number:
            path = scratch_path(spark, "judged-pages")
            judged.write.parquet(path)
            judged = spark.read.parquet(path)
        own = F.pmod("hash", F.lit(slices)) == number
        judged = _judged(judged, keys, (number, slices), {verdict: build_cascade(
            universe.filter(own), listed.filter((F.col("verdict") == verdict) & own).select("hash"))
            for verdict in ("block", "allow")})
    verdict = F.when(F.col("_rule").isNull(), otherwise).when(F.col("_blocked"), "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("_rule"), "verdict": verdict}).drop("_rule", "_blocked")


def _judged(pages: DataFrame, keys: Callable, part: tuple[int, int], cascades: dict[str, Cascade]) -> DataFrame:
    """``pages`` with the longest rule so far and whether it blocks, given the ``cascades`` of one slice of all keys."""
    shared = pages.sparkSession.sparkContext.broadcast(cascades)
    number, slices = part

    @arrow_udf("struct<rule:string,blocked:boolean>")
    def decide(listing: pa.Array, rules: pa.Array, blocks: pa.Array) -> pa.Array:
        flat = listing.flatten().to_pylist()
        hashes = key_hashes(flat)
        own = np.flatnonzero(hashes % slices == number)
        blocked, hit = np.zeros(len(flat), bool), np.zeros(len(flat), bool)
        blocked[own] = shared.value["block"].holds(hashes[own])
        hit[own] = blocked[own] | shared.value["allow"].holds(hashes[own])
        rules, blocks = rules.to_pylist(), blocks.to_pylist()
        ends = np.cumsum(listing.value_lengths().to_numpy(zero_copy_only=False))
        # Keys are listed from the longest on, so the last one written is the one that counts.
        for at in np.flatnonzero(hit)[::-1].tolist():
            row = int(np.searchsorted(ends, at, "right"))
            if rules[row] is None or (-len(flat[at]), flat[at]) <= (-len(rules[row]), rules[row]):
                rules[row], blocks[row] = flat[at], bool(blocked[at])
        return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(blocks, pa.bool_())], ["rule", "blocked"])

    found = pages.withColumn("_found", decide(keys("host", "path"), "_rule", "_blocked"))
    return found.withColumns({"_rule": F.col("_found.rule"), "_blocked": F.col("_found.blocked")}).drop("_found")
