"""Text columns as flat NumPy arrays, and hashes of stretches of them.

Arrow keeps a column of strings as one buffer of UTF-8 bytes with offsets.
The functions here work on that buffer, so that a batch of documents costs a
few vectorised passes and no Python loop over its characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one vectorised pass takes at once. Temporary arrays are
# about fifty times as large. A longer document is a run of its own, and those
# who work on it take it in parts.
PASS_BYTES = 1 << 18


def passes(texts: pa.Array, at_most: int = PASS_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: (bytes, offsets) of each run.

    Null texts count as empty. ``offsets`` has one more entry than the run has texts.
    """
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(ends, ends[at] + at_most, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield content[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one map of 64-bit integers that spreads every bit (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def stretch_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``values[starts[i]:starts[i + 1]]``; none may be empty.

    Equal stretches have equal hashes wherever they stand. ``PASS_BYTES`` values
    are weighed at once, whatever the length of a stretch.
    """
    factor = 0x9E3779B97F4A7C15
    weights = np.full(min(len(values), PASS_BYTES), factor, np.uint64)
    np.multiply.accumulate(weights, out=weights)
    sums = np.zeros(len(starts), np.uint64)
    for at in range(0, len(values), PASS_BYTES):
        part = values[at:at + PASS_BYTES]
        first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + len(part))
        begins = np.maximum(starts[first:last] - at, 0)
        place = np.arange(len(part)) - np.repeat(begins, np.diff(begins, append=len(part)))
        found = np.add.reduceat((part.astype(np.uint64) + np.uint64(1)) * weights[place], begins)
        # The first stretch may have begun in an earlier part, and its weights go on from there.
        found[:1] *= np.uint64(pow(factor, at - min(at, int(starts[first])), 1 << 64))
        sums[first:last] += found
    return scramble(sums)
