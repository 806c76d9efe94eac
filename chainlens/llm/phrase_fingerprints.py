"""Document fingerprints from locally consistent parsing.

A text is cut into phrases, the phrases into phrases of phrases, and so on.
Where a cut falls is decided by deterministic coin tossing: each symbol is
compared with the one before it and relabelled by the lowest bit in which they
differ, which leaves a few labels after three or four tosses, and a phrase
starts at each local maximum. A cut thus depends on a few neighbouring symbols
only, so equal passages are cut alike and get equal phrase names wherever they
stand in a text; only the phrases at their ends differ.

A fingerprint keeps the smallest name in each of ``SLOTS`` classes of phrase
names. The share of classes in which two fingerprints agree estimates how many
of their phrases the texts have in common.

Texts are parsed as UTF-8 bytes, many documents in one vectorised pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.llm.texts import PASS_BYTES, passes, scramble, stretch_hashes
from chainlens.session import ship_package

SLOTS = 64
EMPTY = 0xFFFF
# The first level whose phrases count: about a dozen bytes each.
FIRST_LEVEL = 2
# Symbols beside a part of a long text that settle every cut in it: four tosses look back one symbol each, and a
# phrase over the few labels left is shorter than a dozen.
CONTEXT = 64


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from the one before it.

    Neighbours must differ, and do so afterwards. ``first`` lists the symbols
    that start a text: they are compared with themselves, last bit flipped.
    """
    differ = symbols.copy()
    differ[1:] ^= symbols[:-1]
    differ[first] = 1
    lowest = differ & (~differ + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (2 * place + ((symbols & lowest) != 0)).astype(np.uint8)


def _phrases(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(name, first symbol) of each phrase, for texts that start at ``texts``.

    A run of one symbol is a symbol of its own first, named by its length too.
    """
    starts_text = np.zeros(len(names) + 1, bool)
    starts_text[texts] = True
    new = np.empty(len(names), bool)
    new[0] = True
    np.not_equal(names[1:], names[:-1], out=new[1:])
    new |= starts_text[:-1]
    at = np.flatnonzero(new)
    runs = np.diff(at, append=len(names))
    symbols = names[at]
    first = np.flatnonzero(starts_text[at])
    labels = toss(symbols, first)
    for _ in range(3 if symbols.dtype == np.uint64 else 2):
        labels = toss(labels, first)
    cut = np.zeros(len(labels), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[first[1:] - 1] = False  # the next text has no say in this one
    cut[first] = True
    phrases = np.flatnonzero(cut)
    values = symbols.astype(np.uint64)
    long = np.flatnonzero(runs > 1)
    values[long] = scramble(values[long] + (runs[long].astype(np.uint64) << np.uint64(20)))
    return stretch_hashes(values, phrases), at[phrases]


def _far_enough(names: np.ndarray, at: int, step: int) -> int:
    """A place ``CONTEXT`` changes of symbol before or after ``at``, or the end of ``names``."""
    reach = 4 * CONTEXT
    while True:
        to = min(max(at + step * reach, 0), len(names))
        between = names[min(at, to):max(at, to)]
        if to in (0, len(names)) or np.count_nonzero(between[1:] != between[:-1]) > CONTEXT:
            return to
        reach *= 4


def parse_level(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the symbols of each text into phrases: (phrase names, bounds of each text).

    ``names`` may not be empty; texts without symbols stay so. A long text,
    which comes alone, is parsed in parts that overlap: a cut depends on a few
    neighbours only, and each part keeps the phrases that start in it.
    """
    if len(bounds) > 2 or len(names) <= 2 * PASS_BYTES:
        found, starts = _phrases(names, bounds[:-1])
        return found, np.searchsorted(starts, bounds)
    parts = []
    for at in range(0, len(names), PASS_BYTES):
        to = min(at + PASS_BYTES, len(names))
        low, high = _far_enough(names, at, -1), _far_enough(names, to, 1)
        found, starts = _phrases(names[low:high], np.zeros(1, np.int64))
        parts.append(found[(starts + low >= at) & (starts + low < to)])
    found = np.concatenate(parts)
    return found, np.array([0, len(found)])


def fingerprints(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, SLOTS) 16-bit values for a run of texts; ``EMPTY`` where a class has no phrase."""
    texts = len(offsets) - 1
    none = np.uint64(1 << 32)
    smallest = np.full(texts * SLOTS, none, np.uint64)
    names, bounds, level = content, offsets, 0
    while len(names):
        names, bounds = parse_level(names, bounds)
        level += 1
        sizes = np.diff(bounds)
        # A text that is down to one phrase is done; that phrase names all of it.
        counted = sizes == 1 if level < FIRST_LEVEL else sizes > 0
        owner = np.repeat(np.arange(texts, dtype=np.int32), sizes)
        for at in range(0, len(names), PASS_BYTES):
            of = owner[at:at + PASS_BYTES]
            chosen = counted[of]
            mixed = scramble(names[at:at + PASS_BYTES][chosen])
            slot = of[chosen] * SLOTS + (mixed >> np.uint64(58)).astype(np.int64)
            np.minimum.at(smallest, slot, (mixed >> np.uint64(26)) & np.uint64(0xFFFFFFFF))
        going = (sizes > 1)[owner]
        names, bounds = names[going], np.concatenate([[0], np.cumsum(np.where(sizes > 1, sizes, 0))])
    found = np.where(smallest == none, np.uint64(EMPTY), (smallest & np.uint64(0xFFFF)) % np.uint64(EMPTY))
    return found.astype(np.uint16).reshape(texts, SLOTS)


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a string of ``4 * SLOTS`` hex digits.

    Null and empty texts have the fingerprint without any phrase. Other columns
    stay as they are.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def mark(texts: pa.Array) -> pa.Array:
        found = []
        for run in passes(texts):
            digits = fingerprints(*run).astype(">u2").tobytes().hex()
            found += [digits[at:at + 4 * SLOTS] for at in range(0, len(digits), 4 * SLOTS)]
        return pa.array(found, pa.string())

    return docs.withColumn(name, mark(F.col(text_col)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 1 if both have no phrase, null if one is null."""
    places = F.sequence(F.lit(1), F.lit(4 * SLOTS - 3), F.lit(4))
    empty = f"{EMPTY:04x}"

    def count(test) -> Column:
        return F.size(F.filter(places, lambda i: test(F.substring(a, i, 4), F.substring(b, i, 4))))

    same = count(lambda x, y: (x == y) & (x != empty))
    used = count(lambda x, y: (x != empty) | (y != empty))
    return F.when(a == b, 1.0).otherwise(same / F.greatest(used, F.lit(1)))
