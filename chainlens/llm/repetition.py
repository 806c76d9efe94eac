r"""Quality rules for repetitive text, from suffix arrays.

The suffixes of a text, in sorted order, bring everything that it says twice
together: two neighbours in that order share a prefix, and its length is that
of a repeated passage. A repeat is maximal if it does not just continue one
that started a word earlier. The rules measure what share of a text lies
inside maximal repeats and how long the longest one is, whatever its length or
place, where counts of fixed windows have to guess a length first.

The symbols of the arrays are whole words, runs of ``[^\x20\x09-\x0D]``, so
repeats start and end between words, and the usual count of words in repeated
windows comes from the same array. Many texts are sorted at once: words of
different documents are different symbols, so no repeat crosses from one to
the next.

A text is worked on in one task. Beyond the text itself that takes its distinct
words and about 80 bytes for each word in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.session import ship_package

# Bytes of text whose suffixes are sorted together; a longer text is sorted alone.
TEXT_BYTES = 1 << 18
# Bytes of a long text that are cut into words at once.
PIECE_BYTES = 1 << 20
# The shortest repeat that counts, and the length of the windows of ``n_repeat_words``, in words.
LEAST_WORDS, WINDOW_WORDS = 5, 8
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
# Bytes that continue a character in UTF-8.
_CONTINUING = bytes(range(0x80, 0xC0))

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "repeated_chars bigint, longest_repeat bigint")


def suffix_places(symbols: np.ndarray) -> np.ndarray:
    """The place of each suffix of ``symbols`` among all of them in sorted order.

    Suffixes are sorted by their first symbol, then by the first two, four and
    so on. Each round only moves those that are still equal.
    """
    size = len(symbols)
    places = np.empty(size, np.int64)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    equal = np.diff(first, append=size)
    places[order] = np.repeat(first, equal)
    tied, width = order[np.repeat(equal, equal) > 1], 1
    while len(tied):
        after = tied + width
        then = np.where(after < size, places[np.minimum(after, size - 1)] + 1, 0)
        keys = places[tied] * (size + 1) + then
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        group = places[tied]
        start = np.flatnonzero(np.diff(group, prepend=-1))
        own = group + np.arange(len(tied)) - np.repeat(start, np.diff(start, append=len(tied)))
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        equal = np.diff(first, append=len(tied))
        places[tied] = np.repeat(own[first], equal)
        tied, width = tied[np.repeat(equal, equal) > 1], 2 * width
    return places


def longest_repeats(symbols: np.ndarray, least: int) -> np.ndarray:
    """For each position, the length of the longest stretch from there on that also starts elsewhere.

    Lengths below ``least`` are given as 0.
    """
    size = len(symbols)
    places = suffix_places(symbols)
    sorted_suffixes = np.empty(size, np.int64)
    sorted_suffixes[places] = np.arange(size)
    before = np.where(places > 0, sorted_suffixes[places - 1], size)
    ended = np.append(symbols, np.full(least, -1))
    shared = np.ones(size, bool)
    for step in range(least):
        shared &= ended[np.arange(size) + step] == ended[np.minimum(before + step, size + least - 1)]
    shared &= before < size
    # A suffix shares at least one symbol less with its neighbour than the suffix that starts one symbol earlier.
    text, others, lengths = memoryview(ended), memoryview(before), np.zeros(size + 1, np.int64)
    at, length = 0, 0
    for position in np.flatnonzero(shared):
        position = int(position)
        length = max(length - (position - at), least)
        other = others[position]
        while text[position + length] == text[other + length] != -1:
            length += 1
        lengths[position] = length
        at = position
    following = np.append(sorted_suffixes, size)[places + 1]
    return np.maximum(lengths[:-1], lengths[following])


def inside_repeats(repeats: np.ndarray, least: int) -> np.ndarray:
    """Whether each position lies in the union of the maximal repeats of at least ``least`` symbols."""
    starts = repeats >= np.maximum(np.append(0, repeats[:-1]), least)
    ends = np.where(starts, np.arange(len(repeats)) + repeats, 0)
    return np.arange(len(repeats)) < np.maximum.accumulate(ends)


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces that end at white space, so that no word is cut."""
    at = 0
    while at < len(text):
        to = at + PIECE_BYTES
        if to < len(text):
            found = [text.find(space, to) for space in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")]
            to = min((f for f in found if f >= 0), default=len(text))
        yield text[at:to]
        at = to


def _lines(text: bytes) -> tuple[int, int]:
    """How many lines with a word there are in ``text``, and how many different ones."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines), len(set(lines))


def measures(texts: list[bytes]) -> pa.Array:
    """The ``MEASURES`` of a run of texts."""
    known: dict[bytes, int] = {}
    runs, bounds, plain = [np.empty(0, np.int64)], [0], []
    for text in texts:
        total = 0
        for piece in _pieces(text):
            words = piece.split()
            runs.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
            total += len(words)
        bounds.append(bounds[-1] + total)
        lines, distinct = _lines(text)
        plain.append((len(text) - len(text.translate(None, SYMBOLS)), lines - distinct))
    words, cuts = np.concatenate(runs), np.array(bounds)
    chars = np.fromiter((len(w.translate(None, _CONTINUING)) for w in known), np.int64, len(known))[words]
    document = np.repeat(np.arange(len(texts)), np.diff(cuts))
    repeats = longest_repeats(words + document * len(known), min(LEAST_WORDS, WINDOW_WORDS))

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[cuts])

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, document, np.where(repeats >= LEAST_WORDS, repeats, 0))
    symbols, dup_lines = np.array(plain, np.int64).reshape(-1, 2).T
    found = [np.diff(cuts), per_text(chars), symbols, dup_lines,
             per_text(inside_repeats(repeats, WINDOW_WORDS).astype(np.int64)),
             per_text(np.where(inside_repeats(repeats, LEAST_WORDS), chars, 0)), longest]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in found],
                                      [field.split()[0] for field in MEASURES.split(", ")])


def _runs(texts: pa.Array) -> Iterator[list[bytes]]:
    """Whole texts of about ``TEXT_BYTES`` together, or a longer one alone; null texts are empty."""
    column = texts.cast(pa.large_string()).cast(pa.large_binary())
    ends = list(accumulate(pc.fill_null(pc.binary_length(column), 0).to_pylist(), initial=0))
    at = 0
    while at < len(column):
        to = at + 1
        while to < len(column) and ends[to + 1] - ends[at] <= TEXT_BYTES:
            to += 1
        yield [value or b"" for value in column[at:to].to_pylist()]
        at = to


def with_measures(docs: DataFrame, text_col: str = "text", name: str = "measures") -> DataFrame:
    """``docs`` with a struct of what its whole texts consist of.

    ``n_words`` and ``word_chars`` count words and the code points in them,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line. ``n_repeat_words`` counts words in windows
    of eight that occur twice or more, ``repeated_chars`` the code points of
    words in maximal repeats of five words or more, ``longest_repeat`` the words
    of the longest one.

    Null and empty texts have zeros. Rows that repeat an id or a text are
    measured one by one. A column called ``name`` is replaced; all others stay.
    """
    ship_package(docs.sparkSession)

    @arrow_udf(f"struct<{MEASURES.replace(' bigint', ':bigint')}>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [measures(run) for run in _runs(texts)]
        return pa.concat_arrays(found) if found else measures([])

    return docs.withColumn(name, measure(F.col(text_col)))


def too_repetitive(measured: Column, most_repeated: float = 0.3, longest: int = 100) -> Column:
    """True where repeats cover more than a share of a text's characters, or one is longer than so many words."""
    return ((measured["repeated_chars"] > F.lit(most_repeated) * measured["word_chars"])
            | (measured["longest_repeat"] > longest))
