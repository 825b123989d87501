"""Vectorised 64-bit hashes of the words, lines and shingles of whole texts.

All functions work on the UTF-8 bytes of an Arrow string column, a bounded
slice of documents at a time, so that memory follows the slice and not the
batch. Hashes depend on the bytes alone and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer document makes a slice of its own.
SLICE_BYTES = 1 << 20

# An odd multiplier and its inverse modulo 2**64: a run of bytes hashes to the
# same value wherever it starts.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64
    finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        length = max(size, SLICE_BYTES + 1)
        table = np.full(length, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length == SLICE_BYTES + 1:
            _powers[base] = table
    return table[:size]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``SLICE_BYTES``.

    Yields (first row, end row, bytes, offsets), where row ``first + i`` holds
    ``bytes[offsets[i]:offsets[i + 1]]``. A null text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def running_sums(data: np.ndarray) -> np.ndarray:
    """What :func:`run_hashes` needs of ``data``, for callers that hash several kinds of run."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=total[1:])
    return total


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A hash of each run ``data[starts[i]:ends[i]]``."""
    total = running_sums(data) if sums is None else sums
    hashes = total[ends] - total[starts]
    hashes *= _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def word_spans(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = BLANKS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words are runs of bytes that are not in ``breaks``.

    Returns their starts, their ends, and for each document the index of its
    first word, closed by the number of words.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(breaks[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    finishes = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    finishes[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and each document's first."""
    starts, ends, firsts = word_spans(data, offsets)
    return run_hashes(LOWER[data], starts, ends), firsts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, by the position of its first."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for step in range(1, width):
        total *= np.uint64(_BASE)
        total += words[step:step + count]
    return mix(total)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The set of word shingles of every text, as (row, sorted hashes).

    A text with one to ``width - 1`` words has its whole word sequence as its
    only shingle; one without words has the empty set.
    """
    for first, end, data, offsets in text_slices(column):
        words, firsts = word_hashes(data, offsets)
        windows = window_hashes(words, width)
        for row in range(first, end):
            begin, stop = firsts[row - first], firsts[row - first + 1]
            if stop - begin >= width:
                yield row, np.unique(windows[begin:stop - width + 1])
            elif stop > begin:
                padded = np.concatenate([words[begin:stop], np.zeros(width - (stop - begin), dtype=np.uint64)])
                yield row, window_hashes(padded, width)
            else:
                yield row, windows[:0]
