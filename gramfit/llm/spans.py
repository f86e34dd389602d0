"""Vectorised work on the bytes of many texts at once, for use inside Arrow tasks.

The texts of a slice of rows lie one after the other in a single byte buffer. Every function here
works on that buffer with NumPy, so the cost for each byte is a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is taken alone. Bounds a task's memory.
SLICE_BYTES = 300_000
#: Rows that are worked on at once, for tables of very short texts.
SLICE_ROWS = 2_000
#: Odd multiplier of the polynomial digests, and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Length of the tables of their powers that a Python worker keeps.
KEPT_POWERS = 1 << 19
#: The white space that separates words: space and the control characters from tab to return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows that hold at most SLICE_BYTES of text and SLICE_ROWS rows, or one row."""
    for batch in batches:
        ends = text_buffer(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1
            to = min(max(to, at + 1), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, joined, and the n + 1 bounds of its texts (null: empty)."""
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


def word_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def word_bounds(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 bounds of each text's words in those lists."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    is_word = inside[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = is_word[begins]
    last = is_word.copy()
    last[:-1] &= ~is_word[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2**64. Only a table of fixed size is kept between calls."""
    return kept_powers(base)[:size] if size <= KEPT_POWERS else new_powers(base, size)


@lru_cache(maxsize=2)
def kept_powers(base: int) -> np.ndarray:
    return new_powers(base, KEPT_POWERS)


def new_powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out, out=out)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts made of the words data[start:end] with one space between, as an Arrow string column.
    `bounds`: of each text's words in the lists."""
    sizes = ends - starts + 1  # each word with the space after it
    after = np.append(0, np.cumsum(sizes))
    out = np.full(after[-1], 0x20, np.uint8)
    inside = np.arange(after[-1]) + np.repeat(starts - after[:-1], sizes)
    letters = np.ones(after[-1], bool)
    last = after[1:] - 1
    letters[last] = False
    out[letters] = data[inside[letters]]
    keep = np.ones(after[-1], bool)
    keep[after[bounds[1:][np.diff(bounds) > 0]] - 1] = False  # no space after a text's last word
    offsets = np.append(0, np.cumsum(keep))[after[bounds]]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[keep])]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).cast(pa.string())


class Digests:
    """64-bit digests of any stretch of a sequence, each in constant time after one pass."""

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        self.up, down = powers(int(BASE), size), powers(int(INVERSE), size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum((values.astype(np.uint64) + np.uint64(1)) * down[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Digests of values[start:end]; equal stretches have equal digests wherever they lie."""
        with np.errstate(over="ignore"):
            raw = (self.sums[ends] - self.sums[starts]) * self.up[starts]
            return mixed(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values one to one, so that their order looks random."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value of each run of `width` neighbours, the last one among equals."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    least = (values & ~low) | (low - np.arange(len(values), dtype=np.uint64))
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: n], least[width - reach : width - reach + n])
    return (low - (least[:n] & low)).astype(np.int64)


def phrases(units: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut each sequence's windows into phrases by rolling-hash triggers.

    A window of `window` units is triggered by the smallest rolling hash among its stretches of
    `gram` units. Neighbouring windows with one trigger form a phrase. The trigger depends on the
    window's own content only, so equal windows anywhere have equal triggers, equally placed.

    Returns for each phrase: the sequence it lies in, its first and last window start, its trigger
    digest, and the digest of all it covers, from the first start to the end of the last window.
    """
    empty = np.zeros(0, np.int64)
    if len(units) < window:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    digests = Digests(units)
    at = np.arange(len(units) - gram + 1)
    grams = digests.of(at, at + gram)
    trigger = sliding_least(grams, window - gram + 1)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(trigger)]
    whole = np.arange(len(trigger)) + window <= bounds[owner + 1]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    new = np.ones(len(starts), bool)
    new[1:] = (trigger[starts[1:]] != trigger[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
    head = np.flatnonzero(new)
    first, last = starts[head], starts[np.append(head[1:], len(starts)) - 1]
    return owner[first], first, last, grams[trigger[first]], digests.of(first, last + window)
