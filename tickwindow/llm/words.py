"""Word and shingle hashes of whole texts, computed on the bytes of Arrow columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. All steps work on byte arrays in blocks, so one very long text costs no more memory per
byte than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
PART_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

EXACT = np.arange(1, 257, dtype=np.uint64)
FOLD_ASCII_CASE = EXACT.copy()
FOLD_ASCII_CASE[65:91] = EXACT[97:123]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of at most ``PART_BYTES`` of text; a longer text is a part of its own."""
    ends = np.concatenate([[0], pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64())).to_numpy()])
    at = 0
    while at < len(batch):
        until = max(at + 1, int(np.searchsorted(ends, ends[at] + PART_BYTES, "right")) - 1)
        yield batch.slice(at, until - at)
        at = until


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the index of its first word (one more at the end)."""
    solid = ~SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # words never run on into the next row
    begins[cuts] = solid[cuts]
    stops[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; ``values`` maps each byte to the number that is hashed.

    Differences of running sums give the polynomial hash of every span at once.
    """
    powers, inverses = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))
    low, high, back = (np.zeros(len(starts), np.uint64) for _ in range(3))
    total, shift, unshift = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    for at in range(0, len(data), BLOCK):
        size = min(BLOCK, len(data) - at)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[at:at + size]] * powers[:size], out=sums[1:])
        i, j = np.searchsorted(starts, [at, at + size])
        inside = starts[i:j] - at
        low[i:j] = total + shift * sums[inside]
        back[i:j] = unshift * inverses[inside]
        i, j = np.searchsorted(ends, [at + 1, at + size + 1])
        high[i:j] = total + shift * sums[ends[i:j] - at]
        total = total + shift * sums[-1:]
        shift, unshift = shift * powers[size], unshift * inverses[size]
    return mix((high - low) * back + (ends - starts).astype(np.uint64))


def hash_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and for each row the index of its first word."""
    starts, ends, firsts = word_spans(data, offsets)
    return hash_spans(data, starts, ends, values), firsts


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words within a row, and each row's first index.

    A row with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    count, total = np.diff(firsts), len(hashes)
    out, valid = np.zeros(total, np.uint64), np.ones(total, bool)
    for back in range(1, width):
        ends = firsts[1:] - back
        valid[ends[ends >= firsts[:-1]]] = False
    runs = hashes
    for size in range(1, width + 1):
        if size > 1:
            runs = mix(runs[:-1] * np.uint64(BASE) + hashes[size - 1:])
        if size < width:
            short = firsts[:-1][count == size]
            out[short] = runs[short]
            valid[short] = True
    whole = np.repeat(count >= width, count)[:len(runs)]
    out[:len(runs)][whole] = runs[whole]
    return out[valid], np.concatenate([[0], np.cumsum(valid)])[firsts]
