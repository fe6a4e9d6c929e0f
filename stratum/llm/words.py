"""Words, lines and their 64-bit hashes for whole Arrow batches of texts.

A word is a longest run of characters other than space and the control
characters 9 to 13.  All of these separators are single bytes in UTF-8, so the
functions work on the texts' bytes and never build a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(lower: bool) -> np.ndarray:
    """A random odd number per byte value; with ``lower``, A-Z count as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each, so that the arrays made from
    them stay small; a longer text is a part of its own."""
    if not len(batch):
        return
    ends = text_bytes(batch.column(column))[1][1:]
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def run_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each longest run of marked bytes within one text."""
    padded = np.zeros(len(inside) + 2, dtype=np.int8)
    padded[1:-1] = inside
    change = np.diff(padded)
    starts, ends = change[:-1] == 1, change[1:] == -1
    borders = np.unique(offsets[1:-1])
    borders = borders[(borders > 0) & (borders < len(inside))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word."""
    return run_spans((data != 32) & ((data < 9) | (data > 13)), offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (in order, without overlaps): the sum of a mixed value of each byte and its place."""
    begin = np.zeros(len(data), dtype=np.uint64)
    inside = starts[starts < ends]
    begin[inside] = inside
    np.maximum.accumulate(begin, out=begin)
    place = np.arange(len(data), dtype=np.uint64) - begin
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix(byte_codes(lower)[data] + place * np.uint64(BASE)), out=sums[1:])
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i:i + count]
    return mix(total)


def group_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the length of all values."""
    if not len(sorted_values):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]])
