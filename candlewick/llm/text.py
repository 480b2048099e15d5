"""Vectorised access to the texts of Arrow batches: bytes, words and hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once. Peak memory is about 60 times this, or 60 times the longest text if that is longer.
SLICE_BYTES = 1 << 18

#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Each byte with A-Z turned to a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SYMBOL = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins, with the total length last. NULL counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the number of its text. A word is a run of bytes that are no separators."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SEPARATOR[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] |= inside[cuts + 1]
    last[cuts - 1] |= inside[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def prefix_hash(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial hash from which `span_hash` takes the hash of any span. Symbols are 64-bit."""
    n = len(symbols)
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    out = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * _powers[0][:n], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans, equal for equal content wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each byte."""
    return _SYMBOL[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word."""
    return span_hash(prefix_hash(byte_symbols(data)), starts, ends)


class HashIndex:
    """Finds 64-bit keys in a fixed set of distinct keys, for whole arrays at once."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.shift = np.uint64(64 - max(8, int(len(keys)).bit_length() + 2))
        tops = mixed(self.keys) >> self.shift
        by_top = np.argsort(tops, kind="stable")
        self.order, self.keys = self.order[by_top], self.keys[by_top]
        self.first = np.searchsorted(tops[by_top], np.arange((1 << (64 - int(self.shift))) + 1)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key in the array given at the start, or -1."""
        out = np.full(len(wanted), -1, np.int64)
        if not len(self.keys):
            return out
        top = mixed(wanted) >> self.shift
        at, end = self.first[top], self.first[top + np.uint64(1)]
        live = np.flatnonzero(at < end)
        at, end = at[live], end[live]
        while len(live):
            hit = self.keys[at] == wanted[live]
            out[live[hit]] = self.order[at[hit]]
            at = at + 1
            on = ~hit & (at < end)
            live, at, end = live[on], at[on], end[on]
        return out
