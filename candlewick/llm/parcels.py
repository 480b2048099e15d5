"""Parcels of documents: a few megabytes of text that travel together, compressed, to where their words' values arrive.

A value that belongs to a word (its token ids, its count) is worked out once for the whole corpus, not where the word
occurs. Each parcel sends out its distinct words, the values come back under the parcel's number, and only then is the
text gone through. So a frequent word is shuffled once per parcel, not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from candlewick.llm.text import slices

#: Bytes of text in a parcel, or one longer text.
PARCEL_BYTES = 2 << 20


def parcels(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows cut into parcels. A parcel's number depends on its rows alone, so that a task that runs again, or a
    second pass over the same table, gives the same numbers."""
    for batch in slices(batches, column, PARCEL_BYTES):
        digest = blake2b(digest_size=8)
        digest.update(_stream(batch, None))
        yield int.from_bytes(digest.digest(), "little", signed=True), batch


def _stream(batch: pa.RecordBatch, compression: pa.Codec | None) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=compression)) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def packed(batch: pa.RecordBatch) -> bytes:
    """The rows as one compressed value, which `unwrapped` reads."""
    return _stream(batch, pa.Codec("zstd", 6)).to_pybytes()


def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (parcel, rows) for each parcel."""
    for number, batch in parcels(batches):
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([packed(batch)], pa.binary())], ["parcel", "rows"])


def unwrapped(column: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """The rows of each parcel."""
    for value in column:
        yield from pa.ipc.open_stream(value.as_buffer())


def gathered(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked stretches of `values` in a row, and their lengths. Stretch i is values[offsets[i]:offsets[i + 1]]."""
    lengths = np.diff(offsets)[picks]
    ends = np.cumsum(lengths)
    where = np.repeat(offsets[:-1][picks] - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
    return values[where], lengths
