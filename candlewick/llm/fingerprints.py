"""Order-independent document fingerprints: a homomorphic multiset hash over paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors modulo a
power of two. Equal multisets of paragraphs give equal fingerprints in any order, and a paragraph is inserted or deleted
by adding or subtracting its vector, without the rest of the text.

The vector has two parts. Eight lanes modulo 2^64 hold random numbers drawn from the whole paragraph: they decide
equality. 128 lanes modulo 2^16 hold small signed counts of the paragraph's word triples: the cosine of two such parts
estimates how much text two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import saved
from candlewick.llm.text import byte_symbols, mixed, prefix_hash, slices, span_hash, utf8, words

STRONG, COUNTS = 8, 128
_SEEDS = mixed(np.arange(1, STRONG + 1, dtype=np.uint64))
_SECOND, _THIRD = mixed(np.arange(11, 13, dtype=np.uint64)) | np.uint64(1)
_TYPE = np.dtype([("strong", "<u8", STRONG), ("counts", "<u2", COUNTS)])


def vectors(column: pa.Array) -> np.ndarray:
    """The fingerprint of each text. Paragraphs are its non-empty lines; NULL and empty texts give the zero vector."""
    data, offsets = utf8(column)
    out = np.zeros(len(column), _TYPE)
    if not len(data):
        return out
    prefix = prefix_hash(byte_symbols(data))
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10), np.flatnonzero(data == 10) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    lines = data[starts] != 10
    starts, ends = starts[lines], ends[lines]
    if len(starts):
        owner = np.searchsorted(offsets, starts, "right") - 1
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        strong = mixed(span_hash(prefix, starts, ends)[:, None] ^ _SEEDS)
        out["strong"][owner[first]] = np.add.reduceat(strong, first, axis=0)
    begin, end, owner = words(data, offsets)
    if len(begin):
        line = np.searchsorted(starts, begin, "right")
        triple = span_hash(prefix, begin, end)
        hashes = triple.copy()
        triple[:-1] += np.where(line[:-1] == line[1:], hashes[1:] * _SECOND, np.uint64(0))
        triple[:-2] += np.where(line[:-2] == line[2:], hashes[2:] * _THIRD, np.uint64(0))
        triple = mixed(triple)
        lane = owner * COUNTS + (triple >> np.uint64(57)).astype(np.int64)
        sums = np.bincount(lane, 1.0 - 2.0 * (triple & np.uint64(1)), len(column) * COUNTS)
        out["counts"] = sums.astype(np.int64).astype(np.uint16).reshape(-1, COUNTS)
    return out


def combined(left: np.ndarray, right: np.ndarray, sign: int = 1) -> np.ndarray:
    """Fingerprints after inserting (sign 1) or deleting (sign -1) the paragraphs that `right` stands for."""
    out = left.copy()
    for part in _TYPE.names:
        out[part] = left[part] + right[part] if sign > 0 else left[part] - right[part]
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """From 0 to 1 for each pair: 1 for equal fingerprints, else the cosine of the counts, at least 0."""
    a, b = (x["counts"].view(np.int16).astype(np.float64) for x in (left, right))
    norms = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.clip((a * b).sum(axis=1) / np.maximum(norms, 1e-9), 0, 1)
    equal = (left["strong"] == right["strong"]).all(axis=1) & (left["counts"] == right["counts"]).all(axis=1)
    return np.where(equal, 1.0, cosine)


def packed(fingerprints: np.ndarray) -> pa.Array:
    """Fingerprints as binary values."""
    raw = np.ascontiguousarray(fingerprints).tobytes()
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(_TYPE.itemsize), len(fingerprints), [None, pa.py_buffer(raw)]
    ).cast(pa.binary())


def unpacked(column: pa.Array) -> np.ndarray:
    """The fingerprints that `packed` wrote; NULL stands for an empty document."""
    return np.frombuffer(b"".join(v or bytes(_TYPE.itemsize) for v in column.to_pylist()), _TYPE)


def fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, fingerprint) for each row of `docs`; other columns are not used."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed(vectors(batch.column("text")))], ["id", "fingerprint"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, fingerprint binary").withColumnRenamed("id", id_column)


def amend(fingerprints: DataFrame, changes: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Fingerprints (id, fingerprint) after `changes` (id, paragraph, sign): sign 1 inserts a paragraph, -1 deletes it.

    The texts are not needed. Documents without a change stay as they are; a change to an unknown id starts from an
    empty document. Changes are summed per task before they are shuffled, so many changes to one document are fine.
    """
    changes = changes.select(F.col(id_column).alias("id"), F.col("paragraph").alias("text"), "sign")

    def as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, group = np.unique(batch.column("id").to_numpy(zero_copy_only=False), return_inverse=True)
            found, sums = vectors(batch.column("text")), np.zeros(len(ids), _TYPE)
            signs = batch.column("sign").to_numpy(zero_copy_only=False)
            for part in _TYPE.names:
                np.add.at(sums[part], group, np.where((signs > 0)[:, None], found[part], -found[part]))
            yield pa.RecordBatch.from_arrays([pa.array(ids), packed(sums)], ["id", "fingerprint"])

    def total(table: pa.Table) -> pa.Table:
        parts, out = unpacked(table.column("fingerprint")), np.zeros(1, _TYPE)
        for part in _TYPE.names:
            out[part][0] = parts[part].sum(axis=0, dtype=parts[part].dtype)
        return pa.table({"id": table.column("id")[:1], "fingerprint": packed(out)})

    schema = "id long, fingerprint binary"
    rows = fingerprints.select(F.col(id_column).cast("long").alias("id"), "fingerprint")
    rows = rows.union(changes.withColumn("id", F.col("id").cast("long")).mapInArrow(as_rows, schema))
    return rows.groupBy("id").applyInArrow(total, schema).withColumnRenamed("id", id_column)


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row of `docs`, how its fingerprint compares with that of an edited text and of the next document.

    The edited text has the last quarter of the code points (rounded down) replaced by as many, or all, from the start of
    the next document. The order is by id, then text; the last document is followed by the first, and a lone document
    by itself. NULL counts as empty. Returns (id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next). Other columns are not used.

    Documents are sorted once over the cluster. Only the first and last document of each partition wait for a second,
    tiny step that joins them across partitions.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    values = (
        "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, "
        "near_next double"
    )
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id", "text")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        waiting = None
        for batch in slices(batches, "text"):
            if waiting is None:
                yield _edge(batch.slice(0, 1), part, "first")
            else:
                batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
            waiting = batch.slice(batch.num_rows - 1)
            if batch.num_rows > 1:
                text = batch.column("text")
                yield _compared(batch.slice(0, batch.num_rows - 1), text.slice(0, len(text) - 1), text.slice(1))
        if waiting is not None:
            yield _edge(waiting, part, "last")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text"), "next"):
            yield _compared(batch, batch.column("text"), batch.column("next"))

    schema = f"id {kind}, {values}, part int, edge string, text string"
    done = saved(ordered.mapInArrow(within, schema), "fingerprints")
    parts = [r["part"] for r in done.where("edge = 'last'").select("part").orderBy("part").collect()]
    follows = docs.sparkSession.createDataFrame(
        list(zip(parts, [*parts[1:], *parts[:1]], strict=True)), "part int, next_part int"
    )
    first = done.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next"))
    last = done.where("edge = 'last'").select("id", "part", "text").join(follows, "part").join(first, "next_part")
    out = done.where("edge is null").union(last.select("id", "text", "next").mapInArrow(across, schema))
    return out.select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


_COLUMNS = [
    "id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "part", "edge", "text",
]


def _edge(row: pa.RecordBatch, part: int, edge: str) -> pa.RecordBatch:
    """A row that waits for its neighbour in another partition."""
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays(
        [row.column("id"), *(pa.nulls(1, k) for k in kinds), pa.array([part], pa.int32()), pa.array([edge]), row.column("text")],
        _COLUMNS,
    )


def _compared(rows: pa.RecordBatch, texts: pa.Array, following: pa.Array) -> pa.RecordBatch:
    own, after = texts.to_pylist(), following.to_pylist()
    edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(own, after, strict=True)]
    mine, changed, other = vectors(texts), vectors(pa.array(edited, pa.string())), vectors(following)
    n = len(own)
    return pa.RecordBatch.from_arrays(
        [
            rows.column("id"), pa.array(map(len, own), pa.int64()),
            pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()), packed(mine), packed(changed),
            pa.array(likeness(mine, changed)), pa.array(likeness(mine, other)), pa.nulls(n, pa.int32()),
            pa.nulls(n, pa.string()), pa.nulls(n, pa.string()),
        ],
        _COLUMNS,
    )
