"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures, confirmed on full shingle sets.

A document's signature is 24 symbols, each the lowest 16 bits of one MinHash value of its word shingles. The signature
is cut into 6 chunks of 4 symbols. By the pigeonhole principle two signatures that differ in at most 11 symbols have a
chunk with at most one differing symbol, so they share the key that is left when that symbol is struck out. Every
document is therefore filed under the 24 keys "chunk without one of its symbols", and no pair below the distance is
missed. At a similarity of 0.8 a pair shares no key with a probability under 0.00004.

Documents with equal shingle sets are one node from the start. The others are linked in two steps, neither of which
writes all pairs of a group: first each document is compared with the smallest document under each of its keys, which
already joins most of a large group; then, where documents under one key are still apart, those outside the largest
group under the key are compared with all others there, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.storage import saved
from candlewick.llm.text import LOWER, mixed, slices, utf8, word_hashes, words

CHUNKS, WIDTH = 6, 4
#: Documents on either side of a block in which documents under one key are compared.
BLOCK = 2048

_FACTORS = mixed(np.arange(1, CHUNKS * WIDTH + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mixed(np.arange(101, 165, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its word shingles, A-Z lower-cased.

    A text with fewer words than a shingle has one shingle, the whole text; a text without words has none.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, owner = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    bounds = np.searchsorted(owner, np.arange(len(column) + 1))
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        rolled += hashes[k : k + len(rolled)] * _PLACES[k]
    rolled = mixed(rolled)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            yield mixed(np.sum(hashes[a:b] * _PLACES[: b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield rolled[:0]


def _keys(signatures: np.ndarray) -> np.ndarray:
    """The 24 keys of each signature: a number for chunk and struck symbol, then the three symbols that are left."""
    out = []
    for chunk in range(CHUNKS):
        symbols = signatures[:, chunk * WIDTH : (chunk + 1) * WIDTH].astype(np.int64)
        for struck in range(WIDTH):
            key = np.full(len(symbols), chunk * WIDTH + struck, np.int64)
            for k in range(WIDTH):
                if k != struck:
                    key = key << 16 | symbols[:, k]
            out.append(key)
    return np.stack(out, axis=1)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            signatures = np.zeros((n, CHUNKS * WIDTH), np.uint16)
            for i, shingles in enumerate(shingle_sets(batch.column("text"), width)):
                sizes[i] = len(shingles)
                if len(shingles):
                    sums[0, i] = shingles.sum()
                    sums[1, i] = mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()
                    lowest = np.array([(shingles * factor).min() for factor in _FACTORS])
                    signatures[i] = mixed(lowest) & np.uint64(0xFFFF)
            keys = _keys(signatures)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * keys.shape[1], keys.ravel()),
                ],
                ["id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return run


def _confirmed(width: int, percent: int):
    """Of rows (a, text, b, other_text), the pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text"), "other_text"):
            left, right = (shingle_sets(batch.column(name), width) for name in ("text", "other_text"))
            keep = []
            for x, y in zip(left, right, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _linked_in_block(width: int, percent: int):
    """In one block, the links of its queries to documents of other components, one for each component."""

    def run(table: pa.Table) -> pa.Table:
        ids, group = table.column("id").to_numpy(), table.column("component_id").to_numpy().copy()
        queries = np.flatnonzero(table.column("is_query").to_numpy())
        sets = []
        for batch in slices(table.to_batches(), "text"):
            sets.extend(shingle_sets(batch.column("text"), width))
        sizes = np.array([len(s) for s in sets], np.int64)
        values, holders = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, holders = values[order], holders[order]
        links = []
        for q in queries:
            low, high = np.searchsorted(values, sets[q], "left"), np.searchsorted(values, sets[q], "right")
            held = np.concatenate([holders[a:b] for a, b in zip(low, high, strict=True)] or [holders[:0]])
            shared = np.bincount(held, minlength=len(sets))
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[q] - shared)) & (group != group[q]))
            for other in near:
                if group[other] != group[q]:
                    links.append((ids[q], ids[other]))
                    group[group == group[other]] = group[q]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _rest(filed: DataFrame, found: DataFrame, block: int) -> DataFrame:
    """Blocks of documents that share a key but no component: (key, row block, column block, id, is_query).

    Queries are the documents outside the largest component under the key. Each meets every other document of the key
    in exactly one block.
    """
    placed = filed.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    groups = placed.groupBy("key", "component_id").agg(F.count("*").alias("n"))
    apart = groups.groupBy("key").agg(
        F.max(F.struct("n", "component_id")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("groups")
    )
    apart = apart.where("groups > 1").select(
        "key",
        F.col("largest.component_id").alias("largest"),
        F.ceil(F.col("n") / block).cast("int").alias("columns"),
        F.ceil((F.col("n") - F.col("largest.n")) / block).cast("int").alias("rows"),
    )
    placed = placed.join(apart, "key").withColumn("is_query", F.col("component_id") != F.col("largest"))
    own_row, own_column = F.expr("pmod(xxhash64(id), rows)"), F.expr("pmod(xxhash64(id, 1), columns)")
    every = lambda size: F.sequence(F.lit(0), F.col(size) - 1)
    targets = placed.select(
        "key", "id", "component_id", F.explode(every("rows")).alias("row"), own_column.cast("int").alias("column"),
        (F.col("is_query") & (own_row == F.col("row"))).alias("is_query"),
    )
    queries = placed.where("is_query").select(
        "key", "id", "component_id", own_row.cast("int").alias("row"), F.explode(every("columns")).alias("column"),
        F.lit(True).alias("is_query"),
    ).where(F.col("column") != own_column)
    return targets.union(queries)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80,
    block: int = BLOCK,
) -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for each row of `docs`; `kept` marks one document of each group.

    Two documents are linked if their sets of `width`-word shingles share at least `percent` per cent of their union.
    component_id is the smallest id that links lead to, the document's own included. NULL, empty and blank texts have
    no shingle and no link. Rows with the same id count as one document with several texts. A row whose id is NULL has
    no links, a NULL component_id and is kept. Other columns of `docs` are not used.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = saved(
        docs.mapInArrow(_sketches(width), "id long, n_shingles long, set_a long, set_b long, keys array<long>"),
        "sketches",
    )
    known = sketches.where("id is not null and n_shingles > 0")
    equal = known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first"))
    filed = known.join(equal, ["set_a", "set_b", "n_shingles"]).where("id = first")
    filed = filed.select("id", F.explode("keys").alias("key")).distinct()
    shared = filed.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    filed = saved(filed.join(shared.select("key", "pivot"), "key"), "filed")
    texts = saved(docs.join(filed.select("id").distinct(), "id", "left_semi"), "candidates")

    stars = filed.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    pairs = stars.join(texts.select(F.col("id").alias("a"), "text"), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("other_text")), "b"
    )
    links = saved(pairs.mapInArrow(_confirmed(width, percent), "a long, b long"), "confirmed")
    blocks = _rest(filed.select("key", "id"), components(links), block).join(texts, "id")
    more = blocks.groupBy("key", "row", "column").applyInArrow(_linked_in_block(width, percent), "a long, b long")
    copies = known.join(equal, ["set_a", "set_b", "n_shingles"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.union(more).union(copies))
    out = sketches.select("id", "n_shingles").join(found, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
