"""Benchmark decontamination under edit distance: random-walk embedding, bit-sampling hashes, exact confirmation.

The CGK embedding reads a text with a random walk: at each step it writes the current byte and then, depending on a
random bit for that step and byte, moves on or stays. Two texts a few edits apart soon walk in step again, so edit
distance becomes Hamming distance, and equal hashes of a few sampled steps find similar texts. Every word of a document
begins a window, and so does every character of a long run without white space, as in Chinese or dense code. Benchmark
items begin repetitions in the same way, so an item leaves dozens of chances to be met, and one unharmed stretch of about
twenty characters is enough. A meeting fixes where an item-sized window of the document
must lie; there the exact edit distance decides. Short items, which a walk may outrun, are also looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text import LOWER, HashIndex, byte_symbols, mixed, prefix_hash, slices, span_hash, utf8, words

#: Steps of the walk, and the sampled steps of each repetition's hash; the first few already rule out most windows.
STEPS, SAMPLED, EARLY = 40, 16, 5
#: Independent walks.
WALKS = 2
#: Bytes without white space from which on every character begins a window.
RUN = 24
#: Items of up to so many bytes are also looked up as they are. In a copy of a longer one, a window with room for a whole
#: walk begins at its first character or, if that is inside a run of less than RUN bytes, at its second word.
SHORT = STEPS + RUN
#: Bytes of benchmark text that are searched for in one pass over the documents.
ITEM_BYTES = 16 << 20
#: Grid in bytes on which meetings of the same item count as one.
_GRID = 32
#: Meetings worked out at once.
_MEETINGS = 1 << 20

_random = np.random.RandomState(20240501)
_MOVES = _random.randint(0, 2, (WALKS, STEPS, 256)).astype(np.int64)
_PICKED = np.sort([_random.permutation(STEPS)[:SAMPLED] for _ in range(WALKS)], axis=1)


def _walk(data: np.ndarray, at: np.ndarray, walk: int, early: HashIndex | None) -> tuple[np.ndarray, ...]:
    """Hashes of the sampled steps for walks from the given places; which places they are of; where each walk ended; and
    the hashes of the early steps. With `early`, walks whose early hash it lacks are given up."""
    own, at, begun = np.arange(len(at)), at.copy(), None
    hashes, taken = np.zeros(len(at), np.uint64), 0
    for step in range(STEPS):
        byte = data[at]
        if step in _PICKED[walk]:
            hashes = hashes * np.uint64(0x100000001B3) + byte + np.uint64(1)
            taken += 1
        at += _MOVES[walk, step][byte]
        if taken == EARLY and begun is None:
            begun = mixed(hashes + np.uint64(walk))
            if early is not None:
                alive = early.find(begun) >= 0
                own, at, hashes = own[alive], at[alive], hashes[alive]
    return mixed(hashes ^ np.uint64(walk + 7)), own, at, begun


def _lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    return np.concatenate([LOWER[data], np.zeros(STEPS + 1, np.uint8)]), offsets


def _starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin, and the number of the text of each."""
    starts, ends, owner = words(data, offsets)
    runs = np.flatnonzero(ends - starts >= RUN)
    sizes = ends[runs] - starts[runs] - 1
    inner = np.repeat(starts[runs] + 1 - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    character = data[inner] & 0xC0 != 0x80
    return np.concatenate([starts, inner[character]]), np.concatenate([owner, np.repeat(owner[runs], sizes)[character]])


def _grouped(keys: np.ndarray, items: np.ndarray) -> tuple[HashIndex, np.ndarray, np.ndarray]:
    """An index of the distinct keys, where the items of each begin, and the items by key."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return HashIndex(distinct), np.append(first, len(order)), items[order]


class ShortItems:
    """Items that are looked up as they are, by the hash of their first 1, 2, 4, 8... bytes and then of the whole."""

    def __init__(self, items: list[bytes]) -> None:
        self.widths: dict[int, tuple[HashIndex, dict[int, tuple[HashIndex, np.ndarray, np.ndarray]]]] = {}
        by_length: dict[int, list[int]] = {}
        for i, item in enumerate(items):
            if 0 < len(item) <= SHORT:
                by_length.setdefault(len(item), []).append(i)
        heads: dict[int, list[np.ndarray]] = {}
        lengths: dict[int, dict[int, tuple[HashIndex, np.ndarray, np.ndarray]]] = {}
        for length, found in by_length.items():
            prefix = prefix_hash(byte_symbols(np.frombuffer(b"".join(items[i] for i in found), np.uint8)))
            at, width = np.arange(len(found)) * length, 1 << length.bit_length() - 1
            heads.setdefault(width, []).append(span_hash(prefix, at, at + width))
            lengths.setdefault(width, {})[length] = _grouped(span_hash(prefix, at, at + length), np.array(found))
        for width, hashes in heads.items():
            self.widths[width] = HashIndex(np.unique(np.concatenate(hashes))), lengths[width]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, place) of the first copy of each item in each text."""
        prefix = prefix_hash(byte_symbols(data)) if self.widths else None
        for width, (heads, lengths) in self.widths.items():
            places = np.arange(max(0, len(data) - width + 1))
            places = places[heads.find(span_hash(prefix, places, places + width)) >= 0]
            texts = np.searchsorted(offsets, places, "right") - 1
            for length, (index, first, items) in lengths.items():
                inside = places + length <= offsets[texts + 1]
                at, text = places[inside], texts[inside]
                key = index.find(span_hash(prefix, at, at + length))
                at, text, key = at[key >= 0], text[key >= 0], key[key >= 0]
                for k in np.unique(text * len(first) + key, return_index=True)[1]:
                    for item in items[first[key[k]] : first[key[k] + 1]]:
                        yield int(text[k]), int(item), int(at[k] - offsets[text[k]])


def distances(item: bytes, regions: list[bytes]) -> np.ndarray:
    """The smallest edit distance in bytes between the item and any stretch of each region."""
    width = max(map(len, regions))
    text = np.full((len(regions), width), 256, np.int32)
    for row, region in zip(text, regions, strict=True):
        row[: len(region)] = np.frombuffer(region, np.uint8)
    column = np.arange(width + 1)
    cost = np.zeros((len(regions), width + 1), np.int32)
    for done, byte in enumerate(item, 1):
        new = np.empty_like(cost)
        new[:, 0] = done
        np.minimum(cost[:, :-1] + (text != byte), cost[:, 1:] + 1, out=new[:, 1:])
        cost = (np.minimum.accumulate(new - column, axis=1) + column).astype(np.int32)
    return cost.min(axis=1)


def _plausible(item: bytes, regions: list[bytes], edits: int) -> list[bool]:
    """Whether each region has enough byte triples of the item. An edit spoils three triples at most, so a region that
    fails has no stretch within the edits."""
    triples = lambda text: (lambda b: b[:-2] << 16 | b[1:-1] << 8 | b[2:])(np.frombuffer(text, np.uint8).astype(np.int32))
    known = np.zeros(1 << 24, bool)
    known[triples(item)] = True
    return [len(r) > 2 and int(known[triples(r)].sum()) >= len(item) - 2 - 3 * edits for r in regions]


class ItemIndex:
    """The hashes of benchmark items."""

    def __init__(self, ids: list, texts: list[str], tolerance: float) -> None:
        data, offsets = _lowered(pa.array(texts, pa.string()))
        self.ids, self.tolerance = ids, tolerance
        self.items = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        self.short = ShortItems(self.items)
        starts, owner = _starts(data[: offsets[-1]], offsets)
        self.early, self.full = [], []
        for walk in range(WALKS):
            hashes, _, ends, begun = _walk(data, starts, walk, None)
            whole = ends <= offsets[owner + 1]
            order = np.flatnonzero(whole)[np.argsort(hashes[whole], kind="stable")]
            keys, first = np.unique(hashes[order], return_index=True)
            places = (starts - offsets[owner])[order]
            self.early.append(HashIndex(np.unique(begun[whole])))
            self.full.append((HashIndex(keys), np.append(first, len(order)), owner[order], places))

    def leaks(self, column: pa.Array) -> list[tuple[int, int, int, int]]:
        """(text, item, place in bytes, edits) for each item found in a text, once with the fewest edits."""
        data, offsets = _lowered(column)
        starts, owner = _starts(data[: offsets[-1]], offsets)
        met = set()
        for walk in range(WALKS):
            hashes, own, _, _ = _walk(data, starts, walk, self.early[walk])
            index, first, items, places = self.full[walk]
            at = index.find(hashes)
            at, start = at[at >= 0], own[at >= 0]
            counts = first[at + 1] - first[at]
            total = np.cumsum(counts)
            for part in np.split(np.arange(len(at)), np.searchsorted(total, np.arange(_MEETINGS, counts.sum(), _MEETINGS))):
                n = counts[part]
                i = np.repeat(first[at[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                s = np.repeat(start[part], n)
                cells = (starts[s] - offsets[owner[s]] - places[i]) // _GRID
                met.update(zip(*np.unique([items[i], owner[s], cells], axis=1).tolist(), strict=True))
        by_item: dict[int, list[tuple[int, int]]] = {}
        for item, text, cell in met:
            by_item.setdefault(item, []).append((text, cell))
        best = {(text, item): (0, place) for text, item, place in self.short.find(data[: offsets[-1]], offsets)}
        for item, found in by_item.items():
            wanted = self.items[item]
            edits = int(self.tolerance * len(wanted))
            inexact = []
            for text, cell in found:
                a = max(0, cell * _GRID - edits)
                region = data[offsets[text] + a : min(offsets[text + 1], offsets[text] + (cell + 1) * _GRID + len(wanted) + edits)]
                region = region.tobytes()
                exact = region.find(wanted)
                if exact >= 0:
                    best[text, item] = (0, a + exact)
                else:
                    inexact.append((text, a, region))
            inexact = [x for x in inexact if (x[0], item) not in best]
            likely = _plausible(wanted, [x[2] for x in inexact], edits)
            inexact = [x for x, ok in zip(inexact, likely, strict=True) if ok]
            for some in range(0, len(inexact), 1024):
                part = inexact[some : some + 1024]
                for (text, a, _), distance in zip(part, distances(wanted, [x[2] for x in part]), strict=True):
                    if distance <= edits:
                        best[text, item] = min(best.get((text, item), (distance, a)), (int(distance), a))
        return [(text, item, int(place), distance) for (text, item), (distance, place) in sorted(best.items())]


def leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.1, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row (doc id, item id, place, edits) for each benchmark item that a document holds.

    A document holds an item if some stretch of its text is at most `tolerance` times the item's length in edits away
    from it (insertions, deletions and replacements of UTF-8 bytes, A-Z lower-cased). `place` is about where, in bytes.
    Every exact copy is found, however short the item and whatever stands around it; only an item of mostly white space may
    be missed inside a longer word. Of items under about 20 bytes only
    exact copies are found. NULL and empty texts hold nothing. Repeated rows give repeated results. Other columns are not used.

    The benchmark is sent to the tasks in parts of ITEM_BYTES at most, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text <> ''")
    parts = items.agg(F.ceil(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / ITEM_BYTES)).first()[0]
    item_type = items.schema["item"].dataType
    schema = f"id {docs.schema['id'].dataType.simpleString()}, item {item_type.simpleString()}, place long, edits int"
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item"] for r in rows], [r["text"] for r in rows], tolerance))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                hits = index.value.leaks(batch.column("text"))
                ids = batch.column("id").take(pa.array([h[0] for h in hits], pa.int64()))
                names = pa.array([index.value.ids[h[1]] for h in hits])
                yield pa.RecordBatch.from_arrays(
                    [ids, names.cast(pa.int64()) if not hits else names, pa.array([h[2] for h in hits], pa.int64()),
                     pa.array([h[3] for h in hits], pa.int32())],
                    ["id", "item", "place", "edits"],
                )

        found = found.union(docs.mapInArrow(run, schema))
    return found.toDF(id_column, item_column, "place", "edits")
