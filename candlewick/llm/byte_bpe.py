"""Byte-level BPE encoding and decoding of whole tables, with each distinct word encoded once for the whole corpus.

Texts are cut into pre-tokens ("words" below) by the split pattern of the vocabulary. Words that are frequent in a
sample are encoded first and sent to every task. Each parcel of documents sends out its other distinct words with their
places; they are shuffled by word, encoded once, sent back to their parcel, many in a row, and the ids are put in the order
of the text. Decoding looks the bytes of each id up in the token table.
"""

from __future__ import annotations

import base64
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.parcels import gathered, parcels, unwrapped, wrapped
from candlewick.llm.text import HashIndex, mixed, prefix_hash, slices, span_hash, utf8

#: The split pattern that `split` follows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts, about, that frequent words are looked for in, and how often one must occur there.
SAMPLE_TEXTS, FREQUENT = 8_000, 2
#: Encoded words, and bytes of their ids, that a task collects before it sends each parcel its share as one row.
PACKED_WORDS, PACKED_BYTES = 1 << 18, 8 << 20

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other (0)."""
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)
    kinds[_WHITE] = _SPACE
    return kinds


def split(column: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one string; where each word begins, with the total length last; the words' hashes; and for each text
    the number of its first word, with the number of all words last."""
    data, offsets = utf8(column)
    joined = data.tobytes().decode("utf-8")
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    n = len(joined)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    first = np.zeros(n + 1, bool)
    first[heads] = True
    kind = _kinds()[points]
    start = first.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white-space character before other text stands alone, or joins that text if it is a space.
    before = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1:n]) if n else np.zeros(0, int)
    start[before] = True
    start[before + 1] = points[before] != 32
    # An apostrophe that begins a word takes a contraction's letters.
    marks = np.flatnonzero((points[:-1] == ord("'")) & start[: n - 1] & (kind[1:] == _LETTER) & ~first[1:n]) if n else before
    for mark in marks:
        letters = joined[mark + 1 : mark + 3]
        size = 1 if letters[0] in "stmd" else 2 if letters in ("re", "ve", "ll") and not first[mark + 2] else 0
        if size:
            start[mark + 1] = False
            start[mark + 1 + size] = True
    start[n] = True
    begins = np.flatnonzero(start)
    return joined, begins, _span_hashes(joined, begins), np.searchsorted(begins, heads)


def _span_hashes(text: str, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each stretch of the text between two neighbouring bounds."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    prefix = prefix_hash(mixed(points.astype(np.uint64) + np.uint64(1)))
    return span_hash(prefix, bounds[:-1], bounds[1:])


class Vocabulary:
    """Token ranks, and the encodings of frequent words."""

    def __init__(self, ranks: dict[bytes, int], frequent: list[str] | None = None) -> None:
        self.ranks = ranks
        words = frequent or []
        encoded = [self.encode_word(word) for word in words]
        self.values = np.array([i for ids in encoded for i in ids], np.int32)
        self.offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in encoded])]).astype(np.int64)
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        self.index = HashIndex(_span_hashes("".join(words), np.concatenate([[0], ends]).astype(np.int64)))

    def encode_word(self, word: str) -> list[int]:
        if not hasattr(self, "_library"):
            self._library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self._library.encode_ordinary(word)

    def look_up(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The number of each word of the texts; for each text the place of its first word, with the count of all words
        last; and the words that are not frequent, in order. Those are numbered after the frequent ones."""
        joined, begins, hashes, heads = split(column)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        number = self.index.find(distinct)
        missing = np.flatnonzero(number < 0)
        words = [joined[a:b] for a, b in zip(begins[first[missing]], begins[first[missing] + 1], strict=True)]
        order = sorted(range(len(words)), key=words.__getitem__)
        number[missing[order]] = len(self.offsets) - 1 + np.arange(len(order))
        return number[which], heads, [words[i] for i in order]

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "_library"}


def load(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _frequent_words(docs: DataFrame) -> list[str]:
    """Words that occur FREQUENT times in a sample of the texts. They are counted in tasks, so that no text is collected."""
    part = int((1 << 20) * min(1.0, SAMPLE_TEXTS / max(docs.count(), 1)))
    sample = docs.where("text is not null").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part).select("text").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            joined, begins, _, _ = split(batch.column("text"))
            counts = Counter(joined[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = sample.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return sorted(counted.where(F.col("n") >= FREQUENT).select("word").toArrow().column("word").to_pylist())


def _packed(batches: list[pa.RecordBatch], values: list[bytes], width: int) -> pa.RecordBatch:
    """One row for each parcel: the places of its words, how many ids each has, and these ids of `width` bytes each."""
    table = pa.Table.from_batches(batches)
    parcel, place = table.column("parcel").to_numpy(), table.column("place").to_numpy()
    order = np.lexsort((place, parcel))
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(parcel[order])) + 1, [len(order)]])
    sizes = np.array([len(value) for value in values], np.int32)[order]
    ends = np.concatenate([[0], np.cumsum(sizes)])[cuts]
    columns = [
        (place[order].tobytes(), cuts * 4), ((sizes // width).astype(np.int32).tobytes(), cuts * 4),
        (b"".join([values[i] for i in order]), ends),
    ]
    rows = [
        pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data)])
        for data, bounds in columns
    ]
    return pa.RecordBatch.from_arrays([pa.array(parcel[order][cuts[:-1]]), *rows], ["parcel", "places", "sizes", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, ids) for each row of `docs`: the token ids of the whole text, an empty list for NULL and empty texts.

    Special tokens are neither added nor recognised. Repeated rows give repeated results. Other columns are not used.

    `docs` is gone through twice and must give the same rows in the same order, as a table read from files does; save any
    other frame first. A difference is noticed and raises an error.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = spark.sparkContext.broadcast(Vocabulary(ranks, _frequent_words(docs)))
    width = np.dtype(np.uint16 if max(ranks.values(), default=0) < 1 << 16 else np.int32)

    def sent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in parcels(batches):
            words = shared.value.look_up(batch.column("text"))[2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), number)), pa.array(np.arange(len(words), dtype=np.int32)), pa.array(words, pa.string())],
                ["parcel", "place", "word"],
            )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, value, size = None, b"", 0
        held, values = [], []
        for batch in batches:
            for word in batch.column("word").to_pylist():
                if word != last:
                    last, value = word, np.array(shared.value.encode_word(word), width).tobytes()
                values.append(value)
                size += len(value)
            held.append(batch.select(["parcel", "place"]))
            if len(values) >= PACKED_WORDS or size >= PACKED_BYTES:
                yield _packed(held, values, width.itemsize)
                held, values, size = [], [], 0
        if values:
            yield _packed(held, values, width.itemsize)

    def assembled(texts: pa.Table, words: pa.Table) -> pa.Table:
        known, out = shared.value, []
        places, sizes, rare = (
            np.frombuffer(b"".join(words.column(name).to_pylist()), kind)
            for name, kind in (("places", np.int32), ("sizes", np.int32), ("ids", width))
        )
        order = np.argsort(places, kind="stable")
        order = order[np.diff(places[order], prepend=-1) > 0]  # equal parcels send their words more than once
        rare, sizes = gathered(rare, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), order)
        values = np.concatenate([known.values, rare.astype(np.int32)])
        offsets = np.concatenate([known.offsets, known.offsets[-1] + np.cumsum(sizes, dtype=np.int64)])
        for batch in unwrapped(texts.column("rows")):
            numbers, heads, rare_words = known.look_up(batch.column("text"))
            if len(rare_words) != len(order):
                raise RuntimeError("the documents changed between two passes; save them to a table first")
            ids, lengths = gathered(values, offsets, numbers)
            bounds = np.concatenate([[0], np.cumsum(lengths)])[heads]
            out.append(pa.table({"id": batch.column("id"), "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))}))
        return pa.concat_tables(out)

    words = docs.mapInArrow(sent_words, "parcel long, place int, word string").repartition("word")
    words = words.sortWithinPartitions("word").mapInArrow(encoded, "parcel long, places binary, sizes binary, ids binary")
    texts = docs.mapInArrow(wrapped, "parcel long, rows binary")
    kind = docs.schema["id"].dataType.simpleString()
    out = texts.groupBy("parcel").cogroup(words.groupBy("parcel")).applyInArrow(assembled, f"id {kind}, ids array<int>")
    return out.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The rows of `encoded` with a column `data`, the bytes that the ids stand for: empty for NULL and for no ids.

    The token table is bounded by the vocabulary and sent to every task. An unknown id is an error.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = encoded.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                column = batch.column(ids_column)
                sizes = np.array([len(v) if v.is_valid else 0 for v in column], np.int64)
                data, lengths = gathered(*table.value, column.flatten().to_numpy(zero_copy_only=False))
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
                array = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]
                )
                yield batch.append_column("data", array.cast(pa.binary()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("data", T.BinaryType())]))
