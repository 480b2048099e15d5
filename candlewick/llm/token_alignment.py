"""Alignment of the tokens that two tokenizers make of the same text.

Tokens of the two tokenizers are linked where their bytes overlap. Linked tokens form groups, which end where both
tokenizers end a token. They are found by pointer jumping: each token points to the token farthest to the right that it
overlaps, and doubling these steps for all tokens at once leads every token to the last one of its group.

Both tokenizers end a token before a single space between other characters. So a text falls apart there, and each
distinct part is encoded and aligned once, not wherever it occurs.

The first tokenizer (A) is a byte-level BPE, given as a file of the `tokenizers` library, and reads a space and the text.
The second (B) is a piece model of the `sentencepiece` library, which adds that space itself.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import secrets
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm.parcels import gathered, packed, unwrapped
from candlewick.llm.storage import saved
from candlewick.llm.text import slices

#: Distinct parts that a task remembers, and how many new ones are aligned at once.
REMEMBERED, AT_ONCE = 100_000, 1 << 14
#: Parcels of texts in a file. Each takes some megabytes, and a file's parcels are decoded together.
PARCELS_IN_FILE = 4

_PARTS = re.compile(r"(?<=\S) (?=\S)")
#: What follows a token's id in the text form of a group: another token, the other tokenizer's tokens, the next group.
_MARKS = (",", "|", ";")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each stretch between neighbouring bounds."""
    return np.diff(_bounds(values)[bounds])


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _steps(rising: np.ndarray) -> np.ndarray:
    """The distinct values of an array in rising order."""
    return rising[np.diff(rising, prepend=-1) > 0]


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers, none of them negative, in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _rises(values: np.ndarray) -> np.ndarray:
    """How much each number exceeds the one before, where falls wrap around. Packed, small rises take less room."""
    narrow = _narrow(values)
    return np.diff(narrow, prepend=narrow.dtype.type(0))


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class _Side:
    """The bytes of one tokenizer's tokens, and how their ids are written in groups."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.bytes, self.bounds = np.frombuffer(b"".join(tokens), np.uint8), _bounds(np.array([len(t) for t in tokens]))
        self.texts = np.array([f"{i}{mark}" for i in range(len(tokens)) for mark in _MARKS], object)

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return np.diff(self.bounds)[ids]


class TokenPairs:
    """Two tokenizers and the alignments of the parts that they have met. Built once and sent to the tasks."""

    def __init__(self, tokenizer: str, pieces: bytes) -> None:
        self.tokenizer, self.pieces = tokenizer, pieces
        self._start()

    def __getstate__(self) -> dict:
        return {"tokenizer": self.tokenizer, "pieces": self.pieces}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._start()

    def _start(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(self.tokenizer)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        letters, names = _byte_letters(), [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        added = {token["id"] for token in json.loads(self.tokenizer)["added_tokens"]}
        self.a = _Side([b"" if i in added else bytes(letters[c] for c in name) for i, name in enumerate(names)])
        read = self.second
        self.b = _Side([
            bytes([int(read.id_to_piece(i)[1:-1], 16)]) if read.is_byte(i) else read.id_to_piece(i).replace("▁", " ").encode()
            for i in range(read.vocab_size())
        ])
        self.numbers, self.groups = _Numbers(), []
        #: How often each part was met, counted half each time that rarer ones were forgotten.
        self.uses = np.zeros(0, np.int64)
        #: For each part: tokens of A and of B, groups, links, and whether both tokenizers give back its bytes.
        self.counts = np.zeros((0, 5), np.int64)
        #: The links of all parts in a row, each as one number of A's and B's token, and where those of each part begin.
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _forget_rare(self) -> None:
        """Keep the parts that were met more than once, or the most frequent ones if these are over half of what is remembered."""
        order = np.argsort(-self.uses, kind="stable")[: REMEMBERED // 2]
        kept = np.sort(order[self.uses[order] > 1])
        names = list(self.numbers)
        self.numbers, self.groups = _Numbers((names[k], i) for i, k in enumerate(kept.tolist())), [self.groups[k] for k in kept.tolist()]
        self.links, sizes = gathered(self.links, self.starts, kept)
        self.uses, self.counts, self.starts = self.uses[kept] // 2, self.counts[kept], _bounds(sizes)

    def parts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the parts of all texts in a row, and where each text's begin."""
        if len(self.numbers) > REMEMBERED:
            self._forget_rare()
        known, found, ends = len(self.numbers), [], [0]
        for text in texts:
            if text:
                found.extend(map(self.numbers.__getitem__, _PARTS.split(text)))
            ends.append(len(found))
        new = list(islice(self.numbers, known, None))
        for at in range(0, len(new), AT_ONCE):
            self._align(new[at : at + AT_ONCE])
        found = np.array(found, np.int64)
        uses = np.bincount(found, minlength=len(self.numbers))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        return found, np.array(ends)

    def _align(self, parts: list[str]) -> None:
        encoded = [e.ids for e in self.first.encode_batch_fast([f" {part}" for part in parts], add_special_tokens=False)]
        pieces = self.second.encode(parts, num_threads=1)
        heads = _bounds(np.array([len(part.encode()) + 1 for part in parts]))
        whole = np.frombuffer("".join(f" {part}" for part in parts).encode(), np.uint8)
        intact = np.ones(len(parts), bool)
        for side, ids in ((self.a, encoded), (self.b, pieces)):
            counts = np.array([len(i) for i in ids])
            data, sizes = gathered(side.bytes, side.bounds, _flat(ids))
            same = _sums(sizes, _bounds(counts)) == np.diff(heads)
            bounds = _bounds(_sums(sizes, _bounds(counts)))
            if not same.all():  # compare the bytes of the parts whose length is right
                there, here = (gathered(x, y, np.flatnonzero(same))[0] for x, y in ((data, bounds), (whole, heads)))
                wrong = _sums(there != here, _bounds(np.diff(heads)[same]))
            else:
                wrong = _sums(data != whole, heads)
            intact &= same
            intact[np.flatnonzero(same)[wrong > 0]] = False
        if not intact.all():
            encoded, pieces = ([own if ok else [] for own, ok in zip(ids, intact, strict=True)] for ids in (encoded, pieces))
        n_a, n_b = (np.array([len(own) for own in ids]) for ids in (encoded, pieces))
        a, b = map(_flat, (encoded, pieces))
        ends_a, ends_b = np.cumsum(self.a.sizes(a)), np.cumsum(self.b.sizes(b))
        last = terminals(ends_a, ends_b)
        stops = np.cumsum(np.where(intact, np.diff(heads), 0))
        cells = _steps(np.sort(np.concatenate([ends_a, ends_b]), kind="stable"))
        at_a, at_b = np.searchsorted(ends_a, cells), np.searchsorted(ends_b, cells)
        n_links = np.diff(np.searchsorted(cells, stops, "right"), prepend=0)
        n_groups = np.diff(np.searchsorted(_steps(ends_b[last[len(a) :]]), stops, "right"), prepend=0)
        self.counts = np.concatenate([self.counts, np.column_stack([n_a, n_b, n_groups, n_links, intact])])
        self.links = np.concatenate([self.links, a[at_a] << 32 | b[at_b]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_links)])
        self._write(a, b, last, np.cumsum(n_a + n_b))

    def _write(self, a: np.ndarray, b: np.ndarray, last: np.ndarray, ends: np.ndarray) -> None:
        """Keep the groups of each part as text: `a1,a2|b1;` with the ids of A's and B's tokens."""
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, last))
        group, side = last[order], side[order]
        other = np.ones(len(order), bool)
        other[:-1] = group[1:] != group[:-1]
        mark = np.where(other, 2, 0)
        mark[:-1] |= ~other[:-1] & (side[1:] != side[:-1])
        ids = np.concatenate([a, b])[order] * len(_MARKS) + mark
        texts = np.empty(len(order), object)
        texts[side == 0], texts[side == 1] = self.a.texts[ids[side == 0]], self.b.texts[ids[side == 1]]
        texts = texts.tolist()
        start = 0
        for end in ends.tolist():
            self.groups.append("".join(texts[start:end]))
            start = end


def terminals(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the token of B that ends its group. Both must end at the same byte.

    A token of A points to B's token over its last byte. A token of B points to A's token over its last byte, or to itself
    if that ends there as well.
    """
    under, over = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    n = len(ends_a)
    last = np.concatenate([n + under, np.where(ends_a[over] == ends_b, n + np.arange(len(ends_b)), over) if n else over])
    while True:
        farther = last[last]
        if np.array_equal(farther, last):
            return last - n
        last = farther


def load(tokenizer_path: str, pieces_path: str) -> TokenPairs:
    """Both tokenizers, read where the job is started."""
    with open(tokenizer_path, encoding="utf-8") as tokenizer, open(pieces_path, "rb") as pieces:
        return TokenPairs(tokenizer.read(), pieces.read())


def _readable(pairs: TokenPairs, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Parts and text bounds, without the texts whose bytes a tokenizer does not give back."""
    parts, bounds = pairs.parts(column.to_pylist())
    sizes = np.diff(bounds)
    lost = _sums(pairs.counts[parts, 4] == 0, bounds) > 0
    return parts[~np.repeat(lost, sizes)], _bounds(np.where(lost, 0, sizes))


def align(docs: DataFrame, pairs: TokenPairs, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, groups) for each row of `docs`: the groups of both tokenizers' ids, as `a1,a2|b1;a3|b2,b3`.

    It is empty for NULL and empty texts, and for those whose bytes a tokenizer does not give back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            parts, bounds = _readable(shared.value, batch.column("text"))
            groups = [shared.value.groups[p] for p in parts.tolist()]
            found = ["".join(groups[x:y])[:-1] for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string())], ["id", "groups"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, groups string").withColumnRenamed("id", id_column)


def compare(docs: DataFrame, pairs: TokenPairs, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of both tokenizers fit together in each row of `docs`, judged by the whole corpus.

    A link's count is the number of rows in which a token of the same id of A is linked with one of the same id of B.
    Returns (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): tokens, groups and links; the links whose
    count is the highest that their id of A has anywhere, ties included; the sum of the links' counts; and a checksum of
    what `align` returns, empty if there are no tokens.

    NULL and empty texts, and those whose bytes a tokenizer does not give back, have no tokens. Repeated rows count as
    often as they occur. Other columns are not used. Each parcel of texts sends out its distinct links and gets their
    counts back, so that neither a frequent link nor the table of all links has to fit in one task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        for batch in slices(batches, "text"):
            parts, bounds = _readable(pairs, batch.column("text"))
            groups, digests = [pairs.groups[p] for p in parts.tolist()], []
            for x, y in zip(bounds[:-1], bounds[1:], strict=True):
                digests.append(hashlib.sha256("".join(groups[x:y])[:-1].encode()).hexdigest() if y > x else "")
            counts = np.column_stack([_sums(pairs.counts[parts, k], bounds) for k in range(4)])
            distinct, which = np.unique(parts, return_inverse=True)
            texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            used, times = np.unique(texts * max(len(distinct), 1) + which, return_counts=True)
            texts, used = used // max(len(distinct), 1), used % max(len(distinct), 1)
            links, sizes = gathered(pairs.links, pairs.starts, distinct)
            links, place = np.unique(links, return_inverse=True)
            spread, each = gathered(place, _bounds(sizes), used)
            holders = np.unique(np.repeat(texts, each) * max(len(links), 1) + spread) % max(len(links), 1)
            rows = {"ids": batch.column("id"), "digests": pa.array(digests, pa.string())}
            arrays = {
                "counts": counts.ravel(), "n_parts": np.bincount(texts, minlength=batch.num_rows), "times": times,
                "n_places": sizes, "places": place,
            }
            rows |= {name: pa.array(_narrow(values)) for name, values in arrays.items()} | {"parts": pa.array(_rises(used))}
            lists = [pa.ListArray.from_arrays([0, len(values)], values) for values in rows.values()]
            columns = {
                "parcel": pa.array([secrets.randbits(63)]), "rows": pa.array([packed(pa.record_batch(lists, list(rows)))], pa.binary()),
                "n": pa.array([np.bincount(holders, minlength=len(links)).astype(np.int32)], pa.list_(pa.int32())),
                "links": pa.ListArray.from_arrays([0, len(links)], pa.array(links)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = "parcel long, rows binary, n array<int>, links array<long>"
    parcels = saved(docs.mapInArrow(run, schema), "token-links", PARCELS_IN_FILE)

    counted = parcels.select(F.inline(F.arrays_zip("links", "n"))).groupBy(F.col("links").alias("link")).agg(F.sum("n").alias("n"))
    of_a = Window.partitionBy(F.shiftright("link", 32))  # at most one row for each id of B
    counted = saved(counted.select("link", "n", (F.col("n") == F.max("n").over(of_a)).alias("best")), "link-counts")
    sent = parcels.select(F.col("parcel").alias("to"), F.explode("links").alias("link")).join(counted, "link")

    def finished(texts: pa.Table, links: pa.Table) -> pa.Table:
        order = np.argsort(links.column("link").to_numpy())
        (rows,) = unwrapped(texts.column("rows"))
        row = {name: rows.column(name).flatten() for name in rows.schema.names}
        get = lambda name: row[name].to_numpy(zero_copy_only=False).astype(np.int64)
        n_places, n_parts, places = get("n_places"), get("n_parts"), get("places")
        rises = row["parts"].to_numpy()
        used = np.cumsum(rises, dtype=rises.dtype)
        found = []
        for name in ("best", "n"):
            value = links.column(name).to_numpy()[order].astype(np.int64)
            found.append(_sums(_sums(value[places], _bounds(n_places))[used] * get("times"), _bounds(n_parts)))
        counts = get("counts").reshape(-1, 4)
        return pa.table([row["ids"], *map(pa.array, counts.T.copy()), *map(pa.array, found), row["digests"]], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    out = parcels.drop("n", "links").groupBy("parcel").cogroup(sent.groupBy("to")).applyInArrow(
        finished, f"id {kind}, {', '.join(f'{name} long' for name in names[1:-1])}, groups_sha256 string"
    )
    return out.withColumnRenamed("id", id_column)
