"""Exact token counts at every prefix of a text, for BPE models whose pieces are merged by rank.

The encoding of a prefix ends in some piece, and what stands before that piece is the encoding of a shorter prefix. The
only other condition is that the last two pieces would not have been merged across their border. So one pass from left
to right finds the last piece, and with it the exact count, of every prefix: how many tokens a text has, how many its
first n characters have and how much of it fits a budget are then look-ups, without encoding anything again.

A text falls apart where two neighbouring characters never stand inside one piece, and equal parts are worked out once
per slice, all parts side by side. The few longest parts, such as rules of a million dashes, are finished one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text import HashIndex, mixed, prefix_hash, slices, span_hash, utf8

#: The character that stands for a space in pieces.
SPACE_MARK = "▁"
_SLICE = 4 << 20
_NEVER = np.iinfo(np.int32).max
#: With fewer parts left than this, going through them one by one is faster than a step over all of them.
_FEW = 200
#: Pairs of pieces remembered as staying apart or not.
_PAIRS = 1 << 19


def _symbols(points: np.ndarray) -> np.ndarray:
    return mixed(points.astype(np.uint64) + np.uint64(1))


def _merged(text: str, ranks: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """The pieces that merging by rank, leftmost first, leaves of a short text; and the parts of the last merge."""
    parts, last = list(text), None
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == _NEVER:
            break
        last = (parts[i], parts[i + 1])
        parts[i : i + 2] = ["".join(last)]
    return parts, last


class PrefixCounter:
    """Tables of one piece model. Built once and sent to the tasks; its size is bounded by the vocabulary."""

    def __init__(self, model: bytes) -> None:
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [
            i for i in range(reader.vocab_size())
            if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))
        ]
        normal.sort(key=lambda i: -reader.get_score(i))
        ranks = {reader.id_to_piece(i): rank for rank, i in enumerate(normal)}
        pieces = {}
        for piece in sorted(ranks, key=len):
            parts, last = _merged(piece, ranks)
            if len(parts) == 1:
                pieces[piece] = (len(pieces), last)
        self.longest = max(map(len, pieces))
        born = np.full(len(pieces), -1, np.int64)
        for piece, (number, last) in pieces.items():
            if last:
                born[number] = max(ranks[piece], *(born[pieces[part][0]] for part in last))
        self.spines = [self._spines(pieces, born, side) for side in (1, 0)]
        joins = {}
        for piece in ranks:
            for cut in range(1, len(piece)):
                if piece[:cut] in pieces and piece[cut:] in pieces:
                    joins[pieces[piece[:cut]][0] << 32 | pieces[piece[cut:]][0]] = ranks[piece]
        self.numbers, self.ranks_of_joins = {piece: number for piece, (number, _) in pieces.items()}, joins
        self.pairs: dict[int, bool] = {}
        self.joins, self.join_rank = HashIndex(np.array(list(joins), np.uint64)), np.array(list(joins.values()))
        points = [np.array([ord(c) for c in piece], np.uint32) for piece in pieces]
        ends = np.cumsum([len(p) for p in points])
        hashes = span_hash(prefix_hash(_symbols(np.concatenate(points))), np.concatenate([[0], ends[:-1]]), ends)
        self.pieces = HashIndex(hashes)
        characters = sorted({c for piece in ranks for c in piece})
        self.character = np.zeros(0x110000, np.uint16)
        self.character[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.single = np.array([False, *(c in pieces for c in characters)])
        self.inside = np.zeros((len(characters) + 1, len(characters) + 1), bool)
        for p in points:
            numbers = self.character[p]
            self.inside[numbers[:-1], numbers[1:]] = True

    @staticmethod
    def _spines(pieces: dict, born: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each piece, the pieces that stood at its right (side 1) or left border while it was built, the last one
        first; when each came up and when it was merged away."""
        chains = []
        for piece, (_, last) in pieces.items():
            chain = [piece]
            while last:
                chain.append(last[side])
                last = pieces[last[side]][1]
            chains.append([pieces[p][0] for p in chain])
        table = np.full((len(chains), max(map(len, chains))), -1, np.int64)
        for row, chain in zip(table, chains, strict=True):
            row[: len(chain)] = chain
        up = np.where(table >= 0, born[table], _NEVER)
        gone = np.concatenate([np.full((len(table), 1), _NEVER), up[:, :-1]], axis=1)
        return table, up, gone

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces in a row stay as they are, for each pair: no merge across the border came first."""
        (a, a_up, a_gone), (b, b_up, b_gone) = self.spines
        apart = np.ones(len(left), bool)
        for i in range(a.shape[1]):
            for j in range(b.shape[1]):
                live = np.flatnonzero(apart & (a[left, i] >= 0) & (b[right, j] >= 0))
                if not len(live):
                    break
                x, y = left[live], right[live]
                at = self.joins.find((a[x, i] << 32 | b[y, j]).astype(np.uint64))
                known = np.flatnonzero(at >= 0)
                x, y = x[known], y[known]
                when = np.maximum(self.join_rank[at[known]], np.maximum(a_up[x, i], b_up[y, j]))
                apart[live[known[(when < a_gone[x, i]) & (when <= b_gone[y, j])]]] = False
        return apart

    def _pair_stays_apart(self, left: int, right: int) -> bool:
        """The same for one pair, remembered."""
        known = self.pairs.get(left << 32 | right)
        if known is None:
            chains = [[*zip(*(table[piece].tolist() for table in side))] for side, piece in zip(self.spines, (left, right), strict=True)]
            known = True
            for a, a_up, a_gone in chains[0]:
                for b, b_up, b_gone in chains[1]:
                    rank = self.ranks_of_joins.get(a << 32 | b) if a >= 0 and b >= 0 else None
                    if rank is not None and (when := max(rank, a_up, b_up)) < a_gone and when <= b_gone:
                        known = False
            if len(self.pairs) >= _PAIRS:
                self.pairs.clear()
            self.pairs[left << 32 | right] = known
        return known

    def _finish_part(self, text: str, last: np.ndarray, count: np.ndarray, begin: int) -> None:
        """Fill in the last piece and the count of every prefix of one part that has at least `begin` characters."""
        pieces, counts = last.tolist(), count.tolist()
        for end in range(begin, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.numbers.get(text[start:end])
                if piece is not None and (not start or pieces[start] >= 0 and self._pair_stays_apart(pieces[start], piece)):
                    pieces[end], counts[end] = piece, counts[start] + 1
                    break
        last[:], count[:] = pieces, counts

    def _part_counts(
        self, points: np.ndarray, prefix: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of all prefixes of the given parts, and where each part's counts begin (that of the empty
        prefix, 0). Parts must be in order of falling size."""
        base = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        last = np.full(int((sizes + 1).sum()), -1, np.int64)
        count = np.zeros(len(last), np.int32)
        for end in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            todo = np.arange(np.searchsorted(-sizes, -end, "right"))
            if len(todo) < _FEW:
                for start, size, at in zip(starts[todo], sizes[todo], base[todo], strict=True):
                    text, own = points[start : start + size].tobytes().decode("utf-32-le"), slice(at, at + size + 1)
                    self._finish_part(text, last[own], count[own], end)
                break
            for size in range(min(end, self.longest), 0, -1):
                stop = starts[todo] + end
                piece = self.pieces.find(span_hash(prefix, stop - size, stop))
                fits = piece >= 0
                if end > size:
                    before = last[base[todo] + end - size]
                    some = np.flatnonzero(fits & (before >= 0))
                    fits[:] = False
                    fits[some[self.stay_apart(before[some], piece[some])]] = True
                done = base[todo[fits]] + end
                last[done], count[done] = piece[fits], count[done - size] + 1
                todo = todo[~fits]
                if not len(todo):
                    break
        return count, base

    def prefixes(self, column: pa.Array, every: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of each text. With `every`, the counts after each character of all texts in a row, and how many
        characters each text has."""
        data, offsets = utf8(column)
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        lengths = np.diff(heads)
        full = np.flatnonzero(lengths)
        points = np.insert(points, heads[full], ord(SPACE_MARK))
        points[points == 32] = ord(SPACE_MARK)
        begins = heads[full] + np.arange(len(full))
        character = self.character[points]
        cut = np.ones(len(points), bool)
        cut[1:] = ~self.inside[character[:-1], character[1:]]
        cut[begins] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(starts, append=len(points))
        alone = points[starts]
        counts = np.where(
            self.single[character[starts]], 1,
            1 + (alone >= 0x80).astype(np.int32) + (alone >= 0x800) + (alone >= 0x10000),
        ).astype(np.int64)
        longer = np.flatnonzero(sizes > 1)
        prefix = prefix_hash(_symbols(points))
        hashes = span_hash(prefix, starts[longer], starts[longer] + sizes[longer])
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.argsort(-sizes[longer[first]], kind="stable")
        chosen = longer[first[order]]
        count, base = self._part_counts(points, prefix, starts[chosen], sizes[chosen])
        place = np.empty(len(order), np.int64)
        place[order] = base
        counts[longer] = count[place[which] + sizes[longer]]
        totals = np.zeros(len(column), np.int64)
        if len(full):
            totals[full] = np.add.reduceat(counts, np.searchsorted(starts, begins))
        if not every:
            return totals, lengths
        running = np.cumsum(counts) - counts
        running -= np.repeat(running[np.searchsorted(starts, begins)], np.diff(np.searchsorted(starts, begins), append=len(starts)))
        inner = np.repeat(counts, sizes)
        where = np.flatnonzero(np.repeat(sizes > 1, sizes))
        offset = np.arange(len(points)) - np.repeat(starts, sizes)
        inner[where] = count[np.repeat(place[which], sizes[longer]) + offset[where] + 1]
        return np.delete(inner + np.repeat(running, sizes), begins), lengths


def load(path: str) -> PrefixCounter:
    """The tables for a piece model file, read where the job is started."""
    with open(path, "rb") as file:
        return PrefixCounter(file.read())


def _mapped(docs: DataFrame, counter: PrefixCounter, id_column: str, text_column: str, result, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            columns = result(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns.values()], ["id", *columns])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id_column)


def count_tokens(docs: DataFrame, counter: PrefixCounter, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens) for each row of `docs`; NULL counts as empty and has no token.

    Special tokens are never added, and their names in a text are ordinary text. Other columns are not used.
    """
    def result(counter: PrefixCounter, column: pa.Array) -> dict:
        return {"n_bytes": pa.array(np.diff(utf8(column)[1])), "n_tokens": pa.array(counter.prefixes(column)[0])}

    return _mapped(docs, counter, id_column, text_column, result, "n_bytes long, n_tokens long")


def fit_budget(
    docs: DataFrame, counter: PrefixCounter, budget: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row (id, n_chars, n_tokens) for each row of `docs`: the longest prefix of at most `budget` tokens."""
    def result(counter: PrefixCounter, column: pa.Array) -> dict:
        counts, lengths = counter.prefixes(column, every=True)
        ends, chars, tokens = np.cumsum(lengths), np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for i, (end, length) in enumerate(zip(ends, lengths, strict=True)):
            own = counts[end - length : end]
            fitting = np.flatnonzero(own <= budget)
            if len(fitting):
                chars[i], tokens[i] = fitting[-1] + 1, own[fitting[-1]]
        return {"n_chars": pa.array(chars), "n_tokens": pa.array(tokens)}

    return _mapped(docs, counter, id_column, text_column, result, "n_chars long, n_tokens long")
