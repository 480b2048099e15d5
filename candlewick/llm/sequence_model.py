"""Exact log-likelihood of documents under a hidden Markov language model trained on the corpus.

A hidden state stands for a kind of text, such as a language. It emits word classes: each frequent word is a class of its
own, all other words fall into classes by their ending. Within its class a word has a probability by its count in the
whole training corpus. The classes keep the tables of the model small at any size of the vocabulary, and the likelihood
stays exact: that of the class sequence, from the scaled forward recursion, times that of each word in its class.

Training is Baum-Welch: every task works out the expected counts of its documents, Spark sums them, and the next round
starts from the new model. Every round covers all training documents, whose classes are written to a table once. Training
ends when a round hardly raises the likelihood any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.parcels import parcels, unwrapped, wrapped
from candlewick.llm.storage import saved
from candlewick.llm.text import LOWER, HashIndex, mixed, slices, utf8, word_hashes, words

#: Hidden states, frequent words with a class of their own, and classes of other words.
STATES, FREQUENT, ENDINGS = 8, 4096, 512
#: Training ends after a round that raises the natural log-likelihood by less than this for each token.
LEAST_GAIN = 0.005
#: Words after which a training text is cut, to work on many pieces side by side. Scoring never cuts.
_PIECE = 256
#: Steps between two scalings. Values stay far within the range of doubles in between.
_SCALED = 4


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each word, A-Z lower-cased, and for each text the number of its first word, with the
    number of all words last."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, owner = words(data, offsets)
    last = data[ends - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(ends - 2, starts)]
    endings = (mixed(last) % np.uint64(ENDINGS)).astype(np.int32)
    return word_hashes(data, starts, ends), endings, np.searchsorted(owner, np.arange(len(column) + 1))


class _Steps:
    """The tokens of many sequences ordered by their place in the sequence, so that each step works on one stretch.

    The longest sequences come first: those that still run at a step are the first ones of the step before.
    """

    def __init__(self, begins: np.ndarray, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        live = len(lengths) - np.cumsum(np.bincount(lengths))[:-1] if len(lengths) else np.zeros(0, np.int64)
        ends = np.cumsum(live)
        self.spans = list(zip((ends - live).tolist(), ends.tolist(), strict=True))
        rank = np.arange(live.sum()) - np.repeat(ends - live, live)
        self.at = begins[self.order][rank] + np.repeat(np.arange(len(live)), live)
        self.last = (ends - live)[lengths[self.order] - 1] + np.arange(len(lengths))


class Model(NamedTuple):
    """Start, transition and emission probabilities, and the hashes of the frequent words."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    frequent: HashIndex

    def classes(self, hashes: np.ndarray, endings: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each token, the end of each text included; where texts begin; how long they are."""
        own = self.frequent.find(hashes)
        codes = np.insert(np.where(own >= 0, own, FREQUENT + endings), heads[1:], FREQUENT + ENDINGS)
        return codes, heads[:-1] + np.arange(len(heads) - 1), np.diff(heads) + 1

    def forward(self, codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-likelihood of each sequence by the scaled forward recursion."""
        steps = _Steps(begins, lengths)
        return self._ahead(steps, self._emitted(codes[steps.at]), self.start[:, None])[1]

    def _emitted(self, codes: np.ndarray) -> np.ndarray:
        """Emission probability of each token in each state, one contiguous row for each state."""
        return np.take(np.ascontiguousarray(self.emits.T), codes, axis=1)

    def _ahead(self, steps: _Steps, emits: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward values of every token, in the order of `steps`, and the log-likelihood of each sequence."""
        ahead, logs = np.empty_like(emits), np.zeros(len(steps.order))
        for step, (low, high) in enumerate(steps.spans):
            here = ahead[:, low:high]
            if step:
                np.matmul(self.moves.T, ahead[:, before : before + high - low], out=here)
                here *= emits[:, low:high]
            else:
                np.multiply(start, emits[:, low:high], out=here)
            if step % _SCALED == 0:
                scale = here.sum(axis=0)
                here /= scale
                logs[: high - low] += np.log(scale)
            before = low
        total = np.empty(len(logs))
        total[steps.order] = logs + np.log(ahead[:, steps.last].sum(axis=0))
        return ahead, total

    def expected(self, codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
        """Expected counts of starts, moves and emissions in a row, and last the log-likelihood.

        Where `first` is false, a sequence continues a text: it begins with the states usual after many words, and does
        not count as a start.
        """
        steps = _Steps(begins, lengths)
        first = np.ones(len(begins), bool) if first is None else first[steps.order]
        later = self.start @ np.linalg.matrix_power(self.moves, _PIECE)
        codes = codes[steps.at]
        emits = self._emitted(codes)
        ahead, total = self._ahead(steps, emits, np.where(first, self.start[:, None], later[:, None]))
        back, nexts = np.ones_like(emits), np.zeros_like(emits)
        for step in range(len(steps.spans) - 1, 0, -1):
            low, high = steps.spans[step]
            before = steps.spans[step - 1][0]
            here = nexts[:, before : before + high - low]
            np.multiply(emits[:, low:high], back[:, low:high], out=here)
            if step % _SCALED == 0:
                here /= here.sum(axis=0)
            np.matmul(self.moves, here, out=back[:, before : before + high - low])
        back *= ahead
        norm = back.sum(axis=0)
        back /= norm
        ahead /= norm
        emitted = np.stack([np.bincount(codes, weights, len(self.emits)) for weights in back], axis=1)
        return np.concatenate([back[:, : len(first)] @ first, (self.moves * (ahead @ nexts.T)).ravel(), emitted.ravel(), [total.sum()]])

    def updated(self, counts: np.ndarray) -> Model:
        """The model that fits the counts from `expected` best, with a little weight on what was never seen."""
        start, moves, emits = np.split(counts[:-1], [STATES, STATES + STATES**2])
        start, moves, emits = start + 0.1, moves.reshape(STATES, -1) + 0.1, emits.reshape(-1, STATES) + 0.01
        return self._replace(start=start / start.sum(), moves=moves / moves.sum(axis=1, keepdims=True), emits=emits / emits.sum(axis=0))


def _first_model(frequent: np.ndarray) -> Model:
    random = np.random.RandomState(7)
    emits = random.gamma(2.0, size=(FREQUENT + ENDINGS + 1, STATES))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0), HashIndex(frequent))


def _coded(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The word classes of all texts and the number of tokens in each, a few megabytes of text to a row."""
    shared = texts.sparkSession.sparkContext.broadcast(_first_model(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, _, lengths = shared.value.classes(*text_words(batch.column("text")))
            values = codes.astype(np.uint16).tobytes(), lengths.astype(np.int64).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], ["codes", "lengths"])

    return saved(texts.mapInArrow(run, "codes binary, lengths binary"), "word-classes")


def _round(coded: DataFrame, model: Model) -> tuple[Model, float]:
    """One Baum-Welch round over all texts: the new model, and the log-likelihood for each token under the old one."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = 0.0
        for batch in batches:
            for row in zip(batch.column("codes"), batch.column("lengths"), strict=True):
                codes, lengths = (np.frombuffer(v.as_buffer(), t) for v, t in zip(row, (np.uint16, np.int64), strict=True))
                counts = counts + shared.value.expected(codes, *pieces(lengths))
        if not np.isscalar(counts):
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["place", "n"])

    found = coded.mapInArrow(run, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(STATES + STATES**2 + model.emits.size + 1)
    counts[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return model.updated(counts), counts[-1] / counts[STATES + STATES**2 : -1].sum()


def pieces(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of texts that follow each other begin, how long they are, and which ones begin a text."""
    parts = -(-lengths // _PIECE)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(np.cumsum(lengths) - lengths, parts) + nth * _PIECE
    return begins, np.diff(begins, append=lengths.sum()), nth == 0


def trained(texts: DataFrame, frequent: np.ndarray) -> Model:
    """The model after as many rounds over all texts as raise the likelihood noticeably."""
    coded, model, before, gain = _coded(texts, frequent), _first_model(frequent), -np.inf, np.inf
    while gain >= LEAST_GAIN:
        model, reached = _round(coded, model)
        before, gain = reached, reached - before
    return model


def score(docs: DataFrame, learns: str = "learns", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows of `docs` where the boolean column `learns` is true, and score the whole texts of all rows.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score) for each row. Tokens are the words and one end.
    n_known counts those that occur in training, train_tokens is the size of the training corpus, base_score is the log10
    likelihood by smoothed word counts alone, and score that of the model. NULL and empty texts consist of the end.
    Repeated rows give repeated results. Other columns are not used.

    `docs` is gone through several times and must give the same rows in the same order, as a table read from files does;
    save any other frame first. A difference is noticed and raises an error.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.col(learns), F.lit(False)).alias("learns")
    )

    def parcel_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in parcels(batches):
            hashes, endings, heads = text_words(batch.column("text"))
            learned = np.repeat(batch.column("learns").to_numpy(zero_copy_only=False), np.diff(heads))
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            counts = np.bincount(which, learned, len(distinct)).astype(np.int64)
            columns = [np.full(len(distinct), number), np.arange(len(distinct), dtype=np.int32), distinct.view(np.int64), endings[first], counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["parcel", "place", "word", "ending", "n"])

    listed = docs.mapInArrow(parcel_words, "parcel long, place int, word long, ending int, n long")
    counts = listed.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")).where("n > 0")
    counts = saved(counts, "word-counts")
    ends = docs.where("learns").count()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = top.column("word").to_numpy().view(np.uint64)
    in_class = np.zeros((2, ENDINGS))
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        in_class[:, row["ending"]] = row["n"], row["kinds"]
    np.subtract.at(in_class[0], top.column("ending").to_numpy(), top.column("n").to_numpy())
    np.subtract.at(in_class[1], top.column("ending").to_numpy(), 1)

    model = trained(docs.where("learns").select("text"), frequent) if ends else _first_model(frequent)
    shared = spark.sparkContext.broadcast((model, in_class))

    def scored(texts: pa.Table, known: pa.Table) -> pa.Table:
        model, in_class = shared.value
        places, out = known.column("place").to_numpy(), []
        for batch in unwrapped(texts.column("rows")):
            hashes, endings, heads = text_words(batch.column("text"))
            distinct, which = np.unique(hashes, return_inverse=True)
            if len(places) and places.max() >= len(distinct):
                raise RuntimeError("the documents changed between two passes; save them to a table first")
            count = np.zeros(len(distinct))
            count[places] = known.column("n").to_numpy()
            count = count[which]
            lone = model.frequent.find(hashes) >= 0
            within = np.where(lone, 0.0, np.log10((count + 1) / (in_class[0] + in_class[1] + 1)[endings]))
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[heads])
            base = sums(np.log10((count + 1) / (total + kinds + 1))) + np.log10((ends + 1) / (total + kinds + 1))
            likelihood = model.forward(*model.classes(hashes, endings, heads)) / np.log(10)
            columns = {
                "id": batch.column("id"), "n_tokens": np.diff(heads) + 1, "n_known": sums(count > 0) + (ends > 0),
                "train_tokens": np.full(len(heads) - 1, total), "base_score": base, "score": likelihood + sums(within),
            }
            out.append(pa.table(columns))
        return pa.concat_tables(out)

    known = listed.select("parcel", "place", "word").join(counts.select("word", "n"), "word").select("parcel", "place", "n")
    texts = docs.mapInArrow(wrapped, "parcel long, rows binary")
    kind = docs.schema["id"].dataType.simpleString()
    out = texts.groupBy("parcel").cogroup(known.groupBy("parcel")).applyInArrow(
        scored, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return out.withColumnRenamed("id", id_column)
