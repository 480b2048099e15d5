"""Quality scores of documents by a regularised quadratic discriminant.

A document is described by some statistics of its text: how long it is, what its bytes and words are like, how much of
it repeats. Each class of labelled documents is a normal distribution over them. Its covariance is shrunk towards that
of all classes together, so that a class with few or nearly equal examples still has one that can be inverted. A score
compares the log-densities of a document under the two classes; both need only a Mahalanobis distance, for which the
inverse of the covariance's Cholesky factor is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text import LOWER, byte_symbols, prefix_hash, slices, span_hash, utf8, words

#: What `statistics` measures, in order.
STATISTICS = (
    "bytes", "words", "word length", "spread of word lengths", "digits", "marks", "repeated marks", "capitals", "letters beyond ASCII",
    "lines", "distinct words", "words like the one before", "words like the second before", "words that end in marks",
)
#: Weight of the covariance of all classes in that of each class, and variance added to each standardised statistic.
SHRINKAGE, FLOOR = 0.1, 0.01

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 0xC3)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_DIGIT & ~_LETTER


def _share(part: np.ndarray, whole: np.ndarray, usual: float, weight: float) -> np.ndarray:
    """Log-odds of a share. `weight` more bytes or words with the usual share keep short texts from looking extreme."""
    return np.log((part + weight * usual) / (whole - part + weight * (1 - usual)))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text, on scales that are close to normal. NULL counts as empty."""
    data, offsets = utf8(column)
    n = len(offsets) - 1

    def count(flags: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    starts, ends, owner = words(data, offsets)
    heads = np.searchsorted(owner, np.arange(n + 1))
    size, total = np.diff(offsets), np.diff(heads)
    length = ends - starts
    hashes = span_hash(prefix_hash(byte_symbols(LOWER[data])), starts, ends)
    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    again = [np.concatenate([np.zeros(min(k, len(hashes)), bool), (hashes[k:] == hashes[:-k]) & (owner[k:] == owner[:-k])]) for k in (1, 2)]
    mark = _MARK[data]
    twice = np.zeros(len(data), bool)
    twice[1:] = mark[1:] & (data[1:] == data[:-1])
    letters = count(_LETTER[data])
    mean = (count(length, heads) + 20 * 5.5) / (total + 20)  # as if 20 more words had the usual lengths
    spread = np.sqrt(np.maximum((count(length.astype(float) ** 2, heads) + 20 * 40.0) / (total + 20) - mean**2, 0))
    return np.column_stack([
        np.log1p(size), np.log1p(total), np.log1p(mean), np.log1p(spread),
        *(_share(count(flags), size, 0.02, 100) for flags in (_DIGIT[data], mark, twice)),
        *(_share(count(flags), letters, 0.03, 100) for flags in (_CAPITAL[data], data >= 0xC3)), _share(count(data == 10), size, 0.01, 100),
        _share(count(fresh, heads), total, 0.9, 20), *(_share(count(flags, heads), total, 0.02, 20) for flags in again),
        _share(count(mark[ends - 1], heads), total, 0.1, 20),
    ])


class Discriminant(NamedTuple):
    """The two classes: mean, inverse Cholesky factor of the covariance, and log-density at the mean plus log-prior."""

    means: np.ndarray
    factors: np.ndarray
    heights: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [h - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, h in zip(self.means, self.factors, self.heights, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
    """From each class's number of texts, summed statistics and summed outer products.

    A class with no example takes the mean of the other, so that only the prior tells them apart; with no example at
    all every text scores one half.
    """
    size = sums.shape[1]
    total = max(counts.sum(), 1)
    centre = sums.sum(axis=0) / total
    scale = np.sqrt(np.maximum(np.diag(squares.sum(axis=0)) / total - centre**2, 0) + FLOOR)
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centre)
    within = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = within.sum(axis=0) / total
    factors, heights = [], []
    for n, own in zip(counts, within, strict=True):
        weight = (1 - SHRINKAGE) * n / (n + size)
        covariance = (weight * own / max(n, 1) + (1 - weight) * pooled) / np.outer(scale, scale) + FLOOR * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(factor) / scale)
        heights.append(np.log((n + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(factors), np.array(heights))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, measures) for each row of `docs`: the STATISTICS of the whole text.

    NULL counts as an empty text. Repeated rows give repeated results, and other columns of `docs` are not used. Peak
    memory is about 60 times the longest text.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.FixedSizeListArray.from_arrays(pa.array(statistics(batch.column("text")).ravel()), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), found.cast(pa.list_(pa.float64()))], ["id", "measures"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, measures array<double>").withColumnRenamed("id", id_column)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS))


def train(labelled: DataFrame) -> Discriminant:
    """Fit on all rows (measures, label) with a label of 0 or 1; other labels are left out.

    Only sums leave the tasks, a few hundred numbers for each.
    """
    labelled = labelled.where("label in (0, 1)").select("measures", F.col("label").cast("int").alias("label"))
    size = len(STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x, label = _matrix(batch.column("measures")), batch.column("label").to_numpy()
            for kind in (0, 1):
                own = x[label == kind]
                sums[kind] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        places = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel())], ["place", "value"])

    sums = np.zeros((2, 1 + size + size * size))
    for place, value in labelled.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        sums.flat[place] = value
    return fit(sums[:, 0], sums[:, 1 : size + 1], sums[:, size + 1 :].reshape(2, size, size))


def score(measured: DataFrame, model: Discriminant, id_column: str = "doc_id") -> DataFrame:
    """One row (id, score) for each row (id, measures): the probability from 0 to 1 that the text is of class 1."""
    shared = measured.sparkSession.sparkContext.broadcast(model)
    measured = measured.select(F.col(id_column).alias("id"), "measures")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.probability(_matrix(batch.column("measures")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "score"])

    kind = measured.schema["id"].dataType.simpleString()
    return measured.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)
