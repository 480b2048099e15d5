"""Toxicity scores learned from confirmed toxic examples and unlabelled text alone.

Non-negative positive-unlabelled learning: the loss on "clean" text cannot be measured, since no text is known to be
clean, so it is taken as the loss of unlabelled text minus the share that toxic text contributes by the class prior.
Where that estimate turns negative the classifier has begun to overfit, and the step goes the other way. The
classifier is linear over hashed words and word beginnings; each counts once per text however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text import LOWER, byte_symbols, prefix_hash, slices, span_hash, utf8, words

#: Hashed features, a power of two.
FEATURES = 1 << 20
#: Lengths in bytes of the word beginnings that are features beside the whole words.
BEGINNINGS = (4, 5)
#: Largest numbers of confirmed and of unlabelled texts that the classifier is fitted on, chosen by a hash of text.
TRAINING_TOXIC, TRAINING_UNLABELLED = 2_000, 8_000

#: Share of toxic texts that a feature must occur in, and how much more often than in unlabelled text.
SUPPORT, ENRICHED = 0.01, 4

#: Bytes of training text, and texts, worked on at once, where the driver has less memory than a task.
_FITTED_BYTES = 1 << 17
_TEXTS_AT_ONCE = 256

#: Bytes that end a word for the features: everything in ASCII but letters and digits.
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence, the number of its text and its feature."""
    data, offsets = utf8(column)
    data = np.where(_BREAK[data], np.uint8(32), LOWER[data])
    starts, ends, owner = words(data, offsets)
    prefix = prefix_hash(byte_symbols(data))
    found = [span_hash(prefix, starts, ends)]
    for length in BEGINNINGS:
        found.append(span_hash(prefix, starts, np.minimum(starts + length, ends)) + np.uint64(length))
    return np.tile(owner, len(found)), (np.concatenate(found) >> np.uint64(44)).astype(np.int64) % FEATURES


def _presence(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each feature of each text, the number of the text and the feature; only those that are `wanted`, if given."""
    owners, found, done = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], 0
    for at in range(0, len(texts), _TEXTS_AT_ONCE):
        part = pa.record_batch([pa.array(texts[at : at + _TEXTS_AT_ONCE], pa.string())], ["text"])
        for batch in slices([part], "text", _FITTED_BYTES):
            owner, feature = features(batch.column("text"))
            if wanted is not None:
                kept = wanted[feature]
                owner, feature = owner[kept], feature[kept]
            pairs = np.unique(owner * FEATURES + feature)
            owners.append((pairs // FEATURES + done).astype(np.int32))
            found.append((pairs % FEATURES).astype(np.int32))
            done += batch.num_rows
    return np.concatenate(owners), np.concatenate(found)


def fit(
    toxic: list[str], unlabelled: list[str], prior: float, steps: int = 400, rate: float = 0.05, decay: float = 2e-4
) -> tuple[np.ndarray, float]:
    """Weights of all features, and the offset, that minimise the non-negative risk with logistic loss (Adam steps).

    Weights are never negative: no harmless passage, however long, makes up for an insult. Only features that occur in
    SUPPORT of the toxic texts, three at least, and ENRICHED times as often there as in unlabelled text get a weight.
    """
    n = len(toxic)
    weights = np.zeros(FEATURES, np.float32)
    if not n or not unlabelled:
        return weights, -10.0
    owner, feature = _presence(toxic)
    among = np.bincount(feature, minlength=FEATURES)
    common = among >= max(min(3, n), SUPPORT * n)
    others, there = _presence(unlabelled, common)  # most features of the many other texts are never held
    common &= among / n >= ENRICHED * np.bincount(there, minlength=FEATURES) / len(unlabelled)
    owner, feature = np.concatenate([owner, others + np.int32(n)]), np.concatenate([feature, there])
    owner, feature = owner[common[feature]], feature[common[feature]]
    used, feature = np.unique(feature, return_inverse=True)
    total = n + len(unlabelled)
    w, m, v = (np.zeros(len(used) + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margin = np.bincount(owner, w[feature], total) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[n:].mean() - prior * as_clean[:n].mean()
        slope = np.concatenate([np.full(n, -prior / n) * p[:n], p[n:] / len(unlabelled)])
        if clean_risk < 0:
            slope = -slope
        else:
            slope[:n] += prior / n * (p[:n] - 1)
        gradient = np.append(np.bincount(feature, slope[owner], len(used)), slope.sum())
        gradient[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w[:-1] = np.maximum(w[:-1], 0)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def train(labelled: DataFrame, unlabelled: DataFrame, toxic_limit: int = TRAINING_TOXIC, limit: int = TRAINING_UNLABELLED):
    """Fit on rows (text, toxic) of which only toxic = 1 is used as a label, and on texts of unknown kind.

    The class prior is the share of toxic = 1 among the labelled rows. At most about the given numbers of distinct
    texts are used, chosen by a hash.
    """
    share = labelled.where("toxic is not null").agg(
        F.count("*").alias("n"), F.coalesce(F.sum((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic")
    ).first()
    size = unlabelled.count()

    def some(rows: DataFrame, size: int, most: int) -> list[str]:
        part = rows.where("text is not null").where(
            F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, most / max(size, 1)))
        )
        return sorted(row["text"] for row in part.select("text").distinct().collect())

    prior = min(max(share["toxic"] / max(share["n"], 1), 0.001), 0.9)
    toxic = some(labelled.where("toxic = 1"), share["toxic"], toxic_limit)
    return fit(toxic, some(unlabelled, size, limit), prior)


def probability(model: tuple[np.ndarray, float], texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic."""
    weights, offset = model
    owner, feature = features(texts)
    known = weights[feature] != 0
    pairs = np.unique(owner[known] * FEATURES + feature[known])
    margin = offset + np.bincount(pairs // FEATURES, weights[pairs % FEATURES], len(texts))
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def score(
    docs: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row (id, score) for each row of `docs`: the probability from 0 to 1 that the whole text is toxic.

    NULL and empty texts get the score of a text without known words. Other columns of `docs` are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = probability(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)
