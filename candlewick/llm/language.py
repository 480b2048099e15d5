"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of variable depth with escape probabilities. The statistics are frozen after
training, so the code length of a text under a language is exact and the same for any split of the work. The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.context_trees import ContextTrees
from candlewick.llm.text import slices, utf8

#: Training documents per language. A language with more gives about this many, chosen by a hash of text.
TRAINING_DOCUMENTS = 400
UNKNOWN = "und"


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Trees from rows (text, lang) with a known language: at most about `documents` distinct texts of each, chosen by a
    hash. Without such rows no language is learned."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    shares = F.lit(0.0)
    for lang, size in sizes.items():
        shares = F.when(F.col("lang") == lang, min(1.0, documents / size)).otherwise(shares)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares * (1 << 20))
    texts: dict[str, list[str]] = {}
    for row in chosen.distinct().collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return ContextTrees({lang: sorted(found) for lang, found in texts.items()})


def judge(trees: ContextTrees, texts: pa.Array, readable: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, posterior probability and bits per byte of each text; UNKNOWN, 0 and 0 where it is not readable."""
    readable = readable & bool(trees.classes)
    names, score, rate = [UNKNOWN] * len(readable), np.zeros(len(readable)), np.zeros(len(readable))
    if readable.any():
        bits = trees.code_lengths(texts)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        score = np.where(readable, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1), 0.0)
        rate = np.where(readable, least / np.maximum(np.diff(utf8(texts)[1]), 1), 0.0)
        names = [trees.classes[b] if ok else UNKNOWN for b, ok in zip(best, readable, strict=True)]
    return names, score, rate


def identify(docs: DataFrame, trees: ContextTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, lang_pred, score, bits_per_byte) for each row of `docs`.

    score is the posterior probability of the language, all being equally likely before. A text that is NULL or has no
    letter gives `und` with score 0, as does every text if no language was learned. Repeated rows give repeated
    results. Other columns of `docs` are not used.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            readable = batch.column("has_letter").to_numpy(zero_copy_only=False)
            names, score, rate = judge(model.value, batch.column("text"), readable)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(score), pa.array(rate)],
                ["id", "lang_pred", "score", "bits_per_byte"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    out = docs.mapInArrow(run, f"id {kind}, lang_pred string, score double, bits_per_byte double")
    return out.withColumnRenamed("id", id_column)
