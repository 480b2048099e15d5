"""From raw documents to token ids, in stages that each read what the last one wrote.

Each stage takes (spark, docs, tables_dir) and returns the rows that go on, with the columns of `docs`; the last one
returns token ids. `tables_dir` holds the tables that stages learn from or compare with: `labels` and `benchmark`.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import byte_bpe, decontamination, language, near_duplicates, toxicity
from candlewick.llm.storage import saved
from candlewick.llm.text import slices

#: Texts that need more bits per byte in every known language are in none of them. Plain bytes have 8. Labelled documents
#: that took no part in training need 8 at most, base64 and unknown scripts 16 or more.
MOST_BITS = 10


def _rows_where(docs: DataFrame, model: object, test: Callable[[object, pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text passes `test(model, texts)`. A row goes through Python once and comes back as it was."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(test(shared.value, batch.column("text"))))

    return docs.mapInArrow(run, docs.schema)


def _in_known_language(trees: language.ContextTrees, texts: pa.Array) -> np.ndarray:
    readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    return readable & (language.judge(trees, texts, readable)[2] <= MOST_BITS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those in none of the languages learned from `docs`. Without any `lang` to learn
    from, every text with a letter stays."""
    return _rows_where(docs, language.train(docs), _in_known_language)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"), docs)
    return _rows_where(docs, model, lambda model, texts: toxicity.probability(model, texts) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates. Texts are told apart by id and content, so that different texts
    under one id are judged each on its own, and exact copies of a row are dropped."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    found = near_duplicates.near_duplicates(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"))
    kept = keyed.join(found.where("kept").select(F.col("doc_id").alias("key")).distinct(), "key", "left_semi")
    copies = Window.partitionBy("key", "row.doc_id").orderBy("key")
    return kept.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    mark = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("mark")
    leaks = decontamination.leaks(docs.select(mark, "text"), benchmark, id_column="mark").select(F.col("mark").alias("leaked"))
    marked = docs.select(mark, F.struct("*").alias("row"))
    return marked.join(leaks.distinct(), F.col("mark").eqNullSafe(F.col("leaked")), "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks = byte_bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    marked = docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).alias("mark"), "text")
    decoded = byte_bpe.decode(byte_bpe.encode(marked, ranks, "mark"), ranks, "mark")
    return decoded.select(
        "mark.doc_id", "ids", F.size("ids").alias("n_tokens"), (F.sha2("data", 256) == F.col("mark.digest")).alias("intact")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written under the shared checkpoint folder before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
