"""One function per corpus job, each taking (spark, tables_dir) and returning a DataFrame.

A job applies one operator of this package to a whole table, with the parameters used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (
    byte_bpe, decontamination, document_quality, fingerprints, language, licenses, near_duplicates, sequence_model, token_alignment,
    token_counts, toxicity, url_filter,
)
from candlewick.llm.storage import saved

#: Context length that a document must fit.
TOKEN_LIMIT = 4096
#: Rules of the URL filter; the longest one that fits wins.
ALLOWED_URLS, BLOCKED_URLS = ("example.net/en/", "org/fr/"), ("net/", "example.com/de/")
#: Hosts with one of these words between dots and hyphens are confirmed examples of unwanted pages.
UNWANTED_HOSTS = r"(^|[.-])(casino|pills|bets|adult|spam|ads|porn|viagra)([.:-]|$)"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Documents that no classifier learns from: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL.

    The model learns from the URLs that a rule decides and, of the others, from words in the host. Allowed URLs of
    hosts with an unwanted word are examples of neither kind.
    """
    pages = _table(spark, tables_dir, "pages")
    host, path = url_filter.host(F.col("url")), url_filter.path(F.col("url"))
    rule = url_filter.matching_rule(host, path, [*ALLOWED_URLS, *BLOCKED_URLS])
    text = F.concat(host, path)
    named = host.rlike(UNWANTED_HOSTS)
    unwanted = F.when(rule.isin(list(BLOCKED_URLS)), True).when(rule.isNull() | ~named, named)
    model = url_filter.train(pages.where(~unwanted).select(text), pages.where(unwanted).select(text))
    return url_filter.judge(pages, ALLOWED_URLS, BLOCKED_URLS, model)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counter = token_counts.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), counter)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels of documents that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    known = docs.where(~held_out(F.col("doc_id")))
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scores = toxicity.score(docs, toxicity.train(known.join(labels, "doc_id"), known))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with up to a tenth of it edited."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document by byte-level BPE, and the bytes that they decode to, as checksums."""
    ranks = byte_bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, by four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=4, percent=80)


def score_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under the corpus's language model, which a seventh of them take no part in."""
    docs = _table(spark, tables_dir, "documents")
    apart = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = sequence_model.score(docs.select("doc_id", "text", (~apart()).alias("learns")))
    return scores.select("doc_id", apart().alias("held_out"), *scores.columns[1:])


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited text, and how alike they and the next document's are."""
    return fingerprints.compare_with_next(_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in a document."""
    return licenses.find_notices(_table(spark, tables_dir, "documents"))


def compare_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fit together in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.compare(_table(spark, tables_dir, "documents"), token_alignment.load(*files))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labels of two thirds of the documents."""
    measured = saved(document_quality.measure(_table(spark, tables_dir, "documents")), "measures")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = document_quality.score(measured, document_quality.train(measured.where(~apart).join(labels, "doc_id")))
    return scores.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
