"""URL filter: host and path rules first, then a character language-model ratio for the URLs that no rule decides.

Two smoothed variable-order Markov models are trained, one on all accepted and one on all rejected URLs. A URL is blocked
if the difference of its log-likelihoods, divided by its length, is above a threshold. The threshold is calibrated on
URLs of accepted hosts kept out of the training, so that only a stated share of them is lost.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.context_trees import ContextTrees, gram_counts
from candlewick.llm.storage import saved
from candlewick.llm.text import slices, utf8

#: Contexts with their next byte that the models hold, about. Where the URLs have more, the rarest are left to their shorter
#: contexts, which count every occurrence.
MODEL_GRAMS = 1 << 21
#: Share of accepted URLs that may be lost.
LOST_SHARE = 0.005

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """The host after the first `://`, A-Z lower-cased; empty for NULL and for a URL without `://`."""
    found = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """The path up to `?`, `#` or the end; empty for NULL and for a URL without `://`."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule `host/path` whose host is the given one or a parent domain and whose path begins the given
    path; NULL if none fits."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, rest = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


class UrlModel(NamedTuple):
    """Models of accepted and rejected URLs and the threshold in bits per byte above which a URL is blocked."""

    trees: ContextTrees
    threshold: float

    def ratios(self, column: pa.Array) -> np.ndarray:
        """By how many bits per byte each URL is likelier among the rejected ones."""
        bits = self.trees.code_lengths(column)
        return (bits[:, 0] - bits[:, 1]) / np.maximum(np.diff(utf8(column)[1]), 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (url, rejected), how often each kind has each context with its next byte."""
    for batch in slices(batches, "url"):
        for kind in (False, True):
            urls = batch.column("url").filter(pc.equal(batch.column("rejected"), kind))
            grams, n = (np.concatenate(parts).astype(np.int64) for parts in zip(*gram_counts(urls), strict=True))
            none = np.zeros_like(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams), pa.array(none if kind else n), pa.array(n if kind else none)], ["gram", "accepted", "rejected"]
            )


def _trees(known: DataFrame, most: int) -> ContextTrees:
    """Models of all rows (url, rejected)."""
    counts = known.mapInArrow(_counted, "gram long, accepted long, rejected long").groupBy("gram")
    counts = saved(counts.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "grams")
    times = F.col("accepted") + F.col("rejected")
    sizes = dict(counts.groupBy(F.least(times, F.lit(most))).count().collect())
    least, left = 1, sum(sizes.values())
    while left > most:
        left -= sizes.get(least, 0)
        least += 1
    table = counts.where(times >= least).toArrow()
    return ContextTrees.from_counts(
        table.column("gram").to_numpy(), {name: table.column(name).to_numpy() for name in ("accepted", "rejected")}
    )


def train(accepted: DataFrame, rejected: DataFrame, lost: float = LOST_SHARE, most: int = MODEL_GRAMS) -> UrlModel | None:
    """Models from two tables with one column of text, host and path; a quarter of the accepted hosts only sets the threshold.

    So the threshold holds for hosts that the models have never seen. With fewer than four hosts, a quarter of the URLs does.
    Each distinct URL counts once. Without examples of both kinds there is no model (None).
    """
    kinds = [rows.toDF("url").withColumn("rejected", F.lit(kind)) for rows, kind in ((accepted, False), (rejected, True))]
    known = saved(kinds[0].union(kinds[1]).where("url is not null").distinct(), "known-urls")
    host = F.substring_index("url", "/", 1)
    good = known.where("not rejected")
    if good.count() < 4 or known.where("rejected").isEmpty():
        return None
    place = F.xxhash64(host if good.select(host).distinct().count() >= 4 else "url")
    bound = good.select(place.alias("place")).distinct().agg(F.percentile_approx("place", 0.25)).first()[0]
    apart = ~F.col("rejected") & (place <= bound)
    model = UrlModel(_trees(known.where(~apart), most), 0.0)
    held = ratios(known.where(apart), model, "url", F.col("url"))
    threshold = held.agg(F.percentile_approx("ratio", 1 - lost, 100_000)).first()[0]
    return model._replace(threshold=max(0.0, threshold))


def ratios(urls: DataFrame, model: UrlModel | None, id_column: str, text: Column) -> DataFrame:
    """One row (id, ratio, likely_bad) for each row: the bits per byte by which a rejected URL is the likelier reading.

    NULL and empty text gives 0 and is not bad, nor is anything without a model. All other columns are kept.
    """
    shared = urls.sparkSession.sparkContext.broadcast(model)
    urls = urls.withColumn("scored_text", text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "scored_text"):
            ratio = model.ratios(batch.column("scored_text")) if model else np.zeros(batch.num_rows)
            kept = batch.drop_columns(["scored_text"])
            yield kept.append_column("ratio", pa.array(ratio)).append_column(
                "likely_bad", pa.array(ratio > (model.threshold if model else 0.0))
            )

    schema = urls.drop("scored_text").schema.add("ratio", "double").add("likely_bad", "boolean")
    return urls.mapInArrow(run, schema)


def judge(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], model: UrlModel | None, id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row (id, host, path, rule, verdict, ratio) for each row of `pages`; verdict is `allow` or `block`.

    The longest matching rule decides; where none matches, the model does. NULL and malformed URLs match no rule and
    are allowed. Repeated rows give repeated results. Other columns of `pages` are not used.
    """
    parts = pages.select(
        F.col(id_column).alias("id"), host(F.col(url_column)).alias("host"), path(F.col(url_column)).alias("path")
    )
    scored = ratios(parts, model, "id", F.concat("host", "path"))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    verdict = (
        F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isNotNull(), "block")
        .otherwise(F.when(F.col("likely_bad"), "block").otherwise("allow"))
    )
    return scored.withColumn("rule", rule).select(
        F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"), "ratio"
    )
