"""Serving queries over the marts: headline numbers, series, KPIs and correlation views."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import grouped_number, percent, signed_percent
from candlewick.functions.formatting import EN_DASH

#: Correlation pairs of which a task keeps the best at once.
PAIRS_AT_ONCE = 1 << 18


def select_series(fact: DataFrame, coin_id: str, complete_only: bool = False) -> DataFrame:
    """One coin's rows (exact match), optionally complete days only; pushed to the scan."""
    out = fact.where(F.col("coin_id") == F.lit(coin_id))
    return out.where(F.col("is_complete_day")) if complete_only else out


def dataset_summary(fact: DataFrame) -> DataFrame:
    """Latest date, number of coins and number of candles, partial days included."""
    return fact.agg(
        F.max("price_date").alias("latest_date"),
        F.count_distinct("coin_id").alias("n_coins"),
        F.count(F.lit(1)).alias("n_candles"),
    )


def approx_dataset_summary(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``dataset_summary`` but the coin count is a HyperLogLog++ estimate.

    The sketch is merged map-side, so the count needs no shuffle of coin ids.
    """
    return fact.agg(
        F.max("price_date").alias("latest_date"),
        F.count(F.lit(1)).alias("n_candles"),
        F.approx_count_distinct("coin_id", rsd).alias("n_coins_approx"),
    )


def list_series(fact: DataFrame) -> DataFrame:
    """Distinct coins in binary order with their 1-based ``position``."""
    coins = fact.select("coin_id").distinct()
    return coins.select("coin_id", F.row_number().over(Window.orderBy("coin_id")).cast("int").alias("position"))


def _top_per(df: DataFrame, key: str, order: list[Column], n: int, rank_name: str) -> DataFrame:
    """The first ``n`` rows per ``key`` in ``order``, with their 1-based place."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def latest_per_coin(df: DataFrame, order: str = "price_date") -> DataFrame:
    """Each coin's row with the greatest ``order`` value.

    Grouped ``max_by`` per column rather than a window: every task reduces its
    rows to one per coin before the shuffle (a hash aggregate), so a coin
    holding a large share of the rows never lands in a single task. ``order``
    is unique within a coin in every caller.
    """
    rest = [c for c in df.columns if c not in ("coin_id", order)]
    best = df.groupBy("coin_id").agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in rest],
                                     F.max(order).alias(order))
    return best.select(df.columns)


def latest_kpis(metrics: DataFrame, coin_id: str | None = None) -> DataFrame:
    """Headline figures of every coin's last complete day, with display text.

    A coin with only partial days has no metrics rows and so no KPI row.
    """
    src = metrics if coin_id is None else metrics.where(F.col("coin_id") == coin_id)
    last = latest_per_coin(src).select(
        "coin_id", "price_date", "close_usd", "daily_return", "volatility_30d_ann", "drawdown_from_peak", "volume_usd"
    )
    return last.select(
        "*",
        grouped_number(F.col("close_usd"), 2).alias("close_text"),
        signed_percent(F.col("daily_return"), 2).alias("return_text"),
        percent(F.col("volatility_30d_ann"), 1, EN_DASH).alias("volatility_text"),
        percent(F.col("drawdown_from_peak"), 1).alias("drawdown_text"),
        F.when(F.col("volume_usd").isNotNull(), grouped_number(F.col("volume_usd"), 0)).alias("volume_text"),
    )


def volatility_leaders(kpis: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` coins with the highest 30-row volatility on their last complete day.

    A global top-n: each task keeps its own best ``n`` before the final merge,
    so only ``n`` rows per partition move.
    """
    ranked = kpis.where(F.col("volatility_30d_ann").isNotNull()).orderBy(
        F.col("volatility_30d_ann").desc(), F.col("coin_id").asc()
    ).limit(n)
    w = Window.orderBy(F.col("volatility_30d_ann").desc(), F.col("coin_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("place"),
        "coin_id", "price_date", "volatility_30d_ann", "drawdown_from_peak",
    )


def series_history(fact: DataFrame, metrics: DataFrame, coin_id: str | None = None) -> DataFrame:
    """Complete candles joined with their metrics, in coin and date order."""
    candles = fact.where(F.col("is_complete_day")).select(
        "coin_id", "price_date", "open_usd", "high_usd", "low_usd", "close_usd"
    )
    if coin_id is not None:
        candles = candles.where(F.col("coin_id") == coin_id)
    m = metrics.select("coin_id", "price_date", "ma_7d", "ma_30d", "volatility_7d_ann", "volatility_30d_ann",
                       "drawdown_from_peak")
    return candles.join(m, ["coin_id", "price_date"], "inner").orderBy("coin_id", "price_date")


def latest_snapshot(corrs: DataFrame) -> DataFrame:
    """Correlation rows on the single latest date of the whole table.

    The latest date is an uncorrelated scalar subquery, evaluated once and
    compared as a value.
    """
    return corrs.where(F.col("price_date") == corrs.agg(F.max("price_date")).scalar())


def mirror_pairs(corrs: DataFrame) -> DataFrame:
    """Each pair as ``(a, b)`` and ``(b, a)`` from one scan, values shared."""
    both = F.array(
        F.struct(F.col("base_coin_id").alias("coin_a"), F.col("quote_coin_id").alias("coin_b")),
        F.struct(F.col("quote_coin_id").alias("coin_a"), F.col("base_coin_id").alias("coin_b")),
    )
    return corrs.select("price_date", F.inline(both), "corr_30d", "n_obs")


def latest_correlation_pairs(corrs: DataFrame) -> DataFrame:
    """The latest date's correlations, mirrored, in long form."""
    return mirror_pairs(latest_snapshot(corrs)).select("price_date", "coin_a", "coin_b", "corr_30d", "n_obs")


def _best_so_far(n: int):
    """Of mirrored pairs in any order, at least each coin's ``n`` best partners, without sorting or holding all pairs."""

    def best(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        coins = table.column("coin_a").combine_chunks().dictionary_encode("encode").indices.to_numpy()
        names = table.column("coin_b").combine_chunks().dictionary_encode("encode")
        places = np.empty(len(names.dictionary), np.int64)
        places[pc.array_sort_indices(names.dictionary, null_placement="at_start").to_numpy()] = np.arange(len(places))
        corr = table.column("corr_30d").to_numpy()
        corr = np.where(np.isnan(corr), np.inf, corr)  # greatest in Spark's order as well
        order = np.lexsort((places[names.indices.to_numpy()], -corr, coins))
        coins = coins[order]
        kept = np.ones(len(order), bool)
        kept[n:] = coins[n:] != coins[:-n]
        return table.take(pa.array(order[kept])).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= PAIRS_AT_ONCE:
                held = [best(held)]
                rows = held[0].num_rows
                if rows > PAIRS_AT_ONCE // 2:
                    yield held.pop()
                    rows = 0
        if held:
            yield best(held)

    return run


def top_partners(pairs: DataFrame, n: int = 5) -> DataFrame:
    """Per coin, its ``n`` most positively correlated partners (ties by partner id).

    Each task first drops, as pairs come in, those that are not among a coin's best, so only few are ever sorted.
    """
    known = pairs.where(F.col("corr_30d").isNotNull()).select("coin_a", "coin_b", "corr_30d", "n_obs")
    ranked = _top_per(
        known.mapInArrow(_best_so_far(n), known.schema),
        "coin_a",
        [F.col("corr_30d").desc(), F.col("coin_b").asc()],
        n,
        "partner_rank",
    )
    return ranked.select("coin_a", "partner_rank", "coin_b", "corr_30d", "n_obs")


def correlation_matrix(pairs: DataFrame, coins: list[str]) -> DataFrame:
    """Square matrix: one row per coin ``coin``, one column per coin, diagonal missing.

    ``coins`` names the columns explicitly so no extra pass is needed to discover
    them. Rows come from the long mirrored pairs, so a coin with no partner on
    the latest date has no row. A coin's values travel one by one to where its
    row is put together, so that no task holds or sends a row that is mostly empty.
    """
    spark, size = pairs.sparkSession, len(coins)
    places = spark.createDataFrame(list(enumerate(coins)), "place int, coin_b string")
    cells = pairs.join(F.broadcast(places), "coin_b", "left").select(F.col("coin_a").alias("coin"), "place", "corr_30d")

    def row(found: pa.Table) -> pa.Table:
        found, coin = found.drop_null(), found.column("coin")[:1]
        values, missing = np.zeros(size), np.ones(size, bool)
        at = found.column("place").to_numpy()
        values[at], missing[at] = found.column("corr_30d").to_numpy(), False
        return pa.table({"coin": coin, "cells": pa.ListArray.from_arrays([0, size], pa.array(values, mask=missing))})

    rows = cells.groupBy("coin").applyInArrow(row, "coin string, cells array<double>").orderBy("coin")
    return rows.select("coin", *(F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(coins)))


def metrics_with_dimension(metrics: DataFrame, dim: DataFrame) -> DataFrame:
    """Every metrics row with its coin's current symbol, name and rank (NULL when unknown)."""
    d = dim.select("coin_id", "symbol", "coin_name", "market_cap_rank")
    return metrics.join(d, "coin_id", "left")


def summarise_exports(dim: DataFrame, candles: DataFrame, metrics: DataFrame, corrs: DataFrame) -> DataFrame:
    """One row per coin in any of the four marts: its snapshot time, last close and number of rows in each."""
    per_candle = candles.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_candles"), F.max("price_date").alias("last_date"),
        F.max_by("close_usd", "price_date").alias("last_close_usd"),
    )
    per_metric = metrics.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n_metrics"))
    named = corrs.select(F.explode(F.array("base_coin_id", "quote_coin_id")).alias("coin_id"))
    per_pair = named.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n_correlations"))
    out = dim.select("coin_id", "snapshot_at")
    for part in (per_candle, per_metric, per_pair):
        out = out.join(part, "coin_id", "full_outer")
    return out.fillna(0, ["n_candles", "n_metrics", "n_correlations"])


def coin_overview(dim: DataFrame, fact: DataFrame, metrics: DataFrame, corrs: DataFrame) -> DataFrame:
    """One row per coin of any mart: its metadata, latest candle, latest metrics and strongest latest correlation.

    What a mart lacks is NULL. ``best_corr`` is taken on the latest date of all pairs.
    """
    candle = fact.groupBy("coin_id").agg(
        F.max("price_date").alias("last_date"), F.max_by("close_usd", "price_date").alias("last_close_usd")
    )
    figures = ("daily_return", "volatility_30d_ann", "drawdown_from_peak")
    measured = metrics.groupBy("coin_id").agg(
        F.max("price_date").alias("metrics_date"), *(F.max_by(name, "price_date").alias(name) for name in figures)
    )
    newest = corrs.agg(F.max("price_date")).scalar()
    linked = corrs.select(F.explode(F.array("base_coin_id", "quote_coin_id")).alias("coin_id"), "price_date", "corr_30d").groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_correlations"), F.max(F.when(F.col("price_date") == newest, F.col("corr_30d"))).alias("best_corr")
    )
    out = dim.select("coin_id", "symbol", "coin_name", "market_cap_rank")
    for part in (candle, measured, linked):
        out = out.join(part, "coin_id", "full")
    return out.withColumn("n_correlations", F.coalesce("n_correlations", F.lit(0).cast("bigint")))
