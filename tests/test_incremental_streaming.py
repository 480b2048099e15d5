"""Incremental refresh, schedule replay, cursor replay and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import staging
from candlewick.plans import queries as q
from candlewick.sources.tables import read_table
from candlewick.streaming.tables import TASK_ROWS, dealt


def _pandas_candles(staged: pd.DataFrame) -> pd.DataFrame:
    s = staged.sort_values(["coin_id", "price_at"])
    s["price_date"] = s["price_at"].dt.date
    g = s.groupby(["coin_id", "price_date"])
    out = pd.DataFrame({
        "open_usd": g["price_usd"].first(), "high_usd": g["price_usd"].max(), "low_usd": g["price_usd"].min(),
        "close_usd": g["price_usd"].last(), "n_hourly_points": g.size(),
    })
    return out


def _pandas_stage(raw: pd.DataFrame) -> pd.DataFrame:
    v = raw[raw["price_usd"].notna() & (raw["price_usd"] > 0)].copy()
    v["price_at"] = pd.to_datetime(v["ts_ms"], unit="ms")
    v["loaded_at"] = pd.to_datetime(v["_loaded_at"], utc=True).dt.tz_localize(None)
    v = v.sort_values("loaded_at").drop_duplicates(["coin_id", "price_at"], keep="last")
    return v


def brute_force_replay(raw: pd.DataFrame, days: int = 3) -> pd.DataFrame:
    """The refresh rule applied literally, run by run."""
    raw = raw.assign(_at=pd.to_datetime(raw["_loaded_at"], utc=True))
    table = None
    for run in sorted(raw["_at"].unique()):
        staged = _pandas_stage(raw[raw["_at"] <= run])
        fresh = _pandas_candles(staged)
        if table is None:
            table = fresh
            continue
        m = max(table.index.get_level_values("price_date")) if len(table) else dt.date(1900, 1, 1)
        recent = fresh[fresh.index.get_level_values("price_date") >= m - dt.timedelta(days=days)]
        table = pd.concat([table[~table.index.isin(recent.index)], recent])
    return table.sort_index()


def _land_groups(spark, raw, runs, root, first_index):
    """Write groups of runs as separate files, keeping each row's own load time."""
    for i, group in enumerate(runs):
        raw.where(F.col("_loaded_at").isin(group)).write.parquet(f"{root}/load_id={first_index + i:03d}")


def test_heavy_series_bounds(spark, tables):
    raw = read_table(spark, tables, "raw_prices")
    n = raw.count()
    counts = dict(raw.groupBy("coin_id").count().collect())
    got = dict(q.heavy_series(spark, tables).collect())
    for coin, c in counts.items():
        if c >= 0.05 * n:
            assert coin in got
        if c < 0.04 * n:
            assert coin not in got
    for coin, est in got.items():
        assert abs(est - counts[coin]) <= 0.005 * n


def _two_runs(spark, log):
    """Made-up ticks: the second run revises one price, repeats a row and adds a day."""
    day = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    first, second = "2026-01-02T06:00:00+00:00", "2026-01-03T06:00:00+00:00"
    runs = [
        [("a", day, 1.0, None, 5.0, first), ("b", day, 2.0, 3.0, None, first), ("b", day + 1, None, 3.0, 1.0, first)],
        [("a", day, 1.5, None, 5.0, second), ("a", day + 86_400_000, 7.0, None, 5.0, second),
         ("a", day + 86_400_000, 7.0, None, 5.0, second), ("b", day, 2.0, 3.0, None, second)],
    ]
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, schemas.RAW_PRICES).coalesce(1).write.parquet(f"{log}/load_id={i}")


def test_ties_on_load_time_do_not_depend_on_input_order(spark):
    at = "2026-01-02T06:00:00+00:00"
    rows = [("a", i % 5, 1.0 + i, None if i % 3 else 2.0, float(i), at) for i in range(40)]
    stage = lambda rows: sorted(staging.stage_prices(spark.createDataFrame(rows, schemas.RAW_PRICES)).collect())
    staged = stage(rows)
    assert len(staged) == 5 and staged == stage(rows[::-1])
    assert {(r.price_usd, r.volume_24h_usd) for r in staged} <= {(r[2], r[4]) for r in rows}


def test_more_rows_are_dealt_to_more_tasks_however_small_they_are(spark):
    rows = spark.range(3 * TASK_ROWS).selectExpr("id % 1000 as key")
    grouped = dealt(rows, rows.count(), "key").groupBy("key").count()
    assert grouped.rdd.getNumPartitions() == 4 and grouped.count() == 1000
