"""Metrics and tick runs kept by streams, for late ticks, any grouping of batches and stops inside one."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from pathlib import Path

import pytest

from candlewick import schemas
from candlewick.operators import metrics

DAY_MS = 86_400_000


def _log(spark, folder: str, seed: int, batches: int, days: int = 14) -> None:
    """Made-up ticks of two coins: whole days, a peak and single ticks land late, some twice or revised."""
    r, rows = random.Random(seed), []
    for coin in ("a", "b"):
        for day in range(days):
            for hour in range(0 if day % 9 else 4, 22):
                price = 1000.0 if (coin, day) == ("a", 5) else 10.0 + r.random()
                rows.append((coin, day * DAY_MS + hour * 3_600_000, price, None, 1.0, f"1970-02-{1 + r.randrange(9):02d}T06:00:00+00:00"))
    rows += [(*row[:2], r.choice([5.0, None, 2000.0]), *row[3:5], "1970-02-12T06:00:00+00:00") for row in r.sample(rows, 6)]
    late = [row for row in rows if row[0] == "a" and row[1] // DAY_MS in (5, 12)]
    early = [row for row in rows if row not in late]
    r.shuffle(early)
    groups = [early[i :: batches - 1] for i in range(batches - 1)] + [late + early[:5]]
    for i, group in enumerate(groups):
        spark.createDataFrame(group, schemas.RAW_PRICES).coalesce(1).write.parquet(f"{folder}/load_id={i}")


def test_metrics_from_a_date_on_equal_a_full_rebuild(spark):
    r, start = random.Random(2), dt.date(2026, 1, 1)
    rows = [(c, start + dt.timedelta(days=d), 5.0 + r.random(), 1.0, None, r.random() < 0.9) for c in "abc" for d in range(120)]
    fact = spark.createDataFrame(rows, "coin_id string, price_date date, close_usd double, volume_usd double, market_cap_usd double, is_complete_day boolean")
    since = {"a": start + dt.timedelta(days=70), "b": start}
    changed = spark.createDataFrame(list(since.items()), "coin_id string, changed_from date")
    expected = [row for row in metrics.build_coin_metrics(fact).collect() if row.coin_id in since and row.price_date >= since[row.coin_id]]
    assert sorted(metrics.metrics_since(fact, changed).collect()) == sorted(expected)
    assert metrics.rows_to_redo(fact.where("coin_id = 'a'"), changed).count() <= 50 + 30 + 1


def _coins(spark, folder: str, load: int, symbol: str | None) -> None:
    """Made-up metadata of the two coins."""
    rows = [{"coin_id": c, "symbol": symbol, "name": f"{c}{load}", "_loaded_at": f"1970-02-0{load}T00:00:00+00:00"} for c in "ab"]
    spark.createDataFrame(rows, schemas.RAW_COINS).coalesce(1).write.parquet(f"{folder}/load_id={load}")
