"""Hourly prices, groups of coins, calendar spans, versions by date and price bands against direct computations."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from candlewick.operators import audits, bands, clock, metrics

TICKS = "coin_id string, price_at timestamp, price_usd double"


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(seconds=seconds)


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 30) + dt.timedelta(days=n)


def test_hourly_prices_equal_looking_back_from_every_hour(spark):
    r = random.Random(1)
    ticks = {
        "busy": sorted(r.sample(range(20 * 3600), 400)), "rare": [7200, 7200 + 50 * 3600 - 1], "whole": [3600], "between": [10, 3500],
        "parts": [3599.5, 3600.25, 11000.75],
    }
    rows = [(coin, at(s), float(i + 1)) for coin, times in ticks.items() for i, s in enumerate(times)]
    expected = set()
    for coin, times in ticks.items():
        for hour in range(0, 60 * 3600, 3600):
            if times[0] <= hour <= times[-1]:
                i = max(i for i, s in enumerate(times) if s <= hour)
                expected.add((coin, at(hour), float(i + 1), int(hour - times[i])))
    found = [tuple(row) for row in clock.hourly_prices(spark.createDataFrame(rows, TICKS)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_missing_days_shorten_the_volatility_span(spark):
    kind = "coin_id string, price_date date, daily_log_return double"
    rows = [("a", day(d), float(d)) for d in (0, 1, 2, 4, 5, 9)] + [("b", day(1), None)]
    found = metrics.calendar_volatility(spark.createDataFrame(rows, kind)).orderBy("coin_id", "price_date").collect()
    assert [(row.n_returns_7d, row.n_returns_30d) for row in found] == [(0, 0), (1, 1), (2, 2), (2, 2), (3, 3), (1, 3), (0, 0)]
    assert [row.volatility_7d_ann is None for row in found] == [True, True, False, False, False, True, True]
    assert found[2].volatility_7d_ann == pytest.approx((0.5 * 365) ** 0.5)


def test_every_level_of_coverage_equals_its_own_grouping(spark):
    rows = [(c, day(d), d % 2 == 0, 10 * d) for c, days in {"a": range(4), "b": [0], "c": [3, 5]}.items() for d in days]
    fact = spark.createDataFrame(rows, "coin_id string, price_date date, is_complete_day boolean, n_hourly_points long")
    found = {tuple(row)[:3]: tuple(row)[3:] for row in audits.coverage_rollup(fact).collect()}
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert found == {
        ("coin_month", "a", january): (1, 2, 1, 10), ("coin_month", "a", february): (1, 2, 1, 50), ("coin_month", "b", january): (1, 1, 1, 0),
        ("coin_month", "c", february): (1, 2, 0, 80), ("coin", "a", None): (1, 4, 2, 60), ("coin", "b", None): (1, 1, 1, 0),
        ("coin", "c", None): (1, 2, 0, 80), ("month", None, january): (2, 3, 2, 10), ("month", None, february): (2, 4, 1, 130),
        ("all", None, None): (3, 7, 3, 140),
    }
    assert audits.coverage_rollup(fact.limit(0)).count() == 0


def test_price_bands_stay_within_their_error(spark):
    r = random.Random(4)
    prices = {("busy", d): [r.lognormvariate(0, 1) for _ in range(900)] for d in range(0, 36, 3)} | {("rare", 0): [5.0], ("rare", 29): [7.0, 9.0], ("rare", 30): [1.0]}
    rows = [(coin, dt.datetime.combine(day(d), dt.time()) + dt.timedelta(seconds=i), p) for (coin, d), own in prices.items() for i, p in enumerate(own)]
    found = bands.price_bands(bands.daily_price_summaries(spark.createDataFrame(rows, TICKS))).collect()
    assert len(found) == len(prices)
    for row in found:
        span = [p for (coin, d), own in prices.items() if coin == row.coin_id and 0 <= (row.price_date - day(d)).days < 30 for p in own]
        n = len(span)
        assert row.n_ticks == n
        for q, value in ((0.05, row.p05_usd), (0.5, row.p50_usd), (0.95, row.p95_usd)):
            slack = max(0.01 * n, 1)
            assert sum(p < value for p in span) <= q * n + slack and sum(p <= value for p in span) >= q * n - slack
            assert min(span) <= value <= max(span)
