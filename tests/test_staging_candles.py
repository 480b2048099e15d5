"""Cleaning, deduplication and daily candles on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from candlewick import schemas
from candlewick.operators import candles, staging

H = 3_600_000
DAY0 = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
L1 = "2026-01-02T06:00:00.000000+00:00"
L2 = "2026-01-03T06:00:00.000000+00:00"


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PRICES)


def test_invalid_reload_never_hides_a_valid_row(spark):
    df = raw(spark, [
        ("a", DAY0, 10.0, None, None, L1), ("a", DAY0, 11.0, None, None, L2),
        ("a", DAY0 + H, 20.0, None, None, L1), ("a", DAY0 + H, 0.0, None, None, L2),
        ("a", DAY0 + 2 * H, None, None, None, L1), ("a", DAY0 + 2 * H, -1.0, None, None, L2),
        ("a", DAY0 + 55 * 60_000, 12.0, None, None, L2),
        ("a", DAY0 + 3 * H, float("nan"), None, None, L2),
    ])
    got = {(r.price_at, r.price_usd) for r in staging.stage_prices(df).collect()}
    base = dt.datetime(2026, 1, 1)
    assert got == {(base, 11.0), (base + dt.timedelta(hours=1), 20.0), (base + dt.timedelta(minutes=55), 12.0)}


def test_exact_copies_collapse_and_null_fields_are_kept(spark):
    df = raw(spark, [("a", DAY0, 10.0, None, 5.0, L1), ("a", DAY0, 10.0, None, 5.0, L1)])
    rows = staging.stage_prices(df).collect()
    assert len(rows) == 1 and rows[0].market_cap_usd is None and rows[0].volume_24h_usd == 5.0


def test_quarantine_plus_valid_rows_equal_the_input(spark):
    rows = [("a", DAY0, p, None, None, L1) for p in (1.0, None, float("nan"), 0.0, -2.0, 3.0, None)]
    df = raw(spark, rows)
    bad = staging.quarantine_invalid(df).collect()
    assert sorted(r.reason for r in bad) == ["nan_price", "non_positive_price", "non_positive_price", "null_price",
                                             "null_price"]
    assert len(bad) + staging.valid_prices(df).count() == len(rows)


def test_candle_values(spark):
    prices = [10.0, 14.0, 8.0, 12.0]
    vols = [1.0, 2.0, 3.0, None]
    df = raw(spark, [("a", DAY0 + i * H, p, 100.0 + i, v, L1) for i, (p, v) in enumerate(zip(prices, vols))])
    c = candles.build_daily_ohlcv(staging.stage_prices(df)).collect()[0]
    assert (c.open_usd, c.high_usd, c.low_usd, c.close_usd) == (10.0, 14.0, 8.0, 12.0)
    assert c.volume_usd == 3.0 and c.market_cap_usd == 103.0 and c.n_hourly_points == 4
    assert c.is_complete_day is False
    assert math.isclose(c.intraday_return, 0.2) and math.isclose(c.intraday_range_pct, 0.6)


def test_completeness_threshold_and_day_boundary(spark):
    rows = [("a", DAY0 + i * 60_000, 1.0, None, None, L1) for i in range(19)]
    rows += [("b", DAY0 + i * 60_000, 1.0, None, None, L1) for i in range(20)]
    rows += [("c", DAY0 + 86_400_000 - 1, 1.0, None, None, L1), ("c", DAY0 + 86_400_000, 2.0, None, None, L1)]
    out = {(r.coin_id, r.price_date): r for r in candles.build_daily_ohlcv(staging.stage_prices(raw(spark, rows))).collect()}
    assert out[("a", dt.date(2026, 1, 1))].is_complete_day is False
    assert out[("b", dt.date(2026, 1, 1))].is_complete_day is True
    assert out[("c", dt.date(2026, 1, 1))].close_usd == 1.0 and out[("c", dt.date(2026, 1, 2))].open_usd == 2.0


def test_result_does_not_depend_on_partitioning(spark, tables):
    from candlewick.sources.tables import read_table

    r = read_table(spark, tables, "raw_prices")
    a = candles.build_daily_ohlcv(staging.stage_prices(r)).collect()
    b = candles.build_daily_ohlcv(staging.stage_prices(r.repartition(13).orderBy("price_usd"))).collect()
    def key(x):
        return (x.coin_id, x.price_date)

    assert sorted(a, key=key) == sorted(b, key=key)
