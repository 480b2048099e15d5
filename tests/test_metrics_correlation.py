"""Returns, averages, volatility, drawdown and pair correlations on small hand-built series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from candlewick.operators import metrics
from candlewick.schemas import DAILY_OHLCV


def fact(spark, series: dict[str, list[float]], complete=None, start=dt.date(2026, 1, 1)):
    rows = []
    for coin, closes in series.items():
        for i, c in enumerate(closes):
            full = True if complete is None else complete.get((coin, i), True)
            rows.append((coin, start + dt.timedelta(days=i), c, c, c, c, None, None, 24 if full else 3, full, 0.0, 0.0))
    return spark.createDataFrame(rows, DAILY_OHLCV)


def test_metric_values(spark):
    out = metrics.build_coin_metrics(fact(spark, {"a": [100.0, 110.0, 99.0, 121.0]})).orderBy("price_date").collect()
    expected = [
        (None, None, 100.0, None, 0.0),
        (0.1, 0.095310, 105.0, None, 0.0),
        (-0.1, -0.105361, 103.0, 2.710912, -0.1),
        (0.222222, 0.200671, 107.5, 2.970241, 0.0),
    ]
    for row, (ret, lret, ma, vol, dd) in zip(out, expected):
        for got, want in [(row.daily_return, ret), (row.daily_log_return, lret), (row.ma_7d, ma),
                          (row.volatility_7d_ann, vol), (row.drawdown_from_peak, dd)]:
            assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-6)
        assert row.ma_7d == row.ma_30d


def test_partial_day_changes_nothing(spark):
    closes = [100.0, 110.0, 55.0, 99.0, 121.0]
    with_partial = fact(spark, {"a": closes}, complete={("a", 2): False})
    plain = fact(spark, {"a": [100.0, 110.0, 99.0, 121.0]})
    a = [(r.close_usd, r.daily_return, r.ma_7d) for r in metrics.build_coin_metrics(with_partial).orderBy("price_date").collect()]
    b = [(r.close_usd, r.daily_return, r.ma_7d) for r in metrics.build_coin_metrics(plain).orderBy("price_date").collect()]
    assert a == b


def test_frames_count_rows_not_days(spark):
    closes = [float(i + 1) for i in range(40)]
    out = metrics.build_coin_metrics(fact(spark, {"a": closes})).orderBy("price_date").collect()
    assert out[-1].ma_7d == pytest.approx(sum(closes[-7:]) / 7)
    assert out[-1].ma_30d == pytest.approx(sum(closes[-30:]) / 30)
