"""Hand-worked small inputs for the market index, beta, drawdowns, correlation ranges, coin history and gating."""

from __future__ import annotations

import datetime as dt
from candlewick.operators import  market, metrics


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def _metrics(spark, closes: dict[str, dict[int, tuple[float, float | None]]]):
    rows = [(coin, day(d), close, 1.0, cap, True) for coin, days in closes.items() for d, (close, cap) in days.items()]
    kind = "coin_id string, price_date date, close_usd double, volume_usd double, market_cap_usd double, is_complete_day boolean"
    return metrics.build_coin_metrics(spark.createDataFrame(rows, kind))


def test_index_weights_by_the_earlier_cap_and_skips_gaps(spark):
    found = market.market_index(_metrics(spark, {
        "a": {0: (1.0, 30.0), 1: (2.0, 1.0), 3: (8.0, 1.0)},
        "b": {0: (1.0, 10.0), 1: (1.0, None), 2: (5.0, 1.0), 3: (5.0, 1.0)},
    })).orderBy("price_date").collect()
    assert [tuple(r) for r in found] == [(day(1), 2, 0.75, 175.0), (day(3), 1, 0.0, 175.0)]


def test_beta_of_the_market_itself_is_one_and_of_a_still_coin_zero(spark):
    price = [100.0 + (i * 7) % 5 for i in range(20)]
    table = _metrics(spark, {"big": {i: (p, 1.0) for i, p in enumerate(price)}, "still": {i: (1.0, None) for i in range(20)}})
    rows = market.market_beta(table, market.market_index(table)).collect()
    assert {r.coin_id: round(r.beta_30d, 9) for r in rows} == {"big": 1.0, "still": 0.0}
    assert sorted(r.n_obs for r in rows if r.coin_id == "big") == [15, 16, 17, 18, 19]


def test_drawdowns_start_at_the_last_row_at_the_peak(spark):
    closes = [4.0, 4.0, 2.0, 1.0, 1.0, 4.0, 5.0, 4.0]
    table = _metrics(spark, {"a": {i: (c, None) for i, c in enumerate(closes)}, "up": {0: (1.0, None), 1: (2.0, None)}})
    rows = market.drawdown_episodes(table).orderBy("peak_date").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (day(1), 4.0, day(3), -0.75, 3, day(5)), (day(6), 5.0, day(7), 4.0 / 5.0 - 1, 1, None),
    ]
