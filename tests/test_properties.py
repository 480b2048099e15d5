"""Staging and candles on generated tick sets, against a direct pandas computation."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick import schemas
from candlewick.operators import candles, staging

DAY = 86_400_000
LOADS = ["2026-01-01T06:00:00.000000+00:00", "2026-01-02T06:00:00.000000+00:00", "2026-01-03T06:00:00+02:00"]
COINS = ["a", "A", "a "]
PRICES = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(-1.0),
                   st.floats(min_value=0.01, max_value=1000, allow_nan=False))
ROW = st.tuples(st.sampled_from(COINS), st.integers(0, 5).map(lambda h: h * 3_600_000 + (h % 2) * DAY), PRICES,
                st.one_of(st.none(), st.floats(1, 10)), st.one_of(st.none(), st.floats(1, 10)), st.integers(0, 2))


def expected_candles(rows):
    df = pd.DataFrame(rows, columns=["coin_id", "ts_ms", "price_usd", "cap", "vol", "load"])
    df = df[df["price_usd"].notna() & (df["price_usd"] > 0)]
    load_ts = [pd.Timestamp(x).tz_convert("UTC") for x in LOADS]
    df["loaded_at"] = df["load"].map(lambda i: load_ts[i])
    # rows equal in coin, instant and load are copies in real logs; keep one per key here too
    df = df.sort_values("loaded_at").drop_duplicates(["coin_id", "ts_ms", "load"], keep="last")
    df = df.drop_duplicates(["coin_id", "ts_ms"], keep="last").sort_values(["coin_id", "ts_ms"])
    out = {}
    for (coin, day), g in df.groupby([df["coin_id"], df["ts_ms"] // DAY]):
        vols = g[g["vol"].notna()]
        caps = g[g["cap"].notna()]
        out[(coin, day)] = (g["price_usd"].iloc[0], g["price_usd"].max(), g["price_usd"].min(), g["price_usd"].iloc[-1],
                            vols["vol"].iloc[-1] if len(vols) else None, caps["cap"].iloc[-1] if len(caps) else None,
                            len(g))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1], r[5])))
def test_candles_match_direct_computation(spark, rows):
    raw = spark.createDataFrame([(c, t, p, cap, vol, LOADS[i]) for c, t, p, cap, vol, i in rows], schemas.RAW_PRICES)
    got = {}
    for r in candles.build_daily_ohlcv(staging.stage_prices(raw.repartition(3))).collect():
        day = (r.price_date - pd.Timestamp("1970-01-01").date()).days
        got[(r.coin_id, day)] = (r.open_usd, r.high_usd, r.low_usd, r.close_usd, r.volume_usd, r.market_cap_usd,
                                 r.n_hourly_points)
    want = expected_candles(rows)
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(_same(a, b) for a, b in zip(got[key], values)), (key, got[key], values)
