"""Audits on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from candlewick import schemas
from candlewick.operators import audits, staging


def coins(spark, rows):
    full = [(c, s, n, 1, 1.0, None, 1.0, "2024-01-01T00:00:00.000Z", at) for c, s, n, at in rows]
    return staging.type_coins(spark.createDataFrame(full, schemas.RAW_COINS))


def test_symbol_history_reports_rebrands_not_delivery_noise(spark):
    at = [f"2026-01-0{i}T06:00:00.000000+00:00" for i in range(1, 7)]
    df = coins(spark, [
        ("a", "aaa", "Alpha", at[0]), ("a", "aaa ", "Alpha ", at[1]), ("a", None, "Alpha", at[2]),
        ("a", "aaa", "Alpha", at[3]), ("a", "bbb", "Beta", at[4]), ("a", "bbb", "Beta", at[4]),
        ("z", "zzz", "Zed", at[5]),
    ])
    out = audits.symbol_history(df).collect()
    assert [(r.coin_id, r.old_symbol, r.new_symbol, r.old_name, r.new_name) for r in out] == [
        ("a", "AAA", "BBB", "Alpha", "Beta")
    ]
    assert out[0].changed_at == dt.datetime(2026, 1, 5, 6, 0)


def test_intraday_gaps_stay_within_the_day(spark):
    day = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    minutes = [0, 30, 60, 240, 250, 1439]
    rows = [("a", day + m * 60_000, 1.0, None, None, "2026-01-02T00:00:00+00:00") for m in minutes]
    rows.append(("a", day + 1441 * 60_000, 1.0, None, None, "2026-01-02T00:00:00+00:00"))
    staged = staging.stage_prices(spark.createDataFrame(rows, schemas.RAW_PRICES))
    out = {r.price_date: r for r in audits.intraday_gap_report(staged).collect()}
    first = out[dt.date(2026, 1, 1)]
    assert (first.n_ticks, first.max_gap_minutes, first.n_long_gaps) == (6, 1189.0, 2)
    second = out[dt.date(2026, 1, 2)]
    assert (second.n_ticks, second.max_gap_minutes, second.n_long_gaps) == (1, None, 0)
