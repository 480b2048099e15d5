"""Serving queries on small hand-built marts."""

from __future__ import annotations

import datetime as dt
import random

from candlewick import schemas
from candlewick.operators import metrics, serving

D = dt.date(2026, 1, 1)


def corrs(spark, rows):
    return spark.createDataFrame(rows, "base_coin_id string, quote_coin_id string, price_date date, corr_30d double, "
                                       "n_obs bigint")


def test_latest_pairs_are_mirrored_and_the_matrix_is_symmetric(spark):
    later = D + dt.timedelta(days=1)
    c = corrs(spark, [("a", "b", later, 0.5, 20), ("a", "c", later, None, 20), ("b", "c", later, -0.2, 20),
                      ("a", "d", D, 0.9, 20)])
    pairs = serving.latest_correlation_pairs(c)
    got = {(r.coin_a, r.coin_b): r.corr_30d for r in pairs.collect()}
    assert ("a", "d") not in got and ("d", "a") not in got
    assert got[("a", "b")] == got[("b", "a")] == 0.5 and got[("c", "a")] is None
    matrix = {r.coin: r for r in serving.correlation_matrix(pairs, ["a", "b", "c"]).collect()}
    for x in "abc":
        assert matrix[x][x] is None
        for y in "abc":
            assert matrix[x][y] == matrix[y][x]
    top = serving.top_partners(pairs, 1).collect()
    assert {(r.coin_a, r.coin_b) for r in top} == {("a", "b"), ("b", "a"), ("c", "b")}


def test_tasks_keep_only_the_best_partners_before_any_are_sorted(spark):
    r, coins = random.Random(3), [f"c{i}" for i in range(60)]
    rows = [(a, b, D, r.choice([None, -0.5, 0.1, 0.1, 0.7, r.random()]), 20) for a in coins for b in coins if a < b]
    pairs = serving.mirror_pairs(corrs(spark, rows)).coalesce(1)
    expected = set()
    for coin in coins:
        found = [(-c, b if a == coin else a) for a, b, _, c, _ in rows if coin in (a, b) and c is not None]
        expected |= {(coin, place, other, -c) for place, (c, other) in enumerate(sorted(found)[:3], 1)}
    top = serving.top_partners(pairs, 3)
    assert {(t.coin_a, t.partner_rank, t.coin_b, t.corr_30d) for t in top.collect()} == expected
    batches = pairs.where("corr_30d is not null").select("coin_a", "coin_b", "corr_30d", "n_obs").toArrow().to_batches(100)
    many = (batch for _ in range(100) for batch in batches)
    assert sum(batch.num_rows for batch in serving._best_so_far(3)(many)) == 3 * len(coins)


def test_no_task_sends_whole_matrix_rows_with_few_values(spark):
    pairs = serving.mirror_pairs(corrs(spark, [("a", "b", D, 0.5, 20), ("a", "c", D, 0.1, 20)]))
    matrix = serving.correlation_matrix(pairs, ["a", "b", "x"])
    assert [tuple(r) for r in matrix.collect()] == [("a", None, 0.5, None), ("b", 0.5, None, None), ("c", 0.1, None, None)]
    assert "pivotfirst" not in matrix._jdf.queryExecution().optimizedPlan().toString()


def test_kpis_skip_coins_with_only_partial_days_and_format_text(spark):
    rows = []
    for coin, closes, complete in [("a", [1000.0, 1234.5, 1250.0], True), ("p", [5.0, 6.0], False)]:
        for i, c in enumerate(closes):
            rows.append((coin, D + dt.timedelta(days=i), c, c, c, c, 1234567.4 if coin == "a" else None, None,
                         24 if complete else 3, complete, 0.0, 0.0))
    fact = spark.createDataFrame(rows, schemas.DAILY_OHLCV)
    kpis = serving.latest_kpis(metrics.build_coin_metrics(fact)).collect()
    assert [k.coin_id for k in kpis] == ["a"]
    k = kpis[0]
    assert k.close_text == "1,250.00" and k.return_text == "+1.26%" and k.volume_text == "1,234,567"
    assert k.volatility_text.endswith("%") and k.drawdown_text == "0.0%"
    single = spark.createDataFrame([rows[0]], schemas.DAILY_OHLCV)
    only = serving.latest_kpis(metrics.build_coin_metrics(single)).collect()[0]
    assert only.return_text is None and only.volatility_text == "–"


def test_select_series_is_exact(spark):
    rows = [(c, D, 1.0, 1.0, 1.0, 1.0, None, None, n, n >= 20, 0.0, 0.0)
            for c, n in [("q", 24), ("q ", 24), ("Q", 24)]]
    rows.append(("q", D + dt.timedelta(days=1), 1.0, 1.0, 1.0, 1.0, None, None, 3, False, 0.0, 0.0))
    fact = spark.createDataFrame(rows, schemas.DAILY_OHLCV)
    assert serving.select_series(fact, "q", complete_only=True).count() == 1
    assert serving.select_series(fact, "q").count() == 2
    assert serving.select_series(fact, "nope").count() == 0
