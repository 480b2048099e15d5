"""Audits of the raw logs, the cursors and the candle table.

These answer operational questions: how late data lands, what the lookback
misses, how much repetition the log holds, which coins are stale or heavy,
and whether cursors, the universe and the logs agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import epoch_ms_to_timestamp, is_valid_price, parse_timestamp, utc_date
from candlewick.operators.incremental import LOOKBACK_DAYS, missed_ticks
from candlewick.operators.serving import latest_per_coin

RAW_PRICE_COLUMNS = ["coin_id", "ts_ms", "price_usd", "market_cap_usd", "volume_24h_usd", "_loaded_at"]


def reload_corrections(raw: DataFrame) -> DataFrame:
    """Instants whose latest valid load changed the price an earlier valid load gave.

    Rows equal in coin, instant and load time are copies, so distinct load
    times are counted once each.
    """
    valid = raw.where(is_valid_price()).select("coin_id", "ts_ms", "price_usd",
                                                parse_timestamp("_loaded_at").alias("loaded_at"))
    per_instant = valid.groupBy("coin_id", "ts_ms").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("final_loaded_at"),
        F.min_by("price_usd", "loaded_at").alias("first_price"),
        F.max_by("price_usd", "loaded_at").alias("final_price"),
        F.count_distinct("loaded_at").alias("n_loads"),
    )
    return per_instant.where((F.col("n_loads") >= 2) & (F.col("first_price") != F.col("final_price"))).select(
        "coin_id", "ts_ms", "first_loaded_at", "final_loaded_at", "first_price", "final_price", "n_loads"
    )


def late_arrival_profile(raw: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per landed run: rows, coins, earliest event date and how many days late its ticks are."""
    tick_date = utc_date(epoch_ms_to_timestamp("ts_ms"))
    rows = raw.select(
        parse_timestamp("_loaded_at").alias("loaded_at"),
        "coin_id",
        tick_date.alias("event_date"),
    ).withColumn("lag_days", F.datediff(utc_date("loaded_at"), F.col("event_date")))
    return rows.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("coin_id").alias("n_coins"),
        F.min("event_date").alias("min_event_date"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > days).alias("n_lag_over_3"),
    )


def lookback_miss_audit(raw: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Coin-days whose valid ticks arrived after their date fell out of the lookback."""
    missed = missed_ticks(raw, days)
    distinct = missed.select("coin_id", "price_date", "ts_ms", "loaded_at").distinct()
    return distinct.groupBy("coin_id", "price_date").agg(
        F.count(F.lit(1)).alias("n_missed"),
        F.min("loaded_at").alias("first_missed_load"),
    )


def duplicate_tick_report(raw: DataFrame) -> DataFrame:
    """Per coin: rows, distinct instants, instants landed more than once, exact copied rows.

    Rows are compared on all six columns (NULL equals NULL, NaN equals NaN, as
    in Spark grouping). The log is partitioned once by ``(coin_id, ts_ms)``;
    both finer groupings then run without another exchange.
    """
    by_instant = raw.repartition("coin_id", "ts_ms")
    distinct_rows = by_instant.groupBy(*RAW_PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_instant = distinct_rows.groupBy("coin_id", "ts_ms").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_instant.groupBy("coin_id").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_instants"),
        F.count_if(F.col("rows") > 1).alias("n_repeated_instants"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("n_exact_copies"),
    )


def daily_coverage_summary(candles: DataFrame) -> DataFrame:
    """Per date: coins with a candle, how many complete, and the ticks behind them."""
    return candles.groupBy("price_date").agg(
        F.count(F.lit(1)).alias("n_coins"),
        F.count_if("is_complete_day").alias("n_complete"),
        F.sum("n_hourly_points").cast("bigint").alias("n_ticks"),
    )


def coverage_by_coin(candles: DataFrame) -> DataFrame:
    """Per coin: candle span, complete and partial day counts, calendar dates missing in between."""
    agg = candles.groupBy("coin_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("is_complete_day").alias("n_complete"),
    )
    span = F.datediff("last_date", "first_date") + F.lit(1)
    return agg.withColumn("n_missing_dates", (span - F.col("n_days")).cast("bigint"))


def latest_ticks(staged: DataFrame) -> DataFrame:
    """Each coin's staged tick with the greatest instant, all columns unchanged."""
    return latest_per_coin(staged, "price_at")


def cursor_consistency(state: DataFrame, log_watermarks: DataFrame) -> DataFrame:
    """Saved cursors against the log's newest instants: ahead, behind, equal, missing or without data."""
    saved = state.select("coin_id", F.col("watermark_s").alias("saved_watermark_s"))
    logged = log_watermarks.select("coin_id", F.col("watermark_s").alias("log_watermark_s"))
    both = saved.join(logged, "coin_id", "full_outer")
    s, g = F.col("saved_watermark_s"), F.col("log_watermark_s")
    status = (
        F.when(s.isNull(), "missing_state")
        .when(g.isNull(), "no_data")
        .when(s > g, "ahead")
        .when(s < g, "behind")
        .otherwise("equal")
    )
    return both.select("coin_id", "saved_watermark_s", "log_watermark_s", status.alias("status"))


def universe_reconciliation(tracked: DataFrame, state: DataFrame, raw_prices: DataFrame,
                            raw_coins: DataFrame) -> DataFrame:
    """Per coin seen anywhere: tracked, has a cursor, has price rows, has metadata.

    One union of the four id columns and one aggregate; each input is reduced
    to distinct ids map-side, so the large logs contribute one row per coin
    per task.
    """
    flags = ["is_tracked", "has_state", "has_prices", "has_metadata"]
    sources = [tracked, state, raw_prices, raw_coins]
    parts = [
        src.select("coin_id", *[F.lit(i == j).alias(f) for j, f in enumerate(flags)])
        for i, src in enumerate(sources)
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("coin_id").agg(*[F.max(f).alias(f) for f in flags])


def payload_log_reconciliation(points: DataFrame, raw: DataFrame) -> DataFrame:
    """Per chart fetch: its flattened points, how many reached the raw log, how many never landed.

    The raw log is first cut to the instants that some fetch produced (a semi
    join, broadcast when the points are small), so only matching log keys are
    de-duplicated and shuffled.
    """
    point_keys = points.select("coin_id", "ts_ms").distinct()
    landed = (raw.select("coin_id", "ts_ms").join(point_keys, ["coin_id", "ts_ms"], "left_semi")
              .distinct().withColumn("landed", F.lit(1)))
    joined = points.select("fetch_id", "coin_id", "ts_ms").join(landed, ["coin_id", "ts_ms"], "left")
    out = joined.groupBy("fetch_id").agg(
        F.first("coin_id").alias("coin_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.count("landed").alias("n_landed"),
    )
    return out.withColumn("n_missing", F.col("n_points") - F.col("n_landed"))


def heavy_series(raw: DataFrame, report_share: float = 0.045) -> DataFrame:
    """Coins holding at least ``report_share`` of all raw rows, with their row counts.

    One pass over the log, counted within each task before the shuffle; the
    total is summed from the same counts.
    """
    counts = raw.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n_rows_est"))
    total = counts.agg(F.sum("n_rows_est")).scalar()
    return counts.where(F.col("coin_id").isNotNull() & (F.col("n_rows_est") >= F.lit(report_share) * total))


def approx_daily_coins(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact staged tick count and a HyperLogLog++ estimate of distinct coins."""
    return staged.groupBy(utc_date("price_at").alias("price_date")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.approx_count_distinct("coin_id", rsd).alias("n_coins_approx"),
    )


def stale_series(tracked: DataFrame, raw: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Tracked coins whose newest valid tick is over ``max_age_hours`` behind the newest tick overall.

    Repeated instants don't change a maximum, so the raw log is reduced to one
    row per coin without staging it.
    """
    last = raw.where(is_valid_price()).groupBy("coin_id").agg(epoch_ms_to_timestamp(F.max("ts_ms")).alias("last_tick_at"))
    as_of = last.agg(F.max("last_tick_at")).scalar()
    joined = tracked.select("coin_id").join(last, "coin_id", "left")
    behind_us = F.unix_micros(as_of) - F.unix_micros("last_tick_at")
    stale = F.col("last_tick_at").isNull() | (behind_us > F.lit(max_age_hours * 3600 * 1_000_000))
    return joined.where(stale).select(
        "coin_id",
        "last_tick_at",
        F.floor(behind_us / F.lit(3_600_000_000)).cast("bigint").alias("hours_behind"),
    )


def snapshot_quality_report(raw_coins: DataFrame) -> DataFrame:
    """Per metadata snapshot: rows, coins and the defects that fail the staged coin checks."""
    cols = raw_coins.columns
    distinct = raw_coins.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    sym = F.col("symbol")
    return distinct.groupBy(parse_timestamp("_loaded_at").alias("loaded_at")).agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count_distinct("coin_id").alias("n_coins"),
        F.sum(F.when(sym.isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("n_null_symbol"),
        F.sum(F.when(sym.rlike(r"^\s|\s$"), F.col("copies")).otherwise(0)).cast("bigint").alias("n_padded_symbol"),
        F.sum(F.when(F.col("market_cap_rank").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias(
            "n_null_rank"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeated_rows"),
    )


def intraday_gap_report(staged: DataFrame, long_gap_minutes: int = 120) -> DataFrame:
    """Per coin and UTC date: the longest gap between consecutive staged ticks, and how many gaps are long.

    A day can reach the completeness threshold and still hide an outage of
    several hours; this shows it. Gaps are measured within the day only. The
    window is partitioned by coin and date, so a busy coin's rows spread over
    its days.
    """
    ticks = staged.select("coin_id", "price_at", utc_date("price_at").alias("price_date"))
    prev = F.lag("price_at").over(Window.partitionBy("coin_id", "price_date").orderBy("price_at"))
    gaps = ticks.withColumn("gap_s", (F.unix_micros("price_at") - F.unix_micros(prev)) / F.lit(1_000_000))
    return gaps.groupBy("coin_id", "price_date").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        (F.max("gap_s") / F.lit(60.0)).alias("max_gap_minutes"),
        F.count_if(F.col("gap_s") > F.lit(long_gap_minutes * 60)).alias("n_long_gaps"),
    )


def symbol_history(snapshots: DataFrame) -> DataFrame:
    """Each change of a coin's symbol or name between metadata snapshots (rebrands).

    Snapshots are first reduced to one per coin and load time (repeated rows
    are copies). A change is a non-NULL value that differs, ignoring
    surrounding spaces, from the last non-NULL value delivered before it, so
    a missing symbol or padding added in delivery is not a rebrand. Values
    are reported as stored; the earlier value is the last one known.
    """
    one = snapshots.select("coin_id", "loaded_at", "symbol", "coin_name").dropDuplicates(["coin_id", "loaded_at"])
    before = Window.partitionBy("coin_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = one.select(
        "coin_id",
        F.col("loaded_at").alias("changed_at"),
        F.last("symbol", ignorenulls=True).over(before).alias("old_symbol"),
        F.col("symbol").alias("new_symbol"),
        F.last("coin_name", ignorenulls=True).over(before).alias("old_name"),
        F.col("coin_name").alias("new_name"),
    )

    def differs(old: str, new: str):
        return F.coalesce(F.trim(F.col(old)) != F.trim(F.col(new)), F.lit(False))

    return with_prev.where(differs("old_symbol", "new_symbol") | differs("old_name", "new_name"))


def coverage_rollup(fact: DataFrame) -> DataFrame:
    """Coins, candles, complete days and ticks at four levels: per coin and month, per coin, per month and overall.

    The candles are summed up once per coin and month; the other levels come from those few rows.
    """
    monthly = fact.groupBy("coin_id", F.trunc("price_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if("is_complete_day").alias("n_complete"), F.sum("n_hourly_points").alias("n_ticks")
    ).withColumn("coin", F.col("coin_id"))
    by = [F.col("coin_id"), F.col("month")]
    levels = monthly.groupingSets([by, by[:1], by[1:], []], *by).agg(
        F.grouping_id().alias("level"), F.count_distinct("coin").alias("n_coins"),
        *(F.sum(name).alias(name) for name in ("n_days", "n_complete", "n_ticks")),
    )
    names = F.array(*map(F.lit, ("coin_month", "coin", "month", "all")))
    return levels.select(F.get(names, F.col("level").cast("int")).alias("level"), "coin_id", "month", "n_coins", "n_days", "n_complete", "n_ticks")
