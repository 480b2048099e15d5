"""Daily UTC candles per coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import ratio, utc_date
from candlewick.schemas import DAILY_OHLCV_COLUMNS

CANDLE_KEYS = ["coin_id", "price_date"]
COMPLETE_DAY_POINTS = 20


def _last_non_null(value: str, at: str = "price_at"):
    """The value at the latest instant among rows where it is non-NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(at)))


def daily_candles(ticks: DataFrame, keys: list[str] = CANDLE_KEYS) -> DataFrame:
    """Roll staged ticks into one candle per coin and UTC date.

    Open and close are the prices at the first and last instant; high and
    low the extremes. Volume and market cap are the last non-NULL values of
    the day: volume is already a rolling 24 h figure and is never summed.
    ``n_hourly_points`` counts staged ticks, not distinct hours. All of it is
    one hash aggregate with a map-side partial step.
    """
    return (
        ticks.withColumn("price_date", utc_date("price_at"))
        .groupBy(*keys)
        .agg(
            F.min_by("price_usd", "price_at").alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            F.max_by("price_usd", "price_at").alias("close_usd"),
            _last_non_null("volume_24h_usd").alias("volume_usd"),
            _last_non_null("market_cap_usd").alias("market_cap_usd"),
            F.count(F.lit(1)).alias("n_hourly_points"),
        )
    )


def flag_complete_days(candles: DataFrame, min_points: int = COMPLETE_DAY_POINTS) -> DataFrame:
    """``is_complete_day``: at least ``min_points`` ticks; partial days stay."""
    return candles.withColumn("is_complete_day", F.col("n_hourly_points") >= F.lit(min_points))


def intraday_return(candles: DataFrame) -> DataFrame:
    """``close / open - 1``; NULL when open is 0."""
    return candles.withColumn("intraday_return", ratio("close_usd", "open_usd") - F.lit(1.0))


def intraday_range(candles: DataFrame) -> DataFrame:
    """``(high - low) / open`` as a fraction; NULL when open is 0."""
    return candles.withColumn("intraday_range_pct", ratio(F.col("high_usd") - F.col("low_usd"), "open_usd"))


def add_ratios(candles: DataFrame, min_points: int = COMPLETE_DAY_POINTS) -> DataFrame:
    """Add the completeness flag and the two intraday ratios."""
    return flag_complete_days(candles, min_points).transform(intraday_return).transform(intraday_range)


def finish_candles(candles: DataFrame, min_points: int = COMPLETE_DAY_POINTS) -> DataFrame:
    """The candles with flag and ratios, in published column order."""
    return add_ratios(candles, min_points).select(DAILY_OHLCV_COLUMNS)


def build_daily_ohlcv(ticks: DataFrame, min_points: int = COMPLETE_DAY_POINTS) -> DataFrame:
    """The candle table from staged ticks, as a full rebuild."""
    return finish_candles(daily_candles(ticks), min_points)
