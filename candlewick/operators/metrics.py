"""Per-coin daily metrics over complete days: returns, averages, volatility, drawdown.

Every frame counts rows, not days: "7d" is the current and six previous
complete days, so it stretches across missing dates. All windows share one
partitioning and order, so Spark evaluates them after a single shuffle and
sort; the per-coin partitions hold daily rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import ratio
from candlewick.schemas import COIN_METRICS_COLUMNS

PERIODS_PER_YEAR = 365


def _by_coin(key: str = "coin_id", order: str = "price_date"):
    return Window.partitionBy(key).orderBy(order)


def complete_days(fact: DataFrame) -> DataFrame:
    """Remove partial days before any window is evaluated."""
    return fact.where(F.col("is_complete_day"))


def simple_return(daily: DataFrame) -> DataFrame:
    """``daily_return``: close over the previous remaining row's close, minus 1."""
    prev = F.lag("close_usd").over(_by_coin())
    return daily.withColumn("daily_return", ratio("close_usd", prev) - F.lit(1.0))


def log_return(daily: DataFrame) -> DataFrame:
    """``daily_log_return``: natural log of the same ratio; NULL on a coin's first row."""
    prev = F.lag("close_usd").over(_by_coin())
    return daily.withColumn("daily_log_return", F.log(ratio("close_usd", prev)))


def moving_average(daily: DataFrame, rows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``ma_{n}d``: mean close of the current and up to ``n - 1`` previous rows."""
    for n in rows:
        daily = daily.withColumn(f"ma_{n}d", F.avg("close_usd").over(_by_coin().rowsBetween(1 - n, 0)))
    return daily


def rolling_volatility(returns: DataFrame, rows: tuple[int, ...] = (7, 30), periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """``volatility_{n}d_ann``: sample deviation of log returns in the frame times sqrt(periods).

    NULL with fewer than two returns in the frame.
    """
    for n in rows:
        sd = F.stddev_samp("daily_log_return").over(_by_coin().rowsBetween(1 - n, 0))
        returns = returns.withColumn(f"volatility_{n}d_ann", sd * F.lit(math.sqrt(periods)))
    return returns


def drawdown(daily: DataFrame) -> DataFrame:
    """``drawdown_from_peak``: close over the running peak close, minus 1; never positive."""
    peak = F.max("close_usd").over(_by_coin().rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("drawdown_from_peak", ratio("close_usd", peak) - F.lit(1.0))


def build_coin_metrics(fact: DataFrame) -> DataFrame:
    """The metrics mart: one row per complete candle."""
    return (
        complete_days(fact)
        .select("coin_id", "price_date", "close_usd", "volume_usd", "market_cap_usd")
        .transform(simple_return)
        .transform(log_return)
        .transform(moving_average)
        .transform(rolling_volatility)
        .transform(drawdown)
        .select(COIN_METRICS_COLUMNS)
    )


def rows_to_redo(fact: DataFrame, changed: DataFrame, rows: int = 30) -> DataFrame:
    """The complete candles that metrics depend on from each coin's ``changed_from`` date on.

    These are the later rows, the ``rows`` rows before them, which their frames and returns reach back to, and the
    highest close of all earlier rows, from which the running peak goes on. ``changed`` has one row (coin_id,
    changed_from) per coin; other coins are left out.
    """
    daily = complete_days(fact).join(changed, "coin_id").withColumn("earlier", F.col("price_date") < F.col("changed_from"))
    side = Window.partitionBy("coin_id", "earlier")
    ranked = daily.withColumn("back", F.row_number().over(side.orderBy(F.desc("price_date")))).withColumn("peak", F.max("close_usd").over(side))
    return ranked.where(~F.col("earlier") | (F.col("back") <= rows) | (F.col("close_usd") == F.col("peak"))).select(fact.columns)


def metrics_since(fact: DataFrame, changed: DataFrame) -> DataFrame:
    """The metrics rows of the coins in ``changed`` from their ``changed_from`` date on, as a full rebuild gives them."""
    redone = build_coin_metrics(rows_to_redo(fact, changed)).join(changed, "coin_id")
    return redone.where(F.col("price_date") >= F.col("changed_from")).select(COIN_METRICS_COLUMNS)


def calendar_volatility(metrics: DataFrame, days: tuple[int, ...] = (7, 30), periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Annualised volatility over calendar days instead of rows, and how many returns each estimate rests on.

    A return counts only if the coin also has a row on the day before. Missing days shorten the frame.
    """
    consecutive = F.lag("price_date").over(_by_coin()) == F.date_sub("price_date", 1)
    counting = metrics.select(
        "coin_id", "price_date", F.unix_date("price_date").alias("day"), F.when(consecutive, F.col("daily_log_return")).alias("return")
    )
    frames = {n: Window.partitionBy("coin_id").orderBy("day").rangeBetween(1 - n, 0) for n in days}
    return counting.select(
        "coin_id", "price_date",
        *((F.stddev_samp("return").over(frame) * F.lit(math.sqrt(periods))).alias(f"volatility_{n}d_ann") for n, frame in frames.items()),
        *(F.count("return").over(frame).alias(f"n_returns_{n}d") for n, frame in frames.items()),
    )
