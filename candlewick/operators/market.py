"""The market as a whole, and single coins against it: index, beta, falls below the peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BETA_ROWS, BETA_MIN_ROWS = 30, 15


def _consecutive(metrics: DataFrame) -> DataFrame:
    """Metrics rows whose coin also has a row on the calendar day before, with that day's market cap as ``weight``."""
    by_date = Window.partitionBy("coin_id").orderBy("price_date")
    return metrics.select(
        "coin_id", "price_date", "daily_return",
        F.lag("price_date").over(by_date).alias("previous"), F.lag("market_cap_usd").over(by_date).alias("weight"),
    ).where(F.col("previous") == F.date_sub("price_date", 1))


def market_index(metrics: DataFrame) -> DataFrame:
    """Per date, the mean return weighted by the earlier day's market cap, and the level that the returns add up to.

    Returns over missing days and coins without a usable market cap are left
    out. The level starts from 100; its window has one row per date.
    """
    usable = (F.col("weight") > 0) & ~F.isnan("weight")
    daily = _consecutive(metrics).where(usable).groupBy("price_date").agg(
        F.count(F.lit(1)).alias("n_coins"),
        (F.sum(F.col("weight") * F.col("daily_return")) / F.sum("weight")).alias("market_return"),
    )
    so_far = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    level = F.lit(100.0) * F.product(F.lit(1.0) + F.col("market_return")).over(so_far)
    return daily.withColumn("index_level", level)


def market_beta(metrics: DataFrame, index: DataFrame, rows: int = BETA_ROWS, min_rows: int = BETA_MIN_ROWS) -> DataFrame:
    """Covariance of a coin's return with the market's over the market's variance, in a frame of ``rows`` rows.

    NULL where the market does not vary in the frame. Estimates on fewer than
    ``min_rows`` rows are dropped after the frame is taken.
    """
    frame = Window.partitionBy("coin_id").orderBy("price_date").rowsBetween(1 - rows, 0)
    both = _consecutive(metrics).join(index.select("price_date", "market_return"), "price_date")
    variance = F.var_samp("market_return").over(frame)
    beta = F.covar_samp("daily_return", "market_return").over(frame) / F.when(variance > 0, variance)
    out = both.select("coin_id", "price_date", beta.alias("beta_30d"), F.count(F.lit(1)).over(frame).alias("n_obs"))
    return out.where(F.col("n_obs") >= min_rows)


def drawdown_episodes(metrics: DataFrame) -> DataFrame:
    """Each run of closes below the coin's earlier peak: the peak, the lowest close and the recovery.

    A row at or above every earlier close starts a group, which the rows below
    it join; the start of the next group is the recovery.
    """
    by_date = Window.partitionBy("coin_id").orderBy("price_date")
    peak = F.max("close_usd").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    rows = metrics.select(
        "coin_id", "price_date", "close_usd", F.coalesce(F.col("close_usd") < peak, F.lit(False)).alias("below"),
        F.lead("price_date").over(by_date).alias("next_date"),
    ).withColumn("episode", F.count_if(~F.col("below")).over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    lowest = F.min(F.when(F.col("below"), F.struct("close_usd", "price_date")))
    found = rows.groupBy("coin_id", "episode").agg(
        F.min("price_date").alias("peak_date"), F.max("close_usd").alias("peak_close_usd"), lowest.alias("lowest"),
        F.count_if("below").alias("n_rows"), F.max_by("next_date", "price_date").alias("recovery_date"),
    )
    return found.where("n_rows > 0").select(
        "coin_id", "peak_date", "peak_close_usd", F.col("lowest.price_date").alias("trough_date"),
        (F.col("lowest.close_usd") / F.col("peak_close_usd") - 1).alias("max_drawdown"), "n_rows", "recovery_date",
    )
