"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``raw_prices``, ``raw_coins``, ``chart_payloads``,
``markets_payloads``, ``ingest_state``, ``tracked_coins``) and returns a
DataFrame. Jobs that publish a table write it to a fresh folder under the
session's shared checkpoint folder, check it where its layer requires, and
return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session as session_conf
from candlewick.functions import parse_timestamp
from candlewick.operators import (
    audits, bands, candles, clock, market, metrics, serving, staging,
)
from candlewick.sources.marts import export_marts as publish_marts
from candlewick.sources.marts import materialize, read_mart
from candlewick.sources.tables import read_table, table_path
from candlewick.streaming.tables import rebalanced
from candlewick.workspace import new_location


def _prep(spark: SparkSession) -> SparkSession:
    return session_conf.configure(spark)


def raw_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(_prep(spark), root, "raw_prices")


def raw_coins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(_prep(spark), root, "raw_coins")


# -- staging -----------------------------------------------------------------


# -- marts -------------------------------------------------------------------

def daily_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """The candle table rebuilt in full, lazily (not written)."""
    return candles.build_daily_ohlcv(staging.stage_prices(raw_prices(spark, root)))


def coin_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics mart, lazily (not written)."""
    return metrics.build_coin_metrics(daily_ohlcv(spark, root))


# -- serving -----------------------------------------------------------------

SELECTED_COIN = "quorvanta"


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    """Latest date, number of coins and number of candles."""
    return serving.dataset_summary(daily_ohlcv(spark, root))


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline candle numbers with a sketched distinct coin count."""
    return serving.approx_dataset_summary(daily_ohlcv(spark, root))


def coin_selector(spark: SparkSession, root: str) -> DataFrame:
    """Coins having at least one candle, with their place in binary order."""
    return serving.list_series(staging.valid_prices(raw_prices(spark, root)))


def select_series(spark: SparkSession, root: str, coin_id: str = SELECTED_COIN, complete_only: bool = True) -> DataFrame:
    """One coin's candles, complete days only by default."""
    return serving.select_series(daily_ohlcv(spark, root), coin_id, complete_only)


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Every coin's headline figures from its last complete day, with display text."""
    return serving.latest_kpis(coin_metrics(spark, root))


def volatility_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The ten most volatile coins on their last complete day."""
    return serving.volatility_leaders(latest_kpis(spark, root))


def series_chart_data(spark: SparkSession, root: str) -> DataFrame:
    """Complete candles with moving averages, volatilities and drawdown, in coin and date order."""
    fct = materialize(daily_ohlcv(spark, root), "fct_daily_ohlcv", location=new_location(spark, "fct_daily_ohlcv"))
    return serving.series_history(fct, metrics.build_coin_metrics(fct))


# -- audits ------------------------------------------------------------------

def reload_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Instants whose latest valid load revised the first valid price."""
    return audits.reload_corrections(raw_prices(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed run: rows, coins and lateness of its ticks."""
    return audits.late_arrival_profile(raw_prices(spark, root))


def lookback_miss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Coin-days whose valid ticks arrived too late for the three-day lookback."""
    return audits.lookback_miss_audit(raw_prices(spark, root))


def duplicate_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Per coin: repeated instants and exact copied rows in the raw log."""
    return audits.duplicate_tick_report(raw_prices(spark, root))


def daily_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date: coins with candles, complete ones and ticks behind them."""
    return audits.daily_coverage_summary(daily_ohlcv(spark, root))


def coverage_by_coin(spark: SparkSession, root: str) -> DataFrame:
    """Per coin: candle span, complete and partial days, missing dates."""
    return audits.coverage_by_coin(daily_ohlcv(spark, root))


def latest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each coin's most recent staged tick."""
    return audits.latest_ticks(staging.stage_prices(raw_prices(spark, root)))


def universe_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which coins are tracked, have cursors, price rows and metadata."""
    spark = _prep(spark)
    return audits.universe_reconciliation(
        read_table(spark, root, "tracked_coins"), read_table(spark, root, "ingest_state"),
        raw_prices(spark, root), raw_coins(spark, root),
    )


def heavy_series(spark: SparkSession, root: str) -> DataFrame:
    """Coins holding an outsized share of raw ticks."""
    return audits.heavy_series(raw_prices(spark, root))


def approx_daily_coins(spark: SparkSession, root: str) -> DataFrame:
    """Per date: staged ticks and a sketched count of coins trading."""
    return audits.approx_daily_coins(staging.stage_prices(raw_prices(spark, root)))


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    """Tracked coins more than a day behind the newest tick, or without ticks."""
    return audits.stale_series(read_table(_prep(spark), root, "tracked_coins"), raw_prices(spark, root))


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per metadata snapshot: rows, coins and defects."""
    return audits.snapshot_quality_report(raw_coins(spark, root))


# -- sources and payloads ----------------------------------------------------


LANDED_AT = "2026-07-31T00:00:00+00:00"


# -- cursors and ingestion ---------------------------------------------------

NOW_S = 1785393000
INGEST_LOADED_AT = "2026-07-30T06:30:00+00:00"
ADVANCE_FROM = "2026-07-25T00:00:00Z"


# -- incremental refresh and replays -----------------------------------------

TARGET_LOADED_BEFORE = "2026-07-15T00:00:00Z"


# -- checks, export and the daily run ----------------------------------------


# -- streaming ---------------------------------------------------------------

def _stream_root(spark: SparkSession, name: str) -> str:
    return new_location(_prep(spark), name)


# -- further audits ----------------------------------------------------------

def intraday_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and date: longest gap between staged ticks and the number of gaps over two hours."""
    return audits.intraday_gap_report(staging.stage_prices(raw_prices(spark, root)))


def symbol_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of symbol or name between a coin's consecutive metadata snapshots."""
    return audits.symbol_history(staging.type_coins(raw_coins(spark, root)))


# -- the market and single coins ----------------------------------------------

def _metrics_table(spark: SparkSession, root: str) -> DataFrame:
    return materialize(coin_metrics(spark, root), "fct_coin_metrics", location=new_location(spark, "fct_coin_metrics"))


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """Capitalisation-weighted market return per day and the level it adds up to."""
    return market.market_index(coin_metrics(spark, root))


def market_beta(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each coin's return follows the market's, over its last 30 rows."""
    table = _metrics_table(spark, root)
    return market.market_beta(table, market.market_index(table))


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of a coin below its earlier peak, with its depth and recovery."""
    return market.drawdown_episodes(coin_metrics(spark, root))


def calendar_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised volatility over the last 7 and 30 calendar days, so that outages don't stretch the spans."""
    return metrics.calendar_volatility(coin_metrics(spark, root))


# -- ticks on the clock, and how complete they are ----------------------------

def hourly_price_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every coin's last known price at each full hour, and how old it was."""
    return clock.hourly_prices(staging.stage_prices(raw_prices(spark, root)))


def coverage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Candles, complete days and ticks per coin and month, per coin, per month and overall."""
    return audits.coverage_rollup(daily_ohlcv(spark, root))


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of each coin's prices over the last 30 days, from stored daily summaries."""
    summaries = bands.daily_price_summaries(staging.stage_prices(raw_prices(spark, root)))
    return bands.price_bands(materialize(summaries, "price_summaries", location=new_location(spark, "price_summaries")))
