"""Declared schemas of the raw inputs and of every published relation."""

from pyspark.sql import types as T

RAW_PRICES = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("volume_24h_usd", T.DoubleType()),
    T.StructField("_loaded_at", T.StringType()),
])

RAW_COINS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market_cap_rank", T.LongType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("total_supply", T.DoubleType()),
    T.StructField("ath", T.DoubleType()),
    T.StructField("ath_date", T.StringType()),
    T.StructField("_loaded_at", T.StringType()),
])

CHART_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("from_s", T.LongType()),
    T.StructField("to_s", T.LongType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("body", T.StringType()),
])

MARKETS_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

INGEST_STATE = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("watermark_s", T.LongType()),
])

TRACKED_COINS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
])

RAW_TABLES = {
    "raw_prices": RAW_PRICES,
    "raw_coins": RAW_COINS,
    "chart_payloads": CHART_PAYLOADS,
    "markets_payloads": MARKETS_PAYLOADS,
    "ingest_state": INGEST_STATE,
    "tracked_coins": TRACKED_COINS,
}

STAGED_PRICES = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("price_at", T.TimestampType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("volume_24h_usd", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DAILY_OHLCV = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open_usd", T.DoubleType()),
    T.StructField("high_usd", T.DoubleType()),
    T.StructField("low_usd", T.DoubleType()),
    T.StructField("close_usd", T.DoubleType()),
    T.StructField("volume_usd", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("n_hourly_points", T.LongType()),
    T.StructField("is_complete_day", T.BooleanType()),
    T.StructField("intraday_return", T.DoubleType()),
    T.StructField("intraday_range_pct", T.DoubleType()),
])

DAILY_OHLCV_COLUMNS = [f.name for f in DAILY_OHLCV.fields]

DIM_COIN_COLUMNS = [
    "coin_id", "symbol", "coin_name", "market_cap_rank", "circulating_supply",
    "total_supply", "ath_usd", "ath_at", "snapshot_at",
]

COIN_METRICS_COLUMNS = [
    "coin_id", "price_date", "close_usd", "volume_usd", "market_cap_usd", "daily_return",
    "daily_log_return", "ma_7d", "ma_30d", "volatility_7d_ann", "volatility_30d_ann",
    "drawdown_from_peak",
]

COIN_METRICS = T.StructType([
    T.StructField("coin_id", T.StringType()), T.StructField("price_date", T.DateType()),
    *(T.StructField(name, T.DoubleType()) for name in COIN_METRICS_COLUMNS[2:]),
])

CORRELATIONS = T.StructType([
    T.StructField("base_coin_id", T.StringType()), T.StructField("quote_coin_id", T.StringType()),
    T.StructField("price_date", T.DateType()), T.StructField("corr_30d", T.DoubleType()), T.StructField("n_obs", T.LongType()),
])

CORRELATION_COLUMNS = [f.name for f in CORRELATIONS.fields]
