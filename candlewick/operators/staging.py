"""Staging: typed, valid, deduplicated ticks and typed metadata snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions import epoch_ms_to_timestamp, is_valid_price, parse_timestamp

PRICE_KEYS = ["coin_id", "price_at"]
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
STAGED_PRICE_COLUMNS = ["coin_id", "price_at", "price_usd", "market_cap_usd", "volume_24h_usd", "loaded_at"]
RAW_PRICE_COLUMNS = ["coin_id", "ts_ms", "price_usd", "market_cap_usd", "volume_24h_usd", "_loaded_at"]


def valid_prices(raw: DataFrame, price: str = "price_usd") -> DataFrame:
    """Keep rows with a usable price (non-NULL, not NaN, above zero).

    Applied before deduplication, so an invalid reload never hides a valid row.
    The comparison reaches the Parquet scan as a pushed filter.
    """
    return raw.where(is_valid_price(price))


def type_prices(raw: DataFrame) -> DataFrame:
    """Cast raw ticks: epoch ms becomes ``price_at`` (milliseconds kept), load text ``loaded_at``."""
    return raw.select(
        F.col("coin_id").cast("string").alias("coin_id"),
        epoch_ms_to_timestamp("ts_ms").alias("price_at"),
        F.col("price_usd").cast("double").alias("price_usd"),
        F.col("market_cap_usd").cast("double").alias("market_cap_usd"),
        F.col("volume_24h_usd").cast("double").alias("volume_24h_usd"),
        parse_timestamp("_loaded_at").alias("loaded_at"),
    )


def dedupe_latest(df: DataFrame, keys: list[str], order: str = "loaded_at") -> DataFrame:
    """Keep the whole most recently loaded row per key, NULL fields included.

    Rows that also share their load time are ranked by a hash of their values,
    so the choice never depends on the order of the input. When every column
    is numeric or a time, one ``max_by`` per column keeps fixed-width buffers,
    so Spark plans a hash aggregate with a map-side partial step (a
    struct-valued ``max_by`` would force a sort of every row).
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    values = F.xxhash64(*rest) if rest else F.lit(0)
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in rest):
        # load time and hash in one number: the time in the upper digits, the hash in the lower 64 bits
        time = F.coalesce(F.unix_micros(order), F.lit(-(1 << 61))).cast("decimal(19,0)")
        ranked = df.withColumn("_rank", time * F.lit(str(1 << 64)).cast("decimal(20,0)") + values.cast("decimal(19,0)"))
        picks = [F.max_by(F.col(c), F.col("_rank")).alias(c) for c in rest]
        return ranked.groupBy(*keys).agg(*picks, F.max(order).alias(order)).select(df.columns)
    # text columns would force a sort-based aggregate over every row: find each key's latest load time with a
    # hash aggregate, keep the rows loaded then (a semi join), and choose among the few that are left
    cols = [*keys, order]
    latest = df.groupBy(*keys).agg(F.max(order).alias(order)).select([F.col(c).alias(f"_l_{c}") for c in cols])
    same = [df[c].eqNullSafe(latest[f"_l_{c}"]) for c in cols]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    newest = df.join(latest, cond, "left_semi")
    chosen = newest.groupBy(*keys).agg(F.max_by(F.struct(*rest, order), values).alias("_row"))
    return chosen.select(*keys, "_row.*").select(df.columns)


def stage_prices(raw: DataFrame) -> DataFrame:
    """One row per ``(coin_id, price_at)``: the latest loaded valid tick."""
    return dedupe_latest(type_prices(valid_prices(raw)), PRICE_KEYS).select(STAGED_PRICE_COLUMNS)


def invalid_price_reason(price: str = "price_usd"):
    """Why staging rejects a price: ``null_price``, ``nan_price`` or ``non_positive_price``."""
    c = F.col(price)
    return (
        F.when(c.isNull(), F.lit("null_price"))
        .when(F.isnan(c), F.lit("nan_price"))
        .when(c <= 0, F.lit("non_positive_price"))
    )


def quarantine_invalid(raw: DataFrame) -> DataFrame:
    """The raw ticks staging rejects, unchanged, each with its ``reason``."""
    return raw.select(*RAW_PRICE_COLUMNS, invalid_price_reason().alias("reason")).where(F.col("reason").isNotNull())


def type_coins(raw: DataFrame) -> DataFrame:
    """Cast metadata snapshots; upper-case ``symbol``; rename to the staged names. Drops no row."""
    return raw.select(
        F.col("coin_id").cast("string").alias("coin_id"),
        F.upper(F.col("symbol").cast("string")).alias("symbol"),
        F.col("name").cast("string").alias("coin_name"),
        F.col("market_cap_rank").cast("int").alias("market_cap_rank"),
        F.col("circulating_supply").cast("double").alias("circulating_supply"),
        F.col("total_supply").cast("double").alias("total_supply"),
        F.col("ath").cast("double").alias("ath_usd"),
        parse_timestamp("ath_date").alias("ath_at"),
        parse_timestamp("_loaded_at").alias("loaded_at"),
    )


stage_coins = type_coins
