"""Irregular ticks on a regular clock, and the unbroken runs that they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import epoch_seconds_floor, utc_date

HOUR_MS = 3_600_000
#: Longest pause between two ticks of one run.
LONGEST_PAUSE_MS = 2 * HOUR_MS


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """Each coin's last known price at every full UTC hour between its first and its last tick, and the price's age.

    A tick is known from the next full hour on. So the ticks are first reduced to the last one before each full hour,
    with a map-side partial step: however often a coin ticks, at most one row per hour reaches the window, which carries
    each row on to the hour before the next one. Nothing is carried beyond a coin's last tick.
    """
    ms = F.unix_millis("price_at")
    hour = F.ceil(ms / F.lit(HOUR_MS)) * HOUR_MS
    known = ticks.groupBy("coin_id", hour.alias("from_ms")).agg(F.max(ms).alias("tick_ms"), F.max_by("price_usd", "price_at").alias("price_usd"))
    following = F.lead("from_ms").over(Window.partitionBy("coin_id").orderBy("from_ms"))
    last = F.when(F.col("tick_ms") == F.col("from_ms"), F.col("from_ms"))
    spans = known.withColumn("until_ms", F.coalesce(following - HOUR_MS, last)).where("until_ms is not null")
    hours = spans.select("*", F.explode(F.sequence("from_ms", "until_ms", F.lit(HOUR_MS).cast("long"))).alias("hour_ms"))
    return hours.select(
        "coin_id", F.timestamp_millis("hour_ms").alias("hour_at"), "price_usd",
        F.floor((F.col("hour_ms") - F.col("tick_ms")) / 1000).cast("bigint").alias("age_s"),
    )


def _runs(pieces: DataFrame, keys: list[str], longest_pause_ms: int) -> DataFrame:
    """Join pieces (started_ms, ended_ms, n_ticks) of the same keys that follow each other closely."""
    in_order = Window.partitionBy(*keys).orderBy("started_ms")
    pause = F.col("started_ms") - F.lag("ended_ms").over(in_order)
    breaks = F.count_if(F.col("pause") > longest_pause_ms).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return pieces.withColumn("pause", pause).withColumn("run", breaks).groupBy(*keys, "run").agg(
        F.min("started_ms").alias("started_ms"), F.max("ended_ms").alias("ended_ms"), F.sum("n_ticks").alias("n_ticks")
    ).drop("run")


def daily_runs(ticks: DataFrame, longest_pause_ms: int = LONGEST_PAUSE_MS) -> DataFrame:
    """The unbroken runs of ticks within each coin and UTC date: (coin_id, price_date, started_ms, ended_ms, n_ticks)."""
    ms = F.unix_millis("price_at")
    single = ticks.select("coin_id", utc_date("price_at").alias("price_date"), ms.alias("started_ms"), ms.alias("ended_ms"), F.lit(1).cast("long").alias("n_ticks"))
    return _runs(single, ["coin_id", "price_date"], longest_pause_ms)


def joined_runs(daily: DataFrame, longest_pause_ms: int = LONGEST_PAUSE_MS) -> DataFrame:
    """Each coin's unbroken runs over any number of days, from those within days, and the outage before each."""
    runs = _runs(daily.drop("price_date"), ["coin_id"], longest_pause_ms)
    before = F.lag("ended_ms").over(Window.partitionBy("coin_id").orderBy("started_ms"))
    return runs.select(
        "coin_id", F.timestamp_millis("started_ms").alias("started_at"), F.timestamp_millis("ended_ms").alias("ended_at"), "n_ticks",
        F.floor((F.col("started_ms") - before) / 1000).cast("bigint").alias("outage_s"),
    )


def holes(daily: DataFrame, longest_pause_ms: int = LONGEST_PAUSE_MS) -> DataFrame:
    """The whole seconds between a coin's unbroken runs of ticks: (coin_id, from_s, to_s), both ends included."""
    runs = _runs(daily.drop("price_date"), ["coin_id"], longest_pause_ms)
    before = F.lag("ended_ms").over(Window.partitionBy("coin_id").orderBy("started_ms"))
    return runs.select(
        "coin_id", (epoch_seconds_floor(before) + 1).alias("from_s"), (epoch_seconds_floor("started_ms") - 1).alias("to_s")
    ).where(F.col("from_s").isNotNull())


def stale_spells(newest: DataFrame, fresh_ms: int = HOUR_MS) -> DataFrame:
    """The longest series of load runs at which a coin's newest tick was over ``fresh_ms`` old.

    ``newest`` has, per coin and run in which it had rows, its newest valid tick of that run: (coin_id, loaded_at,
    newest_ms). Every run counts for every coin from its first valid tick on, so the coins are laid out over the run
    list, whose length is the number of runs. Gives (coin_id, alerted_at, last_tick_at, resumed_at).
    """
    runs = newest.agg(F.array_sort(F.collect_set("loaded_at"))).scalar()
    first = newest.where(F.col("newest_ms").isNotNull()).groupBy("coin_id").agg(F.min("loaded_at").alias("first_at"))
    every = first.withColumn("runs", runs).select(
        "coin_id", F.explode(F.filter("runs", lambda run: run >= F.col("first_at"))).alias("loaded_at")
    )
    so_far = Window.partitionBy("coin_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    judged = every.join(newest, ["coin_id", "loaded_at"], "left").withColumn("newest_ms", F.max("newest_ms").over(so_far))
    judged = judged.withColumn("stale", F.unix_micros("loaded_at") > (F.col("newest_ms") + fresh_ms) * 1000)
    # each fresh run opens a spell, which the stale runs up to the next fresh one belong to
    spells = judged.withColumn("spell", F.count_if(~F.col("stale")).over(so_far)).groupBy("coin_id", "spell").agg(
        F.min(F.when(F.col("stale"), F.col("loaded_at"))).alias("alerted_at"),
        F.min(F.when(F.col("stale"), F.col("newest_ms"))).alias("last_ms"),
        F.min(F.when(~F.col("stale"), F.col("loaded_at"))).alias("fresh_at"),
    )
    resumed = F.lead("fresh_at").over(Window.partitionBy("coin_id").orderBy("spell"))
    return spells.withColumn("resumed_at", resumed).where(F.col("alerted_at").isNotNull()).select(
        "coin_id", "alerted_at", F.timestamp_millis("last_ms").alias("last_tick_at"), "resumed_at"
    )
