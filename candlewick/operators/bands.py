"""Price bands over any span of days, from one small mergeable summary per coin and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import utc_date

#: Size parameter of the quantile sketches: ranks are off by about 0.2 per cent of the values, and not at all for few.
SKETCH_SIZE = 2000
BAND_DAYS = 30
QUANTILES = {"p05_usd": 0.05, "p50_usd": 0.5, "p95_usd": 0.95}


def daily_price_summaries(ticks: DataFrame) -> DataFrame:
    """Per coin and UTC date, the number of ticks and a quantile sketch of their prices, built with a map-side step."""
    return ticks.groupBy("coin_id", utc_date("price_at").alias("price_date")).agg(
        F.count(F.lit(1)).alias("n_ticks"), F.kll_sketch_agg_double("price_usd", F.lit(SKETCH_SIZE)).alias("prices")
    )


def price_bands(summaries: DataFrame, days: int = BAND_DAYS) -> DataFrame:
    """Per coin and date with ticks, quantiles of the prices of that and the ``days - 1`` calendar days before it.

    Each day's summary is passed on to the later dates whose span it lies in, and merged there; no tick is read.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    passed = summaries.select("coin_id", F.col("price_date").alias("from_date"), ahead.alias("later"), "n_ticks", "prices")
    merged = passed.groupBy("coin_id", F.date_add("from_date", F.col("later")).alias("price_date")).agg(
        F.sum("n_ticks").alias("n_ticks"), F.count_if(F.col("later") == 0).alias("own"),
        F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).alias("prices"),
    )
    bands = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.where("own > 0").select("coin_id", "price_date", "n_ticks", *bands)
