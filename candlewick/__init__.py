"""Market time-series analytics on Spark.

Raw price ticks and coin metadata land append-only; this package stages and
deduplicates them, rolls them into daily candles, derives returns, moving
averages, volatility, drawdown and rolling pair correlations, checks data
quality between layers and keeps the candle table fresh incrementally.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole pipeline.
"""

__version__ = "0.1.0"
