"""Scalar column helpers: typing, validity and safe arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_price(c: str | Column = "price_usd") -> Column:
    """A usable price: present, a number and above zero.

    ``NaN > 0`` holds in Spark, so NaN is rejected explicitly.
    """
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def epoch_ms_to_timestamp(c: str | Column = "ts_ms") -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(_col(c))


def epoch_seconds_floor(c: str | Column = "ts_ms") -> Column:
    """Epoch milliseconds to whole epoch seconds, rounded down."""
    return F.floor(_col(c) / F.lit(1000)).cast("bigint")


def parse_timestamp(c: str | Column) -> Column:
    """ISO-8601 text to a timestamp, honouring any offset; bad text gives NULL."""
    return _col(c).try_cast("timestamp")


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(_col(c))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``, NULL instead of an error when dividing by zero."""
    return F.try_divide(_col(numerator), _col(denominator))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Limit a value to ``[lo, hi]``; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))
