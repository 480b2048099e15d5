"""Column expressions shared by the operators."""

from candlewick.functions.columns import (
    clamp,
    epoch_ms_to_timestamp,
    epoch_seconds_floor,
    is_valid_price,
    parse_timestamp,
    ratio,
    utc_date,
)
from candlewick.functions.formatting import grouped_number, percent, signed_percent

__all__ = [
    "clamp",
    "epoch_ms_to_timestamp",
    "epoch_seconds_floor",
    "grouped_number",
    "is_valid_price",
    "parse_timestamp",
    "percent",
    "ratio",
    "signed_percent",
    "utc_date",
]
