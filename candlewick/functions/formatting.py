"""Display text for headline figures.

Built on ``format_string`` (Java's formatter, US locale), whose ``,`` and
``+`` flags give grouped thousands and an explicit sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"


def grouped_number(c: Column, decimals: int) -> Column:
    """Thousands separators and a fixed number of decimals: ``1,234.50``."""
    return F.format_string(f"%,.{decimals}f", c)


def signed_percent(c: Column, decimals: int = 2) -> Column:
    """A fraction as a signed percent: ``0.0125`` gives ``+1.25%``; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string(f"%+.{decimals}f%%", c * 100))


def percent(c: Column, decimals: int = 1, missing: str | None = None) -> Column:
    """A fraction as a percent: ``0.543`` gives ``54.3%``; ``missing`` stands in for NULL."""
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.format_string(f"%.{decimals}f%%", c * 100))
