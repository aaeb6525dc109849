"""Rounding and money expressions.

Money is summed as decimal so totals are exact; doubles are rounded with
``bround`` (half to even) where a report rounds forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"


def clip_round(x: Column) -> Column:
    """Round to 2 decimals, halves to even, and clip at 0; NaN becomes 0."""
    return F.greatest(F.lit(0.0), F.bround(F.nanvl(x, F.lit(0.0)), 2))


def to_money(x: Column) -> Column:
    """A 2-decimal double as an exact decimal."""
    return x.cast("decimal(20,2)")


def line_total(price: Column, quantity: Column) -> Column:
    """Exact ``price * quantity`` in decimal(38,2)."""
    return (price * quantity.cast("decimal(20,0)")).cast(MONEY_TOTAL)


def round_half_up_double(x: Column, digits: int) -> Column:
    """Round the binary double ``x`` to ``digits`` decimals, halves away from zero.

    Scales first and rounds the product, so a mean such as 9.745, stored as
    9.74499..., rounds to 9.74 as in float arithmetic, not by its decimal text.
    """
    scale = float(10 ** digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
