"""Money arithmetic: exact cents, rounding and the double text of totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import TOTAL_MONEY

# Wide enough to read any total text exactly before rounding it to cents.
READ_TOTAL_TYPE = "decimal(38,16)"


def round_half_up_cents(amount: Column) -> Column:
    """Round to cents with halves towards positive infinity (-0.125 to -0.12).

    ``F.round`` rounds halves away from zero, which would give -0.13.
    """
    cents = F.floor(amount * F.lit(Decimal(100)) + F.lit(Decimal("0.5")))
    return (cents / F.lit(Decimal(100))).cast(TOTAL_MONEY)


def total_text(amount: Column) -> Column:
    """A money total as the shortest double text: 50.0, -75.1, 1.23456789E7."""
    return amount.cast("double").cast("string")


def exact_sum(amount: Column) -> Column:
    """Exact sum of money as decimal(28,2), whatever the input's precision."""
    return F.sum(amount.cast("decimal(18,2)"))
