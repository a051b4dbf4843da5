"""Helpers for monetary amounts and null or non-finite numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Null, NaN and infinity become 0.

    The decimal cast does the rounding, because in floating point 1.005 * 100 is slightly less than 100.5.
    """
    return when(
        is_finite(amount), (col(amount).cast("decimal(19, 2)") * 100).cast("long")
    ).otherwise(0)


def sum_or_zero(expression: str) -> Column:
    """Sum a SQL expression, returning 0 instead of null when it has no non-null values."""
    return expr(f"coalesce(sum({expression}), 0)")
