"""Date spines: continuous ranges of calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def date_bounds(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of a column; both are null if it has no values."""
    return df.selectExpr(
        f"to_date(min({timestamp_col})) AS first_day",
        f"to_date(max({timestamp_col})) AS last_day",
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """Repeat each row for every ``date_day`` from its ``first_day`` through its ``last_day``."""
    days = expr("explode(sequence(first_day, last_day))")
    return (
        bounds.filter("first_day <= last_day")
        .withColumn("date_day", days)
        .drop("first_day", "last_day")
    )
