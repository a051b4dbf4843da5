"""Date and duration helpers.

Timestamps are stored as ``timestamp_ntz`` in UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, dayofweek, expr, to_date, trunc

SUNDAY, SATURDAY = 1, 7


def get_load_time() -> datetime:
    """Return the current UTC time. Call once per run and reuse the value, so that all rows share it."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal; ``F.lit`` would shift the value by the system time zone."""
    return expr(
        "CAST(NULL AS TIMESTAMP_NTZ)"
        if value is None
        else f"TIMESTAMP_NTZ '{value.isoformat()}'"
    )


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp_col)


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp_col, "month")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in calendar days: 23:59 to 00:01 counts as one day."""
    return datediff(end, start).cast("long")


def hours_between(start: str, end: str) -> Column:
    """Return the signed difference in hours between two timestamps, with microsecond precision."""
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / 3600")


def is_weekend(date_col: str) -> Column:
    """Return true for Saturdays and Sundays."""
    return dayofweek(date_col).isin(SUNDAY, SATURDAY)


def date_parts(date_col: str, *parts: str) -> dict[str, Column]:
    """Extract numeric date parts, such as ``year``, ``quarter``, ``month`` and ``day``, keyed by name."""
    return {
        part: expr(f"CAST(extract({part} FROM {date_col}) AS BIGINT)") for part in parts
    }


def day_of_week(date_col: str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(date_col).cast("long")


def date_names(date_col: str) -> dict[str, Column]:
    """Return the full English month and weekday names, regardless of the system locale."""
    return {
        "month_name": date_format(date_col, "MMMM"),
        "day_name": date_format(date_col, "EEEE"),
    }
