"""Daily order forecasts: the product of a marketplace-wide trend, a weekday factor and each state's share of orders.

Most states have too few daily orders to estimate their own trend or seasonality, so both are pooled across states.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    lit,
    try_divide,
)

from starmart.catalog import query
from starmart.functions.dates import day_of
from starmart.models.warehouse import Warehouse
from starmart.operators.calendar import date_spine
from starmart.operators.joins import union_all
from starmart.sources.scratch import materialize

FIRST_FORECAST_DAY = date(2024, 10, 1)
FORECAST_DAYS = 28

# Half-lives of the recency weights, in days. State shares change slowly and are noisy, so they use a longer one.
TREND_HALF_LIFE = 60
SHARE_HALF_LIFE = 365

# Ridge penalty on the slope. It halves with each day of history, so it suppresses the trend given a week of data
# and is negligible given a month.
SLOPE_PENALTY = 2.0**21


@dataclass(frozen=True)
class WeeklyTrend:
    """Expected daily orders: ``level`` at ``origin`` plus ``slope`` per day, times a weekday factor (Monday first)."""

    origin: date
    level: float
    slope: float
    weekday_factors: list[float]

    def at(self, date_col: str) -> Column:
        factor = lit(self.weekday_factors)[F.weekday(date_col)]
        return (
            greatest(
                self.level + self.slope * datediff(date_col, lit(self.origin)), lit(0.0)
            )
            * factor
        )


def _recency_weight(origin: date, half_life: int) -> str:
    return f"pow(2, datediff(date_day, DATE '{origin}') / {half_life})"


def fit_weekly_trend(counts: DataFrame, origin: date) -> WeeklyTrend:
    """Fit by weighted least squares from the first day in ``counts`` up to ``origin``, treating missing days as 0.

    ``counts`` must have ``date_day`` and ``n_orders`` columns. The fit needs only a few sums per weekday.
    """
    calendar = date_spine(
        counts.selectExpr(
            "min(date_day) AS first_day", f"DATE '{origin}' - 1 AS last_day"
        )
    )
    days = union_all(
        [
            counts.select("date_day", "n_orders"),
            calendar.selectExpr("date_day", "true AS is_day"),
        ]
    )
    terms = {
        "w": "w",
        "wt": "w * t",
        "wtt": "w * t * t",
        "wy": "y",
        "wty": "y * t",
        "days": "INT(is_day)",
    }
    weight = _recency_weight(origin, TREND_HALF_LIFE)
    weekday_sums = (
        days.selectExpr(
            "weekday(date_day) AS weekday",
            "is_day",
            f"DOUBLE(datediff(date_day, DATE '{origin}')) AS t",
            f"IF(is_day, {weight}, 0) AS w",
            f"{weight} * n_orders AS y",
        )
        .groupBy("weekday")
        .agg(
            *(
                expr(f"coalesce(sum({term}), 0) AS {name}")
                for name, term in terms.items()
            )
        )
        .collect()
    )
    if not weekday_sums:
        return WeeklyTrend(origin, 0.0, 0.0, [1.0] * 7)
    w, wt, wtt, wy, wty, n_days = (
        sum(row[name] for row in weekday_sums) for name in terms
    )
    slope = (wty - wt * wy / w) / (wtt - wt * wt / w + SLOPE_PENALTY * 0.5**n_days)
    level = (wy - slope * wt) / w
    # Add-one smoothing keeps weekdays with little data close to the trend.
    factors = {
        row.weekday: (row.wy + 1) / (max(level * row.w + slope * row.wt, 0) + 1)
        for row in weekday_sums
    }
    return WeeklyTrend(
        origin, level, slope, [factors.get(weekday, 1.0) for weekday in range(7)]
    )


@query
def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual orders per customer state and day, training on the days before ``first_day``."""
    last_day = first_day + timedelta(days=days - 1)
    orders = Warehouse.at(spark, data_dir).orders_with_customer(
        ["order_purchase_timestamp"], ["customer_state"]
    )
    counts = materialize(
        orders.groupBy(
            "customer_state", day_of("order_purchase_timestamp").alias("date_day")
        )
        .agg(expr("count(*) AS n_orders"))
        .filter(f"date_day <= DATE '{last_day}'")
    )
    history = counts.filter(f"date_day < DATE '{first_day}'")
    actuals = counts.filter(f"date_day >= DATE '{first_day}'")
    trend = fit_weekly_trend(history, first_day)

    weighted_orders = expr(
        f"sum(n_orders * {_recency_weight(first_day, SHARE_HALF_LIFE)})"
    )
    share = coalesce(
        try_divide(weighted_orders, history.select(weighted_orders).scalar()), lit(0.0)
    )
    state_shares = history.groupBy("customer_state").agg(share.alias("share"))
    horizon = date_spine(
        state_shares.withColumns(
            {"first_day": lit(first_day), "last_day": lit(last_day)}
        )
    )
    return (
        union_all([horizon, actuals])
        .groupBy("customer_state", "date_day")
        .agg(
            expr("coalesce(sum(n_orders), 0) AS actual_orders"),
            expr("max(share) AS share"),
        )
        .filter("share IS NOT NULL")
        .withColumn("forecast_orders", col("share") * trend.at("date_day"))
        .drop("share")
    )
