"""Staging views that standardize raw column names and order, and add the derived columns shared by marts.

Extra raw columns are ignored and missing columns raise an error. Values are never cleaned, and no rows are
dropped except duplicate geolocation points, so the data tests see the source data as delivered.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starmart.functions import rules
from starmart.operators.dedup import distinct_rows
from starmart.sources.feeds import FEEDS


@dataclass(frozen=True)
class StagingView:
    """A projection of a feed's columns, ``renamed`` to canonical names where needed, followed by ``derived`` columns."""

    feed: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    distinct: bool = False

    def __call__(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply the view to a raw table, placing the pass-through columns in ``keep`` first."""
        staged = raw.selectExpr(*keep, *self._select_list(raw.columns))
        return distinct_rows(staged, staged.columns) if self.distinct else staged

    def statement(self, relation: str, columns: Collection[str]) -> str:
        """Return the view as a SQL query over a raw ``relation`` with the given ``columns``."""
        return f"SELECT {'DISTINCT ' * self.distinct}{', '.join(self._select_list(columns))} FROM {relation}"

    def _select_list(self, columns: Collection[str]) -> list[str]:
        column_mapping = {
            name: self.renamed.get(name, name) for name in FEEDS[self.feed].names
        }
        base_exprs = [
            f"{old} AS {new}" if old != new and old in columns else new
            for old, new in column_mapping.items()
        ]
        return base_exprs + [f"{expr} AS {name}" for name, expr in self.derived.items()]


stage_orders = StagingView(
    "orders",
    derived={
        "delivery_days": rules.DELIVERY_DAYS,
        "is_late_delivery": rules.IS_LATE_DELIVERY,
    },
)
stage_customers = StagingView("customers")
stage_order_items = StagingView(
    "order_items", derived={"total_item_value": rules.TOTAL_ITEM_VALUE}
)
stage_sellers = StagingView("sellers")
stage_order_payments = StagingView("order_payments")
stage_order_reviews = StagingView(
    "order_reviews", derived={"is_negative_review": rules.IS_NEGATIVE_REVIEW}
)

# Correct the misspelled source column names.
stage_products = StagingView(
    "products",
    {name: name.replace("lenght", "length") for name in FEEDS["products"].names},
)

# Remove duplicate points so they do not bias a postal area's centroid.
stage_geolocation = StagingView("geolocation", distinct=True)

# Accept the positional column names generated when a load does not detect the header.
stage_translation = StagingView(
    "product_category_translation",
    {
        "string_field_0": "product_category_name",
        "string_field_1": "product_category_name_english",
    },
)

# The view stg_<feed> reads the raw table of <feed>.
STAGING_VIEWS = {
    "stg_orders": stage_orders,
    "stg_customers": stage_customers,
    "stg_order_items": stage_order_items,
    "stg_products": stage_products,
    "stg_sellers": stage_sellers,
    "stg_order_payments": stage_order_payments,
    "stg_order_reviews": stage_order_reviews,
    "stg_geolocation": stage_geolocation,
    "stg_product_category_translation": stage_translation,
}
