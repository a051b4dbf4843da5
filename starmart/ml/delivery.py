"""Prediction of delivery duration and lateness at purchase time.

Both models use the same features: the promised days, the routes from all of the order's sellers, and the
training-period delivery times for those sellers and the customer's state. The slowest and farthest sellers get
separate features, since the last parcel determines the delivery date. No feature uses post-purchase data from
a holdout order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from starmart.catalog import query
from starmart.functions.dates import calendar_days_between, moment
from starmart.ml.linear import predict_probability, predict_value
from starmart.models.shipping import ShippingEndpoints, shipping_km
from starmart.models.warehouse import Warehouse
from starmart.operators.joins import salted_join, skew_join, union_all
from starmart.sources.scratch import materialize, materialize_with_metrics

TRAIN_CUTOFF = datetime(2024, 9, 1)
L2_PENALTY = 0.001

# Target encoding smoothing: at this many orders, a key's own mean has the same weight as the global mean.
SMOOTHING_ORDERS = 8
TARGET_ENCODING_KEYS = ("seller_id", "customer_state")

NUMERIC_FEATURES = {
    "log_promised_days": "log1p(promised_days)",
    "km": "km",
    "log_km": "log1p(km)",
    "same_state": "DOUBLE(seller_state = customer_state)",
}

TARGET_COLUMNS = ["delivery_days", "log_days", "is_late_delivery"]


def get_delivered_parcels(warehouse: Warehouse) -> DataFrame:
    """Return one row per delivered order and seller, with its outcome and the attributes known at purchase time.

    An order without items gets a single row.
    """
    shipping = ShippingEndpoints(warehouse)
    order_cols = [
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "delivery_days",
        "is_late_delivery",
    ]
    orders = materialize(
        shipping.destinations(order_cols, ["customer_state"]).filter(
            "delivery_days IS NOT NULL"
        )
    )
    parcels = (
        warehouse["stg_order_items"]
        .groupBy("order_id", "seller_id")
        .agg(F.expr("count(*) AS n_items"))
    )
    orders_without_items = orders.join(
        parcels.select("order_id").distinct(), "order_id", "left_anti"
    )
    parcels = union_all(
        [parcels, orders_without_items.selectExpr("order_id", "0L AS n_items")]
    )
    parcels = skew_join(parcels, orders, "order_id", "inner")
    promised_days = calendar_days_between(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    routes = shipping.with_origin(parcels, ["seller_state"])
    return routes.withColumns({"km": shipping_km(), "promised_days": promised_days})


def build_delivery_examples(parcels: DataFrame, train_before: datetime) -> DataFrame:
    """Aggregate :func:`get_delivered_parcels` to orders with ``is_training``, ``log_days`` and a ``features`` vector.

    Numeric features are centred on their training mean, which is also used to impute missing values.
    """
    numeric_exprs = {
        "log_days": "log1p(greatest(delivery_days, 0))",
        **NUMERIC_FEATURES,
    }
    parcel_features = parcels.select(
        *(
            "order_id",
            "n_items",
            "delivery_days",
            "is_late_delivery",
            "promised_days",
            *TARGET_ENCODING_KEYS,
        ),
        (col("order_purchase_timestamp") < moment(train_before)).alias("is_training"),
        *(F.expr(expr).alias(name) for name, expr in numeric_exprs.items()),
    )
    materialized, means = materialize_with_metrics(
        parcel_features,
        **{
            name: F.expr(f"coalesce(avg(IF(is_training, {name}, NULL)), 0D)")
            for name in numeric_exprs
        },
    )
    centred_cols = {
        f"{name}_offset": coalesce(col(name) - means[name], lit(0.0))
        for name in numeric_exprs
    }
    examples = centred_parcels = materialized.withColumns(centred_cols)

    parcel_feature_cols = [f"{name}_offset" for name in NUMERIC_FEATURES]
    for key in TARGET_ENCODING_KEYS:
        # Also encode the mean distance, so that the model can distinguish a slow seller from a remote one.
        encodings = {f"{key}_days": "log_days_offset", f"{key}_km": "km_offset"}
        examples = skew_join(
            examples,
            _target_encode(centred_parcels, key, encodings),
            ["order_id", key],
            nulls_match=True,
        )
        parcel_feature_cols += encodings
    feature_aggs = {f"mean_{name}": avg(name) for name in parcel_feature_cols} | {
        "slowest_seller": F.max("seller_id_days"),
        "farthest_km": F.max("km_offset"),
        "farthest_log_km": F.max("log_km_offset"),
        "log_items": log1p(F.sum("n_items")),
        "log_sellers": log(count("*")),
    }
    group_cols = ["order_id", "is_training", "promised_days", *TARGET_COLUMNS]
    orders = examples.groupBy(group_cols).agg(
        *(expr.alias(name) for name, expr in feature_aggs.items())
    )
    assembled = VectorAssembler(
        inputCols=list(feature_aggs), outputCol="features"
    ).transform(orders)
    return materialize(assembled.select(*group_cols, "features"))


def _target_encode(
    parcels: DataFrame, key: str, encodings: dict[str, str]
) -> DataFrame:
    """Compute smoothed leave-one-out target encodings for each order and ``key``.

    ``encodings`` maps each output name to the column to average over the key's other training orders.
    Excluding an order from its own mean prevents target leakage.
    """
    orders = parcels.groupBy("order_id", key, "is_training").agg(
        *(avg(column).alias(column) for column in encodings.values())
    )
    totals = (
        orders.filter("is_training")
        .groupBy(key)
        .agg(
            F.expr("count(*) AS _orders"),
            *(F.sum(column).alias(name) for name, column in encodings.items()),
        )
    )
    denominator = f"(_orders - INT(is_training) + {SMOOTHING_ORDERS})"
    means = (
        f"coalesce(({name} - IF(is_training, {column}, 0D)) / {denominator}, 0D) AS {name}"
        for name, column in encodings.items()
    )
    return salted_join(orders, totals, key, sample=parcels).selectExpr(
        "order_id", key, *means
    )


@query
def late_delivery_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return the late delivery probability and actual outcome of each order placed after the training period."""
    parcels = get_delivered_parcels(Warehouse.at(spark, data_dir)).filter(
        "promised_days IS NOT NULL"
    )
    examples = build_delivery_examples(parcels, train_before)
    scored = predict_probability(
        examples, "is_late_delivery", "late_probability", L2_PENALTY
    )
    return scored.select("order_id", "is_late_delivery", "late_probability")


@query
def delivery_days_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return the predicted and actual delivery days of each order placed after the training period.

    Fitting in log space targets the median of the skewed delivery times, which minimises absolute error. Without
    training orders, the prediction falls back to the promised days. Beyond the longest delivery in training, the
    estimate is extrapolated linearly along its tangent rather than exponentially, so outliers cannot cause overflow.
    """
    parcels = get_delivered_parcels(Warehouse.at(spark, data_dir)).filter(
        "delivery_days >= 0"
    )
    examples = build_delivery_examples(parcels, train_before)
    scored = predict_value(examples, "log_days", "log_estimate", L2_PENALTY)
    capped_log_days = least(
        "log_estimate",
        examples.filter("is_training").select(F.max("log_days")).scalar(),
    )
    days = coalesce(
        exp(capped_log_days) * (1 + col("log_estimate") - capped_log_days) - 1,
        col("promised_days"),
    )
    return scored.select(
        "order_id", "delivery_days", greatest(days, lit(0.0)).alias("predicted_days")
    )
