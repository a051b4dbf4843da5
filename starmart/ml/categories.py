"""Product category prediction from size, weight and listing features.

The model is naive Bayes with log-normal features. It ignores missing values, which matters here because
most products without a category are also missing their listing features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    right,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.catalog import query
from starmart.functions.numbers import is_finite
from starmart.models.warehouse import Warehouse
from starmart.operators.dedup import deduplicate_by_key
from starmart.sources.scratch import materialize, materialize_with_metrics

CATEGORY = "product_category_name"
FEATURE_COLUMNS = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Products whose id ends in one of these suffixes are held out of training for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

CLASSES_PER_PAGE = 1000
MIN_VARIANCE = 1e-3


def _fit_class_statistics(
    train_df: DataFrame, label_col: str, features: Sequence[str]
) -> tuple[DataFrame, int, dict[str, float]]:
    """Return per-class statistics, the number of classes, and each feature's pooled variance.

    The statistics are ``rarity`` (negative log count) and the feature means. Variances are pooled across classes so
    that small classes are not overconfident. A class with no values for a feature falls back to the global mean.
    """
    moments = train_df.groupBy(col(label_col).alias("class")).agg(
        expr("-ln(count(*)) AS rarity"),
        *(
            expr(
                f"struct(count({x}) AS n, avg({x}) AS mean, var_pop({x}) AS variance) AS {x}"
            )
            for x in features
        ),
    )
    pooled_moments = {
        f"{moment}_{x}": expr(
            f"coalesce(try_divide(sum({x}.n * {x}.{moment}), sum({x}.n)), 0D)"
        )
        for x in features
        for moment in ("mean", "variance")
    }
    class_stats, metrics = materialize_with_metrics(
        moments, classes=count("*"), **pooled_moments
    )
    means = {x: coalesce(f"{x}.mean", lit(metrics[f"mean_{x}"])) for x in features}
    variances = {x: max(metrics[f"variance_{x}"], MIN_VARIANCE) for x in features}
    return class_stats.withColumns(means), metrics["classes"], variances


def classify(
    train_df: DataFrame,
    label_col: str,
    rows: DataFrame,
    features: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the most likely label to ``rows`` as column ``name``, assuming Gaussian ``features`` that may be null.

    Class statistics are attached to each row as an array, so scoring needs no join. Large numbers of classes are
    processed in pages of bounded size, with each row tracking its best class so far.
    """
    class_stats, n_classes, variances = _fit_class_statistics(
        train_df, label_col, features
    )

    def score_class(candidate: Column) -> Column:
        feature_costs = (
            coalesce((col(x) - candidate[x]) ** 2 / (2 * variances[x]), lit(0.0))
            for x in features
        )
        return struct(
            sum(feature_costs, candidate["rarity"]).alias("cost"),
            candidate["class"].alias("class"),
        )

    scored = rows.withColumn("_best", lit(None))
    n_pages = max(math.ceil(n_classes / CLASSES_PER_PAGE), 1)
    for page_index in range(n_pages):
        page = class_stats.filter(
            pmod(xxhash64("class"), n_pages) == page_index
        ).select(collect_list(struct("*")))
        best = least("_best", array_min(transform("_page", score_class)))
        scored = materialize(scored) if page_index else scored
        scored = (
            scored.withColumn("_page", page.scalar())
            .withColumn("_best", best)
            .drop("_page")
        )
    return scored.select(*rows.columns, col("_best.class").alias(name))


@query
def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product without one, and for the holdout products used for evaluation."""
    products = deduplicate_by_key(
        Warehouse.at(spark, data_dir)["stg_products"],
        "product_id",
        [CATEGORY, *FEATURE_COLUMNS],
    )
    log_features = {x: when(is_finite(x), log1p(x)) for x in FEATURE_COLUMNS}
    products = materialize(products.withColumns(log_features))
    needs_prediction = isnull(CATEGORY) | right("product_id", lit(1)).isin(
        *HOLDOUT_ID_SUFFIXES
    )
    predictions = classify(
        products.filter(~needs_prediction),
        CATEGORY,
        products.filter(needs_prediction),
        FEATURE_COLUMNS,
        "predicted_category",
    )
    return predictions.select("product_id", CATEGORY, "predicted_category")
