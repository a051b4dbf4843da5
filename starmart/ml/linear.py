"""Helpers that fit MLlib linear models on the rows marked ``is_training`` and score the remaining rows."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.sources.scratch import create_scratch_dir

MAX_ITERATIONS = 25


def predict_probability(
    examples: DataFrame, label_col: str, output_col: str, l2_penalty: float
) -> DataFrame:
    """Return the holdout rows with the probability, given their ``features``, that the boolean ``label_col`` is true.

    The probability is 0.5 if there are no training rows.
    """
    train_df = examples.filter("is_training")
    holdout_df = examples.filter("NOT is_training")
    if train_df.isEmpty():
        return holdout_df.withColumn(output_col, lit(0.5))
    estimator = LogisticRegression(
        family="binomial", regParam=l2_penalty, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    # Save and reload: a freshly fitted model references the session and cannot always be serialised for tasks.
    model_path = f"{create_scratch_dir(examples.sparkSession)}/model"
    estimator.fit(
        train_df.selectExpr("features", f"DOUBLE({label_col}) AS label")
    ).save(model_path)
    return (
        LogisticRegressionModel.load(model_path)
        .transform(holdout_df)
        .withColumn(output_col, vector_to_array("probability")[1])
    )


def predict_value(
    examples: DataFrame, label_col: str, output_col: str, l2_penalty: float
) -> DataFrame:
    """Return the holdout rows with a least-squares estimate of ``label_col``, or null if there are no training rows."""
    train_df = examples.filter("is_training")
    holdout_df = examples.filter("NOT is_training")
    if train_df.isEmpty():
        return holdout_df.withColumn(output_col, lit(None).cast("double"))
    return (
        LinearRegression(
            labelCol=label_col, predictionCol=output_col, regParam=l2_penalty
        )
        .fit(train_df)
        .transform(holdout_df)
    )
