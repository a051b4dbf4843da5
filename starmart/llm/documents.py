"""Document and label conventions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from starmart.operators.skew import materialize_with_join_hint


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_hash() -> Column:
    """Return a hash of ``text``. With ``doc_id`` it forms a join key that works even for null or duplicate ids."""
    return xxhash64("text").alias("text_hash")


def join_on_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized results on ``doc_id`` and :func:`text_hash`."""
    join_condition = docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        xxhash64(docs["text"]) == keys_df["text_hash"]
    )
    return docs.join(keys_df, join_condition, how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected``, keeping all columns. Texts are shuffled only if ``rejected`` is large."""
    return join_on_doc_key(
        docs,
        materialize_with_join_hint(rejected.select("doc_id", "text_hash").distinct()),
        "left_anti",
    )


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``label`` of 0 or 1, dropping null ids and ids with conflicting labels."""
    valid_df = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_bounds = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_bounds.filter("label = highest").drop("highest")
