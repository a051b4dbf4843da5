"""Review text analysis: negative sentiment classification and complaint topic extraction."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, explode, expr, xxhash64

from starmart.catalog import query
from starmart.functions.dates import moment
from starmart.functions.text import split_clauses, words
from starmart.ml.linear import predict_probability
from starmart.models.warehouse import Warehouse
from starmart.operators.graph import connected_components
from starmart.operators.joins import salted_join, skew_join
from starmart.sources.scratch import materialize, materialize_with_metrics

TRAIN_CUTOFF = datetime(2024, 9, 1)
N_HASH_FEATURES = 1 << 16
L2_PENALTY = 0.3

# A bigram indicates a complaint if it meets the minimum support and lift (frequency in negative vs. other reviews).
# It must also pass a likelihood-ratio test at the 0.001 significance level.
MIN_REVIEWS = 3
MIN_LIFT = 3
MIN_CHI_SQUARED = 10.83

NO_TEXT, OTHER_COMPLAINT = "(no text)", "(other)"

_REVIEW_TEXT_SQL = "concat_ws('\\n', review_comment_title, review_comment_message)"


def add_text_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``features``, an L2-normalized vector of hashed binary unigram and bigram features of the full text."""
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        df.withColumn("words", words(text_col))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=N_HASH_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")
    vectors = PipelineModel([hashing_tf, normalizer]).transform(
        bigrams.withColumn("terms", concat("words", "pairs"))
    )
    return vectors.select(*df.columns, "features")


@query
def negative_review_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Predict from text alone the probability that each review written after the training period is negative.

    The model is a logistic regression on unigrams and bigrams of the full title and message.
    """
    reviews = (
        Warehouse.at(spark, data_dir)["stg_order_reviews"]
        .filter(
            "review_score IS NOT NULL AND review_creation_date IS NOT NULL AND review_comment_message != ''"
        )
        .withColumns(
            {
                "text": expr(_REVIEW_TEXT_SQL),
                "is_training": col("review_creation_date") < moment(train_before),
            }
        )
    )
    scored = predict_probability(
        add_text_features(reviews, "text"),
        "is_negative_review",
        "negative_probability",
        L2_PENALTY,
    )
    return scored.select(
        "review_id", "order_id", "is_negative_review", "negative_probability"
    )


def _extract_bigrams(texts: DataFrame) -> DataFrame:
    """Explode each clause of ``text`` into bigrams (``term``), each with the next overlapping one (``next_term``)."""
    clauses = (
        texts.withColumn("clause", explode(split_clauses("text")))
        .drop("text")
        .withColumn("words", words("clause"))
    )
    bigrams_expr = "transform(words, (word, n) -> word || ' ' || get(words, n + 1))"
    return (
        clauses.selectExpr(
            *texts.drop("text").columns,
            "xxhash64(words) AS clause_id",
            f"{bigrams_expr} AS terms",
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(terms, slice(terms, 2, size(terms)))) AS (term, next_term)",
        )
        .filter("term IS NOT NULL")
        .drop("terms")
    )


def extract_complaint_phrases(
    bigrams: DataFrame, n_negative: int, n_other: int
) -> DataFrame:
    """Return the terms that indicate complaints, with their ``evidence`` (scaled log lift) and parent ``phrase``.

    Two overlapping terms belong to the same phrase if they co-occur in more than half of each term's occurrences.
    """
    term_counts = (
        bigrams.groupBy("text_id", "term", "n_negative", "n_other")
        .agg(expr("count(*) * n_negative AS uses"))
        .groupBy("term")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("n_negative", "n_other", "uses")
            )
        )
    )
    lift = f"(n_negative / {max(n_negative, 1)}) / ((n_other + 1) / {n_other + 1})"
    expected_rate = f"(n_negative + n_other) / {max(n_negative + n_other, 1)}"
    class_totals = (("n_negative", n_negative), ("n_other", n_other))
    g_statistic = " + ".join(
        f"IF({n} = 0, 0, 2 * {n} * ln({n} / ({expected_rate} * {total})))"
        for n, total in class_totals
    )
    is_complaint = f"n_negative >= {MIN_REVIEWS} AND {lift} >= {MIN_LIFT} AND {g_statistic} >= {MIN_CHI_SQUARED}"
    terms = materialize(
        term_counts.filter(is_complaint).selectExpr(
            "term", "uses", f"BIGINT(1000 * ln({lift})) AS evidence"
        )
    )

    edges = bigrams.groupBy(expr("term AS a"), expr("next_term AS b")).agg(
        expr("sum(n_negative) AS together")
    )
    for side in "ab":
        edges = skew_join(
            edges,
            terms.selectExpr(f"term AS {side}", f"uses AS uses_{side}"),
            side,
            "inner",
        )
    components = connected_components(
        edges.filter("2 * together > greatest(uses_a, uses_b)")
    ).toDF("term", "root")
    return terms.join(components, "term", "left").selectExpr(
        "term", "evidence", "coalesce(root, term) AS phrase"
    )


def assign_complaint_topics(texts: DataFrame) -> DataFrame:
    """Return the highest-scoring ``topic`` for each negative review's ``text_id`` that has a recurring complaint.

    Each topic is labelled with the most frequent clause that contains its phrase.

    Args:
        texts: One row per ``text_id``, with the ``text`` and its review counts, ``n_negative`` and ``n_other``.
    """
    texts, metrics = materialize_with_metrics(
        texts, negative=F.sum("n_negative"), other=F.sum("n_other")
    )
    bigrams = materialize(_extract_bigrams(texts))
    phrases = extract_complaint_phrases(
        bigrams, metrics["negative"] or 0, metrics["other"] or 0
    )
    mentions = materialize(
        skew_join(bigrams.filter("n_negative > 0"), phrases, "term", "inner")
    )

    top_clauses = (
        mentions.groupBy("phrase", "clause_id")
        .agg(expr("sum(n_negative) AS n"))
        .groupBy("phrase")
        .agg(expr("max(struct(n, clause_id)).clause_id AS clause_id"))
    )
    clause_variants = (
        texts.filter("n_negative > 0")
        .select(explode(split_clauses("text")).alias("clause"), "n_negative")
        .groupBy(
            xxhash64(words("clause")).alias("clause_id"),
            expr("lower(trim(clause)) AS topic"),
        )
        .agg(expr("sum(n_negative) AS n"))
    )
    topic_labels = (
        skew_join(clause_variants, top_clauses, "clause_id", "inner")
        .groupBy("phrase")
        .agg(expr("min(struct(-n, topic)).topic AS topic"))
    )
    top_phrases = (
        mentions.select("text_id", "phrase", "term", "evidence")
        .distinct()
        .groupBy("text_id", "phrase")
        .agg(expr("sum(evidence) AS evidence"))
        .groupBy("text_id")
        .agg(expr("max(struct(evidence, phrase)).phrase AS phrase"))
    )
    return skew_join(top_phrases, topic_labels, "phrase").select("text_id", "topic")


@query
def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every negative review with its main complaint ``topic`` and that topic's review count.

    Topics are not predefined; they are learned from the phrases that distinguish negative reviews from the
    rest. A review that matches none gets the topic ``(other)``, or ``(no text)`` if it is blank.
    """
    reviews = (
        Warehouse.at(spark, data_dir)["stg_order_reviews"]
        .filter("review_score IS NOT NULL")
        .selectExpr("*", f"{_REVIEW_TEXT_SQL} AS text")
        .selectExpr("*", r"IF(text RLIKE r'\S', unhex(md5(text)), NULL) AS text_id")
    )
    is_negative = col("is_negative_review")
    texts = (
        reviews.filter("text_id IS NOT NULL")
        .groupBy("text_id", "text")
        .agg(
            count_if(is_negative).alias("n_negative"),
            count_if(~is_negative).alias("n_other"),
        )
    )
    review_topics = materialize(
        salted_join(
            reviews.filter(is_negative), assign_complaint_topics(texts), "text_id"
        ).selectExpr(
            "review_id",
            "order_id",
            "review_score",
            f"coalesce(topic, IF(text_id IS NULL, '{NO_TEXT}', '{OTHER_COMPLAINT}')) AS topic",
        )
    )
    topic_counts = review_topics.groupBy("topic").agg(expr("count(*) AS topic_reviews"))
    return salted_join(review_topics, topic_counts, "topic")
