"""Queries that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr

from starmart.llm.bpe import encode_texts
from starmart.llm.embedding_dedup import find_near_duplicate_vectors
from starmart.llm.lm_scoring import (
    score_documents,
    materialize_subwords,
    train_language_model,
)
from starmart.llm.packing import SEQUENCE_LENGTH, split_documents, pack_pieces
from starmart.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    materialize_statistics,
)
from starmart.llm.quality_rules import evaluate_quality
from starmart.llm.simhash import find_near_duplicate_groups
from starmart.llm.token_counts import count_tokens
from starmart.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from starmart.llm.url_filter import build_index, classify_urls
from starmart.llm.vocabulary import tokenizer_path
from starmart.llm.word_model import score_by_word_counts
from starmart.operators.joins import skew_join
from starmart.sources.scratch import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Host, path prefix and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Naive DuckDB reference implementation of url_verdicts, used in tests.
URL_VERDICTS_SQL = f"""
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
    FROM (
        SELECT
            page_id,
            translate(parts.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host,
            parts.path AS path
        FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)
    )
    LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules (rule_host, rule_path, rule_verdict)
        ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(rule_host) DESC) = 1
"""

# Holdout fold per model as (modulus, remainder): a document is held out if crc32(doc_id) % modulus == remainder.
LANGUAGE_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (3, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(fold: tuple[int, int]) -> Column:
    """Return a boolean column marking rows in the holdout fold. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % fold[0])
        .eqNullSafe(fold[1])
        .alias("held_out")
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding the holdout fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out(fold))
        .select("doc_id", col(label_col).alias("label"))
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the grammar-based toxicity model to ``docs`` using the training labels in ``data_dir``."""
    return fit_toxicity_model(
        docs, read_training_labels(docs.sparkSession, data_dir, "toxic", TOXICITY_FOLD)
    )


def split_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents for packing and add a CRC-32 checksum of each piece's token ids."""
    return split_documents(docs, tokenizer_path(BYTE_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    return pack_pieces(
        split_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    hosts, paths, verdicts = zip(*URL_RULES, strict=True)
    rules = spark.createDataFrame(
        pa.table({"host": hosts, "path": paths, "verdict": verdicts})
    )
    return classify_urls(read_table(spark, data_dir, "pages"), build_index(rules))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest document id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the sequence length. The cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    cache_path = f"{create_scratch_dir(spark)}/token_counts"
    counts = count_tokens(docs, tokenizer_path(WORD_TOKENIZER), cache_path)
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(BYTE_TOKENIZER),
        decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and the word-count baseline."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    is_held_out = held_out(LANGUAGE_MODEL_FOLD)
    baseline = score_by_word_counts(docs, docs.filter(~is_held_out))
    subwords = materialize_subwords(docs, tokenizer)
    scores = score_documents(
        subwords, train_language_model(subwords.filter(~is_held_out), tokenizer)
    )
    join_keys = ["doc_id", "text_hash"]
    joined = skew_join(
        baseline,
        scores.groupBy(join_keys).agg(F.max("score").alias("score")),
        join_keys,
        nulls_match=True,
    )
    return joined.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it passes the rules, and its probability of being good."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    return _scores_to_predictions(
        score_toxicity(docs, train_toxicity_model(docs, data_dir)), TOXICITY_FOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    statistics = materialize_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(
        statistics, read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _scores_to_predictions(score_quality(statistics, model), QUALITY_FOLD)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates, its group, and whether deduplication keeps it."""
    groups = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _scores_to_predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    return scores.select(
        "doc_id", held_out(fold), "score", expr("INT(score >= 0.5) AS predicted")
    )
