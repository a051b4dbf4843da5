"""Tests for the queries and the pipeline on the sample corpus and on empty tables."""

import hashlib
import shutil
import subprocess
import sys
import textwrap
import zlib
from functools import partial
from pathlib import Path
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries
from starmart.llm.vocabulary import tokenizer_path
from starmart.session import run_concurrently
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.test_packing import (
    REFERENCE_TOKENIZER,
    expected_chunks,
    group_chunks_by_sequence,
)
from tests.llm.test_simhash import within_hamming_distance

TABLES = ["documents", "labels", "pages", "embeddings"]
PLACEMENT_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
SCHEMA_BY_QUERY = {
    corpus_pipeline.run: f"{PLACEMENT_SCHEMA}, ids binary",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double"
    ),
    queries.packed_pieces: PLACEMENT_SCHEMA,
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_rule_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, probability double"
    ),
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.embedding_groups: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
}


def run_all(spark, data_dir):
    def run_query(query):
        result_df = query(spark, str(data_dir))
        assert ", ".join(map(" ".join, result_df.dtypes)) == SCHEMA_BY_QUERY[query]
        return query, result_df.collect()

    return dict(
        run_concurrently(
            spark, (partial(run_query, query) for query in SCHEMA_BY_QUERY)
        )
    )


def read_column_by_id(data_dir, table_name, column):
    """Read a column into a dict keyed and sorted by the table's ID (its first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


def in_fold(doc_id, divisor, remainder):
    return zlib.crc32(str(doc_id).encode()) % divisor == remainder


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all(spark, sample_dir)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert not any(run_all(spark, tmp_path).values())


def test_new_application_runs_model_without_package_installed_on_workers(
    sample_dir, tmp_path
):
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        from starmart.llm.queries import quality_scores
        from starmart.session import build_session
        spark = build_session({{"spark.master": "local[2]", "spark.checkpoint.dir": {str(tmp_path)!r}}})
        assert quality_scores(spark, {sample_dir!r}).count()
    """
    subprocess.run(
        [sys.executable, "-c", textwrap.dedent(script)],
        cwd=tmp_path,
        check=True,
        timeout=300,
    )


def test_packed_pieces(results, texts):
    rows = results[queries.packed_pieces]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(texts.items(), 2048)
    ]
    assert_rows((row[:5] for row in rows), expected)
    assert (
        len(group_chunks_by_sequence(rows, 2048))
        <= 1.005 * sum(row.length for row in rows) / 2048
    )


def test_url_verdicts_match_reference_sql(results, sample_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    assert_rows(
        results[queries.url_verdicts],
        connection.execute(queries.URL_VERDICTS_SQL).fetchall(),
    )


def test_simhash_groups(results, texts):
    ids = list(texts)
    fingerprints = [brute_force.simhash(text) for text in texts.values()]
    roots = brute_force.connected_components(within_hamming_distance(fingerprints, 4))
    assert_rows(
        results[queries.simhash_groups],
        zip(ids, map("{:016x}".format, fingerprints), (ids[n] for n in roots)),
    )


def test_token_counts(results, texts):
    counts = map(
        len,
        Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER)).encode_batch(
            list(texts.values())
        ),
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 2048)
        for doc_id, n in zip(texts, counts, strict=True)
    ]
    assert_rows(results[queries.token_counts], expected)


def test_bpe_round_trip(results, texts):
    encodings = zip(
        texts, REFERENCE_TOKENIZER.encode_batch(list(texts.values())), strict=True
    )
    expected = [
        (n, len(encoding), sha256(",".join(map(str, encoding.ids))), sha256(texts[n]))
        for n, encoding in encodings
    ]
    assert_rows(results[queries.bpe_round_trip], expected)


def test_language_model_scores(results, texts):
    train_texts = [text for doc_id, text in texts.items() if not in_fold(doc_id, 7, 2)]
    expected = zip(
        texts, brute_force.word_count_scores(texts.values(), train_texts), strict=True
    )
    actual = (row[:6] for row in results[queries.language_model_scores])
    assert_rows(
        actual,
        [(doc_id, in_fold(doc_id, 7, 2), *metrics) for doc_id, metrics in expected],
    )


def test_quality_rule_verdicts(results, texts, sample_dir):
    rows = results[queries.quality_rule_verdicts]
    true_labels = read_column_by_id(sample_dir, "labels", "quality")
    counts_by_id = {
        doc_id: brute_force.text_counts(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        for doc_id, counts in counts_by_id.items()
    ]
    assert_rows((row[:7] for row in rows), expected)
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        fmean(
            row.kept == true_labels[row.doc_id]
            for row in rows
            if row.doc_id in true_labels and not row.base_failed
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.toxicity_scores, "toxic", (5, 0)),
        (queries.quality_scores, "quality", (3, 1)),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, results, sample_dir, tmp_path, query, label, fold
):
    rows = results[query]
    true_labels = read_column_by_id(sample_dir, "labels", label)
    assert all(
        row.held_out == in_fold(row.doc_id, *fold)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    assert (
        fmean(
            row.predicted == true_labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in true_labels
        )
        >= 0.97
    )

    flipped_labels = [
        value ^ in_fold(doc_id, *fold) for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert_rows(query(spark, str(tmp_path)), rows)


def test_embedding_groups(results, sample_dir):
    labels = read_column_by_id(sample_dir, "embeddings", "label")
    vectors = np.array(
        [*read_column_by_id(sample_dir, "embeddings", "embedding").values()]
    )
    label_values = np.array([*labels.values()])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.98) & (label_values[:, None] == label_values)
    component_ids = np.array(list(labels))[brute_force.connected_components(adjacency)]
    expected = zip(
        labels,
        adjacency.sum(axis=1) - 1,
        component_ids,
        component_ids == list(labels),
        strict=True,
    )
    assert_rows(results[queries.embedding_groups], expected)


def test_pipeline_packs_deduplicated_clean_documents(results, texts):
    toxic_ids = {
        row.doc_id for row in results[queries.toxicity_scores] if row.predicted
    }
    clean_ids = sorted(
        {row.doc_id for row in results[queries.quality_rule_verdicts] if row.kept}
        - toxic_ids
    )
    fingerprints = {
        row.doc_id: int(row.fingerprint, 16) for row in results[queries.simhash_groups]
    }
    deduped_ids = [
        clean_ids[n]
        for n in set(
            brute_force.connected_components(
                within_hamming_distance(
                    [fingerprints[doc_id] for doc_id in clean_ids], 4
                )
            )
        )
    ]
    assert len(texts) > len(texts) - len(toxic_ids) > len(clean_ids) > len(deduped_ids)

    rows = results[corpus_pipeline.run]
    assert_rows(
        ((*row[:4], row.ids) for row in rows),
        expected_chunks(((n, texts[n]) for n in deduped_ids), 2048),
    )
    assert group_chunks_by_sequence(rows, 2048)
