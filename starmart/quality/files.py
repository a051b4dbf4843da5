"""Audits of delivered CSV files, reading the archived lines of all nine feeds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from starmart.catalog import query
from starmart.functions.sql import string_array_literal
from starmart.operators.joins import skew_join, union_all
from starmart.operators.ranking import top_per_group
from starmart.operators.skew import broadcast_if_small
from starmart.sources.csv_fields import judge_records, value_digest
from starmart.sources.csv_inference import infer_file_columns
from starmart.sources.csv_loader import ERRORS_SHOWN, MAX_BAD_RECORDS
from starmart.sources.feeds import FEEDS
from starmart.sources.landing import ARCHIVE_FILE_KEY as FILE
from starmart.sources.landing import archived_files, formats_of_archive
from starmart.sources.scratch import materialize, create_scratch_dir
from starmart.sources.tables import Table

FORMAT_BY_FILE_FILTER = formats_of_archive()

# Drift thresholds: the non-null rate must change by this fraction of the larger rate and by this many standard errors.
MIN_NULL_SHIFT = 0.1
MIN_STANDARD_ERRORS = 3

_EXPECTED_COLUMNS = (
    "CASE "
    + " ".join(
        f"WHEN {cond} THEN {string_array_literal(fmt.names)}"
        for cond, fmt in FORMAT_BY_FILE_FILTER.items()
    )
    + " END"
)


@query
def csv_bad_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every malformed record with its file, line number and reason, so nothing is dropped silently."""
    malformed_df = judge_records(
        archived_files(spark, data_dir), FORMAT_BY_FILE_FILTER
    ).filter("reason IS NOT NULL")
    quarantine = Table(spark, target or create_scratch_dir(spark))
    quarantine.replace(malformed_df.select(*FILE, "line_no", "reason", "record_text"))
    return quarantine.read()


@query
def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and malformed record counts and the first errors for each delivered file.

    The status is ``ok`` with no malformed records, ``warning`` up to ``MAX_BAD_RECORDS`` and ``failed`` above it.
    """
    files = archived_files(spark, data_dir)
    # Aggregate each file's valid records into one row; malformed records keep their line numbers.
    counts_df = materialize(
        judge_records(files, FORMAT_BY_FILE_FILTER)
        .groupBy(*FILE, "reason", expr("IF(reason IS NULL, NULL, line_no) AS line_no"))
        .agg(expr("count_if(reason IS NULL) AS good"), expr("count(reason) AS bad"))
    )
    first_errors_df = top_per_group(
        counts_df.filter("reason IS NOT NULL"), FILE, "line_no", ERRORS_SHOWN
    )
    report_dfs = [
        files.headers.selectExpr(*FILE, "0L AS good", "0L AS bad"),
        counts_df.select(*FILE, "good", "bad"),
        first_errors_df.selectExpr(
            *FILE, "struct(line_no, line_no || ':' || reason AS text) AS error"
        ),
    ]
    return (
        union_all(report_dfs)
        .groupBy(*FILE)
        .agg(
            expr("sum(good) AS good_records"),
            expr("sum(bad) AS bad_records"),
            expr(
                f"IF(sum(bad) = 0, 'ok', IF(sum(bad) <= {MAX_BAD_RECORDS}, 'warning', 'failed')) AS status"
            ),
            expr(
                "nullif(array_join(sort_array(collect_list(error)).text, ','), '') AS first_errors"
            ),
        )
    )


@query
def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered file from its content alone."""
    return infer_file_columns(archived_files(spark, data_dir))


@query
def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each delivered file, relative to the schema staging expects.

    Only missing columns break staging, since columns are resolved by name.
    """
    by_name_feeds = [
        feed for feed, csv_format in FEEDS.items() if not csv_format.by_position
    ]
    headers_df = archived_files(spark, data_dir, by_name_feeds).headers.selectExpr(
        "*", f"{_EXPECTED_COLUMNS} AS expected"
    )

    def build_except_sql(left: str, right: str) -> str:
        difference = f"array_except({left}, {right})"
        return f"IF(size({difference}) = 0, NULL, array_join(sort_array({difference}), ','))"

    def build_intersect_sql(left: str, right: str) -> str:
        return f"filter(array_distinct({left}), name -> array_contains({right}, name))"

    return headers_df.selectExpr(
        *FILE,
        f"{build_except_sql('expected', 'header')} AS missing_columns",
        f"{build_except_sql('header', 'expected')} AS extra_columns",
        f"{build_intersect_sql('header', 'expected')} != {build_intersect_sql('expected', 'header')} AS reordered",
    ).selectExpr("*", "missing_columns IS NOT NULL AS breaks_staging")


@query
def csv_null_drift(
    spark: SparkSession, data_dir: str, min_shift: float = MIN_NULL_SHIFT
) -> DataFrame:
    """Compute each column's null rate per delivery and flag drift from the feed's previous delivery.

    An export that stops populating a column is still well-formed, so malformed record and header checks miss it.
    The shift is relative to the non-null rate so that drift is detected in mostly null columns, and must be
    statistically significant given the record counts. A column that becomes entirely null is always flagged.
    """
    valid_df = judge_records(
        archived_files(spark, data_dir), FORMAT_BY_FILE_FILTER
    ).filter("reason IS NULL")
    positions = range(max(len(csv_format.columns) for csv_format in FEEDS.values()))
    null_counts = array(
        *(count_if(expr(f"coalesce(get(texts, {pos}), '') = ''")) for pos in positions)
    )
    loads_df = valid_df.groupBy("feed", "arrived_at").agg(
        count("*").alias("n_records"), null_counts.alias("nulls")
    )
    window = "OVER (PARTITION BY feed, column_name ORDER BY arrived_at)"
    shift = "abs(null_share - previous_null_share)"
    pooled = "(null_share * n_records + previous_null_share * n_before) / (n_records + n_before)"
    is_large = (
        f"{shift} >= {min_shift!r}D * (1 - least(null_share, previous_null_share))"
    )
    is_significant = f"{shift} > {MIN_STANDARD_ERRORS} * sqrt({pooled} * (1 - {pooled}) * (1 / n_records + 1 / n_before))"
    became_all_null = "null_share = 1 AND previous_null_share < 1"
    return (
        loads_df.selectExpr(
            "*", f"posexplode({_EXPECTED_COLUMNS}) AS (place, column_name)"
        )
        .selectExpr(
            "feed",
            "column_name",
            "arrived_at",
            "n_records",
            "nulls[place] / n_records AS null_share",
        )
        .selectExpr(
            "*",
            f"lag(null_share) {window} AS previous_null_share",
            f"lag(n_records) {window} AS n_before",
        )
        .selectExpr(
            "*",
            f"coalesce({became_all_null} OR {is_large} AND {is_significant}, false) AS drifted",
        )
        .drop("n_before")
    )


@query
def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept, added and removed by each full reload of a feed, compared with the previous load.

    Rows are grouped by hash, so only 32 bytes of each are shuffled. Each count is then emitted twice: as
    ``now`` for its own load and as ``before`` for the next.
    """
    files = archived_files(spark, data_dir)
    load_keys = ["feed", "arrived_at"]
    counts_df = materialize(
        judge_records(files, FORMAT_BY_FILE_FILTER)
        .select(
            *load_keys,
            when(isnull("reason"), value_digest()).alias("digest"),
            when(isnotnull("reason"), col("file_no")).alias("malformed_in"),
        )
        .groupBy(*load_keys, "digest", "malformed_in")
        .count()
    )
    errors_df = union_all(
        [
            files.headers.selectExpr(*load_keys, "0L AS count"),
            counts_df.filter("malformed_in IS NOT NULL"),
        ]
    )
    window = "OVER (PARTITION BY feed ORDER BY arrived_at)"
    loads_df = broadcast_if_small(
        errors_df.groupBy(load_keys)
        .agg(expr("max(count) AS worst_file"))
        .filter(f"worst_file <= {MAX_BAD_RECORDS}")
        .selectExpr(
            *load_keys,
            f"lag(arrived_at) {window} AS previous_arrived_at",
            f"lead(arrived_at) {window} AS next",
        )
    )
    changes_df = (
        skew_join(counts_df.filter("digest IS NOT NULL"), loads_df, load_keys, "inner")
        .selectExpr(
            "feed",
            "digest",
            "stack(2, arrived_at, count, 0L, next, 0L, count) AS (arrived_at, now, before)",
        )
        .filter("arrived_at IS NOT NULL")
        .groupBy(*load_keys, "digest")
        .agg(expr("sum(now) AS now"), expr("sum(before) AS before"))
    )
    return (
        union_all(
            [
                loads_df.selectExpr(
                    *load_keys, "previous_arrived_at", "0L AS now", "0L AS before"
                ),
                changes_df,
            ]
        )
        .groupBy(load_keys)
        .agg(
            expr("max(previous_arrived_at) AS previous_arrived_at"),
            expr("sum(least(now, before)) AS rows_kept"),
            expr("sum(greatest(now - before, 0)) AS rows_added"),
            expr("sum(greatest(before - now, 0)) AS rows_removed"),
        )
    )
