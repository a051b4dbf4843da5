"""Scalability tests for skew handling, shuffle volume, scan pruning and broadcast size limits."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, rand, spark_partition_id

from starmart.models.warehouse import Warehouse
from starmart.operators import skew
from starmart.operators.baskets import Baskets, deduplicate_basket_items
from starmart.operators.dedup import deduplicate_by_key
from starmart.operators.graph import basket_page_rank
from starmart.operators.joins import (
    many_to_many_left_join,
    salted_join,
    skew_join,
    union_all,
)
from starmart.quality.suite import (
    check_accepted_range,
    check_relationships,
    quality_report,
)
from starmart.reports.products import product_copurchase_rank, product_families
from starmart.reports.sales import approx_top_products_monthly
from starmart.session import session_settings
from starmart.sources.feeds import FEEDS
from starmart.sources.scratch import materialize
from starmart.streaming.payments import ORDER_DATE_COLUMNS, StreamedPaymentFact
from starmart.streaming.totals import build_order_date_lookup, compute_batch_sales
from tests.helpers import (
    assert_rows,
    at,
    executed_plan,
    create_df,
    count_shuffled_rows,
    total_shuffle_metric,
)
from tests.marketplace import write_exports

ROWS = 60_000
SHUFFLE_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_df(spark, hot_key="0"):
    """Return a DataFrame in which a third of the rows have ``hot_key`` as their key."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )


def create_lookup_df(spark):
    return spark.range(ROWS).selectExpr("id AS key", "id AS value")


def get_partition_sizes(df):
    return [
        size
        for _, size in df.groupBy(spark_partition_id()).agg(count("value")).collect()
    ]


@pytest.fixture
def sampling(monkeypatch):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2_000)


@pytest.mark.usefixtures("sampling")
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salting_distributes_hot_key_without_aqe(spark, hot_side):
    sides = (
        (create_skewed_df(spark), create_lookup_df(spark))
        if hot_side == "left"
        else (create_lookup_df(spark), create_skewed_df(spark))
    )
    with session_settings(
        spark, {**SHUFFLE_JOINS, "spark.sql.adaptive.enabled": "false"}
    ):
        unsalted_sizes = get_partition_sizes(sides[0].join(sides[1], "key", "left"))
        salted_sizes = get_partition_sizes(many_to_many_left_join(*sides, "key"))
    assert sum(salted_sizes) == sum(unsalted_sizes)
    assert max(salted_sizes) < ROWS / 8 < ROWS / 3 < max(unsalted_sizes)


def test_salting_distributes_join_fanout_from_single_partition(spark):
    df = materialize(spark.range(1500, numPartitions=1).selectExpr("0 AS key", "id"))
    with session_settings(
        spark, {**SHUFFLE_JOINS, "spark.sql.adaptive.enabled": "false"}
    ):
        sizes = get_partition_sizes(
            many_to_many_left_join(df, df.toDF("key", "value"), "key")
        )
    assert sum(sizes) == 1500**2 > 8 * max(sizes)


def test_finds_all_hot_keys_regardless_of_count_or_compression(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    materialized_df = materialize(
        spark.range(1500 * 400).selectExpr("id DIV 400 AS key")
    )
    assert (
        skew.is_small_input(materialized_df)
        and skew.find_hot_keys(materialized_df, ["key"]).count() == 1500
    )


@pytest.mark.usefixtures("sampling")
def test_salting_distributes_null_keys(spark):
    with session_settings(
        spark, {**SHUFFLE_JOINS, "spark.sql.adaptive.enabled": "false"}
    ):
        sizes = get_partition_sizes(
            salted_join(
                create_skewed_df(spark, "NULL"), create_lookup_df(spark), "key"
            ).fillna(0)
        )
    assert sum(sizes) == ROWS
    assert max(sizes) < ROWS / 8


@pytest.mark.usefixtures("sampling")
def test_aggregated_side_is_not_reshuffled_without_hot_keys(spark):
    aggregated_df = create_lookup_df(spark).groupBy(expr("key % 100 AS key")).count()
    with session_settings(spark, SHUFFLE_JOINS):
        assert (
            executed_plan(
                salted_join(create_lookup_df(spark), aggregated_df, "key")
            ).count("Exchange")
            == 2
        )


def test_aqe_splits_skewed_join_with_aggregated_side(spark):
    df = spark.range(ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(STRING(id)) AS payload"
    )
    aggregated_df = (
        create_lookup_df(spark).groupBy("key").agg(F.max("value").alias("value"))
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, {**SHUFFLE_JOINS, **thresholds}):
        totals_df = (
            skew_join(df, aggregated_df, "key")
            .groupBy("key")
            .agg(F.max("payload"), F.sum("value"))
        )
        totals_df.collect()
    assert "skew=true" in executed_plan(totals_df)


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = executed_plan(
        deduplicate_by_key(
            create_skewed_df(spark).withColumn("value", rand()), "key", ["value"]
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_bulk_order_avoids_pair_explosion(spark):
    bulk_order_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    baskets = Baskets(
        bulk_order_df.union(spark.range(6).selectExpr("id DIV 2", "id")),
        "basket",
        "item",
    )
    assert_rows(
        baskets.pairs().select("a", "b", "shared"), [(0, 1, 2), (2, 3, 2), (4, 5, 2)]
    )
    assert_rows(
        baskets.partner_counts().groupBy("n_partners").count(), [(199_999, 200_000)]
    )


def test_identical_bulk_orders_avoid_pair_explosion(spark, tmp_path):
    n = 100_000
    data_dir = write_exports(
        tmp_path,
        {"raw_order_items": [(order, 1, f"p{k}") for order in "ab" for k in range(n)]},
    )
    assert_rows(
        product_families(spark, data_dir).groupBy("family_id", "family_size").count(),
        [("p0", n, n)],
    )
    assert_rows(
        product_copurchase_rank(spark, data_dir)
        .groupBy("n_neighbours", "score")
        .count(),
        [(n - 1, 1 / n, n)],
    )


def test_page_rank_iteration_shuffle_is_linear_in_basket_items(spark):
    n = 6000
    items_df = spark.range(n).selectExpr(
        "id DIV 12 AS basket", "pmod(xxhash64(id), 500) AS item"
    )
    baskets = Baskets(items_df, "basket", "item")

    def count_shuffle_records(iterations):
        return total_shuffle_metric(
            lambda: basket_page_rank(baskets, iterations, 0.85), "shuffleRecordsWritten"
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffle_records(4) - count_shuffle_records(3) < 2.5 * n


def test_partner_counts_do_not_shuffle_item_names_per_pair(spark):
    n_baskets, size, name_bytes = 20, 50, 128
    items_df = spark.range(n_baskets * size).selectExpr(
        f"id DIV {size} AS basket", "sha2(STRING(id), 512) AS item"
    )
    single_item_baskets_df = items_df.selectExpr("xxhash64(item)", "item")
    _, baskets = deduplicate_basket_items(
        items_df.union(single_item_baskets_df), "basket", "item"
    )
    assert (
        total_shuffle_metric(baskets.partner_counts, "dataSize")
        < n_baskets * size**2 * name_bytes
    )


def test_hot_order_id_on_both_join_sides_is_checked_without_building_fact_table(
    spark, tmp_path
):
    n, day = 100_000, at("2024-05-01")
    tables = {
        "raw_orders": [("o", "c", None, day)] * (n - 1)
        + [("o", "stranger", None, day)],
        "raw_order_items": [("o", None, "p", "s")] * (n - 1)
        + [("o", None, "unlisted", "s")],
        "raw_order_payments": [("o", 1, None, None, -1.0)] * n,
        **{
            f"raw_{table}": [(table[0],)]
            for table in ("customers", "products", "sellers")
        },
    }
    data_dir = write_exports(tmp_path, tables)
    assert_rows(
        quality_report(spark, data_dir)
        .filter("failures > 0")
        .select("column_name", "failures"),
        [
            *[
                ("order_id", 1),
                ("order_id,payment_sequential", 1),
                ("product_id", n),
                ("customer_id", n),
            ],
            *[("order_item_id", n * n), ("payment_value", n * n)],
        ],
    )
    orphans_df = check_relationships(spark, data_dir).groupBy("missing_value").count()
    assert_rows(orphans_df, [("stranger", n), ("unlisted", n)])
    expected_top_products = [
        (day.date(), 1, n * n, "p", n * (n - 1)),
        (day.date(), 2, n * n, "unlisted", n),
    ]
    assert_rows(approx_top_products_monthly(spark, data_dir), expected_top_products)


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    keys_df = skew.select_keys_with_join_hint(
        create_lookup_df(spark).filter("key < 10"), "key"
    )
    assert join in executed_plan(
        skew_join(create_lookup_df(spark), keys_df, "key", "left_semi")
    )


def test_small_batch_does_not_shuffle_all_orders_or_stream_history(spark, tmp_path):
    orders_df = create_df(spark, [(f"o{n}",) for n in range(5000)], FEEDS["orders"].ddl)
    fact = StreamedPaymentFact(spark, str(tmp_path))
    payment_df = create_df(spark, [("o1",)], FEEDS["order_payments"].ddl).selectExpr(
        "*", "true AS is_payment"
    )
    batch_df = union_all(
        [payment_df, orders_df.selectExpr(*ORDER_DATE_COLUMNS, "false AS is_payment")]
    )
    fact.add_batch(batch_df, 0)
    fact.add_batch(batch_df.filter("is_payment"), 1)
    with session_settings(spark, SHUFFLE_JOINS):
        assert count_shuffled_rows(fact.related_rows(1)) == 0
        assert (
            count_shuffled_rows(
                compute_batch_sales(
                    create_df(spark, [("o1",)], FEEDS["order_items"].ddl),
                    build_order_date_lookup(orders_df),
                )
            )
            < 9
        )


def test_payment_fact_prunes_orders_to_two_columns(spark, odd_dir):
    plan = executed_plan(Warehouse.at(spark, odd_dir)["fct_pagamentos"])
    assert (
        "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>"
        in plan
    )


def test_fact_table_check_pushes_filter_below_join(spark, odd_dir):
    assert re.search(
        r"DataFilters: \[\(\(price#\d+ < 0",
        executed_plan(check_accepted_range(spark, odd_dir)),
    )
