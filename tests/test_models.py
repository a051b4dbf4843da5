"""Tests for staging views, marts and their column functions against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from starmart.functions.dates import hours_between
from starmart.functions.geo import haversine_km
from starmart.functions.numbers import to_cents
from starmart.functions.text import fold_spelling, words
from starmart.models import marts, queries, staging
from starmart.models.warehouse import Warehouse
from starmart.reports.payments import order_rollup
from starmart.sources.feeds import FEEDS
from tests.helpers import assert_rows, at, create_df, select
from tests.marketplace import write_exports


def order(order_id, *timestamps):
    purchased, delivered, estimated = (ts and at(ts) for ts in timestamps)
    return order_id, "c1", "delivered", purchased, None, None, delivered, estimated


TABLES = {
    "raw_orders": [
        order("overnight", "2020-02-27 23:59", "2020-02-28 00:01", "2020-03-05"),
        order("at_noon", "2020-02-27 10:00", "2020-03-05 12:00", "2020-03-05"),
        order("on_the_dot", "2020-02-28 10:00", "2020-03-05", "2020-03-05"),
        order("under_way", "2020-03-02 10:00", None, "2020-03-09"),
        order("day_before", "2020-03-02 10:00", "2020-03-01 10:00", "2020-03-09"),
        order("unpromised", "2020-03-02 10:00", "2020-03-02 08:00", None),
    ],
    "raw_order_items": [
        ("at_noon", 1, "p1", "s1", None, 57.5, 2.5),
        ("at_noon", 2, "p1", "s1", None, 40.0, 0.0),
        ("unknown", 1, "p1", "s1", None, 10.0, None),
    ],
    "raw_order_payments": [
        ("at_noon", 1, "voucher", 1, 70.0),
        ("at_noon", 2, "voucher", 1, 30.0),
        (None, 1),
    ],
    "raw_order_reviews": [("r", "o", score) for score in (0, 2, 3, None)],
    "raw_products": [
        ("translated", "casa"),
        ("untranslated", "Casa"),
        ("twice", "pets"),
        ("bare", None),
    ],
    "raw_product_category_translation": [
        ("casa", "home"),
        ("pets", "animals"),
        ("pets", None),
        (None, "nothing"),
    ],
    "raw_geolocation": [
        *[(1, -10.0, -40.0, "a", "X")] * 3,
        *[(1, -20.0, -50.0, "b", "X"), (1, -30.0, -60.0, "b", "Y")],
        *[
            (2, 1.0, None, None, "Z"),
            (2, 2.0, None, None, None),
            (2, None, None, "z", "Y"),
        ],
        (None, 5.0, 6.0, "c", "X"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return Warehouse.at(spark, data_dir)


def test_delivery_days_use_calendar_days_and_late_flag_uses_timestamps(warehouse):
    assert_rows(
        warehouse["stg_orders"].select("order_id", "delivery_days", "is_late_delivery"),
        [
            ("overnight", 1, False),
            ("at_noon", 7, True),
            ("on_the_dot", 6, False),
            ("under_way", None, False),
            ("day_before", -1, False),
            ("unpromised", 0, False),
        ],
    )


def test_null_review_score_is_not_flagged_negative(warehouse):
    flags_df = warehouse["stg_order_reviews"].select(
        "review_score", "is_negative_review"
    )
    assert_rows(flags_df, [(0, True), (2, True), (3, False), (None, False)])


def test_orphan_item_is_retained_with_null_order_attributes(warehouse):
    orphan_df = warehouse["fct_pedidos"].filter("order_id = 'unknown'")
    assert_rows(
        orphan_df,
        [
            (
                "unknown",
                1,
                "p1",
                "s1",
                *[None] * len(marts.ORDER_ATTRIBUTES),
                10.0,
                None,
                None,
            )
        ],
    )


def test_order_rollup_avoids_join_fan_out(spark, data_dir):
    assert_rows(
        order_rollup(spark, data_dir),
        [("at_noon", 2, 100.0, 2, 100.0), ("unknown", 1, None, 0, None)],
    )


def test_english_category_name_falls_back_to_original(warehouse):
    assert_rows(
        warehouse["dim_produtos"].select("product_id", "product_category_name_english"),
        [
            ("translated", "home"),
            ("untranslated", "Casa"),
            ("twice", "animals"),
            ("twice", "pets"),
            ("bare", None),
        ],
    )


def test_date_dimension_has_no_gaps(warehouse):
    assert_rows(
        warehouse["dim_data"],
        [
            (date(2020, 2, 27), 2020, 2, 27, 1, 5, "February", "Thursday", False),
            (date(2020, 2, 28), 2020, 2, 28, 1, 6, "February", "Friday", False),
            (date(2020, 2, 29), 2020, 2, 29, 1, 7, "February", "Saturday", True),
            (date(2020, 3, 1), 2020, 3, 1, 1, 1, "March", "Sunday", True),
            (date(2020, 3, 2), 2020, 3, 2, 1, 2, "March", "Monday", False),
        ],
    )


def test_geolocation_deduplicates_points_and_breaks_mode_ties_nulls_last(warehouse):
    expected = [
        (1, -20.0, -50.0, "b", "X"),
        (2, 1.5, None, None, "Y"),
        (None, 5.0, 6.0, "c", "X"),
    ]
    assert_rows(warehouse["dim_geolocalizacao"], expected)


@pytest.mark.parametrize("feed", FEEDS)
def test_staging_ignores_extra_columns_and_fails_on_missing_columns(spark, feed):
    build_view = staging.STAGING_VIEWS[f"stg_{feed}"]
    raw_df = create_df(spark, [], f"surprise string, {FEEDS[feed].ddl}")
    assert "surprise" not in build_view(raw_df).columns
    with pytest.raises(AnalysisException):
        build_view(raw_df.drop(FEEDS[feed].names[-1]))


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_staging_view_profile_has_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    profile_df = queries.staging_views(spark, data_dir)
    expected = []
    for view in staging.STAGING_VIEWS:
        assert spark.catalog.getTable(view).isTemporary
        count_queries = [
            f"SELECT '{view}', '{name}', {n}, count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {view}"
            for n, name in enumerate(spark.table(view).columns, start=1)
        ]
        expected += select(data_dir, " UNION ALL ".join(count_queries), view)
    assert_rows(profile_df, expected)


def test_to_cents_rounds_half_away_from_zero_and_maps_null_and_non_finite_to_zero(
    spark,
):
    cases = [
        (0.125, 13),
        (-0.125, -13),
        (19.99, 1999),
        (None, 0),
        (math.nan, 0),
        (-math.inf, 0),
    ]
    cases += [
        (1.005, 101),
        (-1.005, -101),
        (0.285, 29),
        (10.075, 1008),
        (2.675, 268),
        (0.004999, 0),
        (1e-05, 0),
    ]
    amounts_df = create_df(spark, cases, "amount double")
    assert_rows(amounts_df.select("amount", to_cents("amount")), cases)


def test_hours_between_is_signed_and_ignores_dst(spark):
    df = create_df(
        spark,
        [(at("2024-09-29 12:00"), at("2024-09-28 11:30"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows(df.select(hours_between("a", "b")), [(-24.5,)])


def test_haversine_km_handles_identical_antipodal_and_null_points(spark):
    df = create_df(
        spark,
        [(10, 20, 10, 20), (0, 0, 0, 180), (0, None, 0, 0)],
        "a double, b double, c double, d double",
    )
    assert_rows(df.select(haversine_km(*"abcd")), [(0.0,), (6371 * math.pi,), (None,)])


def test_text_normalization_handles_composed_and_decomposed_unicode(spark):
    df = create_df(
        spark, [(" SÃO Açu ",), ("sa\u0303o ac\u0327u",), ("Sao Acu",)], "text string"
    )
    assert {
        (row[0], *row[1])
        for row in df.select(fold_spelling("text"), words("text")).collect()
    } == {("sao acu", "sao", "acu")}
