"""Test history tables, audits and reports against hand-computed results on a small dataset with deliberate errors."""

import math
from datetime import date
from functools import partial

import pytest

from starmart.catalog import get_named_queries
from starmart.session import run_concurrently
from tests.helpers import assert_rows, at
from tests.marketplace import write_exports

JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
DAY_4, DAY_5, DAY_7 = (at(f"2024-12-0{day} 03:00") for day in (4, 5, 7))
KM_PER_DEGREE = 6371 * math.pi / 180


def parse_timestamps(*values):
    return (value and at(f"2024-{value}") for value in values)


def make_extract_rows(extracted_at, *orders):
    return [(*order, *[None] * (8 - len(order)), extracted_at) for order in orders]


def delivered(arrived_at, feed, csv_text, file_no=1):
    return [
        (arrived_at, feed, file_no, line_no, line)
        for line_no, line in enumerate(csv_text.split("\n"), start=1)
    ]


# One order is delivered late, one is duplicated, and one has no items and an invalid timeline.
LATE_ORDER = (
    "late",
    "c1",
    "delivered",
    *parse_timestamps(
        "01-30 10:00", "01-30 12:00", "02-02 12:00", "02-10 12:00", "02-05"
    ),
)
DUPLICATED_ORDER = (
    "twice",
    "c2",
    "shipped",
    *parse_timestamps("02-01 08:00", "02-01 09:00", "02-02 09:00", None, "02-20"),
)
INVALID_TIMELINE_ORDER = (
    "muddled",
    "c3",
    "delivered",
    *parse_timestamps("02-01 08:00", "02-01 07:00", None, None, None),
)

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
PRODUCT_HEADER = "product_id,product_weight_g,product_photos_qty"

TABLES = {
    "raw_orders": [
        LATE_ORDER,
        DUPLICATED_ORDER,
        DUPLICATED_ORDER,
        INVALID_TIMELINE_ORDER,
    ],
    "raw_customers": [
        ("c1", "ana", 1, " SAO BENTO", "sp"),
        ("c2", "ana", 1, "vila", "RJ"),
        ("c3", "bia", 9),
    ],
    "raw_sellers": [("s1", 1, "vila", "SP"), ("s2", None, "x", "MG")],
    "raw_products": [("p1", "casa", 1, 1, 1, 500.0), ("p1", "pets"), ("p2", "jogos")],
    "raw_product_category_translation": [("casa", "home")],
    "raw_order_items": [
        ("late", 1, "p1", "s1", at("2024-02-01"), 10.0, 1.0),
        ("late", 2, "p2", "s2", at("2024-12-06"), 20.0, 2.0),
        ("twice", 1, "p1", "s1", DAY_4, 100.0, 0.0),
        ("unknown", 1, "p2", "s2", None, 1.005, None),
    ],
    "raw_order_payments": [
        ("late", 1, "card", 3, 34.0),
        ("twice", 1, "card", 0, 99.99),
        ("stray", 1, None, 1, 5.0),
    ],
    "raw_order_reviews": [
        ("r1", "late", 1, None, " "),
        ("r2", "late", 4),
        ("r3", "unknown", 5),
        ("r4", "twice", None),
    ],
    "raw_geolocation": [
        *[(1, 10.0, 0.0, city, "SP") for city in ("são bento", "z", "zz", "zzz")],
        *[
            (1, *coords, "são bento", "SP")
            for coords in ((11.0, 0.0), (0.0, 10.0), (91.0, 0.0), (None, 0.0))
        ],
    ],
    "order_extracts": [
        *make_extract_rows(
            DAY_4, ("late", "c1", "shipped"), ("twice", "c2", "shipped")
        ),
        *make_extract_rows(
            DAY_5,
            ("late", "c1", "delivered"),
            ("twice", "c2", "lost"),
            ("twice", "c2", "found"),
        ),
        *make_extract_rows(
            DAY_7,
            ("late", "c1", "shipped"),
            (*DUPLICATED_ORDER[:-1], None),
            ("new", None, None),
        ),
    ],
    "landing_lines": [
        *delivered(DAY_4, "sellers", f"{SELLER_HEADER}\na,1,x,SP\n" + "b,1,,SP\n" * 10),
        *delivered(
            DAY_5,
            "sellers",
            'seller_zip_code_prefix,seller_id,note,seller_state\n01,"b",n,SP\n2,c,n,SP',
        ),
        *delivered(
            DAY_5, "sellers", f'{SELLER_HEADER}\na,one,x,SP\na\n"a,1,x,SP\na', file_no=2
        ),
        *delivered(DAY_4, "products", f"{PRODUCT_HEADER}\np,1.5,1\nq,2,1"),
        *delivered(DAY_5, "products", f"{PRODUCT_HEADER}\np,9,9" + "\nbroken" * 201),
        *delivered(DAY_7, "products", f"{PRODUCT_HEADER}\np,3,2\nq,2.0,2"),
    ],
}

# Maps each query name to (SQL pipe operators applied to its result, expected rows).
EXAMPLES = {
    "scd2_apply": (
        "SELECT order_id, action, versions, order_status, order_estimated_delivery_date",
        [
            *[
                ("late", "changed", 2, "shipped", None),
                ("twice", "untracked", 1, "shipped", DUPLICATED_ORDER[-1]),
            ],
            *[
                ("muddled", "absent", 1, "delivered", None),
                ("new", "inserted", 1, None, None),
            ],
        ],
    ),
    "snapshot_restart": (
        "SELECT *",
        [
            (DAY_4, 2, 0, 2, 0, 0, 0, 2),
            (DAY_5, 3, 2, 0, 1, 0, 1, 3),
            (DAY_7, 3, 0, 1, 1, 1, 0, 5),
        ],
    ),
    "product_history": (
        "DROP product_category_name",
        [
            ("p", 1.5, 1, DAY_4, DAY_7),
            ("p", 3.0, 2, DAY_7, None),
            ("q", 2.0, 1, DAY_4, None),
        ],
    ),
    "status_transitions": (
        "SELECT *",
        [
            ("shipped", "delivered", 1, 1, 24.0, 24.0),
            ("delivered", "shipped", 1, 1, 48.0, 48.0),
        ],
    ),
    "status_backlog_daily": (
        "SET date_day = day(date_day)",
        [
            *[
                (4, "shipped", 2, 2),
                (5, "shipped", 1, 0),
                (5, "delivered", 1, 1),
                (6, "shipped", 1, 0),
            ],
            *[(6, "delivered", 1, 0), (7, "shipped", 2, 1), (7, None, 1, 1)],
        ],
    ),
    "items_status_at_deadline": (
        "DROP seller_id, shipping_limit_date",
        [
            ("late", 1, None, None),
            ("late", 2, "delivered", DAY_5),
            ("twice", 1, "shipped", DAY_4),
        ],
    ),
    "address_audit": (
        "SELECT party_id, expected_city, issue",
        [
            *[("c2", "são bento", "state_differs"), ("c3", None, "unknown_prefix")],
            *[("s1", "são bento", "city_differs"), ("s2", None, "no_prefix")],
        ],
    ),
    "fanout_audit": (
        "SELECT *",
        [
            ("fct_pedidos", 4, 5, 1, 1, 100.0),
            ("fct_pagamentos", 3, 4, 1, 1, 99.99),
            ("dim_produtos", 3, 3, 2, 0, None),
        ],
    ),
    "check_order_timeline": (
        "DROP order_status",
        [
            ("muddled", "approved_before_purchase"),
            ("muddled", "delivered_without_date"),
        ],
    ),
    "check_order_coverage": (
        "SELECT *",
        [
            *[
                ("unknown", "items_without_order", 1),
                ("unknown", "reviews_without_order", 1),
            ],
            *[
                ("muddled", "order_without_items", 1),
                ("muddled", "order_without_payments", 1),
            ],
            ("stray", "payments_without_order", 1),
        ],
    ),
    "check_relationships": (
        "SELECT *",
        [("fct_pagamentos", "order_id", "stray", 1, "stray")],
    ),
    "check_accepted_values": (
        "SELECT *",
        [("stg_order_payments", "payment_type", "card", 2)],
    ),
    "load_report": (
        "WHERE day(arrived_at) = 5 |> DROP arrived_at",
        [
            *[
                ("sellers", 1, 2, 0, "ok", None),
                ("sellers", 2, 0, 4, "warning", "2:type,3:fields,4:quote"),
            ],
            ("products", 1, 1, 201, "failed", "3:fields,4:fields,5:fields"),
        ],
    ),
    "reload_diff": (
        "SELECT *",
        [
            *[("sellers", DAY_4, None, 0, 11, 0), ("sellers", DAY_5, DAY_4, 1, 1, 10)],
            *[("products", DAY_4, None, 0, 2, 0), ("products", DAY_7, DAY_4, 0, 2, 2)],
        ],
    ),
    "csv_header_drift": (
        "WHERE feed = 'sellers' AND file_no = 1 |> DROP feed, file_no",
        [(DAY_4, None, None, False, False), (DAY_5, "seller_city", "note", True, True)],
    ),
    "csv_null_drift": (
        "WHERE drifted",
        [("sellers", "seller_city", DAY_5, 2, 1.0, 10 / 11, True)],
    ),
    "star_join": (
        "SELECT order_id, customer_state, product_category_name_english, product_weight_g, seller_state, month",
        [
            *[
                ("late", "sp", "home", 500.0, "SP", 1),
                ("late", "sp", "jogos", None, "MG", 1),
            ],
            *[("twice", "RJ", "home", 500.0, "SP", 2)] * 2,
            ("unknown", None, "jogos", None, "MG", None),
        ],
    ),
    "sales_subtotals": (
        "WHERE period_level != 'year' AND (all_states OR period_level = 'all') |> DROP all_states",
        [
            *[
                ("month", JANUARY, None, 2, 1, 33.0),
                ("month", FEBRUARY, None, 2, 1, 200.0),
            ],
            *[("month", None, None, 1, 1, 0.0), ("quarter", None, None, 1, 1, 0.0)],
            *[
                ("quarter", JANUARY, None, 4, 2, 233.0),
                ("all", None, None, 5, 3, 233.0),
            ],
            *[
                ("all", None, "sp", 2, 1, 33.0),
                ("all", None, "RJ", 2, 1, 200.0),
                ("all", None, None, 1, 1, 0.0),
            ],
        ],
    ),
    "monthly_category_revenue": (
        "SELECT *",
        [
            *[(2024, 1, "home", 1, 1, 11.0, 1), (2024, 1, "jogos", 1, 1, 22.0, 1)],
            *[(2024, 2, "home", 2, 1, 200.0, 0), (None, None, "jogos", 1, 1, 0.0, 0)],
        ],
    ),
    "daily_sales_calendar": (
        "DROP is_weekend",
        [
            (JAN_30, 2, 1, 33.0, 33.0, 33.0),
            (JAN_31, 0, 0, 0.0, 33.0, 33.0),
            (FEB_1, 2, 1, 200.0, 233.0, 200.0),
        ],
    ),
    "top_products_per_category": (
        "SELECT *",
        [("home", 1, "p1", 2, 11_000), ("jogos", 1, "p2", 2, 2101)],
    ),
    "seller_sales_abc": (
        "SELECT *",
        [("s1", 11_000, 1, 11_000, "A"), ("s2", 2101, 2, 13_101, "B")],
    ),
    "seller_scorecard": (
        "SELECT *",
        [("s1", 2, 2, 111.0, 1, 1, 1, 2, 2.5), ("s2", 2, 2, 22.0, 0, 1, 1, 3, 10 / 3)],
    ),
    "payment_reconciliation": (
        "SELECT *",
        [
            *[
                ("late", 3300, 3400, 100, "overpaid"),
                ("unknown", 101, 0, -101, "no_payments"),
            ],
            ("stray", 0, 500, 500, "no_items"),
        ],
    ),
    "payment_allocation_to_sellers": (
        "SELECT *",
        [
            *[("late", "s1", 1100, 1133), ("late", "s2", 2200, 2267)],
            *[("twice", "s1", 10_000, 9999), ("unknown", "s2", 101, 0)],
        ],
    ),
    "payment_mix_monthly": (
        "DROP value_share",
        [
            (JANUARY, "card", 1, 1, 34.0, 3.0),
            (FEBRUARY, "card", 2, 1, 199.98, 0.0),
            (None, None, 1, 1, 5.0, 1.0),
        ],
    ),
    "installment_receivables": (
        "SELECT *",
        [
            ("card", JANUARY, 1, 1134, 2266),
            ("card", FEBRUARY, 3, 1133 + 2 * 9999, 1133),
            ("card", MARCH, 1, 1133, 0),
        ],
    ),
    "buyer_rfm": (
        "SELECT *",
        [("ana", 307, 2, 13_399, 1, 3, 3), ("bia", 307, 1, 0, 1, 1, 1)],
    ),
    "buyer_cohort_retention": (
        "SELECT *",
        [
            (JANUARY, 0, 1, 1, 1, 1.0),
            (JANUARY, 1, 1, 1, 1, 1.0),
            (FEBRUARY, 0, 1, 1, 1, 1.0),
        ],
    ),
    "fulfilment_funnel": (
        "SELECT *",
        [
            (JANUARY, 1, 1, 1, 1, 2.0, 72.0, 192.0),
            (FEBRUARY, 2, 2, 1, 0, 1.0, 24.0, None),
        ],
    ),
    "review_score_by_delay": (
        "SELECT *",
        [
            ("late_4_7", 2, 2.5, 1, 1),
            ("no_order", 1, 5.0, 0, 0),
            ("not_delivered", 1, None, 0, 0),
        ],
    ),
    "route_delivery_performance": (
        "SELECT *",
        [(state, "sp", 1, 11.0, 11, 11, 1.0) for state in ("SP", "MG")],
    ),
    "geolocation_outliers": (
        "SELECT geolocation_lat, distance_km, issue",
        [
            *[(11.0, KM_PER_DEGREE, "far"), (91.0, None, "invalid")],
            (0.0, 6371 * math.acos(math.cos(math.radians(10)) ** 2), "swapped"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_exports(tmp_path_factory.mktemp("worked"), TABLES)
    queries = get_named_queries()

    def run_example(name):
        result_df = queries[name](spark, data_dir)
        return (
            name,
            spark.sql(
                f"FROM {{result}} |> {EXAMPLES[name][0]}", result=result_df
            ).collect(),
        )

    return dict(
        run_concurrently(spark, (partial(run_example, name) for name in EXAMPLES))
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_rows(results[name], EXAMPLES[name][1])


def test_installment_schedule_is_capped_at_max_date(spark, tmp_path):
    tables = {
        "raw_orders": [LATE_ORDER],
        "raw_order_payments": [("late", 1, None, 10**12, -2e10)],
    }
    receivables_df = get_named_queries()["installment_receivables"](
        spark, write_exports(tmp_path, tables)
    )
    n_months = (9999 - 2023) * 12
    summary_df = receivables_df.selectExpr(
        "count(*)", "max(due_month)", "min(due_cents)", "max(outstanding_cents)"
    )
    assert_rows(
        summary_df, [(n_months, date(9999, 12, 1), -2, -2 * (10**12 - n_months))]
    )
