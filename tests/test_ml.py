"""Tests for ML models: holdout accuracy, prediction coverage on edge cases, and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import pytest

from starmart.ml import categories, delivery, forecast, recommendations, reviews
from starmart.session import session_settings
from tests.brute_force import area_under_roc
from tests.helpers import assert_rows, at, create_df, select, total_shuffle_metric
from tests.marketplace import read_exports, write_exports

CUTOFF = at("2024-09-01")
FORECAST_START = at("2024-10-01")

PURCHASES = """
    SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '2024-09-01'
    FROM buyer_orders JOIN raw_order_items USING (order_id) WHERE product_id IS NOT NULL
"""

# Maps each model to a query for its labeled holdout rows and the upper bound of its predictions.
SCORED_ROWS = {
    delivery.late_delivery_model: (
        """SELECT order_id, is_late_delivery FROM least_orders WHERE order_purchase_timestamp >= '2024-09-01'
            AND delivery_days IS NOT NULL AND order_estimated_delivery_date IS NOT NULL""",
        1,
    ),
    delivery.delivery_days_model: (
        """SELECT order_id, delivery_days FROM least_orders
            WHERE order_purchase_timestamp >= '2024-09-01' AND delivery_days >= 0""",
        365,
    ),
    reviews.negative_review_model: (
        """SELECT review_id, order_id, review_score <= 2 FROM raw_order_reviews
            WHERE review_creation_date >= '2024-09-01' AND review_score IS NOT NULL AND review_comment_message != ''""",
        1,
    ),
    forecast.daily_orders_forecast: (
        """SELECT customer_state, day::DATE, count(*) FILTER (order_purchase_timestamp::DATE = day)
            FROM least_orders LEFT JOIN least_customers USING (customer_id),
                generate_series(DATE '2024-10-01', DATE '2024-10-28', INTERVAL 1 DAY) days (day)
            GROUP BY ALL HAVING min(order_purchase_timestamp) < '2024-10-01'""",
        100,
    ),
}


def copy_exports_with_change(data_dir, output_dir, table, transform):
    """Copy the exports to ``output_dir``, applying ``transform`` to each row of ``table``."""
    tables = read_exports(data_dir)
    return write_exports(
        output_dir, {**tables, table: [transform(row) for row in tables[table]]}
    )


def purchases(data_dir):
    """Return the products each buyer purchased, split at the cutoff into training and holdout sets."""
    training = defaultdict(set)
    holdout = defaultdict(set)
    for buyer, product, is_training in select(data_dir, PURCHASES, "buyer_orders"):
        (training if is_training else holdout)[buyer].add(product)
    return training, holdout


@pytest.mark.parametrize("model", SCORED_ROWS)
def test_scores_every_holdout_row_in_edge_case_data(spark, odd_dir, model):
    query, upper_bound = SCORED_ROWS[model]
    rows = model(spark, odd_dir).collect()
    assert_rows(
        (row[:-1] for row in rows),
        select(odd_dir, query, "least_orders", "least_customers"),
    )
    assert rows and all(0 <= row[-1] <= upper_bound for row in rows)


@pytest.mark.parametrize(
    "model", [delivery.late_delivery_model, delivery.delivery_days_model]
)
@pytest.mark.parametrize("n_training", [0, 1])
def test_delivery_models_handle_zero_or_one_training_row(
    spark, tmp_path, model, n_training
):
    days = [CUTOFF, at("2024-08-01")][: n_training + 1]
    orders = [
        (f"o{n}", None, None, day, None, None, day, day + timedelta(days=9))
        for n, day in enumerate(days)
    ]
    ((order_id, _, prediction),) = model(
        spark, write_exports(tmp_path, {"raw_orders": orders})
    ).collect()
    assert order_id == "o0" and 0 <= prediction < math.inf


def test_late_delivery_model_meets_auc_threshold(spark, large_sample_dir):
    scored_df = delivery.late_delivery_model(spark, large_sample_dir).drop("order_id")
    assert area_under_roc(scored_df.collect()) >= 0.70


def test_delivery_days_model_beats_median_baseline(spark, large_sample_dir):
    training_query = """
        SELECT delivery_days FROM least_orders WHERE order_purchase_timestamp < '2024-09-01' AND delivery_days >= 0
    """
    median_days = median(
        days for (days,) in select(large_sample_dir, training_query, "least_orders")
    )
    rows = delivery.delivery_days_model(spark, large_sample_dir).collect()
    assert fmean(abs(days - predicted) for _, days, predicted in rows) <= 0.93 * fmean(
        abs(days - median_days) for _, days, _ in rows
    )


@pytest.mark.parametrize(
    "model", [delivery.late_delivery_model, delivery.delivery_days_model]
)
def test_post_purchase_events_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model
):
    def delay_order(order):
        if (
            order[3] is None
            or order[3] < CUTOFF
            or order[6] is None
            or order[6] < order[3]
        ):
            return order
        return (
            *order[:4],
            *(ts and ts + timedelta(days=30) for ts in order[4:7]),
            *order[7:],
        )

    delayed_dir = copy_exports_with_change(
        sample_dir, tmp_path, "raw_orders", delay_order
    )
    assert_rows(
        *(
            [(row[0], row[2]) for row in model(spark, path).collect()]
            for path in (delayed_dir, sample_dir)
        )
    )


def test_slow_second_seller_increases_predicted_delivery_days(spark, tmp_path):
    def make_order(order_id, day, days):
        return (
            order_id,
            None,
            None,
            day,
            None,
            None,
            day + timedelta(days=days),
            day + timedelta(days=15),
        )

    sellers = {
        f"o{n}": [["fast"], ["slow"], ["fast", "slow"], ["fast", "brisk"]][n % 4]
        for n in range(200)
    }
    orders = [
        make_order(order_id, at("2024-08-01"), 20 if "slow" in ids else 3)
        for order_id, ids in sellers.items()
    ]
    holdout = {"quick": ["fast", "brisk"], "held_up": ["fast", "slow"]}
    tables = {
        "raw_orders": orders
        + [make_order(order_id, CUTOFF, 5) for order_id in holdout],
        "raw_order_items": [
            (key, 1, "p", seller)
            for key, ids in (sellers | holdout).items()
            for seller in ids
        ],
    }
    predictions = (
        delivery.delivery_days_model(spark, write_exports(tmp_path, tables))
        .drop("delivery_days")
        .collect()
    )
    assert dict(predictions) == pytest.approx({"quick": 3, "held_up": 20}, rel=0.15)


def test_negative_review_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = reviews.negative_review_model(spark, sample_dir).collect()
    assert area_under_roc([row[2:] for row in scored]) >= 0.85

    def relabel(review):
        return (
            (*review[:2], review[2] and 5, *review[3:])
            if review[5] and review[5] >= CUTOFF
            else review
        )

    rescored_df = reviews.negative_review_model(
        spark,
        copy_exports_with_change(sample_dir, tmp_path, "raw_order_reviews", relabel),
    )
    assert_rows(
        rescored_df.drop("is_negative_review"), [(*row[:2], row[3]) for row in scored]
    )


def test_complaint_topics_are_detected_anywhere_in_text(spark, tmp_path):
    # The reviews are synthetic.
    prefix = "Comprei ontem. "
    texts_by_topic = {
        "a caixa veio rasgada": ["A caixa veio rasgada!"] * 5
        + [prefix * 2000 + "a CAIXA veio rasgada"],
        "ninguém responde": [prefix + "Ninguém responde."] * 4 + ["ninguem responde"],
        reviews.OTHER_COMPLAINT: [prefix + "cor estranha"],
        reviews.NO_TEXT: [None, " "],
    }
    negative = [
        (topic, None, 1, None, text)
        for topic, texts in texts_by_topic.items()
        for text in texts
    ]
    positive = [("praise", None, 5, None, prefix + "tudo certo")] * 30
    topics_df = reviews.review_complaint_topics(
        spark, write_exports(tmp_path, {"raw_order_reviews": negative + positive})
    )
    expected = [(topic, topic, len(texts_by_topic[topic])) for topic, *_ in negative]
    assert_rows(topics_df.select("review_id", "topic", "topic_reviews"), expected)


def test_rare_complaint_topic_is_detected_in_imbalanced_data(spark, tmp_path):
    # The reviews are synthetic.
    negative = [("torn", None, 1, None, "caixa rasgada")] * 20 + [
        ("other", None, 1, None, "veio frio")
    ] * 40
    unrelated = [("other", None, 1, None, "demorou demais")] * (100 * len(negative))
    positive = [("praise", None, 5, None, "tudo certo")] * 10_000
    data_dir = write_exports(
        tmp_path, {"raw_order_reviews": negative + unrelated + positive}
    )
    topics_df = reviews.review_complaint_topics(spark, data_dir).filter(
        "review_id = 'torn'"
    )
    assert_rows(
        topics_df.select("topic", "topic_reviews").distinct(), [("caixa rasgada", 20)]
    )


def test_assigns_one_topic_per_negative_review_in_edge_case_data(spark, odd_dir):
    rows = reviews.review_complaint_topics(spark, odd_dir).collect()
    negative_query = "SELECT review_id, order_id, review_score FROM raw_order_reviews WHERE review_score <= 2"
    assert_rows((row[:3] for row in rows), select(odd_dir, negative_query))
    assert {row[3:] for row in rows} == set(
        Counter(row.topic for row in rows if row.topic).items()
    )


def test_category_model_doubles_majority_class_accuracy(spark, large_sample_dir):
    rows = (
        categories.product_category_model(spark, large_sample_dir)
        .dropna(subset=categories.CATEGORY)
        .collect()
    )
    majority_count = Counter(category for _, category, _ in rows).most_common(1)[0][1]
    assert (
        sum(category == predicted for _, category, predicted in rows)
        >= 2 * majority_count
    )


def test_category_predictions_are_independent_of_holdout_labels_and_page_size(
    spark, odd_dir, tmp_path, monkeypatch
):
    def relabel(product):
        is_holdout = (
            product[0]
            and product[0].endswith(categories.HOLDOUT_ID_SUFFIXES)
            and product[1]
        )
        return (
            (product[0], f"secret {product[1]}", *product[2:])
            if is_holdout
            else product
        )

    predictions = (
        categories.product_category_model(spark, odd_dir)
        .drop(categories.CATEGORY)
        .collect()
    )
    assert predictions and all(category for _, category in predictions)
    monkeypatch.setattr(categories, "CLASSES_PER_PAGE", 2)
    rescored_df = categories.product_category_model(
        spark, copy_exports_with_change(odd_dir, tmp_path, "raw_products", relabel)
    )
    assert_rows(rescored_df.drop(categories.CATEGORY), predictions)


def test_forecast_halves_mse_of_daily_mean_baseline(spark, large_sample_dir):
    training_query = """
        SELECT customer_state, order_purchase_timestamp::DATE
        FROM least_orders LEFT JOIN least_customers USING (customer_id)
        WHERE order_purchase_timestamp < '2024-10-01'
    """
    states, days = zip(
        *select(large_sample_dir, training_query, "least_orders", "least_customers"),
        strict=True,
    )
    daily_mean = {
        state: n / (FORECAST_START.date() - min(days)).days
        for state, n in Counter(states).items()
    }
    rows = forecast.daily_orders_forecast(spark, large_sample_dir).collect()
    baseline_mse = fmean(
        (actual - daily_mean[state]) ** 2 for state, _, actual, _ in rows
    )
    assert (
        fmean((actual - predicted) ** 2 for _, _, actual, predicted in rows)
        <= baseline_mse / 2
    )


def test_forecast_extrapolates_trend_without_lookahead(spark, tmp_path):
    days = [
        FORECAST_START - timedelta(days=lag)
        for lag in range(1, 57)
        for _ in range(60 - lag)
    ]
    orders = [
        (f"o{n}", None, None, day)
        for n, day in enumerate([*days, *[FORECAST_START] * 500])
    ]
    forecast_df = forecast.daily_orders_forecast(
        spark, write_exports(tmp_path, {"raw_orders": orders}), days=2
    )
    assert_rows(
        forecast_df,
        [(None, date(2024, 10, 1), 500, 60.0), (None, date(2024, 10, 2), 0, 61.0)],
    )


def test_trend_shrinkage_decreases_as_history_grows(spark):
    def fit_slope(n_days):
        counts = [
            (date(2024, 9, 30) - timedelta(days=lag), 100 - lag)
            for lag in range(n_days)
        ]
        return forecast.fit_weekly_trend(
            create_df(spark, counts, "date_day date, n_orders int"), date(2024, 10, 1)
        ).slope

    assert (
        -1e-9
        < fit_slope(1)
        < fit_slope(5)
        < 0.01
        < fit_slope(14)
        < 0.99
        < fit_slope(27)
        < 1
    )


def test_recommends_niche_products_to_disconnected_buyer_segment(spark):
    mainstream = [
        (f"b{buyer}", f"hit{(buyer + n) % 100}")
        for buyer in range(300)
        for n in range(5)
    ]
    niche = [
        (f"fan{buyer}", f"rare{n}")
        for buyer in range(4)
        for n in range(4)
        if n != buyer
    ]
    recs_df = recommendations.recommend(
        create_df(spark, mainstream + niche, "buyer string, product_id string"), 1
    )
    niche_recs_df = recs_df.filter("buyer LIKE 'fan%'").select("buyer", "product_id")
    assert_rows(niche_recs_df, [(f"fan{n}", f"rare{n}") for n in range(4)])


@pytest.mark.parametrize("large", [False, True])
def test_recommends_up_to_ten_unpurchased_products_per_buyer(
    spark, request, odd_dir, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 3)
    purchased, _ = purchases(odd_dir)
    catalog = set().union(*purchased.values())
    recs_by_buyer = defaultdict(list)
    for buyer, *entry in sorted(
        recommendations.product_recommendations(spark, odd_dir).collect()
    ):
        recs_by_buyer[buyer].append(entry)
    assert recs_by_buyer.keys() == {
        buyer for buyer in purchased if catalog - purchased[buyer]
    }
    for buyer, entries in recs_by_buyer.items():
        ranks, products, scores = zip(*entries, strict=True)
        assert list(ranks) == list(
            range(1, min(len(catalog - purchased[buyer]), 10) + 1)
        )
        assert len(set(products) & (catalog - purchased[buyer])) == len(products)
        assert list(scores) == sorted(scores, reverse=True)


def test_buyer_ids_are_not_shuffled_with_each_candidate(spark):
    n_buyers, id_bytes, k = 300, 128, 50
    purchases_df = spark.range(n_buyers).selectExpr(
        "sha2(STRING(id), 512) AS buyer", "STRING(id % 100) AS product_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = total_shuffle_metric(
            lambda: recommendations.recommend(purchases_df, k), "dataSize"
        )
    assert shuffle_bytes < 2 * n_buyers * k * id_bytes


def test_recommendations_are_independent_of_page_and_chunk_size(spark, monkeypatch):
    rows = [
        (f"b{buyer}", f"p{buyer % 3 * 12 + buyer * n % 13}")
        for buyer in range(40)
        for n in range(buyer % 9 + 1)
    ]
    purchases_df = create_df(
        spark,
        rows + [("trader", f"p{n}") for n in range(34)],
        "buyer string, product_id string",
    )
    expected = recommendations.recommend(purchases_df, 5).collect()
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 4)
    monkeypatch.setattr(recommendations, "PURCHASES_PER_PART", 3)
    assert sorted(recommendations.recommend(purchases_df, 5).collect()) == sorted(
        expected
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample_dir):
    training, holdout = purchases(large_sample_dir)
    best_sellers = [
        product
        for product, _ in Counter(
            p for items in training.values() for p in items
        ).most_common(500)
    ]
    returning_buyers = training.keys() & holdout.keys()
    baseline_hits = sum(
        not holdout[buyer].isdisjoint(
            [p for p in best_sellers if p not in training[buyer]][:10]
        )
        for buyer in returning_buyers
    )
    recs = recommendations.product_recommendations(spark, large_sample_dir).collect()
    assert (
        len({buyer for buyer, _, product, _ in recs if product in holdout[buyer]})
        > baseline_hits
    )
