"""Test reports with no SQL equivalent: iterative ones against brute force, approximate ones against error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from starmart.reports import buyers, delivery, geography, products, sales
from tests import brute_force
from tests.helpers import assert_rows, select


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def memberships(data_dir):
    return select(
        data_dir, "SELECT order_id, product_id FROM basket_members", "basket_members"
    )


def counts_per_group(rows):
    counts = defaultdict(Counter)
    for group, value in rows:
        counts[group][value] += 1
    return counts


def test_product_families(spark, data_dir):
    basket_items = memberships(data_dir)
    order_counts = Counter(product for _, product in basket_items)
    pair_counts = brute_force.count_shared_baskets(basket_items)
    edges = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 2 and 20 * n >= max(order_counts[a], order_counts[b])
    ]
    families = brute_force.smallest_relatives(order_counts, edges)
    family_sizes = Counter(families.values())
    expected = [
        (product, family, family_sizes[family]) for product, family in families.items()
    ]
    assert_rows(products.product_families(spark, data_dir), expected)


def test_product_copurchase_rank(spark, data_dir):
    pair_counts = brute_force.count_shared_baskets(memberships(data_dir))
    degrees = Counter(product for product, _ in pair_counts)
    scores = brute_force.page_rank(pair_counts, 15, 0.85)
    expected = [(product, degrees[product], score) for product, score in scores.items()]
    assert_rows(products.product_copurchase_rank(spark, data_dir), expected)


def test_delivery_hub_locations(spark, data_dir):
    locations_sql = """
        SELECT prefix, lat, lng FROM least_customers JOIN postal_centres ON customer_zip_code_prefix = prefix
    """
    customer_counts = Counter(
        select(data_dir, locations_sql, "least_customers", "postal_centres")
    )
    seeds = [
        area[1:]
        for area in sorted(
            customer_counts, key=lambda area: (-customer_counts[area], area[0])
        )[:8]
    ]
    hubs = brute_force.k_means(
        [area[1:] for area in customer_counts.elements()], seeds, 10
    )
    assert_rows(
        geography.delivery_hub_locations(spark, data_dir),
        [(n, *hub) for n, hub in enumerate(hubs, start=1)],
    )


def test_top_cities_are_within_one_percent(spark, data_dir):
    points_sql = (
        "SELECT geolocation_zip_code_prefix, geolocation_city FROM stg_geolocation"
    )
    exact = counts_per_group(select(data_dir, points_sql, "stg_geolocation"))
    actual = geography.approx_postal_top_city(spark, data_dir).collect()
    assert_rows(
        (row[:2] for row in actual),
        [(prefix, cities.total()) for prefix, cities in exact.items()],
    )
    for prefix, n_points, city, estimate in actual:
        assert exact[prefix][city] >= max(exact[prefix].values()) - n_points / 100
        assert abs(estimate - exact[prefix][city]) <= n_points / 100


def test_top_products_are_within_a_tenth_of_a_percent(spark, data_dir):
    sales_sql = (
        "SELECT date_trunc('month', order_date)::DATE, product_id FROM fct_pedidos"
    )
    exact = counts_per_group(
        row for row in select(data_dir, sales_sql, "fct_pedidos") if None not in row
    )
    actual = sales.approx_top_products_monthly(spark, data_dir).collect()
    ranks = [
        (month, n + 1, counts.total())
        for month, counts in exact.items()
        for n in range(min(len(counts), 10))
    ]
    assert_rows((row[:3] for row in actual), ranks)
    assert len({(row.order_month, row.product_id) for row in actual}) == len(actual)
    for month, rank, month_items, product, estimate in actual:
        assert (
            abs(exact[month][product] - exact[month].most_common(rank)[-1][1])
            <= month_items / 1000
        )
        assert abs(exact[month][product] - estimate) <= month_items / 1000


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    buyers_sql = """
        SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE, list(customer_unique_id)
        FROM buyer_orders GROUP BY ALL ORDER BY 2
    """
    actual = {
        row[:2]: row[2:]
        for row in buyers.approx_distinct_buyers(spark, data_dir).collect()
    }
    cumulative_buyers = defaultdict(set)
    for state, month, buyer_ids in select(data_dir, buyers_sql, "buyer_orders"):
        cumulative_buyers[state].update(buyer_ids)
        n_orders, *estimates = actual.pop((state, month))
        assert n_orders == len(buyer_ids)
        assert estimates == pytest.approx(
            [len(set(buyer_ids)), len(cumulative_buyers[state])], rel=0.05, abs=2
        )
    assert not actual


def test_delivery_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    hours_sql = """
        SELECT customer_state, list(hours ORDER BY hours) FROM (
            SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3.6e9 AS hours
            FROM least_orders LEFT JOIN least_customers USING (customer_id)
        ) WHERE hours IS NOT NULL GROUP BY ALL
    """
    hours_by_state = dict(
        select(data_dir, hours_sql, "least_orders", "least_customers")
    )
    actual = delivery.approx_delivery_percentiles(spark, data_dir).collect()
    assert_rows(
        (row[:2] for row in actual),
        [(state, len(hours)) for state, hours in hours_by_state.items()],
    )
    for state, n, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert (
                hours_by_state[state][min_rank - 1]
                <= estimate
                <= hours_by_state[state][max_rank - 1]
            )
