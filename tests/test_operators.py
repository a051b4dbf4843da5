"""Tests for generic operators against brute-force results, using random data with hot keys, ties and nulls."""

import random
from collections import Counter
from itertools import accumulate
from statistics import median

import pytest

from starmart.operators import baskets, graph, nearest
from starmart.operators.allocation import allocate
from starmart.operators.dedup import deduplicate_by_key
from starmart.operators.frequent import approx_top_value
from starmart.operators.graph import basket_page_rank, connected_components
from starmart.operators.ranking import exact_medians, quantile_scores, running_totals
from starmart.session import session_settings
from tests import brute_force
from tests.helpers import assert_rows, create_df


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small inputs into one partition and hide cross-partition bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_deduplication_orders_nulls_last_and_strings_by_code_point(spark):
    rows = [
        (1, None, "a"),
        (1, "b", None),
        (1, "b", "z"),
        (2, "😀", "x"),
        (2, "\uffee", "y"),
        (None, "a", "a"),
    ]
    assert_rows(
        deduplicate_by_key(
            create_df(spark, rows, "id int, a string, b string"), "id", ["b"]
        ),
        [(1, "z"), (2, "y")],
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_accumulate_across_partitions(spark, draw):
    rows = [
        (draw.choice([None, "a", "hot", "hot", "hot", "z"]), n, draw.randrange(-5, 9))
        for n in range(400)
    ]
    expected = []
    for group in (None, "a", "hot", "z"):
        group_rows = [row for row in rows if row[0] == group]
        totals = accumulate(value for _, _, value in group_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(
                zip(group_rows, totals, strict=True), start=1
            )
        ]
    source_df = create_df(spark, rows, "kind string, n int, value bigint")
    assert_rows(
        running_totals(
            source_df, ["n"], {"rank": "1", "total": "value"}, within=["kind"]
        ),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
def test_equal_values_get_equal_quantile_scores(spark, draw):
    values = [draw.choice([0, draw.randrange(-50, 50)]) for _ in range(203)]
    scored_df = quantile_scores(
        create_df(spark, zip(values), "value bigint"), {"score": "value"}, 5
    )
    assert_rows(
        scored_df,
        [
            (value, 1 + 5 * sum(other < value for other in values) // len(values))
            for value in values
        ],
    )


@pytest.mark.parametrize("large_groups", [None, ["thirds", "debt", "vast"]])
def test_allocates_full_amount_by_largest_remainder(spark, large_groups):
    shares = [
        *[("thirds", "b", 1, 33), ("thirds", None, 1, 33), ("thirds", "a", 1, 34)],
        *[
            ("debt", "a", 2, -7),
            ("debt", "b", 1, -3),
            ("weightless", "a", 0, 3),
            ("weightless", "b", 0, 2),
        ],
        *[("vast", "a", 10**15, 10**15), ("vast", "b", 1, 1), ("unpaid", "a", 5, 0)],
    ]
    weights_df = create_df(spark, shares, "deal string, party string, weight bigint")
    amounts = [("thirds", 100), ("debt", -10), ("weightless", 5), ("vast", 10**15 + 1)]
    hot_keys_df = large_groups and create_df(spark, zip(large_groups), "deal string")
    allocated_df = allocate(
        weights_df,
        create_df(spark, amounts, "deal string, amount bigint"),
        "deal",
        "party",
        hot_keys_df,
    )
    assert_rows(allocated_df, shares)


def test_approx_top_value_stays_within_error_bound_for_uniform_groups(spark):
    df = spark.range(1, 60, numPartitions=1).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS item"
    )
    top_values = approx_top_value(df, ["size"], "item", error=0.9).collect()
    assert sorted(row[:2] for row in top_values) == [
        (size, size) for size in range(1, 60)
    ]
    assert all(
        1 <= value <= size and abs(estimate - 1) <= 0.9 * size
        for size, _, value, estimate in top_values
    )


@pytest.mark.usefixtures("many_partitions")
def test_medians_are_exact_across_partitions(spark, draw):
    groups = {
        size: [float(draw.randrange(9)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 301, 400)
    }
    df = create_df(
        spark,
        [(size, value) for size, vals in groups.items() for value in vals],
        "size int, value double",
    )
    assert_rows(
        exact_medians(df, "size", {"middle": "value"}),
        [(size, median(vals)) for size, vals in groups.items()],
    )


@pytest.mark.parametrize("tile", [4, 128])
def test_basket_results_are_exact_regardless_of_tile_size(
    spark, draw, monkeypatch, tile
):
    monkeypatch.setattr(baskets, "TILE", tile)
    sizes = [45, 20, 20, 9, 9, *(draw.randrange(1, 6) for _ in range(40))]
    rows = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in draw.sample(range(50), size)
    ]
    rows += [*rows[:9], (None, 1), (1, None), (99, 99)]
    weights = brute_force.count_shared_baskets(rows)

    item_baskets = baskets.Baskets(
        create_df(spark, rows, "basket int, item int"), "basket", "item"
    )
    expected_pairs = [
        (a, b, count) for (a, b), count in weights.items() if a < b and count > 1
    ]
    assert_rows(item_baskets.pairs().select("a", "b", "shared"), expected_pairs)
    assert_rows(item_baskets.partner_counts(), Counter(a for a, _ in weights).items())
    assert_rows(
        basket_page_rank(item_baskets, 4, 0.85),
        brute_force.page_rank(weights, 4, 0.85).items(),
    )


@pytest.mark.parametrize("tile", [4, 128])
def test_merging_items_with_identical_baskets_preserves_degree_and_page_rank(
    spark, draw, monkeypatch, tile
):
    monkeypatch.setattr(baskets, "TILE", tile)
    groups = [
        (basket, group)
        for basket, size in enumerate([12, 9, 3, 2, 2])
        for group in draw.sample(range(14), size)
    ]
    rows = [
        (basket, 10 * group + i)
        for basket, group in [*groups, (8, 16), (9, 18)]
        for i in range(group % 3 + 1)
    ]
    weights = brute_force.count_shared_baskets(rows)
    degrees = Counter(a for a, _ in weights)
    scores = brute_force.page_rank(weights, 3, 0.85)

    items_df, merged = baskets.deduplicate_basket_items(
        create_df(spark, rows, "basket int, item int"), "basket", "item"
    )
    canonical_items = {row.leader for row in items_df.collect()} & degrees.keys()
    assert len(canonical_items) < 15
    assert_rows(
        merged.partner_counts(), [(item, degrees[item]) for item in canonical_items]
    )
    assert_rows(
        basket_page_rank(merged, 3, 0.85),
        [(item, scores[item]) for item in canonical_items],
    )


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_is_exact_when_hot_items_and_large_baskets_are_split(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(graph, "FLOWS_PER_PIECE", 4)
    rows = [
        (basket, item) for basket in range(20) for item in (0, draw.randrange(30))
    ] + [(20, n) for n in range(25)]
    item_baskets = baskets.Baskets(
        create_df(spark, rows, "basket int, item int"), "basket", "item"
    )
    expected = brute_force.page_rank(brute_force.count_shared_baskets(rows), 4, 0.85)
    assert_rows(basket_page_rank(item_baskets, 4, 0.85), expected.items())


def test_connected_components_handles_long_chains_and_large_stars(spark, draw):
    nodes = draw.sample(range(300), 300)
    chain = list(zip(nodes[:120], nodes[1:121], strict=True))
    star = [(nodes[200], leaf) for leaf in nodes[201:]]
    edges = [
        *chain,
        *star,
        *(
            (draw.choice(nodes[125:200]), draw.choice(nodes[125:200]))
            for _ in range(40)
        ),
    ]
    roots = brute_force.smallest_relatives(nodes, edges)
    components_df = connected_components(create_df(spark, edges, "a int, b int"))
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_nearest_sites_are_exact_in_dense_clusters_near_pole_and_across_antimeridian(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(nearest, "SITES_PER_LEAF", 3)

    def sample_coordinates():
        lat, lng, spread = draw.choice(
            [(-23, -46, 0.02), (-23, -46, 1.5), (89, 0, 1), (0, 180, 1), (0, 0, 90)]
        )
        return (
            lat + draw.uniform(-spread, spread),
            (lng + draw.uniform(-spread, spread) + 180) % 360 - 180,
        )

    sites = [(i, *sample_coordinates(), draw.randrange(1, 4)) for i in range(120)]
    sites.append((120, *sites[0][1:]))
    points = [(0, *sites[0][1:3]), *((i, *sample_coordinates()) for i in range(1, 80))]
    expected = []
    for point in points:
        candidates = [
            (brute_force.great_circle_km(point[1:], site[1:3]), site[0], site[3])
            for site in sites
        ]
        nearest_km, site, _ = min(candidates)
        expected.append(
            (
                *point,
                site,
                nearest_km,
                sum(weight for dist_km, _, weight in candidates if dist_km <= 100),
            )
        )

    nearest_df = nearest.nearest_sites(
        create_df(spark, points, "point int, latitude double, longitude double"),
        "point",
        create_df(
            spark, sites, "site int, latitude double, longitude double, weight bigint"
        ),
        radius_km=100,
    )
    assert_rows(nearest_df, expected)
