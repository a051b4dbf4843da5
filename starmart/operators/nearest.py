"""Exact nearest-site and radius search on the globe, without a cross join of points and sites.

Sites are indexed in a hierarchical grid of cubic cells. Each point traverses the levels by equi-joins and keeps
only the cells that may contain its nearest site or that cross the boundary of its search radius. A cell entirely
within the radius is counted without being expanded, so a dense area costs only as much as its boundary cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starmart.functions.geo import cartesian_km, chord_length_km, haversine_km
from starmart.operators.joins import skew_join
from starmart.sources.scratch import materialize, materialize_with_metrics

# Level 0 is one cube enclosing the globe. Each level divides the edge length by eight, down to about 8 metres.
ROOT_EDGE_KM = 16384
BITS_PER_LEVEL = 3
DEEPEST_LEVEL = 7
SITES_PER_LEAF = 64

# Distance bounds are widened by this tolerance so that floating-point error cannot decide borderline cases.
MARGIN_KM = 1e-6

AXES = ("x", "y", "z")


def nearest_sites(
    points: DataFrame, key: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Add to each point its ``nearest_site``, the ``distance_km`` to it and the ``weight_within`` the radius.

    Ties go to the smallest ``site``. If there are no sites, ``nearest_site`` and ``distance_km`` are null.

    Args:
        points: One row per ``key``, with finite ``latitude`` and ``longitude``.
        sites: ``site``, finite ``latitude`` and ``longitude``, and an integer ``weight``.
    """
    locations = sites.groupBy(
        expr("latitude AS site_lat"), expr("longitude AS site_lng")
    ).agg(expr("min(site) AS site"), expr("sum(weight) AS weight"))
    locations = materialize(locations.withColumns(cartesian_km("site_lat", "site_lng")))
    cells, metrics = materialize_with_metrics(
        _summarise_cells(locations),
        crowded_level=expr(f"max(IF(n_places > {SITES_PER_LEAF}, level, 0))"),
    )
    if metrics["crowded_level"] is None:
        null_site = f"CAST(NULL AS {sites.schema['site'].dataType.simpleString()}) AS nearest_site"
        return points.selectExpr(
            "*", null_site, "DOUBLE(NULL) AS distance_km", "0L AS weight_within"
        )

    leaf_level = min(metrics["crowded_level"] + 1, DEEPEST_LEVEL)
    frontier = points.withColumns(cartesian_km("latitude", "longitude"))
    point_cols = frontier.columns
    frontier = frontier.selectExpr(
        "*", f"{_cell('0')} AS cell", "true AS uncounted", "0L AS counted"
    )
    for level in range(1, leaf_level + 1):
        children = cells.filter(f"level = {level}").drop("level", "n_places")
        # The root has at most 8^3 children, so level 1 is small enough to broadcast.
        expanded = skew_join(
            frontier, broadcast(children) if level == 1 else children, "cell", "inner"
        )
        frontier = _prune(expanded, key, point_cols, chord_length_km(radius_km))

    leaves = locations.selectExpr(
        "site", "site_lat", "site_lng", "weight", f"{_cell(str(leaf_level))} AS cell"
    )
    distance = haversine_km("latitude", "longitude", "site_lat", "site_lng")
    return (
        skew_join(frontier, leaves, "cell", "inner")
        .withColumn("km", distance)
        .groupBy(*points.columns)
        .agg(
            expr("min(struct(km, site)).site AS nearest_site"),
            expr("min(km) AS distance_km"),
            expr(
                f"max(counted) + sum(IF(uncounted AND km <= {radius_km!r}D, weight, 0)) AS weight_within"
            ),
        )
    )


def _cell(level: str) -> str:
    """Return a SQL expression for the ID of the cell containing ``x``, ``y``, ``z`` at ``level``."""
    bits = BITS_PER_LEVEL * DEEPEST_LEVEL
    shift = f"{bits} - {BITS_PER_LEVEL} * ({level})"
    axis_indices = [
        f"floor(({axis} / {ROOT_EDGE_KM} + 0.5D) * {1 << bits})" for axis in AXES
    ]
    return " + ".join(
        f"shiftleft(shiftright({index}, {shift}), {n * bits})"
        for n, index in enumerate(axis_indices)
    )


def _summarise_cells(locations: DataFrame) -> DataFrame:
    """Return every non-empty ``child`` cell with its parent ``cell``, total weight and bounding box."""
    bounding_box = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]
    return (
        locations.selectExpr("*", f"explode(sequence(1, {DEEPEST_LEVEL})) AS level")
        .groupBy(
            "level",
            expr(f"{_cell('level - 1')} AS cell"),
            expr(f"{_cell('level')} AS child"),
        )
        .agg(expr("count(*) AS n_places"), expr("sum(weight) AS weight"), *bounding_box)
    )


def _prune(
    opened: DataFrame, key: str, point_cols: list[str], radius: float
) -> DataFrame:
    """Sum the weight of child cells fully within the radius, and keep boundary cells and nearest-site candidates."""
    min_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D), 2)"
        for axis in AXES
    )
    max_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in AXES
    )
    bounds = opened.selectExpr(
        "*",
        f"sqrt({min_sq}) - {MARGIN_KM!r}D AS near",
        f"sqrt({max_sq}) + {MARGIN_KM!r}D AS far",
    )
    point_window = f"OVER (PARTITION BY {key})"
    flagged = bounds.selectExpr(
        *point_cols,
        "child AS cell",
        f"counted + sum(IF(uncounted AND far < {radius!r}D, weight, 0)) {point_window} AS counted",
        f"uncounted AND {radius!r}D BETWEEN near AND far AS uncounted",
        f"near <= min(far) {point_window} AS may_be_nearest",
    )
    return flagged.filter("uncounted OR may_be_nearest").drop("may_be_nearest")
