"""Geospatial reports. Customer and seller locations are approximated by the centre of their postal area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, when

from starmart.catalog import query
from starmart.functions.geo import haversine_km
from starmart.models.shipping import ShippingEndpoints, shipping_km
from starmart.models.warehouse import Warehouse
from starmart.operators.frequent import approx_top_value
from starmart.operators.joins import salted_join, skew_join, union_all
from starmart.operators.kmeans import Centroid, weighted_kmeans
from starmart.operators.nearest import nearest_sites
from starmart.operators.ranking import exact_medians
from starmart.operators.skew import broadcast_if_small
from starmart.sources.journal import entries_to_df
from starmart.sources.scratch import materialize

PREFIX = "zip_code_prefix"
BAND_KM = 250
NEARBY_KM = 100
OUTLIER_KM = 50


def _populated_areas(warehouse: Warehouse, **entities: DataFrame) -> DataFrame:
    """Count entities of each kind per postal area, keeping areas with a known centre and at least one entity.

    Each keyword argument maps a count column name to a DataFrame of (id, prefix) rows.
    """
    addresses = [
        df.toDF("id", PREFIX).selectExpr(PREFIX, f"'{kind}' AS kind")
        for kind, df in entities.items()
    ]
    counts = [expr(f"count_if(kind = '{kind}') AS {kind}") for kind in entities]
    return materialize(
        union_all(addresses)
        .groupBy(PREFIX)
        .agg(*counts)
        .join(warehouse.postal_centres(), PREFIX)
    )


@query
def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average freight and delivery time by seller-to-customer distance band; unknown distances get a null band."""
    warehouse = Warehouse.at(spark, data_dir)
    endpoints = ShippingEndpoints(warehouse)
    items = salted_join(
        warehouse["stg_order_items"],
        endpoints.destinations(["delivery_days"]),
        "order_id",
    )
    routes = endpoints.with_origin(items).withColumn("km", shipping_km())
    return routes.groupBy(expr(f"floor(km / {BAND_KM}) * {BAND_KM} AS band_km")).agg(
        expr("count(*) AS n_items"),
        expr("avg(km) AS avg_km"),
        expr("avg(freight_value) AS avg_freight"),
        expr("avg(delivery_days) AS avg_delivery_days"),
    )


@query
def nearest_seller_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each postal area with customers, find the nearest area with a seller and count sellers within 100 km.

    The nearest-neighbour search is exact at any distance. Ties are broken by the smallest prefix.
    """
    warehouse = Warehouse.at(spark, data_dir)
    areas = _populated_areas(
        warehouse,
        n_customers=warehouse.customers("customer_zip_code_prefix"),
        n_sellers=warehouse.sellers("seller_zip_code_prefix"),
    )
    sites = areas.filter("n_sellers > 0").withColumnsRenamed(
        {PREFIX: "site", "n_sellers": "weight"}
    )
    return nearest_sites(
        areas.filter("n_customers > 0").drop("n_sellers"), PREFIX, sites, NEARBY_KM
    ).selectExpr(
        PREFIX,
        "n_customers",
        "nearest_site AS nearest_prefix",
        "distance_km",
        f"weight_within AS sellers_within_{NEARBY_KM}km",
    )


@query
def delivery_hub_locations(
    spark: SparkSession, data_dir: str, n_hubs: int = 8, iterations: int = 10
) -> DataFrame:
    """Choose delivery hub locations with customer-weighted k-means, seeded from the areas with the most customers."""
    warehouse = Warehouse.at(spark, data_dir)
    areas = _populated_areas(
        warehouse, weight=warehouse.customers("customer_zip_code_prefix")
    )
    points = areas.withColumnsRenamed({"latitude": "x", "longitude": "y"})
    seed_areas = points.orderBy(desc("weight"), PREFIX).limit(n_hubs).collect()
    centroids = weighted_kmeans(
        points, [Centroid(area.x, area.y) for area in seed_areas], iterations
    )
    rows = [
        {
            "hub_no": hub_no,
            "latitude": centroid.x,
            "longitude": centroid.y,
            "n_customers": centroid.weight,
        }
        for hub_no, centroid in enumerate(centroids, start=1)
    ]
    return entries_to_df(
        spark,
        rows,
        "hub_no bigint, latitude double, longitude double, n_customers bigint",
    )


@query
def approx_postal_top_city(
    spark: SparkSession, data_dir: str, error: float = 0.01
) -> DataFrame:
    """Estimate the most frequent city per postal prefix, to within ``error`` times its distinct point count."""
    points = Warehouse.at(spark, data_dir)["stg_geolocation"].withColumnRenamed(
        f"geolocation_{PREFIX}", PREFIX
    )
    top_cities = approx_top_value(points, [PREFIX], "geolocation_city", error)
    return top_cities.selectExpr(
        PREFIX, "group_rows AS n_points", "value AS city", "value_rows AS city_count"
    )


@query
def geolocation_outliers(
    spark: SparkSession, data_dir: str, limit_km: float = OUTLIER_KM
) -> DataFrame:
    """Return outliers that distort a postal area's mean position, with their distance from its centre.

    The centre is the median latitude and longitude of the area's valid points, which is robust to outliers.
    ``issue`` is ``invalid`` for out-of-range coordinates, ``swapped`` if swapping them would put the point within
    ``limit_km`` of the centre, and ``far`` otherwise. Points with a null prefix or coordinate are excluded.
    """
    prefix = f"geolocation_{PREFIX}"
    lat = "geolocation_lat"
    lng = "geolocation_lng"
    geolocation = Warehouse.at(spark, data_dir)["stg_geolocation"]
    points = materialize(
        geolocation.filter(
            f"{prefix} IS NOT NULL AND {lat} IS NOT NULL AND {lng} IS NOT NULL"
        )
    )

    def is_valid(lat_col: str, lng_col: str) -> Column:
        return (F.abs(lat_col) <= 90) & (F.abs(lng_col) <= 180)

    def km_to_centre(lat_col: str, lng_col: str) -> Column:
        return when(
            is_valid(lat_col, lng_col),
            haversine_km(lat_col, lng_col, "centre_lat", "centre_lng"),
        )

    centres = exact_medians(
        points.filter(is_valid(lat, lng)),
        prefix,
        {"centre_lat": lat, "centre_lng": lng},
    )
    issue = (
        when(~is_valid(lat, lng), "invalid")
        .when(km_to_centre(lng, lat) <= limit_km, "swapped")
        .otherwise("far")
    )
    distances = skew_join(points, broadcast_if_small(centres), prefix).withColumn(
        "distance_km", km_to_centre(lat, lng)
    )
    outliers = distances.filter(isnull("distance_km") | (col("distance_km") > limit_km))
    return outliers.select(*points.columns, "distance_km", issue.alias("issue"))
