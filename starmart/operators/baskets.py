"""Exact item co-occurrence for baskets of any size, without enumerating all pairs of very large baskets.

A basket of n items has n^2/2 pairs, so one bulk order can dominate the cost. To avoid this, each item's
largest basket is excluded from its *prefix* (the baskets used to generate pairs) if it has more than ``TILE``
items. This is the prefix filter of set-similarity joins: two items that share two baskets are still paired in
the smaller one, and a single lookup checks whether they also share the excluded one. The remaining items of a
large basket are paired with a tiled join, so no join key has more than about ``TILE`` rows on either side.

Two bulk orders of the same items would still generate all pairs. For results with one row per item,
:func:`deduplicate_basket_items` first merges items that appear in exactly the same baskets.

Baskets and items are encoded as integer IDs to reduce shuffle size. Item names are restored in the results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from starmart.operators.joins import salted_join, skew_join
from starmart.sources.scratch import materialize, materialize_with_metrics

TILE = 128


class Baskets:
    """The distinct non-null pairs of a ``basket`` and an ``item`` column.

    Attributes:
        count: The number of baskets.
        largest: The size of the largest basket.
        members: One row per ``basket`` ID and ``item`` ID, with the basket's ``size`` and ``load`` and the
            item's ``twins``.

    ``twins`` is a SQL expression for the number of items that an item represents, including itself, and ``load``
    is its sum per basket. If ``rows`` is already deduplicated and indexed, pass the item lookup table as ``names``.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket: str,
        item: str,
        twins: str = "1L",
        names: DataFrame | None = None,
    ):
        basket_items = rows.selectExpr(
            f"{basket} AS basket", f"{item} AS item", f"{twins} AS twins"
        )
        members, self._names = (
            _index_baskets_and_items(basket_items)
            if names is None
            else (basket_items, names)
        )
        sizes = members.groupBy("basket").agg(
            expr("count(*) AS size"), expr("sum(twins) AS load")
        )
        sizes, metrics = materialize_with_metrics(
            sizes, count=count("*"), largest=F.max("size")
        )
        self.count = metrics["count"]
        self.largest = metrics["largest"] or 0
        self.members = materialize(salted_join(members, sizes, "basket"))
        self._any_large = self.largest > TILE

    def named(self, rows: DataFrame) -> DataFrame:
        """Replace each ``item`` ID in ``rows`` with the item's name."""
        return (
            skew_join(rows, self._names, "item")
            .withColumn("item", col("name"))
            .drop("name")
        )

    def items(self) -> DataFrame:
        """Return each ``item`` with its basket count, ``n_baskets``."""
        return self.named(self._basket_counts)

    def pairs(self, min_shared: int = 2) -> DataFrame:
        """Return item pairs ``a`` < ``b`` with their basket counts: ``shared``, ``baskets_a`` and ``baskets_b``."""
        if min_shared < 2:
            raise ValueError(
                "listing pairs that share a single basket means listing every pair of every basket"
            )
        prefix = self._seats.filter("plays")
        pairs = (
            _join_basket_pairs(prefix, prefix, "n_playing", "a < b")
            .groupBy("a", "b")
            .agg(expr("count(*) AS shared"))
        )
        if self._any_large:
            pairs = self._add_sat_out_basket(pairs)
        pairs = pairs.filter(f"shared >= {min_shared}")
        items = self._basket_counts.join(self._names, "item")
        for side in "ab":
            item_lookup = items.selectExpr(
                f"item AS {side}",
                f"name AS name_{side}",
                f"n_baskets AS baskets_{side}",
            )
            pairs = skew_join(pairs, item_lookup, side)
        return pairs.selectExpr(
            "name_a AS a", "name_b AS b", "shared", "baskets_a", "baskets_b"
        )

    def partner_counts(self) -> DataFrame:
        """Return each ``item`` that shares a basket, with its number of distinct co-occurring items, ``n_partners``.

        Merged duplicates are counted individually, including the item's own. An item's excluded basket contributes
        its whole ``load``, so items from other baskets are counted only if they are not also in that one.
        """
        partners = _join_basket_pairs(
            self._seats.filter("plays"), self._seats, "size", "a != b"
        ).distinct()
        partners = partners.union(
            self.members.selectExpr("item AS a", "item AS b", "twins").distinct()
        )
        if self._any_large:
            partners = skew_join(
                partners, self._sat_out.selectExpr("item AS a", "basket"), "a"
            )
            partners = skew_join(
                partners,
                self._large.selectExpr("basket", "item AS b"),
                ["basket", "b"],
                "left_anti",
            )
            partners = partners.select("a", "twins").union(
                self._sat_out.select("item", "load")
            )
        counts = partners.groupBy(expr("a AS item")).agg(
            expr("sum(twins) - 1 AS n_partners")
        )
        return self.named(counts.filter("n_partners > 0"))

    @property
    def _basket_counts(self) -> DataFrame:
        return self.members.groupBy("item").agg(expr("count(*) AS n_baskets"))

    @cached_property
    def _large(self) -> DataFrame:
        """Members of large baskets, with an in-prefix flag (``plays``) and its count per basket (``n_playing``)."""
        large = self.members.filter(f"size > {TILE}")
        largest = large.groupBy("item").agg(
            expr("max(struct(size, basket)).basket AS largest")
        )
        flagged = skew_join(large, largest, "item").selectExpr(
            "* EXCEPT (largest)", "basket != largest AS plays"
        )
        prefix_counts = flagged.groupBy("basket").agg(
            expr("count_if(plays) AS n_playing")
        )
        return materialize(skew_join(flagged, prefix_counts, "basket"))

    @property
    def _seats(self) -> DataFrame:
        small = self.members.filter(f"size BETWEEN 2 AND {TILE}").selectExpr(
            "*", "true AS plays", "size AS n_playing"
        )
        return (
            small.unionByName(self._large.filter("n_playing > 0"))
            if self._any_large
            else small
        )

    @property
    def _sat_out(self) -> DataFrame:
        return self._large.filter("NOT plays")

    def _add_sat_out_basket(self, pairs: DataFrame) -> DataFrame:
        """Add excluded baskets to ``shared``. Of a pair's excluded baskets, only the smaller can contain both items."""
        for side in "ab":
            excluded = self._sat_out.selectExpr(
                f"item AS {side}", f"struct(size, basket) AS out_{side}"
            )
            pairs = skew_join(pairs, excluded, side)
        probes = pairs.selectExpr(
            "a",
            "b",
            "shared",
            "IF(out_a <= out_b, out_a, out_b).basket AS basket",
            "IF(out_a <= out_b, b, a) AS item",
        )
        hits = skew_join(
            probes,
            self._large.selectExpr("basket", "item", "1 AS hit"),
            ["basket", "item"],
        )
        return hits.selectExpr("a", "b", "shared + coalesce(hit, 0) AS shared")


def deduplicate_basket_items(
    rows: DataFrame, basket: str, item: str, min_baskets: int = 1
) -> tuple[DataFrame, Baskets]:
    """Merge items that appear in exactly the same baskets, as identified by a 128-bit digest of their basket IDs.

    The smallest item of each group is its representative, or ``leader``. Returns each ``item`` with its ``leader``
    and ``n_baskets``, and the baskets of the representatives that appear in at least ``min_baskets`` baskets.
    """
    members, names = _index_baskets_and_items(
        rows.selectExpr(f"{basket} AS basket", f"{item} AS item")
    )
    digests = (
        F.sum(xxhash64(lit(seed), "basket").cast("decimal(20)")) for seed in (1, 2)
    )
    signature = count("*").alias("n_baskets"), concat_ws(" ", *digests).alias("own")
    items = materialize(members.groupBy("item").agg(*signature).join(names, "item"))
    item_groups = items.groupBy("own").agg(
        F.min("name").alias("leader"), count("*").alias("twins")
    )
    items = materialize(skew_join(items, item_groups, "own").drop("own"))
    leaders = items.filter(f"name = leader AND n_baskets >= {min_baskets}").select(
        "item", "twins"
    )
    merged = Baskets(
        materialize(salted_join(members, leaders, "item", "inner")),
        "basket",
        "item",
        "twins",
        names,
    )
    return items.selectExpr("name AS item", "n_baskets", "leader", "twins"), merged


def _index_baskets_and_items(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct non-null ``rows`` with ``basket`` and ``item`` encoded as IDs, and an item name lookup table.

    Item IDs are assigned in name order.
    """
    non_null = rows.dropna()
    row_id = monotonically_increasing_id()
    baskets = materialize(
        non_null.select("basket").distinct().withColumn("number", row_id)
    )
    items = materialize(
        non_null.select("item").distinct().orderBy("item").withColumn("number", row_id)
    )
    members = non_null
    for key, id_lookup in (("basket", baskets), ("item", items)):
        members = (
            salted_join(members, id_lookup, key, sample=non_null)
            .withColumn(key, col("number"))
            .drop("number")
        )
    return materialize(members.distinct()), items.toDF("name", "item")


def _join_basket_pairs(
    left: DataFrame, right: DataFrame, right_count_col: str, where: str
) -> DataFrame:
    """Pair each prefix member ``a`` of ``left`` with each ``right`` member ``b`` of its basket, using a tiled join.

    The output ``twins`` column comes from ``b``.
    """

    def assign_tiles(
        members: DataFrame, side: str, rows: str, other_side: str, other_rows: str
    ) -> DataFrame:
        return members.selectExpr(
            "basket",
            f"item AS {side}",
            f"twins AS twins_{side}",
            f"pmod(xxhash64(item), ceil({rows} / {TILE})) AS tile_{side}",
            f"explode(sequence(0L, ceil({other_rows} / {TILE}) - 1)) AS tile_{other_side}",
        )

    a = assign_tiles(left, "a", "n_playing", "b", right_count_col)
    b = assign_tiles(right, "b", right_count_col, "a", "n_playing")
    return (
        a.join(b, ["basket", "tile_a", "tile_b"])
        .filter(where)
        .selectExpr("a", "b", "twins_b AS twins")
    )
