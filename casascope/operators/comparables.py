"""The homes on offer that are most like a given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_comparables(wanted: DataFrame, offered: DataFrame, k: int = 5) -> DataFrame:
    """For each of the ``wanted`` listings, the ``k`` most similar ``offered`` ones of its micro-zone.

    Most similar is the smallest difference in surface, then in bathrooms, then the smallest id; a
    listing is never compared with itself. One row per pair, ranked from 1.

    A zone's listings are never all compared with each other. Each surface of a zone gets a short list that holds
    every possible answer: the first ``k + 1`` ids per number of bathrooms, at this surface and at the ``k`` next
    smaller and larger ones that occur. These lists have one row per zone and surface, however many listings there are.
    """
    alike = Window.partitionBy("microzone", "sqm", "bathrooms").orderBy("listing_id")
    first = (
        offered.select("microzone", "sqm", "bathrooms", "listing_id", "price")
        .withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= k + 1)
    )
    home = F.struct("listing_id", "sqm", "bathrooms", "price")
    around = Window.partitionBy("microzone").orderBy("sqm").rowsBetween(-k, k)
    nearby = (
        first.groupBy("microzone", "sqm").agg(F.collect_list(home).alias("homes"))
        .withColumn("homes", F.flatten(F.collect_list("homes").over(around)))
    )
    ordered = F.array_sort(F.transform(
        F.filter("homes", lambda other: other["listing_id"] != F.col("listing_id")),
        lambda other: F.struct(
            F.abs(other["sqm"] - F.col("sqm")).alias("by_sqm"),
            F.abs(other["bathrooms"] - F.col("bathrooms")).alias("by_bathrooms"),
            other["listing_id"].alias("comparable_id"), other["sqm"].alias("comparable_sqm"),
            other["price"].alias("comparable_price"),
        )))
    own, other = F.col("price") / F.col("sqm"), F.col("comparable_price") / F.col("comparable_sqm")
    return (
        wanted.select("listing_id", "microzone", "sqm", "bathrooms", "price").join(nearby, ["microzone", "sqm"])
        .select("listing_id", "price", "sqm", F.posexplode(F.slice(ordered, 1, k)).alias("place", "other"))
        .select("listing_id", (F.col("place") + 1).alias("rank"), "price", "sqm", "other.*")
        .select("listing_id", "rank", "comparable_id", "comparable_sqm", "comparable_price",
                F.try_divide(own, other).alias("price_ratio"))
    )
