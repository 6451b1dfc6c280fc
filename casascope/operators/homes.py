"""Adverts of one home under different ids, how its price and time on offer develop, and what it should cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casascope.functions.scoring import band_of
from casascope.operators.components import connected_components
from casascope.operators.history import next_date
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize

#: What two sightings of one home agree in; price and agency may change.
HOME = ["address", "microzone", "sqm", "floor", "bathrooms"]

#: Prices per m² are compared in steps of one part in this many (0.5 %).
PRICE_STEPS = 200


def link_reposted_homes(sightings: DataFrame) -> DataFrame:
    """Each advert id with its home: all ids that sightings link, directly or through other ids.

    Two ids are linked if a sighting of each agrees in ``HOME``, addresses without regard to case and
    to the amount of white space; a blank address links nothing. ``home_id`` is the home's smallest
    id. An id is linked to the smallest id of each description it had, never to all of them.
    """
    address = F.lower(F.trim(F.regexp_replace("address", r"(?U)\s+", " ")))
    described = materialize(
        sightings.withColumn("address", address).groupBy("listing_id", *HOME).agg(
            F.min(F.struct("snapshot_date", "price")).alias("first"), F.max("snapshot_date").alias("last"))
    )
    placed = described.where(F.col("address") != "").select("listing_id", F.struct(*HOME).alias("home"))
    smallest = placed.groupBy("home").agg(F.min("listing_id").alias("other"))
    homes = connected_components(placed.join(smallest, "home").select("listing_id", "other"))
    adverts = described.groupBy("listing_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    named = adverts.join(homes.withColumnRenamed("node", "listing_id"), "listing_id", "left").select(
        "listing_id", F.coalesce("component", "listing_id").alias("home_id"), "first", "last")
    totals = named.groupBy("home_id").agg(
        F.count("*").alias("n_adverts"), F.min("first").alias("first"), F.max("last").alias("home_last_seen"))
    return named.select("listing_id", "home_id").join(totals, "home_id").select(
        "listing_id", "home_id", "n_adverts", F.col("first.snapshot_date").alias("home_first_seen"),
        "home_last_seen", F.col("first.price").alias("home_first_price"))


def same_home_price_index(sightings: DataFrame, adverts: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Price index of each micro-zone and of the whole city that follows the same homes from date to date.

    A home on offer at two successive ones of ``dates`` gives the later one a ratio of prices, each the lowest
    of its adverts then. An area's ``mean_ratio`` is the geometric mean of its homes' ratios, and the index
    is 100 on the first date and moves with it. A home advertised in several micro-zones counts in the first of
    them by name. ``adverts`` tells which home an advert offers (see ``link_reposted_homes``).
    """
    offered = (
        sightings.where(F.col("price") > 0).join(adverts.select("listing_id", "home_id"), "listing_id")
        .groupBy("home_id", "snapshot_date").agg(F.min("price").alias("price"), F.min("microzone").alias("microzone"))
    )
    own = Window.partitionBy("home_id").orderBy("snapshot_date")
    follows = F.lag(next_date(dates, "snapshot_date")).over(own) == F.col("snapshot_date")
    growth = F.when(follows, F.ln(F.col("price") / F.lag("price").over(own)))
    moves = offered.select("snapshot_date", "microzone", growth.alias("growth")).where("growth IS NOT NULL")
    zones = sightings.where(F.col("price") > 0).select(F.lit("zone").alias("level"), "microzone").distinct()
    city = sightings.sparkSession.createDataFrame([("city", "")], "level string, microzone string")
    counted = F.count("growth").alias("n_homes"), F.avg("growth").alias("growth")
    means = (
        moves.groupBy("snapshot_date", F.lit("zone").alias("level"), "microzone").agg(*counted)
        .unionByName(moves.groupBy("snapshot_date", F.lit("city").alias("level"), F.lit("").alias("microzone")).agg(*counted))
    )
    calendar = F.explode(F.array(*map(F.lit, sorted(dates))).cast("array<date>")).alias("snapshot_date")
    so_far = Window.partitionBy("level", "microzone").orderBy("snapshot_date")
    return (
        city.unionByName(zones).select("level", "microzone", calendar)
        .join(means, ["level", "microzone", "snapshot_date"], "left")
        .select(
            "level", "microzone", "snapshot_date", F.coalesce("n_homes", F.lit(0)).alias("n_homes"),
            F.exp("growth").alias("mean_ratio"),
            (100 * F.exp(F.coalesce(F.sum("growth").over(so_far), F.lit(0.0)))).alias("price_index"),
        )
    )


def selling_time_curves(sightings: DataFrame, adverts: DataFrame, first_date: dt.date, last_date: dt.date,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of a segment's homes still on offer after so many weeks, homes not yet sold included.

    This is the product-limit estimate: a home still on offer on ``last_date`` counts as at risk for
    as long as it was watched. Homes already there on ``first_date`` are left out, as nobody knows since when.
    A home belongs to the segment of its first sighting. One row per segment and number of weeks after
    which a home left. ``adverts`` are the rows of ``link_reposted_homes``, so re-posting restarts nothing.
    """
    known = adverts.where(F.col("home_first_seen") > F.lit(first_date))
    homes = (
        sightings.join(known, "listing_id").where(F.col("snapshot_date") == F.col("home_first_seen"))
        .groupBy("home_id", "home_first_seen", "home_last_seen").agg(F.min(F.struct("microzone", "sqm")).alias("at"))
    )
    weeks = F.call_function("div", F.datediff("home_last_seen", "home_first_seen"), F.lit(7)).cast("int")
    counts = homes.groupBy("at.microzone", band_of("at.sqm", rules).alias("band"), weeks.alias("weeks")).agg(
        F.count("*").alias("n_homes"), F.count_if(F.col("home_last_seen") < F.lit(last_date)).alias("n_left"))
    segment = Window.partitionBy("microzone", "band").orderBy("weeks")
    longer = F.sum("n_homes").over(segment.rowsBetween(1, Window.unboundedFollowing))
    at_risk = counts.withColumn("n_at_risk", F.col("n_left") + F.coalesce(longer, F.lit(0)))
    return at_risk.where("n_left > 0").withColumn(
        "share_remaining", F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(segment)
    ).select("microzone", "band", "weeks", "n_at_risk", "n_left", "share_remaining")


def estimate_fair_prices(today: DataFrame, earlier: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Each of today's clean listings with the price that other homes offered ``earlier`` suggest.

    The estimate is the surface times a typical price per m²: the median of the segment, drawn
    towards that of its micro-zone, which is drawn towards that of all homes. ``prior_weight`` is how
    many listings the wider median counts for, so a small or new segment still gets a sound estimate.
    Today's prices and earlier rows of today's ids play no part. Without earlier rows of a positive
    price, ``fair_price`` and ``gap`` are null.

    Medians are exact over price steps of 0.5 %, so a group of any size is a short list of counts.
    """
    step = F.round(F.ln(F.col("price") / F.col("sqm")) * PRICE_STEPS).cast("int")
    counts = materialize(
        earlier.where(F.col("price") > 0).join(today.select("listing_id"), "listing_id", "left_anti")
        .groupBy("microzone", "band", step.alias("step")).agg(F.count("*").alias("n"))
    )

    def medians(name: str, *keys: str) -> DataFrame:
        median = F.percentile("step", 0.5, F.col("n"))
        return counts.groupBy(*keys).agg(median.alias(name), F.sum("n").alias(f"n_{name}"))

    def drawn(name: str, wider):
        n = F.coalesce(f"n_{name}", F.lit(0))
        return (F.coalesce(name, F.lit(0.0)) * n + wider * prior_weight) / (n + prior_weight)

    overall = F.lit(medians("all").first()["all"]).cast("double")
    fair = F.col("sqm") * F.exp(drawn("segment_median", drawn("zone_median", overall)) / PRICE_STEPS)
    return (
        today.join(medians("zone_median", "microzone"), "microzone", "left")
        .join(medians("segment_median", "microzone", "band"), ["microzone", "band"], "left")
        .select("listing_id", "microzone", "sqm", "price", fair.alias("fair_price"))
        .withColumn("gap", (F.col("price") - F.col("fair_price")) / F.col("fair_price"))
    )
