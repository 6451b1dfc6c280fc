"""Market views over the cleaned listings: how long adverts stay listed, how
the stock of a zone splits across agencies, and how prices spread inside a
segment.

All three are grouped aggregates with map-side partial results, so a hot
micro-zone or agency is combined per input partition before the shuffle. The
only window runs over already aggregated rows (one per agency and zone).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casascope.functions.scoring import price_per_sqm
from casascope.operators.history import next_date

QUANTILES = (0.25, 0.5, 0.75)


def time_on_market(daily: DataFrame, last_date: dt.date) -> DataFrame:
    """Per advert id: first and last snapshot it was listed in, how many
    snapshots it appeared in, its first and last price, the micro-zone of its
    last sighting, whole weeks between first and last sighting, and whether
    it is still listed on ``last_date``.

    ``daily`` holds at most one row per (snapshot_date, listing_id).
    """
    return daily.groupBy("listing_id").agg(
        F.max_by("microzone", "snapshot_date").alias("microzone"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min_by("price", "snapshot_date").alias("first_price"),
        F.max_by("price", "snapshot_date").alias("last_price"),
    ).select(
        "listing_id", "microzone", "first_seen", "last_seen", "n_snapshots",
        (F.datediff("last_seen", "first_seen") / 7).cast("int").alias("weeks_listed"),
        "first_price", "last_price",
        (F.col("last_price") - F.col("first_price")).alias("price_change"),
        (F.col("last_seen") == F.lit(last_date)).alias("still_listed"),
    )


def agency_share(clean: DataFrame) -> DataFrame:
    """Per snapshot, micro-zone and agency: listings, share of the zone's
    listings, and the agency's rank in the zone (1 = most listings; ties
    share a rank)."""
    counts = clean.groupBy("snapshot_date", "microzone", "agency").agg(
        F.count(F.lit(1)).alias("n_listings")
    )
    zone = Window.partitionBy("snapshot_date", "microzone")
    return counts.select(
        "snapshot_date", "microzone", "agency", "n_listings",
        (F.col("n_listings") / F.sum("n_listings").over(zone)).alias("share"),
        F.dense_rank().over(zone.orderBy(F.col("n_listings").desc())).alias("rank"),
    )


def segment_price_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per snapshot and segment: listing count, lowest, quartiles and highest
    integer price per m².

    Quartiles come from a bounded-memory quantile sketch (``percentile_approx``
    with ``accuracy``): each returned value is a price in the segment whose
    rank is within ``n / accuracy`` of the exact one, and a segment of any
    size is summarised without gathering its rows in one place.
    """
    ppsqm = price_per_sqm()
    return listings.groupBy("snapshot_date", "microzone", "band", "segment").agg(
        F.count(ppsqm).alias("n_listings"),
        F.min(ppsqm).alias("min_price_sqm"),
        F.percentile_approx(ppsqm, list(QUANTILES), accuracy).alias("_q"),
        F.max(ppsqm).alias("max_price_sqm"),
    ).select(
        "snapshot_date", "microzone", "band", "segment", "n_listings", "min_price_sqm",
        F.col("_q")[0].alias("p25_price_sqm"),
        F.col("_q")[1].alias("median_price_sqm"),
        F.col("_q")[2].alias("p75_price_sqm"),
        "max_price_sqm",
    )


def opportunity_lifetimes(scored: DataFrame, daily: DataFrame, last_date: dt.date, limit: float) -> DataFrame:
    """Per advert that was ever an opportunity (deviation at most ``limit``
    in some snapshot): the first snapshot it qualified in, with its micro-zone,
    price and deviation then; how many snapshots it qualified in; its last
    sighting on the market; whole weeks from qualifying to that sighting; and
    whether it is still listed on ``last_date``.

    ``scored`` holds the scored listings of many snapshots (one row per
    advert and date); ``daily`` the listings present on each date, outliers
    included, so an advert trimmed later still counts as on the market.
    """
    cheap = scored.filter(F.col("deviation") <= F.lit(limit)).groupBy("listing_id").agg(
        F.min("snapshot_date").alias("first_cheap"),
        F.min_by(F.struct("microzone", "price", "deviation"), "snapshot_date").alias("_first"),
        F.count(F.lit(1)).alias("n_cheap_snapshots"),
    )
    seen = daily.groupBy("listing_id").agg(F.max("snapshot_date").alias("last_seen"))
    return cheap.join(seen, "listing_id", "left").select(
        "listing_id",
        F.col("_first.microzone").alias("microzone"),
        "first_cheap",
        F.col("_first.price").alias("price"),
        F.col("_first.deviation").alias("deviation"),
        "n_cheap_snapshots",
        "last_seen",
        (F.datediff("last_seen", "first_cheap") / 7).cast("int").alias("weeks_on_market"),
        (F.col("last_seen") == F.lit(last_date)).alias("still_listed"),
    )


def backtest_opportunities(scored: DataFrame, daily: DataFrame, dates, limit: float) -> DataFrame:
    """Whether homes flagged as opportunities leave the market or change price sooner than others.

    Per snapshot but the last, and per flag (deviation at most ``limit``): the scored listings, and
    how many of them by the next snapshot were gone, cheaper or dearer. ``daily`` holds the listings
    on the market on each of ``dates``, so one trimmed as an outlier next time isn't gone.
    """
    following = daily.select("listing_id", F.col("snapshot_date").alias("_next"), F.col("price").alias("_price"),
                             F.lit(True).alias("_there"))
    flagged = scored.select(
        "snapshot_date", "listing_id", "price", next_date(dates, "snapshot_date").alias("_next"),
        F.coalesce(F.col("deviation") <= F.lit(limit), F.lit(False)).alias("is_opportunity"),
    ).where(F.col("_next").isNotNull())
    return flagged.join(following, ["listing_id", "_next"], "left").groupBy("snapshot_date", "is_opportunity").agg(
        F.count("*").alias("n_listings"),
        F.count_if(F.col("_there").isNull()).alias("n_gone"),
        F.count_if(F.col("_price") < F.col("price")).alias("n_cut"),
        F.count_if(F.col("_price") > F.col("price")).alias("n_raised"),
    )
