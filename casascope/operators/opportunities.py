"""The opportunity state: admit, track, refresh, mark lost, prune, publish.

The state is one row per tracked advert (ids are not enforced unique). Each
step is a join on ``listing_id`` between the prior state and today's scored
listings; both are hash-partitioned on the id once and Spark reuses that
exchange across the steps of one plan. Ids are near-unique after
de-duplication, and AQE splits a skewed partition of the prior state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casascope.functions.scoring import is_total_basis
from casascope.rules import DEFAULT_RULES, Rules

STATE_COLUMNS = [
    "listing_id", "owner", "first_seen", "status", "microzone", "band", "segment",
    "snapshot_date", "price", "price_sqm", "deviation", "change", "is_deleted",
]

FEED_COLUMNS = [
    "listing_id", "first_seen", "status", "owner", "microzone", "address", "sqm",
    "floor", "price", "price_sqm", "deviation", "agency", "url",
]


def price_move(new_price, old_price, rules: Rules = DEFAULT_RULES) -> Column:
    """Label of a price move: cut, rise, or unchanged."""
    new_price = F.col(new_price) if isinstance(new_price, str) else new_price
    old_price = F.col(old_price) if isinstance(old_price, str) else old_price
    return (
        F.when(new_price < old_price, F.lit(rules.change_cut))
        .when(new_price > old_price, F.lit(rules.change_rise))
        .otherwise(F.lit(rules.change_none))
    )


def keep_interesting(limit: float, deviation: str | Column = "deviation") -> Column:
    """Prune rule: keep a null deviation or one at most ``limit``."""
    deviation = F.col(deviation) if isinstance(deviation, str) else deviation
    return deviation.isNull() | (deviation <= F.lit(limit))


def admit_opportunities(scored: DataFrame, prior: DataFrame, snapshot_date: dt.date,
                        rules: Rules = DEFAULT_RULES, compat: bool = False) -> DataFrame:
    """New state rows for scored listings whose id is not tracked yet.

    Admitted when the score is at most ``admit_limit`` (null never). With
    ``compat`` the total-price bands are scored as ``price - 1``, the legacy
    job's misplaced bracket, and that score is what gets stored.
    """
    score = F.col("deviation")
    if compat:
        score = F.when(is_total_basis("band", rules), (F.col("price") - 1).cast("double")).otherwise(score)
    fresh = scored.join(prior.select("listing_id"), "listing_id", "left_anti")
    return (
        fresh.withColumn("deviation", score)
        .filter(F.col("deviation") <= F.lit(rules.admit_limit))
        .select(
            "listing_id",
            F.lit(None).cast("string").alias("owner"),
            F.lit(snapshot_date).cast("date").alias("first_seen"),
            F.lit(rules.status_new).alias("status"),
            "microzone", "band", "segment",
            F.lit(snapshot_date).cast("date").alias("snapshot_date"),
            "price", "price_sqm", "deviation",
            F.lit(rules.change_none).alias("change"),
            F.lit(False).alias("is_deleted"),
        )
    )


def _scored_side(scored: DataFrame) -> DataFrame:
    return scored.select(
        "listing_id",
        F.col("microzone").alias("_microzone"),
        F.col("band").alias("_band"),
        F.col("segment").alias("_segment"),
        F.col("snapshot_date").alias("_snapshot_date"),
        F.col("price").alias("_price"),
        F.col("price_sqm").alias("_price_sqm"),
        F.col("deviation").alias("_deviation"),
        F.lit(True).alias("_hit"),
    )


def track_price_changes(prior: DataFrame, scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tracked rows whose advert is still listed, labelled by price direction."""
    return prior.join(_scored_side(scored), "listing_id").select(
        "listing_id",
        F.col("price").alias("previous_price"),
        F.col("_price").alias("price"),
        F.col("_price_sqm").alias("price_sqm"),
        F.col("_deviation").alias("deviation"),
        F.col("_snapshot_date").alias("snapshot_date"),
        price_move("_price", "price", rules).alias("change"),
    )


def refresh_opportunities(prior: DataFrame, scored: DataFrame) -> DataFrame:
    """Every tracked row, re-scored against today's benchmarks when listed."""
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return prior.join(_scored_side(scored), "listing_id", "left").select(
        "listing_id",
        F.when(hit, F.col("_microzone")).otherwise(F.col("microzone")).alias("microzone"),
        F.when(hit, F.col("_band")).otherwise(F.col("band")).alias("band"),
        F.when(hit, F.col("_segment")).otherwise(F.col("segment")).alias("segment"),
        F.when(hit, F.col("_price_sqm")).otherwise(F.col("price_sqm")).alias("price_sqm"),
        F.when(hit, F.col("_deviation")).otherwise(F.col("deviation")).alias("deviation"),
        hit.alias("refreshed"),
    )


def _present_ids(listings: DataFrame) -> DataFrame:
    return listings.select("listing_id").distinct().withColumn("_present", F.lit(True))


def mark_lost(prior: DataFrame, trimmed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every tracked row; ``change`` becomes lost when its advert is not among
    today's trimmed listings (an advert trimmed as an outlier counts as lost)."""
    return prior.join(_present_ids(trimmed), "listing_id", "left").select(
        "listing_id",
        F.when(F.col("_present"), F.col("change")).otherwise(F.lit(rules.change_lost)).alias("change"),
    )


def prune_opportunities(state: DataFrame, rules: Rules = DEFAULT_RULES, limit: float | None = None) -> DataFrame:
    """Drop rows whose deviation exceeds the limit, whatever owner or status."""
    return state.filter(keep_interesting(rules.prune_limit if limit is None else limit))


def latest_opportunities(state: DataFrame, k: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` newest opportunities not marked lost, for the feed.

    Ordered by first_seen descending, then id and url; Spark plans the sort and
    limit as one top-k that keeps only ``k`` rows per task.
    """
    return (
        state.filter(F.col("change") != F.lit(rules.change_lost))
        .orderBy(F.col("first_seen").desc(), F.col("listing_id").asc(), F.col("url").asc())
        .limit(k)
        .select(*FEED_COLUMNS)
    )


def advance_opportunities(prior: DataFrame, scored: DataFrame, snapshot_date: dt.date,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One state step: track and refresh listed adverts, mark the rest lost,
    admit new cheap listings, then prune.

    ``scored`` holds today's trimmed listings with their final deviations
    (no limit applied). Duplicate prior ids each keep their own row.
    """
    hit = F.coalesce(F.col("_hit"), F.lit(False))

    def pick(name: str) -> Column:
        return F.when(hit, F.col(f"_{name}")).otherwise(F.col(name)).alias(name)

    carried = prior.join(_scored_side(scored), "listing_id", "left").select(
        "listing_id", "owner", "first_seen", "status",
        pick("microzone"), pick("band"), pick("segment"), pick("snapshot_date"),
        pick("price"), pick("price_sqm"), pick("deviation"),
        F.when(hit, price_move("_price", "price", rules))
        .otherwise(F.lit(rules.change_lost)).alias("change"),
        "is_deleted",
    )
    admitted = admit_opportunities(scored, prior, snapshot_date, rules)
    return prune_opportunities(carried.unionByName(admitted), rules)


def advance_opportunities_compat(prior: DataFrame, scored: DataFrame, kept: DataFrame,
                                 snapshot_date: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One state step as the legacy job runs it: tracked rows are never updated,
    only marked lost (and a lost row stays lost); admission uses the compat
    score; then prune."""
    carried = prior.join(_present_ids(kept), "listing_id", "left").select(
        *[c for c in STATE_COLUMNS if c != "change"],
        F.when(F.col("_present"), F.col("change")).otherwise(F.lit(rules.change_lost)).alias("change"),
    ).select(*STATE_COLUMNS)
    admitted = admit_opportunities(scored, prior, snapshot_date, rules, compat=True)
    return prune_opportunities(carried.unionByName(admitted), rules)
