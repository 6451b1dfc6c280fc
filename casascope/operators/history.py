"""Listings over time: dated history, snapshot-to-snapshot changes, price logs.

All dates are handled in one pass: per-date de-duplication and benchmarks key
on ``snapshot_date`` too, and "the previous snapshot" is a literal date-to-date
map built from the (small) list of loads. Consecutive snapshots are compared along
each advert's sightings, rather than in a loop over dates or a join of the table with itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casascope.functions.scoring import band_of
from casascope.operators import cleaning
from casascope.rules import DEFAULT_RULES, Rules
from casascope.sources.tables import chosen_loads, rows_of_loads

HISTORY_COLUMNS = ["listing_id", "microzone", "sqm", "price", "band", "snapshot_date", "loaded_at"]


def listing_history_rows(listing_rows: DataFrame, rules: Rules = DEFAULT_RULES, picked: dict | None = None) -> DataFrame:
    """Banded rows of each date's earliest load (the first load of a day wins)."""
    picked = chosen_loads(listing_rows, "earliest") if picked is None else picked
    return rows_of_loads(listing_rows, picked).select(
        "listing_id", "microzone", "sqm", "price", band_of("sqm", rules).alias("band"),
        "snapshot_date", "loaded_at",
    )


def daily_listings(listing_rows: DataFrame, rules: Rules = DEFAULT_RULES, picked: dict | None = None) -> DataFrame:
    """Per snapshot date, the cross-zone de-duplicated listings of its latest load, with micro-zone and price."""
    picked = chosen_loads(listing_rows, "latest") if picked is None else picked
    plausible = cleaning.filter_listings(rows_of_loads(listing_rows, picked), rules)
    return cleaning.dedupe_across_zones(plausible, columns=("microzone", "price"))


def next_date(dates, date: str) -> Column:
    """The one of ``dates`` that follows the column ``date``; null after the last."""
    dates = sorted(dates)
    pairs = [x for p, d in zip(dates, dates[1:]) for x in (F.lit(p), F.lit(d))]
    return F.element_at(F.create_map(*pairs), F.col(date)) if pairs else F.lit(None).cast("date")


def snapshot_changes(daily: DataFrame, dates) -> DataFrame:
    """For consecutive snapshot dates (P, D): each id in either, with its
    event: new, gone, cut, rise or same. ``dates`` lists every snapshot date.
    ``seen_before`` tells whether any snapshot before D had an id that D has.

    ``daily`` holds at most one row per date and id, so the window per advert id is small.
    """
    dates = sorted(dates)
    if len(dates) < 2:
        daily = daily.limit(0)
    sightings = Window.partitionBy("listing_id").orderBy("snapshot_date")
    known = F.col("listing_id").isNotNull()  # adverts without an id are never the same one
    seen = daily.select("snapshot_date", "listing_id", "price", "microzone").withColumns({
        "_before": F.when(known, F.lag("snapshot_date").over(sightings)),
        "_price_before": F.lag("price").over(sightings),
        "_zone_before": F.lag("microzone").over(sightings),
        "_after": F.when(known, F.lead("snapshot_date").over(sightings)),
    })
    # A sighting counts on its own date and, if the advert is missing from the next snapshot, on that date too.
    following = next_date(dates, "snapshot_date")
    missing = F.when(F.col("_after") == following, None).otherwise(following)
    counted = seen.withColumn("_date", F.explode(F.array("snapshot_date", missing)))
    gone = F.col("_date") > F.col("snapshot_date")
    stayed = next_date(dates, "_before") == F.col("snapshot_date")
    both = counted.where(F.col("_date") > F.lit(min(dates, default=None))).select(
        F.col("_date").alias("snapshot_date"), "listing_id",
        F.when(gone, F.col("price")).when(stayed, F.col("_price_before")).alias("previous_price"),
        F.when(gone, F.col("microzone")).when(stayed, F.col("_zone_before")).alias("_zone_p"),
        F.when(~gone, F.col("price")).alias("price"),
        F.when(~gone, F.col("microzone")).alias("_zone_d"),
        F.col("_before").isNotNull().alias("seen_before"),
    )
    event = (
        F.when(F.col("previous_price").isNull() & F.col("_zone_p").isNull(), F.lit("new"))
        .when(F.col("_zone_d").isNull(), F.lit("gone"))
        .when(F.col("price") < F.col("previous_price"), F.lit("cut"))
        .when(F.col("price") > F.col("previous_price"), F.lit("rise"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        "snapshot_date", "listing_id", "previous_price", "price", event.alias("event"),
        F.coalesce(F.col("_zone_d"), F.col("_zone_p")).alias("microzone"), "seen_before",
    )


def lost_listings_by_snapshot(daily: DataFrame, dates) -> DataFrame:
    """Per (snapshot, micro-zone): adverts new, returned, gone, cut and risen.

    An id missing from the previous snapshot but seen on an earlier one counts
    as returned rather than new.
    """
    tagged = snapshot_changes(daily, dates).withColumn(
        "event",
        F.when((F.col("event") == "new") & F.col("seen_before"), F.lit("returned")).otherwise(F.col("event")),
    )

    def n(name: str):
        return F.count_if(F.col("event") == name).cast("long").alias(f"n_{name}")

    return tagged.groupBy("snapshot_date", "microzone").agg(
        n("new"), n("returned"), n("gone"), n("cut"), n("rise")
    )


def price_change_log(daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each advert's dated prices with the change since its previous sighting.

    The window is per advert id, so it holds one row per snapshot date.
    """
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    prev_price = F.lag("price").over(w)
    prev_date = F.lag("snapshot_date").over(w)
    logged = daily.select("listing_id", "snapshot_date", "price").withColumns(
        {"previous_price": prev_price, "_prev_date": prev_date}
    )
    return logged.select(
        "listing_id", "snapshot_date", "price", "previous_price",
        (F.datediff("snapshot_date", "_prev_date") / 7).cast("int").alias("weeks_since"),
        F.when(F.col("previous_price").isNull(), F.lit(None).cast("string"))
        .when(F.col("price") < F.col("previous_price"), F.lit(rules.change_cut))
        .when(F.col("price") > F.col("previous_price"), F.lit(rules.change_rise))
        .otherwise(F.lit(rules.change_none)).alias("change"),
    )


def zone_price_trend(benchmark_history: DataFrame) -> DataFrame:
    """Per segment and date, the average price per m² and its change from the
    previous date where the segment exists."""
    w = Window.partitionBy("microzone", "band").orderBy("snapshot_date")
    prev = F.lag("avg_price_sqm").over(w)
    return benchmark_history.select("microzone", "band", "snapshot_date", "avg_price_sqm").withColumn(
        "previous", prev
    ).withColumn(
        "pct_change",
        F.when(F.col("previous") != 0, (F.col("avg_price_sqm") - F.col("previous")) / F.col("previous")),
    )


def compare_benchmarks(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Averages and counts of every segment in two versions of the benchmark history, side by side.

    Where a version lacks the segment, its averages are null and its count is zero.
    """
    values = ["avg_price", "avg_price_sqm", "n_listings"]
    key = ["snapshot_date", "microzone", "band"]
    versions = {"published": published, "restated": restated}
    rows = reduce(DataFrame.unionByName, (
        df.select(*key, *values, F.lit(name).alias("version")) for name, df in versions.items()))
    both = rows.groupBy(*key).agg(*(
        F.max(F.when(F.col("version") == name, F.col(value))).alias(f"{name}_{value}")
        for value in values for name in versions
    ))
    return both.fillna(0, [f"{name}_n_listings" for name in versions])
