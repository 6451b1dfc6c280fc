"""Histories that late or repeated loads change, and adverts followed through a crawl."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from casascope.plans import crawl_jobs, listing_jobs, opportunity_jobs
from casascope.session import materialize
from casascope.sources import sinks
from casascope.sources.tables import read_table
from tests.helpers import _norm


def rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_a_failed_restatement_leaves_the_old_history(spark, tmp_path):
    out, days = str(tmp_path / "history"), [dt.date(2024, 1, d) for d in (1, 8, 15)]
    old = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "n int, snapshot_date date")
    sinks.append_dated(old, out)
    with pytest.raises(Exception, match="stop"):
        sinks.replace_dated(old.withColumn("n", F.raise_error(F.lit("stop")).cast("int")), out, days[:2])
    assert rows(sinks.read_dated(spark, out)) == rows(old)
    # One date gets another row, one loses its only one, and the third stays.
    sinks.replace_dated(old.where("n = 0").withColumn("n", F.lit(7)), out, days[:2])
    assert rows(sinks.read_dated(spark, out)) == Counter([(7, days[0]), (2, days[2])])
    assert sinks.present_dates(spark, out) == set(days)


def test_segments_of_a_date_loaded_again_are_found_anew(spark, sf0001, tmp_path):
    listings, base, out = read_table(spark, sf0001, "listing_rows"), str(tmp_path / "in"), str(tmp_path / "known")
    dates = sorted(r[0] for r in listings.select("snapshot_date").distinct().collect())
    first = listings.where(F.col("snapshot_date").isin(dates[:3]))
    first.write.parquet(f"{base}/listing_rows.parquet")
    listing_jobs.discover_segments(spark, base, output_dir=out)
    # A later load of the second date has none of the segments that were new then.
    later = first.where(F.col("snapshot_date") == dates[0]).withColumns(
        {"snapshot_date": F.lit(dates[1]), "loaded_at": F.lit(dt.datetime(2025, 1, 1))})
    later.write.mode("append").parquet(f"{base}/listing_rows.parquet")
    spark.catalog.refreshByPath(base)
    kept = listing_jobs.discover_segments(spark, base, output_dir=out)
    assert rows(kept) == rows(listing_jobs.discover_segments(spark, base))


def test_events_account_for_the_state(spark, sf0001):
    events = Counter(e.event for e in opportunity_jobs.opportunity_events(spark, sf0001).collect())
    state = read_table(spark, sf0001, "tracked_opportunities")
    start = state.count()
    for date in sorted(r[0] for r in read_table(spark, sf0001, "listing_rows").select("snapshot_date").distinct().collect()):
        chain = listing_jobs.snapshot_chain(read_table(spark, sf0001, "listing_rows"), date)
        state = materialize(opportunity_jobs.advance_state(chain, state))
    assert start + events["new"] - events["dropped"] == state.count()


def test_bodies_stay_out_of_the_choice_of_pages(spark, sf0001):
    plan = crawl_jobs.resolve_pages(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "html" in line]
