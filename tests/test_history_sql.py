"""History jobs agree row for row with DuckDB statements."""

import datetime as dt

import pytest

from casascope.operators import history
from casascope.plans import history_jobs as Hj
from casascope.sources.tables import read_table
from tests.helpers import assert_same_rows

CHECKED = ["append_listing_history", "append_benchmark_history", "zone_price_trend",
           "snapshot_changes", "lost_listings_by_snapshot", "price_change_log"]


def test_history_replay_is_unchanged(spark, sf0001, tmp_path):
    out = str(tmp_path / "history")
    first = sorted(map(tuple, Hj.append_listing_history(spark, sf0001, output_dir=out).collect()))
    again = sorted(map(tuple, Hj.append_listing_history(spark, sf0001, output_dir=out).collect()))
    assert first == again and first


def test_benchmark_history_adds_only_missing_dates(spark, sf0001, tmp_path):
    out = str(tmp_path / "benchmarks")
    first = sorted(map(tuple, Hj.append_benchmark_history(spark, sf0001, output_dir=out).collect()))
    stored = sorted(p.name for p in tmp_path.joinpath("benchmarks").iterdir() if p.name.startswith("snapshot_date="))
    again = sorted(map(tuple, Hj.append_benchmark_history(spark, sf0001, output_dir=out).collect()))
    assert first == again and first
    assert sorted(p.name for p in tmp_path.joinpath("benchmarks").iterdir()
                  if p.name.startswith("snapshot_date=")) == stored


def test_changes_of_adverts_that_pause_or_lack_an_id(spark):
    d1, d2, d3 = dates = [dt.date(2024, 1, d) for d in (8, 15, 22)]
    daily = spark.createDataFrame([
        (d1, "pauses", "Z1", 100), (d3, "pauses", "Z2", 90),
        (d1, "stays", "Z1", 100), (d2, "stays", "Z1", 90), (d3, "stays", "Z1", 95),
        (d2, "short", "Z1", 100),
        (d1, None, "Z3", 100), (d2, None, "Z3", 100),
    ], "snapshot_date date, listing_id string, microzone string, price long")
    changes = history.snapshot_changes(daily, dates).select("snapshot_date", "listing_id", "previous_price", "price", "event")
    assert sorted(map(repr, map(tuple, changes.collect()))) == sorted(map(repr, [
        (d2, "pauses", 100, None, "gone"), (d3, "pauses", None, 90, "new"),
        (d2, "stays", 100, 90, "cut"), (d3, "stays", 90, 95, "rise"),
        (d2, "short", None, 100, "new"), (d3, "short", 100, None, "gone"),
        (d2, None, None, 100, "new"), (d2, None, 100, None, "gone"), (d3, None, 100, None, "gone"),
    ]))
    counts = {tuple(r)[:2]: tuple(r)[2:] for r in history.lost_listings_by_snapshot(daily, dates).collect()}
    assert counts == {  # new, returned, gone, cut, rise
        (d2, "Z1"): (1, 0, 1, 1, 0), (d2, "Z3"): (1, 0, 1, 0, 0),
        (d3, "Z1"): (0, 0, 1, 0, 1), (d3, "Z2"): (0, 1, 0, 0, 0), (d3, "Z3"): (0, 0, 1, 0, 0),
    }


def test_lost_listings_need_no_join_of_the_snapshots(spark, sf0001):
    plan = Hj.lost_listings_by_snapshot(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation [") == 1


def test_a_single_snapshot_has_no_changes(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "listing_rows").where("snapshot_date = '2024-01-08'")
    rows.write.parquet(f"{tmp_path}/listing_rows.parquet")
    assert Hj.snapshot_changes(spark, str(tmp_path)).collect() == []
    assert Hj.lost_listings_by_snapshot(spark, str(tmp_path)).collect() == []
