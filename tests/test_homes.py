"""Re-posted homes, fair prices, the opportunity backtest and the listing sheet."""

import datetime as dt
import os
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casascope.operators import homes
from casascope.operators.components import connected_components
from casascope.plans import listing_jobs, market_jobs
from casascope.sources import sinks
from casascope.sources.tables import chosen_loads, read_table, snapshot_rows

SIGHTING = ("listing_id string, address string, microzone string, sqm int, floor string, bathrooms int, "
            "snapshot_date date, price bigint")


def day(n):
    return dt.date(2024, 1, n)


def test_components_against_a_search(spark):
    pick = random.Random(3)
    edges = [(f"n{pick.randrange(300)}", f"n{pick.randrange(300)}") for _ in range(200)]
    edges += [(f"p{i}", f"p{i + 1}") for i in range(60)] + [(None, "n1"), ("n2", None)]
    near = {}
    for a, b in edges:
        if a and b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        todo = [] if start in expected else [start]
        while todo:
            node = todo.pop()
            if node not in expected:
                expected[node] = start
                todo += near[node]
    found = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_adverts_of_one_home_are_linked_through_others(spark):
    # Made-up sightings: b links a to c, since its address was corrected between two dates.
    rows = [
        ("a", " Via  Po 1", "Z1", 50, "2", 1, day(8), 110), ("b", "via po\t1 ", "Z1", 50, "2", 1, day(8), 100),
        ("b", "Via Pò 1", "Z1", 50, "2", 1, day(15), 90), ("c", "VIA PÒ 1", "Z1", 50, "2", 1, day(22), 80),
        ("c", "VIA PÒ 1", "Z1", 50, "2", 1, day(22), 80), ("d", "Via Po 1", "Z1", 50, "3", 1, day(1), 70),
        ("e", " ", "Z1", 50, "2", 1, day(1), 60), ("f", "", "Z1", 50, "2", 1, day(1), 50),
        ("g", None, "Z1", 50, "2", 1, day(1), 40),
    ]
    found = homes.link_reposted_homes(spark.createDataFrame(rows, SIGHTING)).collect()
    one = [(i, "a", 3, day(8), day(22), 100) for i in "abc"]
    own = [(i, i, 1, day(1), day(1), p) for i, p in (("d", 70), ("e", 60), ("f", 50), ("g", 40))]
    assert sorted(map(tuple, found)) == one + own


def test_fair_prices_beat_one_price_per_square_metre(spark, sf001):
    found = [r for r in market_jobs.estimate_fair_prices(spark, sf001).collect() if r.price > 0]
    today = listing_jobs.clean_listings(spark, sf001)
    date = today.first().snapshot_date
    earlier = listing_jobs.clean_all_snapshots(read_table(spark, sf001, "listing_rows"), before=date)
    others = earlier.join(today, "listing_id", "left_anti").select("price", "sqm").collect()
    typical = statistics.median(r.price / r.sqm for r in others)

    def error(guess):
        return statistics.median(abs(guess(r) - r.price) / r.price for r in found)

    assert len(found) > 500 and all(r.fair_price > 0 for r in found)
    assert error(lambda r: r.fair_price) < 0.75 * error(lambda r: r.sqm * typical)
    doubled = homes.estimate_fair_prices(today.withColumn("price", F.col("price") * 2), earlier).collect()
    assert {r.listing_id: r.fair_price for r in doubled if r.price > 0} == pytest.approx(
        {r.listing_id: r.fair_price for r in found})


def test_fair_prices_of_new_zones_and_without_history(spark):
    schema = "listing_id string, microzone string, band string, sqm int, price bigint"
    today = spark.createDataFrame([("a", "Z1", "0_50", 50, 1), ("b", "new", "0_50", 40, 90000)], schema)
    earlier = spark.createDataFrame([("c", "Z1", "0_50", 10, 20000), ("a", "Z1", "0_50", 10, 9), ("d", "Z1", "0_50", 9, -5)], schema)
    found = {r.listing_id: r for r in homes.estimate_fair_prices(today, earlier).collect()}
    assert found["a"].fair_price == pytest.approx(100000, rel=0.005)
    assert found["b"].fair_price == pytest.approx(80000, rel=0.005)
    assert found["b"].gap == pytest.approx(90000 / found["b"].fair_price - 1)
    alone = homes.estimate_fair_prices(today, earlier.limit(0)).collect()
    assert [(r.fair_price, r.gap) for r in alone] == [(None, None)] * 2


def test_backtest_against_a_loop_over_dates(spark, sf0001):
    dates = sorted(r[0] for r in read_table(spark, sf0001, "listing_rows").select("snapshot_date").distinct().collect())
    expected = {}
    for date, following in list(zip(dates, dates[1:]))[-4:]:
        cheap = {r.listing_id for r in listing_jobs.find_opportunities(spark, sf0001, date).collect()}
        there = {r.listing_id: r.price for r in listing_jobs.dedupe_across_zones(spark, sf0001, following).collect()}
        for r in listing_jobs.trimmed_listings(spark, sf0001, date).collect():
            counts = expected.setdefault((date, r.listing_id in cheap), [0] * 4)
            price = there.get(r.listing_id)
            for i, hit in enumerate((True, price is None, price and price < r.price, price and price > r.price)):
                counts[i] += bool(hit)
    found = {tuple(r)[:2]: list(r)[2:] for r in market_jobs.backtest_opportunities(spark, sf0001).collect()}
    assert max(d for d, _ in found) == dates[-2]
    assert {k: v for k, v in found.items() if k[0] >= dates[-5]} == expected


def test_backtest_gathers_no_texts_to_see_who_is_still_listed(spark, sf0001):
    plan = market_jobs.backtest_opportunities(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and ("url" in line or "address" in line)]


def test_backtest_of_a_single_snapshot_is_empty(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "listing_rows").where("snapshot_date = '2024-01-08'")
    rows.write.parquet(f"{tmp_path}/listing_rows.parquet")
    assert market_jobs.backtest_opportunities(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_listing_sheet_holds_the_trimmed_rows_as_loaded(spark, request, tmp_path, which):
    base, out = request.getfixturevalue(which), str(tmp_path / "sheet")
    listing_jobs.export_listings(spark, base, "2024-01-08", output_dir=out)
    sheet = listing_jobs.export_listings(spark, base, output_dir=out)
    names = [c for c in sheet.columns if c != "band"]
    raw = snapshot_rows(read_table(spark, base, "listing_rows")).withColumn(
        "snapshot_date", F.date_format("snapshot_date", "yyyy-MM-dd"))
    rows = sheet.collect()
    assert {tuple(r[c] for c in names) for r in rows} <= set(map(tuple, raw.select(names).collect()))
    kept = listing_jobs.trimmed_listings(spark, base).select("listing_id", "microzone", "band", "sqm", "price")
    assert Counter((r.listing_id, r.microzone, r.band, r.sqm, r.price) for r in rows) == Counter(map(tuple, kept.collect()))


def test_known_segments_are_kept_between_runs(spark, sf0001, tmp_path):
    out = str(tmp_path / "known")
    dates = sorted(chosen_loads(read_table(spark, sf0001, "listing_rows")))
    for date in (dates[2], dates[1], dates[4]):
        kept = listing_jobs.discover_segments(spark, sf0001, date, output_dir=out)
        fresh = listing_jobs.discover_segments(spark, sf0001, date)
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, fresh.collect()))
    assert sinks.present_dates(spark, out) == set(dates[:4])


def test_known_segments_are_found_without_removing_reposts(spark, sf0001, monkeypatch):
    stored, replace = [], sinks.replace_dated
    monkeypatch.setattr(sinks, "replace_dated", lambda df, *where: stored.append(df) or replace(df, *where))
    listing_jobs.discover_segments(spark, sf0001)
    plan = stored[0]._jdf.queryExecution().optimizedPlan().toString()
    # One row per advert, then the distinct segments: a re-post has the segment of the advert that it repeats.
    assert plan.count("Aggregate [") == 2


def test_all_segments_of_the_first_snapshot_are_new(spark, sf0001):
    found = {(r.microzone, r.band): r.n_listings for r in listing_jobs.discover_segments(spark, sf0001, "2024-01-08").collect()}
    clean = listing_jobs.clean_listings(spark, sf0001, "2024-01-08").collect()
    assert found == Counter((r.microzone, r.band) for r in clean)


def test_fair_prices_from_a_kept_history(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    dates = sorted(chosen_loads(read_table(spark, sf0001, "listing_rows")))
    for date in (dates[2], dates[1], dates[4]):
        kept = market_jobs.estimate_fair_prices(spark, sf0001, date, output_dir=out)
        fresh = market_jobs.estimate_fair_prices(spark, sf0001, date)
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, fresh.collect()))
    assert sinks.present_dates(spark, out) == set(dates[:4])
    # Every date was written once: the last run added two.
    assert len([n for n in os.listdir(out) if n.startswith("revision=")]) == 2
