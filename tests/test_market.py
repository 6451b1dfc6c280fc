"""Market views: DuckDB statements for the exact ones, a brute-force check
for the sketched quartiles, and hand-built rows for the edge cases."""

import datetime as dt
import math

import pytest

from casascope.operators import market
from casascope.plans import market_jobs as M
from casascope.plans import oracle as sql
from casascope.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["time_on_market", "agency_share"])
@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_matches_duckdb(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(M, name)(spark, base), base, sql.statement(name))


def _rank_bounds(values, v):
    """Positions (1-based) that value ``v`` occupies in sorted ``values``."""
    ordered = sorted(values)
    below = sum(1 for x in ordered if x < v)
    equal = sum(1 for x in ordered if x == v)
    return below + 1, below + equal


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quartiles_against_brute_force(spark, request, which):
    from casascope.plans.snapshot import chain_from_dir

    base = request.getfixturevalue(which)
    kept = chain_from_dir(spark, base).trimmed.kept
    by_segment = {}
    for r in kept.select("segment", "price", "sqm").collect():
        by_segment.setdefault(r["segment"], []).append(int(r["price"] / r["sqm"]) if r["sqm"] else None)
    got = M.segment_price_quantiles(spark, base).collect()
    assert {r["segment"] for r in got} == set(by_segment)
    for r in got:
        values = [v for v in by_segment[r["segment"]] if v is not None]
        n = len(values)
        assert r["n_listings"] == n
        assert r["min_price_sqm"] == min(values) and r["max_price_sqm"] == max(values)
        slack = math.ceil(n / 10_000) + 1
        for p, col in zip(market.QUANTILES, ["p25_price_sqm", "median_price_sqm", "p75_price_sqm"]):
            low, high = _rank_bounds(values, r[col])
            target = p * n
            assert low - slack <= target <= high + slack, (r["segment"], col, r[col], low, high, n)


def test_time_on_market_hand_rows(spark):
    d1, d2, d3 = dt.date(2024, 1, 8), dt.date(2024, 1, 15), dt.date(2024, 1, 22)
    daily = spark.createDataFrame(
        [
            ("a", "Z1", d1, 100), ("a", "Z2", d3, 90),   # leaves for a week, returns cheaper, moved zone
            ("b", "Z1", d2, 50),                         # seen once, gone by the last date
            ("c", "Z1", d1, -5), ("c", "Z1", d2, -5), ("c", "Z1", d3, -5),  # odd negative price stays
        ],
        "listing_id string, microzone string, snapshot_date date, price bigint",
    )
    rows = {r["listing_id"]: r for r in market.time_on_market(daily, d3).collect()}
    assert (rows["a"]["microzone"], rows["a"]["n_snapshots"], rows["a"]["weeks_listed"]) == ("Z2", 2, 2)
    assert (rows["a"]["first_price"], rows["a"]["last_price"], rows["a"]["price_change"]) == (100, 90, -10)
    assert rows["a"]["still_listed"] and not rows["b"]["still_listed"]
    assert rows["b"]["weeks_listed"] == 0 and rows["c"]["n_snapshots"] == 3 and rows["c"]["price_change"] == 0


def test_agency_share_ties_share_a_rank(spark):
    d = dt.date(2024, 1, 8)
    clean = spark.createDataFrame(
        [("Z1", "A", d), ("Z1", "A", d), ("Z1", "B", d), ("Z1", "C", d), ("Z2", "Private", d)],
        "microzone string, agency string, snapshot_date date",
    )
    rows = {(r["microzone"], r["agency"]): r for r in market.agency_share(clean).collect()}
    assert rows[("Z1", "A")]["rank"] == 1 and rows[("Z1", "A")]["share"] == 0.5
    assert rows[("Z1", "B")]["rank"] == rows[("Z1", "C")]["rank"] == 2
    assert rows[("Z2", "Private")]["share"] == 1.0


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_opportunity_lifetimes_against_a_loop_over_dates(spark, request, which):
    from casascope.plans import history_jobs, listing_jobs

    base = request.getfixturevalue(which)
    seen = {}
    for r in history_jobs.price_change_log(spark, base).select("listing_id", "snapshot_date").collect():
        seen[r["listing_id"]] = max(seen.get(r["listing_id"], r["snapshot_date"]), r["snapshot_date"])
    listing_rows = read_table(spark, base, "listing_rows")
    dates = sorted(r[0] for r in listing_rows.select("snapshot_date").distinct().collect())
    expected = {}
    for date in dates:
        for r in listing_jobs.find_opportunities(spark, base, date).collect():
            first = expected.setdefault(r["listing_id"], [date, r["microzone"], r["price"], r["deviation"], 0])
            first[4] += 1
    got = {r["listing_id"]: r for r in M.opportunity_lifetimes(spark, base).collect()}
    assert set(got) == set(expected)
    for listing_id, (first, zone, price, deviation, n) in expected.items():
        r = got[listing_id]
        assert (r["first_cheap"], r["microzone"], r["price"], r["n_cheap_snapshots"]) == (first, zone, price, n)
        assert abs(r["deviation"] - deviation) < 1e-12
        assert r["last_seen"] == seen[listing_id]
        assert r["weeks_on_market"] == (seen[listing_id] - first).days // 7
        assert r["still_listed"] == (seen[listing_id] == dates[-1])
