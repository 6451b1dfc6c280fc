"""Price index, selling times and comparables against plain loops over the same rows."""

import math
from collections import defaultdict

import pytest

from casascope.operators import comparables
from casascope.plans import market_jobs
from casascope.plans.snapshot import chain_from_dir
from casascope.rules import DEFAULT_RULES
from casascope.sources.tables import chosen_loads, read_table


@pytest.fixture(params=["sf0001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def sighted(spark, base):
    """Snapshot dates, sightings, and each advert's row of ``link_reposted_homes``."""
    rows = read_table(spark, base, "listing_rows")
    picked = chosen_loads(rows, "latest")
    adverts = {r.listing_id: r for r in market_jobs.link_reposted_homes(spark, base).collect()}
    return sorted(picked), market_jobs._sightings(rows, picked, DEFAULT_RULES).collect(), adverts


def test_price_index_follows_the_same_homes(spark, base):
    dates, sightings, adverts = sighted(spark, base)
    price, zone, zones = {}, {}, {"": "city"}
    for s in sightings:
        if s.price > 0:
            at = adverts[s.listing_id].home_id, s.snapshot_date
            price[at] = min(price.get(at, s.price), s.price)
            zone[at] = min(zone.get(at, s.microzone), s.microzone)
            zones[s.microzone] = "zone"
    expected = {}
    for area, level in zones.items():
        index = 100.0
        for before, date in zip([None, *dates], dates):
            logs = [math.log(p / price[home, before]) for (home, day), p in price.items()
                    if day == date and (home, before) in price and area in ("", zone[home, day])]
            mean = math.exp(sum(logs) / len(logs)) if logs else None
            index *= mean or 1
            expected[level, area, date] = (len(logs), mean and pytest.approx(mean), pytest.approx(index))
    found = market_jobs.same_home_price_index(spark, base).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def test_selling_times_count_unsold_homes(spark, base):
    dates, sightings, adverts = sighted(spark, base)
    first = {}
    for s in sightings:
        home = adverts[s.listing_id]
        if s.snapshot_date == home.home_first_seen > dates[0]:
            first[home.home_id] = min(first.get(home.home_id, (s.microzone, s.sqm, home)), (s.microzone, s.sqm, home))
    segments = defaultdict(list)
    for microzone, sqm, home in first.values():
        band = next(b.name for b in DEFAULT_RULES.bands if sqm <= (b.max_sqm or sqm))
        weeks = (home.home_last_seen - home.home_first_seen).days // 7
        segments[microzone, band].append((weeks, home.home_last_seen < dates[-1]))
    expected = {}
    for segment, homes in segments.items():
        share = 1.0
        for weeks in sorted({w for w, left in homes if left}):
            n_left = sum(w == weeks and left for w, left in homes)
            at_risk = n_left + sum(w > weeks for w, _ in homes)
            share *= 1 - n_left / at_risk
            expected[*segment, weeks] = (at_risk, n_left, pytest.approx(share))
    found = market_jobs.selling_time_curves(spark, base).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def nearest(home, offered, k):
    others = [o for o in offered if o.microzone == home.microzone and o.listing_id != home.listing_id]
    others.sort(key=lambda o: (abs(o.sqm - home.sqm), abs(o.bathrooms - home.bathrooms), o.listing_id))
    return [(home.listing_id, i + 1, o.listing_id, o.sqm, o.price,
             pytest.approx(home.price / home.sqm / (o.price / o.sqm))) for i, o in enumerate(others[:k])]


@pytest.mark.parametrize("k", [1, 5])
def test_comparables_are_the_most_similar_homes(spark, base, k):
    offered = chain_from_dir(spark, base).trimmed.kept.collect()
    cheap = {r.listing_id for r in market_jobs.find_comparables(spark, base, k=k).select("listing_id").collect()}
    found = sorted(map(tuple, market_jobs.find_comparables(spark, base, k=k).collect()))
    assert found == [row for home in sorted(offered, key=lambda o: o.listing_id) if home.listing_id in cheap
                     for row in nearest(home, offered, k)]


def test_comparables_of_every_home_among_many_ties(spark):
    # Made-up zones: one full of equal homes, one with a single home.
    rows = [(f"h{i:03}", "Z1", 50 + i % 3 * (i % 7), i % 4, 1000 + i) for i in range(120)] + [("x", "Z2", 40, 1, 9)]
    homes = spark.createDataFrame(rows, "listing_id string, microzone string, sqm int, bathrooms int, price bigint")
    found = sorted(map(tuple, comparables.find_comparables(homes, homes, 3).collect()))
    offered = homes.collect()
    assert found == [row for home in sorted(offered) for row in nearest(home, offered, 3)]
