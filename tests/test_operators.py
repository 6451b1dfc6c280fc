"""Hand-worked cases for the cleaning, banding, trimming, scoring and document
operators, on small rows built here, odd ones included."""

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casascope.operators import benchmarks as bm
from casascope.operators import cleaning
from casascope.rules import DEFAULT_RULES

D = dt.date(2024, 1, 8)
ROW_SCHEMA = (
    "listing_id string, microzone string, url string, agency string, address string, sqm int, "
    "floor string, excluded boolean, bathrooms int, snapshot_date date, price bigint"
)


def row(listing_id, microzone="Z1", sqm=60, price=100_000, address="Via Roma 1", agency="A",
        excluded=False, url=None, floor="1", bathrooms=1, date=D):
    return (listing_id, microzone, url or f"u/{listing_id}/{microzone}", agency, address, sqm, floor,
            excluded, bathrooms, date, price)


def ids(df):
    return sorted(r["listing_id"] for r in df.collect())


def test_filter_keeps_negative_prices_and_surface_bounds(spark):
    rows = spark.createDataFrame([
        row("neg", price=-5), row("zero", price=0), row("auction", excluded=True),
        row("s9", sqm=9), row("s10", sqm=10), row("s1000", sqm=1000), row("s1001", sqm=1001),
        row("nosqm", sqm=None),
    ], ROW_SCHEMA)
    assert ids(cleaning.filter_listings(rows)) == ["neg", "s10", "s1000"]


def test_cross_zone_dedupe_keeps_lowest_zone_and_collapses_repeats(spark):
    rows = spark.createDataFrame([
        row("1", microzone="Z2"), row("1", microzone="Z10"), row("2"), row("2"), row("2"),
    ], ROW_SCHEMA)
    out = {r["listing_id"]: r["microzone"] for r in cleaning.dedupe_across_zones(rows).collect()}
    assert out == {"1": "Z10", "2": "Z1"}  # text order: "Z10" < "Z2"


def test_repost_dedupe_keeps_largest_id_and_compares_text_exactly(spark):
    rows = spark.createDataFrame([
        row("10"), row("9"),                          # same home, same terms: "9" > "10" in text
        row("11", address="via roma 1"),              # differs in case: another fingerprint
        row("12", address="Via Roma 1 "),             # trailing space: another fingerprint
    ], ROW_SCHEMA)
    assert ids(cleaning.dedupe_reposts(rows)) == ["11", "12", "9"]


def test_wanted_columns_have_the_values_of_the_whole_rows(spark):
    rows = spark.createDataFrame([
        row("1", microzone="Z2", price=1), row("1", microzone="Z1", price=3), row("1", microzone="Z1", price=2),
        row("2", url="b", sqm=40), row("2", url="a", sqm=80), row("2", url="a", sqm=60),
        row("3", microzone=None, price=5), row("3", price=4), row(None), row(None, price=7), row("4"), row("4"),
    ], ROW_SCHEMA).drop("excluded")
    whole = cleaning.dedupe_across_zones(rows)
    for columns in (("microzone",), ("price", "microzone"), ("url",), ("sqm",)):
        some = cleaning.dedupe_across_zones(rows, columns=columns)
        assert set(some.columns) == {"snapshot_date", "listing_id", *columns}
        assert Counter(some.collect()) == Counter(whole.select(some.columns).collect())
    rows = rows.withColumn("excluded", F.lit(False))
    some = cleaning.clean_listings(rows, columns=("listing_id", "band"))
    assert Counter(some.collect()) == Counter(cleaning.clean_listings(rows).select("listing_id", "band").collect())
    # Once each id has one row, nothing depends on the url.
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate" in line and "url" in line for line in plan.splitlines()) == 1


def test_compat_dedupe_pairs_survive_and_groups_vanish(spark):
    pair = [row("p1", address="A"), row("p2", address="A")]
    group = [row(f"g{i}", address="B") for i in range(3)]
    rows = spark.createDataFrame(pair + group + [row("solo", address="C")], ROW_SCHEMA)
    assert ids(cleaning.dedupe_reposts_compat(rows)) == ["p1", "p2", "solo"]


def test_bands_are_inclusive_and_the_top_band_is_open(spark):
    rows = spark.createDataFrame(
        [row(str(s), sqm=s) for s in (10, 50, 51, 70, 71, 90, 91, 110, 111, 500, 1000)], ROW_SCHEMA
    )
    out = {r["listing_id"]: (r["band"], r["factor"]) for r in cleaning.assign_size_band(rows).collect()}
    assert out["50"] == ("0_50", 0.8) and out["51"] == ("51_70", 0.8)
    assert out["71"] == ("71_90", 0.7) and out["110"] == ("91_110", 0.7)
    assert out["111"] == out["1000"] == ("111_500", 0.7)


def _clean(spark, rows):
    return cleaning.clean_listings(spark.createDataFrame(rows, ROW_SCHEMA))


def test_two_trims_exactly_and_cheap_rows_stay(spark):
    # Small band (total basis, factor 0.8). Prices chosen so that the second
    # trim removes a row the first kept, and a third trim would remove more.
    prices = [100, 100, 100, 100, 260, 1000, 10]
    rows = [row(str(i), address=f"a{i}", sqm=40, price=p) for i, p in enumerate(prices)]
    trimmed = bm.trim_segments(_clean(spark, rows), DEFAULT_RULES)
    # Pass 1: avg 258, target 206 -> 1000 trimmed (deviation > 1); 10 is cheap and stays.
    # Pass 2: avg (400+260+10)/6 = 111, target 88 -> 260 trimmed (deviation 1.95).
    # Pass 3: avg 410/5 = 82, target 65; 100 has deviation 0.54 and stays.
    assert sorted(r["price"] for r in trimmed.kept.collect()) == [10, 100, 100, 100, 100]
    b = trimmed.benchmarks.collect()[0]
    assert (b["avg_price"], b["target_price"], b["n_listings"]) == (82, 65, 5)


def test_price_cap_applies_in_the_first_trim_only(spark):
    rows = [row(str(i), address=f"a{i}", sqm=200, price=p)
            for i, p in enumerate([10_000_001, 9_000_000, 9_000_000, 9_000_000])]
    trimmed = bm.trim_segments(_clean(spark, rows), DEFAULT_RULES)
    assert sorted(r["price"] for r in trimmed.kept.collect()) == [9_000_000] * 3


def test_deviation_uses_total_price_for_small_bands_and_price_per_sqm_above(spark):
    rows = [row("s1", address="x", sqm=40, price=80_000), row("s2", address="y", sqm=40, price=120_000),
            row("b1", address="z", sqm=100, price=200_000), row("b2", address="w", sqm=100, price=300_000)]
    scored = {r["listing_id"]: r for r in bm.score(bm.trim_segments(_clean(spark, rows))).collect()}
    # small: avg 100000, target 80000 -> s1 deviation 0, s2 0.5
    assert scored["s1"]["deviation"] == 0.0 and scored["s2"]["deviation"] == 0.5
    # large: avg per m² 2500, target 1750 -> b1 (2000-1750)/1750
    assert abs(scored["b1"]["deviation"] - 250 / 1750) < 1e-12


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["Z1", "Z2", "Z10"]),
                          st.sampled_from([40, 60, 95, 130]), st.integers(-2, 4)),
                min_size=1, max_size=25),
       st.integers(1, 5))
def test_cleaning_is_idempotent_and_partition_independent(spark, spec, parts):
    rows = [row(str(i), microzone=z, sqm=s, price=p * 50_000, address=f"a{i % 3}") for i, z, s, p in spec]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    once = cleaning.clean_listings(df)
    key = Counter(tuple(r) for r in once.collect())
    again = cleaning.clean_listings(once.withColumn("excluded", F.lit(False)).select(*df.columns))
    assert Counter(tuple(r) for r in again.collect()) == key
    shuffled = cleaning.clean_listings(df.repartition(parts))
    assert Counter(tuple(r) for r in shuffled.collect()) == key


def _docs(spark, bodies):
    return spark.createDataFrame(
        [(i, "Z1", D, json.dumps(b) if not isinstance(b, str) else b) for i, b in enumerate(bodies)],
        "doc_id long, microzone string, snapshot_date date, body string",
    )


def _advert(listing_id="7", surface="85 m²", price="120000", description="", floor=None,
            features=None, in_asta="0", condition="2", agency="Agenzia X"):
    # A made-up advert document in the portal's staged JSON layout.
    return {
        "listing": {
            "id": listing_id,
            "advertiser": {"agency": {"displayName": agency}} if agency else None,
            "properties": [{
                "location": {"city": {"name": "Torino"}, "address": "Via Po", "streetNumber": " 3 "},
                "surfaceConstitution": {
                    "totalMainSurface": surface,
                    "surfaceConstitutionElements": [{"floor": floor}] if floor else [],
                },
                "price": {"price": price},
                "condition": {"id": condition},
                "description": description,
            }],
        },
        "trovakasa": {"inAsta": in_asta, "bagni": "2"},
        "details": {"value": features or {}},
        "url": f"https://listings.example/annunci/{listing_id}/",
    }


def test_shuffle_join_beyond_the_broadcast_bound_gives_the_same_result(spark, sf001):
    import dataclasses

    from casascope.plans.snapshot import chain_from_dir

    def run(rules):
        chain = chain_from_dir(spark, sf001, rules=rules)
        trimmed = chain.trimmed
        scored = Counter(tuple(r) for r in bm.score(trimmed, rules).collect())
        benchmarks = Counter(tuple(r) for r in trimmed.benchmarks.collect())
        return trimmed.broadcast_used, scored, benchmarks

    small, scored_b, bench_b = run(DEFAULT_RULES)
    # Beyond the bound, and with Spark's own size-based broadcast off, the
    # segment statistics meet the listings in a shuffle join.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big, scored_s, bench_s = run(dataclasses.replace(DEFAULT_RULES, max_broadcast_rows=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert small and not big
    assert scored_b == scored_s and bench_b == bench_s


def test_spread_only_redistributes_inputs_with_too_few_splits(spark):
    from casascope.session import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == min(cores, 64)
    many = spark.range(100).repartition(cores)
    assert spread(many).rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread(one).collect()) == list(range(100))
