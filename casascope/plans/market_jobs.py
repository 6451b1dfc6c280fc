"""Market views: time on market, agency shares and segment price spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.operators import benchmarks as bm
from casascope.operators import cleaning, comparables, history, homes, market
from casascope.plans.listing_jobs import clean_all_snapshots, kept_history
from casascope.plans.snapshot import chain_from_dir, snapshot_chain
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize
from casascope.sources.tables import chosen_loads, read_table, rows_of_loads


def time_on_market(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How long each advert has been listed, over every snapshot's latest load."""
    rows = read_table(spark, base_dir, "listing_rows")
    picked = chosen_loads(rows, "latest")
    return market.time_on_market(history.daily_listings(rows, rules, picked), max(picked))


def agency_share(spark: SparkSession, base_dir: str, snapshot_date=None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each agency's share of a micro-zone's cleaned listings in one snapshot."""
    return market.agency_share(chain_from_dir(spark, base_dir, snapshot_date, rules).clean)


def segment_price_quantiles(spark: SparkSession, base_dir: str, snapshot_date=None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spread of price per m² inside each segment after both outlier trims."""
    return market.segment_price_quantiles(chain_from_dir(spark, base_dir, snapshot_date, rules).trimmed.kept)


#: What trimming and scoring read of the clean listings.
SCORED_COLUMNS = ("listing_id", "microzone", "band", "factor", "sqm", "price", "snapshot_date")


def _all_scored(rows: DataFrame, picked: dict, rules: Rules) -> DataFrame:
    """The trimmed and scored listings of the ``picked`` snapshots, in one pass: segment keys include the date."""
    clean = materialize(cleaning.clean_listings(rows_of_loads(rows, picked), rules, columns=SCORED_COLUMNS))
    return bm.score(bm.trim_segments(clean, rules), rules)


def opportunity_lifetimes(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How long under-priced homes stay listed after they first qualify."""
    rows = read_table(spark, base_dir, "listing_rows")
    picked = chosen_loads(rows, "latest")
    daily = history.daily_listings(rows, rules, picked)
    return market.opportunity_lifetimes(_all_scored(rows, picked, rules), daily, max(picked), rules.prune_limit)


def backtest_opportunities(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What became of flagged and other homes by the next snapshot, for every snapshot but the last."""
    rows = read_table(spark, base_dir, "listing_rows")
    picked = chosen_loads(rows, "latest")
    daily = history.daily_listings(rows, rules, picked)
    followed = {date: loaded_at for date, loaded_at in picked.items() if date != max(picked)}
    return market.backtest_opportunities(_all_scored(rows, followed, rules), daily, list(picked), rules.prune_limit)


def _sightings(rows: DataFrame, picked: dict, rules: Rules) -> DataFrame:
    """The plausible listings of every snapshot's latest load."""
    return cleaning.filter_listings(rows_of_loads(rows, picked), rules)


def link_reposted_homes(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which adverts of all snapshots offer the same home, since when and at what first price."""
    rows = read_table(spark, base_dir, "listing_rows")
    return homes.link_reposted_homes(_sightings(rows, chosen_loads(rows, "latest"), rules))


def same_home_price_index(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Index of asking prices per micro-zone and for the city that follows the same homes."""
    rows = read_table(spark, base_dir, "listing_rows")
    picked = chosen_loads(rows, "latest")
    sightings = _sightings(rows, picked, rules)
    return homes.same_home_price_index(sightings, homes.link_reposted_homes(sightings), list(picked))


def selling_time_curves(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per segment, the share of homes still on offer after so many weeks."""
    rows = read_table(spark, base_dir, "listing_rows")
    picked = chosen_loads(rows, "latest")
    sightings = _sightings(rows, picked, rules)
    adverts = homes.link_reposted_homes(sightings)
    return homes.selling_time_curves(sightings, adverts, min(picked), max(picked), rules)


def find_comparables(spark: SparkSession, base_dir: str, snapshot_date=None, k: int = 5,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each opportunity of a snapshot with the ``k`` most similar homes on offer in its micro-zone."""
    trimmed = chain_from_dir(spark, base_dir, snapshot_date, rules).trimmed
    cheap = bm.score(trimmed, rules).where(F.col("deviation") <= rules.prune_limit)
    return comparables.find_comparables(cheap, trimmed.kept, k)


def estimate_fair_prices(spark: SparkSession, base_dir: str, snapshot_date=None,
                         rules: Rules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """What each listing of a snapshot should cost, learned from the snapshots before it.

    With an ``output_dir`` the clean listings of each date are kept there, and a later run cleans new dates only.
    """
    rows = read_table(spark, base_dir, "listing_rows")
    chain = snapshot_chain(rows, snapshot_date, rules)
    if output_dir:
        columns = ("listing_id", "microzone", "band", "sqm", "price")
        earlier = kept_history(rows, chain.snapshot_date, output_dir, columns, rules)
    else:
        earlier = clean_all_snapshots(rows, rules, before=chain.snapshot_date)
    return homes.estimate_fair_prices(chain.clean, earlier)
