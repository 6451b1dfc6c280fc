"""Jobs over the opportunity state: admission, tracking, pruning, the feed,
exports and one full state step for a snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casascope.operators import audit
from casascope.operators import benchmarks as bm
from casascope.operators import opportunities as opp
from casascope.operators.cleaning import clean_listings
from casascope.operators.timeline import follow_opportunities, opportunity_events as events_of
from casascope.plans.snapshot import SnapshotChain, chain_from_dir
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize, workspace
from casascope.sources import sinks
from casascope.sources.tables import chosen_loads, read_table, rows_of_loads


def _prior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracked_opportunities")


def admit_opportunities(spark: SparkSession, base_dir: str, snapshot_date=None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """New state rows for scored listings not yet tracked."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    return opp.admit_opportunities(chain.scored, _prior(spark, base_dir), chain.snapshot_date, rules)


def admit_opportunities_compat(spark: SparkSession, base_dir: str, snapshot_date=None,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Admission as the legacy job runs it (compat chain, ``price - 1`` score)."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules, compat=True)
    return opp.admit_opportunities(chain.scored, _prior(spark, base_dir), chain.snapshot_date,
                                   rules, compat=True)


def track_price_changes(spark: SparkSession, base_dir: str, snapshot_date=None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tracked adverts still listed, labelled by their price move."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    return opp.track_price_changes(_prior(spark, base_dir), chain.scored, rules)


def refresh_opportunities(spark: SparkSession, base_dir: str, snapshot_date=None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every tracked advert re-scored against today's benchmarks when listed."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    return opp.refresh_opportunities(_prior(spark, base_dir), chain.scored)


def mark_lost(spark: SparkSession, base_dir: str, snapshot_date=None,
              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every tracked advert with ``change`` set to lost when it left the market."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    return opp.mark_lost(_prior(spark, base_dir), chain.trimmed.kept, rules)


def prune_opportunities(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                        limit: float | None = None) -> DataFrame:
    """Tracked opportunities still interesting (deviation null or within limit)."""
    return opp.prune_opportunities(_prior(spark, base_dir), rules, limit).select(
        "listing_id", "owner", "status", "deviation", "change"
    )


def latest_opportunities(spark: SparkSession, base_dir: str, k: int = 10,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` newest opportunities not marked lost."""
    return opp.latest_opportunities(_prior(spark, base_dir), k, rules)


def advance_state(chain: SnapshotChain, prior: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One state step on an already built snapshot chain."""
    if chain.compat:
        return opp.advance_opportunities_compat(prior, chain.scored, chain.trimmed.kept,
                                                chain.snapshot_date, rules)
    return opp.advance_opportunities(prior, chain.scored, chain.snapshot_date, rules)


def prior_state(spark: SparkSession, state_root: str, date: dt.date, start: DataFrame) -> DataFrame:
    """The newest stored state before ``date``, or ``start`` if there is none."""
    folder = sinks.latest_version_before(spark, state_root, date.isoformat())
    return spark.read.parquet(folder) if folder else start


def advance_dates(scored: DataFrame, dates: list[dt.date], start: DataFrame, state_root: str,
                  rules: Rules = DEFAULT_RULES) -> None:
    """The state after each of ``dates``, each stored once as ``version=<date>``.

    ``scored`` holds the scored listings of all dates; a date without any marks all as lost. All dates
    after the same stored version are followed in one pass and written by one job.
    """
    spark = scored.sparkSession
    stored = sinks.complete_versions(spark, state_root)
    todo = [date for date in sorted(dates) if date.isoformat() not in stored]
    while todo:
        later = min((v for v in stored if v > todo[0].isoformat()), default=None)
        run = [date for date in todo if later is None or date.isoformat() < later]
        todo = todo[len(run):]
        steps = follow_opportunities(prior_state(spark, state_root, run[0], start), scored, run, rules)
        kept = steps.where("is_kept").select("version", *opp.STATE_COLUMNS)
        sinks.write_versions(kept, state_root, [date.isoformat() for date in run])


def advance_opportunities(spark: SparkSession, base_dir: str, snapshot_date=None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Admit, track, mark lost, refresh and prune, from the tracked state."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    return advance_state(chain, _prior(spark, base_dir), rules)


def opportunity_events(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What happened to each opportunity at every snapshot, from the tracked state on."""
    rows = read_table(spark, base_dir, "listing_rows")
    picked = chosen_loads(rows, "latest")
    clean = materialize(clean_listings(rows_of_loads(rows, picked), rules))
    scored = bm.score(bm.trim_segments(clean, rules), rules)
    return events_of(follow_opportunities(_prior(spark, base_dir), scored, list(picked), rules), rules)


def advance_opportunities_compat(spark: SparkSession, base_dir: str, snapshot_date=None,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One state step as the legacy job runs it: tracked rows are never updated."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules, compat=True)
    return advance_state(chain, _prior(spark, base_dir), rules)


EXPORT_SCHEMA = T.StructType([
    T.StructField("listing_id", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("first_seen", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("microzone", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("deviation", T.DoubleType()),
    T.StructField("change", T.StringType()),
])


def export_opportunities(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite a headed CSV sheet with the live opportunity state; returns it read back."""
    state = _prior(spark, base_dir).filter(~F.col("is_deleted"))
    sheet = state.select(
        "listing_id", "owner", F.date_format("first_seen", "yyyy-MM-dd").alias("first_seen"),
        "status", "microzone", "price", "deviation", "change",
    )
    out = output_dir or workspace(spark, "export_opportunities")
    sinks.write_csv_sheet(sheet, out)
    # Empty strings and nulls are both written as an empty field; keep them apart.
    return sinks.read_csv_sheet(spark, out, EXPORT_SCHEMA)


def run_summary(spark: SparkSession, base_dir: str, snapshot_date=None,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Control-panel figures of one run as a single row."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    state = advance_state(chain, _prior(spark, base_dir), rules)
    counts = audit.cleaning_audit(chain.load, chain.trimmed, rules)
    parts = (
        chain.clean.agg(F.count_distinct("microzone").alias("v")).select(F.lit("zones").alias("k"), "v")
        .unionByName(chain.trimmed.kept.agg(
            F.call_function("div", F.sum("price"), F.count(F.lit(1))).alias("v")).select(F.lit("avg").alias("k"), "v"))
        .unionByName(state.agg(
            F.count(F.lit(1)).alias("opps"), F.count_if(F.col("change") == rules.change_lost).alias("lost")
        ).select(F.explode(F.create_map(F.lit("opps"), "opps", F.lit("lost"), "lost")).alias("k", "v")))
        .unionByName(counts.filter(F.col("rule").isin("excluded", "zero_price", "bad_surface"))
                     .select(F.col("rule").alias("k"), F.col("n_rows").alias("v")))
    )

    def v(k: str):
        return F.max(F.when(F.col("k") == k, F.col("v"))).cast("long")

    return parts.agg(
        F.lit(chain.snapshot_date).alias("snapshot_date"),
        v("zones").alias("zones_mapped"),
        v("avg").alias("avg_price"),
        v("opps").alias("n_opportunities"),
        v("lost").alias("n_lost"),
        v("excluded").alias("removed_excluded"),
        v("zero_price").alias("removed_zero_price"),
        v("bad_surface").alias("removed_bad_surface"),
    )
