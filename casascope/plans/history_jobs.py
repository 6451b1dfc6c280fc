"""Jobs over all snapshot dates: dated histories, changes, price logs, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.functions.scoring import band_of
from casascope.operators import benchmarks as bm
from casascope.operators import cleaning, documents, history
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize, workspace
from casascope.sources import catalog, sinks
from casascope.sources.tables import chosen_loads, read_table, rows_of_loads


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_rows")


def append_listing_history(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                           output_dir: str | None = None) -> DataFrame:
    """Dated listing history, one folder per snapshot date; a date already
    complete in ``output_dir`` is left untouched, so replays change nothing."""
    rows = _rows(spark, base_dir)
    out = output_dir or workspace(spark, "listing_history")
    picked = sinks.missing_dates(spark, out, chosen_loads(rows, "earliest"))
    if picked:
        sinks.append_dated(history.listing_history_rows(rows, rules, picked), out, dates=list(picked))
    return sinks.read_dated(spark, out, catalog.LISTING_HISTORY).select(*history.HISTORY_COLUMNS)


def benchmark_history_rows(listing_rows: DataFrame, rules: Rules = DEFAULT_RULES, picked: dict | None = None) -> DataFrame:
    """Trimmed benchmarks of every date's earliest load, computed in one pass."""
    picked = chosen_loads(listing_rows, "earliest") if picked is None else picked
    clean = materialize(cleaning.clean_listings(rows_of_loads(listing_rows, picked), rules))
    return bm.trim_segments(clean, rules).benchmarks.select("snapshot_date", *bm.BENCHMARK_COLUMNS)


def append_benchmark_history(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                             output_dir: str | None = None) -> DataFrame:
    """Dated benchmark history: each date's trimmed benchmarks from its first load."""
    rows = _rows(spark, base_dir)
    out = output_dir or workspace(spark, "benchmark_history")
    picked = sinks.missing_dates(spark, out, chosen_loads(rows, "earliest"))
    if picked:
        sinks.append_dated(benchmark_history_rows(rows, rules, picked), out, dates=list(picked))
    return sinks.read_dated(spark, out, catalog.BENCHMARK_HISTORY).select("snapshot_date", *bm.BENCHMARK_COLUMNS)


def restate_history(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                    output_dir: str | None = None) -> DataFrame:
    """Bring documents that arrived late into the published histories; returns each benchmark before and after.

    A document is late if it was staged on a UTC day after its snapshot date. ``listing_history/`` and
    ``benchmark_history/`` below ``output_dir`` first get every date that they lack, from the documents that
    were in time. Dates with late documents are then restated from all their documents, unless that was
    done before with the same ones; other dates stay as they are. Documents that can't be loaded go to
    ``quarantine/``. The returned rows compare both versions of every segment of the restated dates.
    """
    out = output_dir or workspace(spark, "restated")
    docs = read_table(spark, base_dir, "advert_docs")
    checked = materialize(documents.check_documents(docs, None, rules, extra=("staged_at",)))
    sinks.replace_table(documents.rejected(checked), f"{out}/quarantine")
    day = F.to_date(F.to_utc_timestamp("staged_at", F.current_timezone()))
    listings = documents.loadable(checked, ("staged_at",)).withColumn("is_late", day > F.col("snapshot_date"))
    newest = listings.groupBy("snapshot_date").agg(F.max("staged_at").alias("loaded_at"), F.max("is_late").alias("is_late"))
    dates = {r.snapshot_date: r for r in newest.collect()}
    late = sorted(d for d, r in dates.items() if r.is_late)
    rows_path, benchmarks_path = f"{out}/listing_history", f"{out}/benchmark_history"

    def benchmarks(rows: DataFrame, wanted: list) -> DataFrame:
        clean = cleaning.clean_listings(rows.where(F.col("snapshot_date").isin(wanted)), rules, ties=("doc_id",))
        trimmed = bm.trim_segments(materialize(clean), rules)
        return materialize(trimmed.benchmarks.select("snapshot_date", *bm.BENCHMARK_COLUMNS))

    def history_rows(rows: DataFrame) -> DataFrame:
        return rows.withColumn("band", band_of("sqm", rules)).select(*history.HISTORY_COLUMNS)

    in_time = listings.where("NOT is_late").withColumn("loaded_at", F.col("snapshot_date").cast("timestamp"))
    missing = set(dates) - (sinks.present_dates(spark, rows_path) & sinks.present_dates(spark, benchmarks_path))
    published = benchmarks(in_time, sorted(missing | set(late)))
    sinks.append_dated(history_rows(in_time), rows_path, dates=list(dates))
    sinks.append_dated(published, benchmarks_path, dates=list(dates))

    restated = benchmarks(listings, late)
    complete = listings.join(F.broadcast(newest.select("snapshot_date", "loaded_at")), "snapshot_date")
    done = chosen_loads(sinks.read_dated(spark, rows_path, catalog.LISTING_HISTORY))
    todo = [d for d in late if done.get(d) != dates[d].loaded_at]
    if todo:
        # The listings come last: their load time tells that the date is done.
        sinks.replace_dated(restated, benchmarks_path, todo)
        sinks.replace_dated(history_rows(complete), rows_path, todo)
    return history.compare_benchmarks(published.where(F.col("snapshot_date").isin(late)), restated)


def zone_price_trend(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                     output_dir: str | None = None) -> DataFrame:
    """Week-over-week change of each segment's average price per m²."""
    return history.zone_price_trend(append_benchmark_history(spark, base_dir, rules, output_dir))


def _daily(spark: SparkSession, base_dir: str, rules: Rules):
    rows = _rows(spark, base_dir)
    picked = chosen_loads(rows, "latest")
    return history.daily_listings(rows, rules, picked), sorted(picked)


def snapshot_changes(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    daily, dates = _daily(spark, base_dir, rules)
    return history.snapshot_changes(daily, dates).select(
        "snapshot_date", "listing_id", "previous_price", "price", "event"
    )


def lost_listings_by_snapshot(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    daily, dates = _daily(spark, base_dir, rules)
    return history.lost_listings_by_snapshot(daily, dates)


def price_change_log(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    daily, _ = _daily(spark, base_dir, rules)
    return history.price_change_log(daily, rules)
