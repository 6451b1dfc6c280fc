"""Jobs over the listing loads of one snapshot: cleaning, benchmarks, scores.

Every job takes ``(spark, base_dir)`` plus keyword parameters; ``base_dir``
holds the input tables as ``<name>.parquet``. ``snapshot_date`` defaults to
the latest date, and the latest load of that date is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.operators import audit, benchmarks as bm, cleaning
from casascope.plans.snapshot import chain_from_dir, snapshot_chain
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize, workspace
from casascope.sources import sinks
from casascope.sources.tables import chosen_loads, read_table, rows_of_loads

#: Columns of the exported listing sheet.
SHEET_COLUMNS = [
    "country", "region", "province", "city", "microzone", "listing_id", "url", "agency", "address",
    "sqm", "band", "floor", "excluded", "bathrooms", "snapshot_date", "price",
]


def filter_listings(spark: SparkSession, base_dir: str, snapshot_date=None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of the snapshot's latest load that pass the plausibility filters."""
    return cleaning.filter_listings(chain_from_dir(spark, base_dir, snapshot_date, rules).load, rules)


def dedupe_across_zones(spark: SparkSession, base_dir: str, snapshot_date=None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One filtered row per advert id."""
    return cleaning.dedupe_across_zones(filter_listings(spark, base_dir, snapshot_date, rules))


def dedupe_reposts(spark: SparkSession, base_dir: str, snapshot_date=None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per re-post fingerprint, after cross-zone de-duplication."""
    return cleaning.dedupe_reposts(dedupe_across_zones(spark, base_dir, snapshot_date, rules))


def dedupe_across_zones_compat(spark: SparkSession, base_dir: str, snapshot_date=None,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cross-zone de-duplication as the legacy job behaves."""
    return cleaning.dedupe_across_zones_compat(filter_listings(spark, base_dir, snapshot_date, rules))


def dedupe_reposts_compat(spark: SparkSession, base_dir: str, snapshot_date=None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Re-post removal as the legacy job behaves."""
    return cleaning.dedupe_reposts_compat(dedupe_across_zones_compat(spark, base_dir, snapshot_date, rules))


def assign_size_band(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Band, factor and basis of every listing row of every load."""
    rows = read_table(spark, base_dir, "listing_rows")
    return cleaning.assign_size_band(rows, rules).select(
        "listing_id", "microzone", "snapshot_date", "loaded_at", "sqm", "band", "factor", "basis"
    )


def clean_listings(spark: SparkSession, base_dir: str, snapshot_date=None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned, de-duplicated and banded listings (stored once for reuse)."""
    return chain_from_dir(spark, base_dir, snapshot_date, rules).clean


def segment_averages(spark: SparkSession, base_dir: str, snapshot_date=None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One untrimmed averaging pass per segment."""
    clean = chain_from_dir(spark, base_dir, snapshot_date, rules).clean
    return bm.segment_averages(clean).select(*bm.BENCHMARK_COLUMNS)


def trimmed_benchmarks(spark: SparkSession, base_dir: str, snapshot_date=None,
                       rules: Rules = DEFAULT_RULES, output_dir: str | None = None,
                       compat: bool = False) -> DataFrame:
    """Two-trim benchmarks; replaces the benchmarks table and returns it."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules, compat)
    out = output_dir or workspace(spark, "benchmarks")
    return sinks.replace_table(chain.trimmed.benchmarks.select(*bm.BENCHMARK_COLUMNS), out)


def trimmed_benchmarks_compat(spark: SparkSession, base_dir: str, snapshot_date=None,
                              rules: Rules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """Benchmarks as the legacy job computes them (compat de-duplication and
    integer outlier test for the total-price bands)."""
    return trimmed_benchmarks(spark, base_dir, snapshot_date, rules, output_dir, compat=True)


def trimmed_listings(spark: SparkSession, base_dir: str, snapshot_date=None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean listings that survive both trims."""
    kept = chain_from_dir(spark, base_dir, snapshot_date, rules).trimmed.kept
    return kept.select("listing_id", "microzone", "band", "segment", "sqm", "price", "snapshot_date")


def score_listings(spark: SparkSession, base_dir: str, snapshot_date=None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deviation of each trimmed listing from its segment's final target."""
    return bm.score_listings(chain_from_dir(spark, base_dir, snapshot_date, rules).trimmed, rules)


def find_opportunities(spark: SparkSession, base_dir: str, snapshot_date=None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Listings at most ``prune_limit`` above their segment's discounted target."""
    return bm.find_opportunities(chain_from_dir(spark, base_dir, snapshot_date, rules).trimmed, rules)


def benchmark_report(spark: SparkSession, base_dir: str, snapshot_date=None,
                     rules: Rules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """Segment averages and counts, exported as a headed CSV sheet."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    report = chain.trimmed.benchmarks.select("microzone", "band", "avg_price", "avg_price_sqm", "n_listings")
    out = output_dir or workspace(spark, "benchmark_report")
    sinks.write_csv_sheet(report, out)
    return sinks.read_csv_sheet(spark, out, report.schema)


def export_listings(spark: SparkSession, base_dir: str, snapshot_date=None,
                    rules: Rules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """Overwrite a headed CSV sheet with the trimmed listings of a snapshot; returns it read back."""
    load = chain_from_dir(spark, base_dir, snapshot_date, rules).load
    place = ("country", "region", "province", "city", "excluded")
    kept = bm.trim_segments(materialize(cleaning.clean_listings(load, rules, extra=place)), rules).kept
    day = F.date_format("snapshot_date", "yyyy-MM-dd")
    sheet = kept.withColumn("snapshot_date", day).select(*SHEET_COLUMNS)
    out = output_dir or workspace(spark, "export_listings")
    sinks.write_csv_sheet(sheet, out)
    return sinks.read_csv_sheet(spark, out, sheet.schema)


def cleaning_audit(spark: SparkSession, base_dir: str, snapshot_date=None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows each cleaning rule removed from the snapshot's latest load."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    return audit.cleaning_audit(chain.load, chain.trimmed, rules)


def cleaning_rejects(spark: SparkSession, base_dir: str, snapshot_date=None,
                     rules: Rules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """Removed rows with their rule, written to a quarantine table."""
    chain = chain_from_dir(spark, base_dir, snapshot_date, rules)
    out = output_dir or workspace(spark, "cleaning_rejects")
    return sinks.replace_table(audit.cleaning_rejects(chain.load, chain.trimmed, rules), out)


def clean_all_snapshots(listing_rows: DataFrame, rules: Rules = DEFAULT_RULES, which: str = "latest",
                        before=None) -> DataFrame:
    """Clean listings of every snapshot date (its ``which`` load) in one pass.

    The de-duplication and band keys include the snapshot date, so each date is
    cleaned on its own without a per-date loop.
    """
    picked = chosen_loads(listing_rows, which)
    if before is not None:
        picked = {d: t for d, t in picked.items() if d < before}
    return cleaning.clean_listings(rows_of_loads(listing_rows, picked), rules)


def kept_history(listing_rows: DataFrame, before, output_dir: str, columns: tuple[str, ...],
                 rules: Rules = DEFAULT_RULES, distinct: bool = False) -> DataFrame:
    """``columns`` and date of the clean listings of every date earlier than ``before``, kept below ``output_dir``.

    Each date is kept with the load that it comes from. A later run with the same folder cleans only the dates
    that it lacks or that were loaded again since. ``distinct`` keeps equal rows of a date once.
    """
    spark = listing_rows.sparkSession
    wanted = {d: t for d, t in chosen_loads(listing_rows, "latest").items() if d < before}

    def clean(loads: dict) -> DataFrame:
        rows = cleaning.clean_listings(rows_of_loads(listing_rows, loads), rules, columns=(*columns, "snapshot_date"))
        # A date has one load, so its time is looked up afterwards. Without it, Spark can tell that the removal
        # of re-posts changes no distinct segment, and leaves that shuffle out.
        times = [F.lit(x) for load in loads.items() for x in load]
        time = F.element_at(F.create_map(*times), F.col("snapshot_date")) if times else F.lit(None)
        loaded_at = time.cast(listing_rows.schema["loaded_at"].dataType).alias("loaded_at")
        return (rows.distinct() if distinct else rows).select(*columns, loaded_at, "snapshot_date")

    schema = clean(wanted).schema
    stored = chosen_loads(sinks.read_dated(spark, output_dir, schema))
    stale = {d: t for d, t in wanted.items() if stored.get(d) != t}
    if stale:
        sinks.replace_dated(clean(stale), output_dir, list(stale))
    kept = sinks.read_dated(spark, output_dir, schema)
    return kept.where(F.col("snapshot_date") < F.lit(before)).drop("loaded_at")


def discover_segments(spark: SparkSession, base_dir: str, snapshot_date=None,
                      rules: Rules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """Segments of the snapshot never seen in an earlier snapshot.

    The segments of each earlier date are kept below ``output_dir`` with the load that they come from.
    A later run with the same folder cleans only the dates that it lacks or that were loaded again since.
    """
    rows = read_table(spark, base_dir, "listing_rows")
    chain = snapshot_chain(rows, snapshot_date, rules)
    out = output_dir or workspace(spark, "known_segments")
    known = kept_history(rows, chain.snapshot_date, out, ("microzone", "band"), rules, distinct=True)
    return bm.discover_segments(chain.clean, known)
