"""Segment price benchmarks: averages, two outlier trims, scores.

A segment is one (micro-zone, size band). Each averaging pass is a grouped
aggregate with map-side partial sums, so a hot segment never lands whole in
one task. The per-segment result is tiny (one row per segment); after a
counted size check it is broadcast back to the listing rows, so trimming and
scoring re-read the stored clean listings without shuffling them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casascope.functions.scoring import (
    compat_total_outlier_score,
    deviation,
    int_div,
    is_total_basis,
    price_per_sqm,
    segment_of,
)
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import bounded_broadcast

# Benchmarks are per snapshot date and segment; one snapshot or many run alike.
SEGMENT_KEY = ["snapshot_date", "microzone", "band"]
BENCHMARK_COLUMNS = [
    "segment", "microzone", "band", "factor", "avg_price", "avg_price_sqm",
    "target_price", "target_price_sqm", "n_listings",
]
SCORE_COLUMNS = [
    "listing_id", "segment", "price", "price_sqm", "target_price",
    "target_price_sqm", "deviation",
]


def segment_averages(clean: DataFrame) -> DataFrame:
    """One averaging pass per segment.

    ``avg_price = sum(price) div n``, ``avg_price_sqm = sum(price div sqm) div n``
    in 64-bit integers; targets are the averages times the band factor in
    double precision, truncated.
    """
    sums = clean.groupBy(*SEGMENT_KEY).agg(
        F.first("factor").alias("factor"),
        F.sum("price").alias("_sum_price"),
        F.sum(price_per_sqm()).alias("_sum_price_sqm"),
        F.count(F.lit(1)).alias("n_listings"),
    )
    return sums.select(
        "snapshot_date",
        segment_of().alias("segment"),
        "microzone",
        "band",
        "factor",
        int_div("_sum_price", "n_listings").alias("avg_price"),
        int_div("_sum_price_sqm", "n_listings").alias("avg_price_sqm"),
        (int_div("_sum_price", "n_listings") * F.col("factor")).cast("long").alias("target_price"),
        (int_div("_sum_price_sqm", "n_listings") * F.col("factor")).cast("long").alias("target_price_sqm"),
        "n_listings",
    )


@dataclass
class Trimmed:
    """Everything the two-trim benchmark computes for one snapshot."""

    clean: DataFrame          # input rows
    flagged_1: DataFrame      # clean rows with ``_trim`` against pass 1
    flagged_2: DataFrame      # rows kept by trim 1 with ``_trim`` against pass 2
    kept: DataFrame           # rows kept by both trims (trimmed listings)
    benchmarks: DataFrame     # last non-empty pass per segment
    final_pass: DataFrame     # pass 3 averages (segments still holding rows)
    broadcast_used: bool


def _flag_outliers(rows: DataFrame, stats, rules: Rules, cap_price: bool, compat: bool) -> DataFrame:
    joined = rows.join(
        stats.select(*SEGMENT_KEY, "target_price", "target_price_sqm"), SEGMENT_KEY
    )
    score = deviation(rules)
    if compat:
        score = F.when(
            is_total_basis("band", rules), compat_total_outlier_score().cast("double")
        ).otherwise(score)
    trim = F.coalesce(score > F.lit(rules.outlier_limit), F.lit(False))
    if cap_price:
        trim = trim | (F.col("price") > F.lit(rules.price_cap))
    return joined.withColumn("_trim", trim).drop("target_price", "target_price_sqm")


def trim_segments(clean: DataFrame, rules: Rules = DEFAULT_RULES, compat: bool = False) -> Trimmed:
    """Average, trim, average, trim, average: exactly two trims.

    Trim 1 also removes prices above the cap. Rows with a null deviation (zero
    target) stay; cheap rows are never trimmed. A segment emptied by a trim
    keeps the values of its last non-empty pass. ``compat`` scores the
    total-price bands with integer division, as the legacy job does.
    """
    pass_1, use_broadcast = bounded_broadcast(segment_averages(clean), rules.max_broadcast_rows)

    def ship(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if use_broadcast else df

    flagged_1 = _flag_outliers(clean, pass_1, rules, cap_price=True, compat=compat)
    rows_1 = flagged_1.filter(~F.col("_trim")).drop("_trim")
    pass_2 = segment_averages(rows_1)
    flagged_2 = _flag_outliers(rows_1, ship(pass_2), rules, cap_price=False, compat=compat)
    rows_2 = flagged_2.filter(~F.col("_trim")).drop("_trim")
    pass_3 = segment_averages(rows_2)

    passes = (
        pass_1.withColumn("_pass", F.lit(1))
        .unionByName(pass_2.withColumn("_pass", F.lit(2)))
        .unionByName(pass_3.withColumn("_pass", F.lit(3)))
    )
    last = passes.groupBy(*SEGMENT_KEY).agg(
        F.max(F.struct("_pass", *[c for c in BENCHMARK_COLUMNS if c not in SEGMENT_KEY])).alias("_b")
    )
    benchmarks = last.select(
        "snapshot_date",
        *[F.col(f"_b.{c}").alias(c) if c not in SEGMENT_KEY else F.col(c) for c in BENCHMARK_COLUMNS],
    )
    return Trimmed(clean, flagged_1, flagged_2, rows_2, benchmarks, pass_3, use_broadcast)


def trimmed_benchmarks(clean: DataFrame, rules: Rules = DEFAULT_RULES, compat: bool = False) -> DataFrame:
    """Outlier-trimmed benchmarks, one row per segment of the input."""
    return trim_segments(clean, rules, compat).benchmarks.select(*BENCHMARK_COLUMNS)


def score(trimmed: Trimmed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trimmed listings joined to their segment's final targets, with deviation.

    Every surviving row's segment still holds rows, so its final values are
    those of pass 3. Keeps the clean-listing columns for later steps.
    """
    stats = trimmed.final_pass.select(*SEGMENT_KEY, "target_price", "target_price_sqm")
    stats = F.broadcast(stats) if trimmed.broadcast_used else stats
    return trimmed.kept.join(stats, SEGMENT_KEY).withColumns(
        {"price_sqm": price_per_sqm(), "deviation": deviation(rules)}
    )


def score_listings(trimmed: Trimmed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return score(trimmed, rules).select(*SCORE_COLUMNS)


def find_opportunities(trimmed: Trimmed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trimmed listings at most ``prune_limit`` above their discounted target."""
    return score(trimmed, rules).filter(F.col("deviation") <= F.lit(rules.prune_limit)).select(
        "listing_id", "microzone", "band", "segment", "sqm", "price", "price_sqm",
        "target_price", "target_price_sqm", "deviation",
    )


def discover_segments(clean_today: DataFrame, clean_before: DataFrame) -> DataFrame:
    """Segments of today's clean listings never seen on an earlier date, with
    their factor, today's count and null averages."""
    key = ["microzone", "band"]
    known = clean_before.select(*key).distinct()
    today = clean_today.groupBy(*key).agg(
        F.first("factor").alias("factor"), F.count(F.lit(1)).alias("n_listings")
    )
    return today.join(known, key, "left_anti").select(
        segment_of().alias("segment"), "microzone", "band", "factor", "n_listings",
        F.lit(None).cast("long").alias("avg_price"),
        F.lit(None).cast("long").alias("avg_price_sqm"),
    )
