"""What cleaning removed: per-rule counts and the removed rows themselves.

Rules in order: the three filters, the two de-duplications and the two
outlier trims. A row counts under the first rule that removes it. Counts come
from per-stage row counts combined in one single-row aggregate, so no stage
is joined to another; removed duplicates are found with ``exceptAll`` (a
multiset difference planned as an aggregate on all columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casascope.operators.cleaning import (
    dedupe_across_zones,
    dedupe_reposts,
    filter_listings,
    reject_reason,
)
from casascope.rules import DEFAULT_RULES, Rules

RULES_IN_ORDER = [
    "excluded", "zero_price", "bad_surface", "cross_zone_duplicate", "repost",
    "outlier_pass_1", "outlier_pass_2", "kept",
]
REJECT_COLUMNS = ["listing_id", "microzone", "price", "sqm"]


def _stage_count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(stage).alias("stage"), "n")


def filter_counts(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Aggregates that count the rows each filter removes, and those ``filtered`` rows that pass all."""
    reason = F.coalesce(reject_reason(rules), F.lit("filtered"))
    return [F.count_if(reason == stage).alias(stage) for stage in (*RULES_IN_ORDER[:3], "filtered")]


def cleaning_audit(load: DataFrame, trimmed, rules: Rules = DEFAULT_RULES,
                   counted: dict[str, int] | None = None) -> DataFrame:
    """One row per rule with the rows it removed from one load; ``kept`` last.

    ``counted`` holds the values of ``filter_counts`` and the number of distinct adverts, ``by_id``, if they were
    observed while the load was stored and cleaned; the load is then not read again.
    """
    if counted is None:
        filters = load.agg(*filter_counts(rules))
        pairs = ", ".join(f"'{stage}', {stage}" for stage in filters.columns)
        filters = filters.selectExpr(f"stack({len(filters.columns)}, {pairs}) AS (stage, n)")
        # Cross-zone de-duplication keeps exactly one row per (date, id), so its
        # row count is the number of distinct keys: a shuffle of two narrow
        # columns instead of whole rows.
        keys = filter_listings(load, rules).select("snapshot_date", "listing_id").distinct()
        first = filters.unionByName(_stage_count(keys, "by_id"))
    else:
        first = load.sparkSession.createDataFrame(list(counted.items()), "stage string, n bigint")
    stages = (
        first.unionByName(_stage_count(trimmed.clean, "clean"))
        .unionByName(_stage_count(trimmed.flagged_1.filter(~F.col("_trim")), "kept_1"))
        .unionByName(_stage_count(trimmed.kept, "kept_2"))
    )

    def n(stage: str):
        return F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("n"))), F.lit(0)).cast("long")

    one = stages.agg(
        n("excluded").alias("excluded"),
        n("zero_price").alias("zero_price"),
        n("bad_surface").alias("bad_surface"),
        (n("filtered") - n("by_id")).alias("cross_zone_duplicate"),
        (n("by_id") - n("clean")).alias("repost"),
        (n("clean") - n("kept_1")).alias("outlier_pass_1"),
        (n("kept_1") - n("kept_2")).alias("outlier_pass_2"),
        n("kept_2").alias("kept"),
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in RULES_IN_ORDER)
    return one.selectExpr(f"stack({len(RULES_IN_ORDER)}, {pairs}) AS (rule, n_rows)")


def cleaning_rejects(load: DataFrame, trimmed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every removed row of one load (repeats each counted) with its rule."""
    reason = reject_reason(rules)
    filtered_out = load.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *REJECT_COLUMNS, "reason"
    )
    filtered = filter_listings(load, rules)
    by_id = dedupe_across_zones(filtered)
    by_fp = dedupe_reposts(by_id)
    cross_zone = filtered.exceptAll(by_id).select(*REJECT_COLUMNS, F.lit("cross_zone_duplicate").alias("reason"))
    reposts = by_id.exceptAll(by_fp).select(*REJECT_COLUMNS, F.lit("repost").alias("reason"))
    trim_1 = trimmed.flagged_1.filter(F.col("_trim")).select(*REJECT_COLUMNS, F.lit("outlier_pass_1").alias("reason"))
    trim_2 = trimmed.flagged_2.filter(F.col("_trim")).select(*REJECT_COLUMNS, F.lit("outlier_pass_2").alias("reason"))
    return (
        filtered_out.unionByName(cross_zone)
        .unionByName(reposts)
        .unionByName(trim_1)
        .unionByName(trim_2)
    )
