"""Schemas of the stored tables, and creation of an empty store.

``init_tables`` creates each table that is missing below a root folder (an
existing table is left as it is) and fills the size-band table from the
rules, so a first load finds every table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casascope.rules import DEFAULT_RULES, Rules

LISTINGS = (
    "country string, region string, province string, city string, microzone string, "
    "listing_id string, url string, agency string, address string, sqm int, floor string, "
    "excluded boolean, bathrooms int, snapshot_date date, price bigint, band string"
)
SIZE_BANDS = "min_sqm int, max_sqm int, band string, factor double, basis string"
BENCHMARKS = (
    "segment string, microzone string, band string, factor double, avg_price bigint, "
    "avg_price_sqm bigint, target_price bigint, target_price_sqm bigint, n_listings bigint"
)
OPPORTUNITIES = (
    "listing_id string, owner string, first_seen date, status string, microzone string, "
    "band string, segment string, snapshot_date date, price bigint, price_sqm bigint, "
    "deviation double, change string, is_deleted boolean"
)
LISTING_HISTORY = (
    "listing_id string, microzone string, sqm int, price bigint, band string, "
    "snapshot_date date, loaded_at timestamp"
)
BENCHMARK_HISTORY = "snapshot_date date, " + BENCHMARKS

TABLES = {
    "listings": LISTINGS,
    "size_bands": SIZE_BANDS,
    "benchmarks": BENCHMARKS,
    "opportunities": OPPORTUNITIES,
    "listing_history": LISTING_HISTORY,
    "benchmark_history": BENCHMARK_HISTORY,
}


def size_bands(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The size bands of ``rules`` as a table (an open top band has a null maximum)."""
    return spark.createDataFrame(
        [(b.min_sqm, b.max_sqm, b.name, b.factor, b.basis) for b in rules.bands], SIZE_BANDS
    )


def init_tables(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Create the missing tables below ``root``; returns table name -> path."""
    paths = {}
    for name, schema in TABLES.items():
        path = f"{root.rstrip('/')}/{name}"
        rows = size_bands(spark, rules) if name == "size_bands" else spark.createDataFrame([], schema)
        partition = ["snapshot_date"] if name.endswith("_history") else []
        rows.write.mode("ignore").partitionBy(*partition).parquet(path)
        paths[name] = path
    return paths
