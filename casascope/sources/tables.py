"""Reading the input tables and choosing the rows of one snapshot load.

A *load* is every ``listing_rows`` row written with one ``loaded_at``; a
snapshot date may be loaded more than once on the same day. Per-snapshot jobs
read only the chosen load: the date and load time become literal filters that
Parquet uses to skip row groups (and folders, when the table is partitioned by
``snapshot_date``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_manifest(listing_rows: DataFrame) -> DataFrame:
    """One row per load: ``snapshot_date``, ``loaded_at``, ``n_rows``."""
    return listing_rows.groupBy("snapshot_date", "loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def collect_loads(listing_rows: DataFrame) -> list[tuple[dt.date, dt.datetime]]:
    """The (snapshot_date, loaded_at) pairs of every load, in load order.

    The result has one entry per crawl run, so it is small however many rows
    the table holds; only two narrow columns are scanned to build it.
    """
    rows = (
        listing_rows.select("snapshot_date", "loaded_at")
        .distinct()
        .collect()
    )
    return sorted(((r[0], r[1]) for r in rows), key=lambda p: (p[1], p[0]))


def chosen_loads(listing_rows: DataFrame, which: str = "latest") -> dict:
    """For each snapshot date, the load time of its ``latest`` or ``earliest`` load."""
    picked: dict = {}
    for date, loaded_at in collect_loads(listing_rows):
        if date not in picked:
            picked[date] = loaded_at
        elif which == "latest":
            picked[date] = max(picked[date], loaded_at)
        else:
            picked[date] = min(picked[date], loaded_at)
    return picked


def resolve_snapshot(
    listing_rows: DataFrame, snapshot_date: dt.date | str | None = None
) -> tuple[dt.date, dt.datetime]:
    """The snapshot date to process (default: the latest) and its latest load.

    One aggregate over two narrow columns; with a date given, the date filter
    reaches the Parquet scan and skips the row groups of other dates.
    """
    if isinstance(snapshot_date, str):
        snapshot_date = dt.date.fromisoformat(snapshot_date)
    rows = listing_rows
    if snapshot_date is not None:
        rows = rows.filter(F.col("snapshot_date") == F.lit(snapshot_date))
    latest = rows.agg(F.max(F.struct("snapshot_date", "loaded_at")).alias("m")).first()["m"]
    if latest is None or latest["loaded_at"] is None:
        if snapshot_date is None:
            raise ValueError("listing_rows is empty")
        raise ValueError(f"no load for snapshot {snapshot_date}")
    return latest["snapshot_date"], latest["loaded_at"]


def load_rows(listing_rows: DataFrame, snapshot_date, loaded_at) -> DataFrame:
    """The rows of one load, as literal filters that reach the Parquet scan."""
    return listing_rows.filter(
        (F.col("snapshot_date") == F.lit(snapshot_date))
        & (F.col("loaded_at") == F.lit(loaded_at))
    )


def snapshot_rows(listing_rows: DataFrame, snapshot_date=None) -> DataFrame:
    """The rows of snapshot ``snapshot_date`` (default: latest) from its latest load."""
    date, loaded_at = resolve_snapshot(listing_rows, snapshot_date)
    return load_rows(listing_rows, date, loaded_at)


def rows_of_loads(listing_rows: DataFrame, picked: dict) -> DataFrame:
    """The rows of the loads in ``picked`` (snapshot date -> load time).

    ``loaded_at IN (...)`` reaches the Parquet scan; a literal map from load
    time to date then keeps only the chosen (date, load) pairs.
    """
    if not picked:
        return listing_rows.limit(0)
    times = sorted(set(picked.values()))
    by_time = F.create_map(
        *[x for date, t in sorted(picked.items()) for x in (F.lit(t), F.lit(date))]
    ) if len(times) == len(picked) else None
    out = listing_rows.filter(F.col("loaded_at").isin(times))
    if by_time is not None:
        return out.filter(F.element_at(by_time, F.col("loaded_at")) == F.col("snapshot_date"))
    cond = F.lit(False)
    for date, loaded_at in sorted(picked.items()):
        cond = cond | (
            (F.col("snapshot_date") == F.lit(date)) & (F.col("loaded_at") == F.lit(loaded_at))
        )
    return out.filter(cond)
