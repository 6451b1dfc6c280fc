"""The cleaning and benchmark chain of one snapshot, built once and shared.

Several reports read the same clean listings, so the chain is materialized
once (``materialize``: a Parquet table in the shared folder) and every
later step reads the stored rows instead of re-running the de-duplication
shuffles.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casascope.operators import benchmarks as bm
from casascope.operators.cleaning import clean_listings
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize
from casascope.sources.tables import load_rows, read_table, resolve_snapshot


@dataclass
class SnapshotChain:
    """Lazily built steps of one snapshot load."""

    load: DataFrame
    snapshot_date: dt.date
    loaded_at: dt.datetime
    rules: Rules = DEFAULT_RULES
    compat: bool = False
    #: If given, counts the distinct adverts as ``by_id`` while the clean listings are stored.
    counts: Observation | None = None

    @cached_property
    def clean(self) -> DataFrame:
        if self.counts is None:
            return materialize(clean_listings(self.load, self.rules, self.compat))
        counted = clean_listings(self.load, self.rules, count="n_adverts")
        return materialize(counted.observe(self.counts, F.sum("n_adverts").alias("by_id")).drop("n_adverts"))

    @cached_property
    def trimmed(self) -> bm.Trimmed:
        return bm.trim_segments(self.clean, self.rules, self.compat)

    @cached_property
    def scored(self) -> DataFrame:
        """Trimmed listings with final targets and deviations (no limit)."""
        return bm.score(self.trimmed, self.rules)


def snapshot_chain(listing_rows: DataFrame, snapshot_date=None, rules: Rules = DEFAULT_RULES,
                   compat: bool = False, loaded_at=None) -> SnapshotChain:
    """Chain for ``snapshot_date`` (default: latest), on its latest load
    unless ``loaded_at`` names another one."""
    date, latest = resolve_snapshot(listing_rows, snapshot_date)
    chosen = latest if loaded_at is None else loaded_at
    return SnapshotChain(load_rows(listing_rows, date, chosen), date, chosen, rules, compat)


def chain_from_dir(spark: SparkSession, base_dir: str, snapshot_date=None,
                   rules: Rules = DEFAULT_RULES, compat: bool = False) -> SnapshotChain:
    return snapshot_chain(read_table(spark, base_dir, "listing_rows"), snapshot_date, rules, compat)
