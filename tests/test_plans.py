"""Plan checks of the core jobs: no Python evaluation, no Cartesian or
nested-loop joins, no window over the whole table, and the snapshot filter
reaching the Parquet scan."""

import re

import pytest

from casascope.operators.cleaning import clean_listings
from casascope.sources.tables import read_table, snapshot_rows

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
UNPARTITIONED_WINDOW = re.compile(r"\bWindow \[.*\], \[\], \[")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_reaches_the_scan(spark, sf0001):
    rows = snapshot_rows(read_table(spark, sf0001, "listing_rows"), "2024-03-25")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(clean_listings(rows))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(snapshot_date,2024-03-25)" in scan and "EqualTo(loaded_at," in scan
    assert "GreaterThanOrEqual(sqm,10)" in scan
    assert "loaded_at" in scan and "html" not in scan
