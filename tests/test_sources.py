"""Staging area and table store: exact round trips and first-run creation."""

import json

import pytest
from pyspark.sql import functions as F

from casascope.sources import catalog, sinks


def test_a_failed_replacement_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(0, 100, numPartitions=4)
    sinks.replace_table(rows, path)
    with pytest.raises(Exception, match="stop"):
        late = F.when(F.col("id") == 99, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id"))
        sinks.replace_table(rows.select(late.alias("id")), path)
    assert sinks.read_replaced(spark, path).count() == 100
    # The new rows may come from the old ones.
    fewer = sinks.replace_table(sinks.read_replaced(spark, path).where("id < 10"), path)
    assert fewer.count() == sinks.read_replaced(spark, path).count() == 10
    with pytest.raises(FileNotFoundError):
        sinks.read_replaced(spark, str(tmp_path / "none"))


def test_init_tables_creates_missing_and_keeps_existing(spark, tmp_path):
    root = str(tmp_path / "store")
    paths = catalog.init_tables(spark, root)
    assert set(paths) == set(catalog.TABLES)
    bands = spark.read.parquet(paths["size_bands"]).orderBy("min_sqm").collect()
    assert [b["band"] for b in bands] == ["0_50", "51_70", "71_90", "91_110", "111_500"]
    assert bands[-1]["max_sqm"] is None
    catalog.init_tables(spark, root)
    assert spark.read.parquet(paths["size_bands"]).count() == 5
    assert spark.read.parquet(paths["opportunities"]).columns[0] == "listing_id"


def test_json_records_from_arrays_and_lines(spark, tmp_path):
    schema = "id string, title string, view_count bigint, like_count bigint"
    # Made-up records: an array file with a missing field, an emoji title and a null count.
    (tmp_path / "arrays").mkdir()
    (tmp_path / "arrays" / "dump.json").write_text(
        '[{"id": "a", "title": "Intro 🎬 – part 1", "view_count": 12},\n'
        ' {"id": "b", "title": null, "view_count": 3, "like_count": null}]', encoding="utf-8")
    rows = sinks.read_json_records(spark, str(tmp_path / "arrays"), schema, array_files=True)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("a", "Intro 🎬 – part 1", 12, None), ("b", None, 3, None)]
    sinks.write_json_lines(rows, str(tmp_path / "lines"))
    again = sinks.read_json_records(spark, str(tmp_path / "lines"), schema)
    assert sorted(tuple(r) for r in again.collect()) == got
