"""Streaming readers over Parquet tables that grow by new files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` below ``base_dir`` in arrival order.

    The table may be a single ``<name>.parquet`` file or a folder of that name;
    new files are picked up as they land. The schema comes from the files
    already there, since a stream cannot infer it later.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
