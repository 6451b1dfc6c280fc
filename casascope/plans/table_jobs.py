"""Jobs over the playlist dumps and the extracted cell grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casascope.operators import tables
from casascope.session import workspace
from casascope.sources import sinks
from casascope.sources.tables import read_table


def project_video_metadata(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flat video records, written as JSON Lines; returns them read back."""
    records = tables.project_video_metadata(read_table(spark, base_dir, "video_playlists"))
    out = output_dir or workspace(spark, "video_records")
    sinks.write_json_lines(records, out)
    return sinks.read_json_records(spark, out, records.schema)


def promote_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grids in long form under their promoted header."""
    return tables.promote_header(read_table(spark, base_dir, "cell_grids"))
