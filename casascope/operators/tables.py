"""Tidy-ups of two side datasets: video playlist dumps and extracted grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_video_metadata(playlists: DataFrame) -> DataFrame:
    """One flat record per non-null playlist entry, in list order, with the
    upload date rewritten from ``yyyyMMdd`` to ``dd-MM-yyyy`` (null when
    missing or not a real date)."""
    entries = playlists.select("playlist_id", F.posexplode("entries").alias("position", "e")).filter(
        F.col("e").isNotNull()
    )
    raw_date = F.col("e.upload_date")
    parsed = F.when(raw_date.rlike(r"^[0-9]{8}$"), F.try_to_date(raw_date, "yyyyMMdd"))
    return entries.select(
        "playlist_id",
        F.col("position").cast("int").alias("position"),
        F.col("e.id").alias("id"),
        F.col("e.title").alias("title"),
        F.date_format(parsed, "dd-MM-yyyy").alias("upload_date"),
        F.col("e.duration").alias("duration"),
        F.col("e.view_count").alias("view_count"),
        F.col("e.like_count").alias("like_count"),
        F.col("e.dislike_count").alias("dislike_count"),
    )


def promote_header(grids: DataFrame, header_row: int = 2) -> DataFrame:
    """Long form of each grid: caption rows and the counter column dropped,
    row ``header_row`` as header, one output row per data row and header
    column; a short row gives null values."""
    headers = (
        grids.filter(F.col("row_no") == header_row)
        .dropDuplicates(["table_id"])
        .select("table_id", F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0))).alias("_header"))
    )
    body = grids.filter(F.col("row_no") > header_row).dropDuplicates(["table_id", "row_no"])
    return body.join(headers, "table_id").select(
        "table_id", "row_no", "cells", F.posexplode("_header").alias("pos", "header")
    ).select(
        "table_id", "row_no",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        "header",
        F.get(F.col("cells"), F.col("pos") + 1).alias("value"),
    )
