"""Bounded samples that are spread over a whole table and the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, id_column: str, size: int, *groups: str) -> DataFrame:
    """At most ``size`` ids of each group: one of each of ``size`` hash buckets.

    A bucket gives the id that comes first by another hash, not the smallest: ids often follow
    source or age, and the smallest ones all lie at the start of the table. The choices combine before the
    shuffle, so neither a sort nor a large group is needed. Rows with a null id or group are left out.
    """
    named = rows.select(id_column, *groups).dropna()
    bucket = F.pmod(F.xxhash64(id_column), F.lit(size)).alias("bucket")
    first = F.min_by(id_column, F.xxhash64(F.lit("order"), id_column)).alias(id_column)
    return named.groupBy(*groups, bucket).agg(first).drop("bucket")


def within_bytes(sample: DataFrame, id_column: str, data_column: str, max_bytes: int, group: str) -> DataFrame:
    """The rows of a bounded ``sample`` whose ``data_column`` fits into ``max_bytes`` for each ``group``.

    Rows are taken in an order that depends on a hash of the id only, until the next one no longer fits. So long and
    short rows have the same chance up to there. Rows that repeat an id are taken together.
    """
    sizes = sample.groupBy(group, id_column).agg(F.sum(F.octet_length(data_column)).alias("size"))
    so_far = F.sum("size").over(Window.partitionBy(group).orderBy(F.xxhash64(F.lit("size"), id_column), id_column))
    fitting = sizes.withColumn("so_far", so_far).where(F.col("so_far") <= max_bytes).select(group, id_column)
    return sample.join(F.broadcast(fitting), [group, id_column], "left_semi")
