"""Session helpers: building a session, shared work folders, reuse of results.

Library code never invents storage locations. Intermediate results and job
outputs go below the folder the cluster names in ``spark.checkpoint.dir`` (a
shared file system on a real cluster), so a lost executor or a restarted job
finds them again.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "casascope",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Session with the settings the pipeline is tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; timestamps are read in UTC; the web UI stays off.
    ``shuffle_partitions`` is set only when given: on a cluster, keep it at
    or above the total core count and let AQE merge small partitions, since
    AQE can merge partitions but never split a large aggregate's.
    ``checkpoint_dir`` is applied only when the cluster has not set one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and job outputs, from the session.

    In local mode a required folder that isn't set is a temporary one; on a cluster it must be set.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get(CHECKPOINT_CONF, None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir() or directory
    if not directory and required and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # One machine runs everything, so its own disk is shared by all tasks.
        directory = tempfile.mkdtemp(prefix="casascope-")
        spark.sparkContext.setCheckpointDir(directory)
    if not directory and required:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder so jobs "
            "can store intermediate tables and outputs"
        )
    return directory


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/casascope/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers and cut its lineage.

    With a shared folder the rows are written there as a Parquet table and
    read back: one pass over the plan (a reliable ``checkpoint`` of an
    unpersisted plan computes it twice), a lost executor finds the rows on
    shared storage, and later readers get column pruning and filter pushdown.
    Without one the rows are persisted in memory and on disk, and a lost
    block is recomputed from the lineage.
    """
    spark = df.sparkSession
    if shared_dir(spark, required=False):
        path = workspace(spark, "stored")
        df.write.parquet(path)
        return spark.read.parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    ``df`` is stored and counted first, so the decision rests on the real
    size; above the bound the caller's join stays a shuffle join, which AQE
    can still split when a key is skewed.
    """
    kept = materialize(df)
    n = kept.count()
    if n <= max_rows:
        return F.broadcast(kept), True
    return kept, False


def spread(df: DataFrame, per_split: int = 64) -> DataFrame:
    """``df`` split over more tasks when its files give too few splits.

    Parsing pages and documents is CPU-bound per row; a table stored as one
    large row group would otherwise be parsed by a single task. Only when
    fewer than a quarter of the cores would be busy is the input redistributed,
    into at most ``per_split`` parts per original split, so a large table
    (many files, even if fewer than the cores of a big cluster) is never
    shuffled just to parse it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits * 4 >= cores:
        return df
    return df.repartition(min(cores, splits * per_split))
