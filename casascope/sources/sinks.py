"""Writers: replaced tables, CSV sheets, JSON Lines, dated history folders and
versioned state.

Dated history keeps one folder per snapshot date (``snapshot_date=YYYY-MM-DD``)
so a date is added or skipped as a unit, and a reader can prune by date. A
date counts as present only when its folder holds Spark's ``_SUCCESS`` marker,
so a crashed half-write is redone on the next run, never half-counted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def next_version(spark: SparkSession, path: str) -> str:
    """The folder that the next version of the replaced table at ``path`` is to be written to."""
    taken = [int(name.removeprefix("version=")) for name in list_dirs(spark, path) if name.startswith("version=")]
    return f"{path.rstrip('/')}/version={max(taken, default=0) + 1:08d}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of the replaced table at ``path``."""
    complete = complete_versions(spark, path)
    if not complete:
        raise FileNotFoundError(f"no complete version under {path}")
    return f"{path.rstrip('/')}/version={max(complete)}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the rows of the Parquet table at ``path`` with ``df`` and return it read back.

    The rows go to a new version folder, which counts once Spark has marked it complete. Until then,
    and for good if the write fails, ``read_replaced`` gives the old rows, and ``df`` may itself read
    them. Nothing is deleted: readers may still be busy with older versions, so clearing them is
    left to the store's retention policy. Two writers at once never mix; one of them fails.
    """
    folder = next_version(df.sparkSession, path)
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)
    else:
        df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table written by ``replace_table``."""
    return spark.read.parquet(current_version(spark, path))


#: Quotes are doubled inside quoted values, and null is told from empty text.
CSV_FORMAT = {"escape": '"', "nullValue": r"\N"}


def write_csv_sheet(df: DataFrame, path: str) -> None:
    """Overwrite one CSV folder with a header row; dates as ``yyyy-MM-dd``.

    ``read_csv_sheet`` gives back exactly these rows, whatever their text holds.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_FORMAT)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .csv(path)
    )


def read_csv_sheet(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.option("header", True)
        .options(**CSV_FORMAT)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite a folder of JSON Lines files (one record per line)."""
    df.write.mode("overwrite").json(path)


def read_json_records(spark: SparkSession, path: str, schema, array_files: bool = False) -> DataFrame:
    """Flat records from JSON Lines, or from files that each hold one JSON
    array of records (``array_files``); the schema is explicit, so a field
    missing from every record still comes back as a null column."""
    return spark.read.schema(schema).option("multiLine", array_files).json(path)


def date_folder(root: str, date: dt.date) -> str:
    return f"{root.rstrip('/')}/snapshot_date={date.isoformat()}"


def dated_folders(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """Where the rows of each complete date lie: in the newest revision that has the date, else in ``root`` itself."""
    root = root.rstrip("/")
    revisions = [f"{root}/{name}" for name in list_dirs(spark, root) if name.startswith("revision=")]
    found = {}
    for place in [root, *revisions]:
        for name in list_dirs(spark, place):
            if name.startswith("snapshot_date=") and is_complete(spark, f"{place}/{name}"):
                found[dt.date.fromisoformat(name.split("=", 1)[1])] = place
    return found


def present_dates(spark: SparkSession, root: str) -> set[dt.date]:
    """Snapshot dates whose history folder is complete."""
    return set(dated_folders(spark, root))


def missing_dates(spark: SparkSession, root: str, picked: dict) -> dict:
    """The dates of ``picked`` not yet complete in the history at ``root``: only
    those are computed, so a daily run does not redo the whole history."""
    have = present_dates(spark, root)
    return {d: t for d, t in picked.items() if d not in have}


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Drop an empty ``_SUCCESS`` marker into ``folder``."""
    fs, jpath = _fs(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(jpath, True).close()


def append_dated(df: DataFrame, root: str, dates=None) -> list:
    """Append the rows of each snapshot date not yet complete in ``root``.

    ``df`` must have a ``snapshot_date`` column. All new dates are written by
    one job with dynamic partition overwrite: only their folders are
    replaced, and files land at job commit, so a failed run leaves no partial
    date behind. Each written folder then gets its ``_SUCCESS`` marker. Dates
    already complete are skipped, so replaying a run changes nothing. Returns
    the dates written.
    """
    spark = df.sparkSession
    if dates is None:
        dates = sorted(r[0] for r in df.select("snapshot_date").distinct().collect())
    have = present_dates(spark, root)
    todo = sorted(d for d in dates if d not in have)
    if not todo:
        return []
    (
        df.filter(F.col("snapshot_date").isin(todo))
        .hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(root)
    )
    written = []
    for date in todo:
        folder = date_folder(root, date)
        if path_exists(spark, folder):
            mark_complete(spark, folder)
            written.append(date)
    return written


def replace_dated(df: DataFrame, root: str, dates: list[dt.date]) -> None:
    """Give ``dates`` of the history at ``root`` the rows of ``df``, also if that has none for a date.

    The rows go to a revision folder of their own. A date is read from there once its marker is set,
    which comes last; until then, and if the write fails, its old rows are read. Other dates stay
    as they are. Older rows aren't deleted.
    """
    spark = df.sparkSession
    taken = [int(n.removeprefix("revision=")) for n in list_dirs(spark, root) if n.startswith("revision=")]
    place = f"{root.rstrip('/')}/revision={max(taken, default=0) + 1:08d}"
    chosen = df.where(F.col("snapshot_date").isin(list(dates)))
    chosen.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(place)
    for date in dates:
        mark_complete(spark, date_folder(place, date))


def read_dated(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read a dated history, complete date folders only, each from its newest revision.

    Without a ``schema``, at least one date must have rows.
    """
    places: dict[str, list[str]] = {}
    for date, place in sorted(dated_folders(spark, root).items()):
        places.setdefault(place, []).append(date_folder(place, date))
    if not places:
        if schema is None:
            raise FileNotFoundError(f"no complete date folder under {root}")
        return spark.createDataFrame([], schema)
    parts = []
    for place, folders in places.items():
        reader = spark.read.option("basePath", place)
        parts.append((reader if schema is None else reader.schema(schema)).parquet(*folders))
    return reduce(DataFrame.unionByName, parts)


def write_version(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new state version folder ``version=<version>``.

    An existing complete version is left as it is (the run is a replay);
    returns the folder.
    """
    folder = f"{root.rstrip('/')}/version={version}"
    if not is_complete(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)
    return folder


def write_versions(df: DataFrame, root: str, versions: list[str]) -> None:
    """Write the rows of several state versions, told apart by the column ``version``, in one job.

    As with ``append_dated``, files land at job commit and each folder then gets its marker, so a failed
    run leaves no version that counts. A version without rows is an empty table.
    """
    spark = df.sparkSession
    (
        df.hint("rebalance", "version").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(root)
    )
    for version in versions:
        folder = f"{root.rstrip('/')}/version={version}"
        if path_exists(spark, folder):
            mark_complete(spark, folder)
        else:
            spark.createDataFrame([], df.drop("version").schema).write.parquet(folder)


def complete_versions(spark: SparkSession, root: str) -> set[str]:
    """Names of the complete versions below ``root``."""
    names = [n for n in list_dirs(spark, root) if n.startswith("version=")]
    return {n.split("=", 1)[1] for n in names if is_complete(spark, f"{root.rstrip('/')}/{n}")}


def latest_version_before(spark: SparkSession, root: str, version: str) -> str | None:
    """Newest complete version folder strictly before ``version``."""
    earlier = [v for v in complete_versions(spark, root) if v < version]
    return f"{root.rstrip('/')}/version={max(earlier)}" if earlier else None
