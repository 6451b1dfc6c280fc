"""Streaming versions of the history, document and snapshot jobs.

Each job runs its stream with ``trigger(availableNow=True)``: everything that
has arrived is processed in micro-batches and the query stops, which is how a
scheduled incremental run works. The checkpoint folder records what was
consumed; outputs are written so that a replayed micro-batch changes nothing:
date folders and state versions are written once, and a micro-batch's own
folders are replaced as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.operators import benchmarks as bm
from casascope.operators import documents as docs_ops
from casascope.operators import history
from casascope.operators.cleaning import clean_listings
from casascope.operators.opportunities import STATE_COLUMNS
from casascope.plans.opportunity_jobs import advance_dates, advance_state, prior_state
from casascope.plans.snapshot import SnapshotChain
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize, workspace
from casascope.sources import catalog, sinks
from casascope.sources.tables import collect_loads, load_manifest, load_rows, read_table, rows_of_loads
from casascope.streaming.sources import table_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _earliest_per_date(loads) -> dict:
    picked: dict = {}
    for date, loaded_at in loads:
        if date not in picked or loaded_at < picked[date]:
            picked[date] = loaded_at
    return picked


class Landing:
    """Listing loads landed as they arrive, with a manifest of the loads.

    Rows go to ``rows/snapshot_date=<date>/epoch=<id>/`` (a replayed batch
    rewrites only its own folders) and each batch's loads to
    ``loads/epoch=<id>/``. Finding the loads never scans the rows, and a step
    reads only the date folders it needs, so the cost of a step does not grow
    with the length of the stream. Loads arrive in ``loaded_at`` order, so a
    load is complete once a later one has landed.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.schema = spark, schema
        self.rows_root, self.loads_root = f"{root}/rows", f"{root}/loads"

    def add(self, batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date", "epoch").parquet(self.rows_root)
        )
        # The loads are counted on the files just written, so the batch is computed once.
        schema = batch.schema.add("epoch", "long")
        landed = self.spark.read.schema(schema).parquet(self.rows_root).where(F.col("epoch") == epoch_id)
        load_manifest(landed).write.mode("overwrite").parquet(f"{self.loads_root}/epoch={epoch_id}")

    def loads(self) -> list:
        if not sinks.list_dirs(self.spark, self.loads_root):
            return []
        return collect_loads(self.spark.read.option("basePath", self.loads_root).parquet(f"{self.loads_root}/epoch=*"))

    def rows(self, dates) -> DataFrame:
        """Landed rows of the snapshot dates ``dates``."""
        folders = [f"{self.rows_root}/snapshot_date={d.isoformat()}" for d in sorted(set(dates))]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.option("basePath", self.rows_root).parquet(*folders).drop("epoch")


def _first_loads(loads, complete_before=None) -> dict:
    """Earliest load of each date, keeping only loads older than ``complete_before``."""
    picked = _earliest_per_date(loads)
    if complete_before is None:
        return picked
    return {d: t for d, t in picked.items() if t < complete_before}


def stream_listing_history(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                           output_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Dated listing history built from listing loads read as a stream.

    Loads are landed as they arrive (a load may span micro-batches). A date's
    folder is written once, from its earliest load, as soon as that load is
    complete (a later load has landed); a later load of a date already
    written adds nothing. Returns the written history plus, for a date whose
    first load is the newest one landed, its rows read from the landing.
    """
    out = output_dir or workspace(spark, "stream_listing_history")
    target = f"{out}/history"
    source = table_stream(spark, base_dir, "listing_rows", files_per_batch)
    landing = Landing(spark, f"{out}/landing", source.schema)

    def commit(loads, complete_before) -> None:
        have = sinks.present_dates(spark, target)
        picked = {d: t for d, t in _first_loads(loads, complete_before).items() if d not in have}
        if picked:
            rows = history.listing_history_rows(landing.rows(picked), rules, picked)
            sinks.append_dated(rows, target, dates=sorted(picked))

    def add_loads(batch: DataFrame, epoch_id: int) -> None:
        landing.add(batch, epoch_id)
        loads = landing.loads()
        commit(loads, max(t for _, t in loads))

    query = (
        source.writeStream.foreachBatch(add_loads)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    loads = landing.loads()
    if not loads:
        return spark.createDataFrame([], catalog.LISTING_HISTORY)
    newest = max(t for _, t in loads)
    commit(loads, newest)
    written = sinks.present_dates(spark, target)
    pending = {d: t for d, t in _first_loads(loads).items() if d not in written}
    result = sinks.read_dated(spark, target, catalog.LISTING_HISTORY) if written else None
    if pending:
        extra = history.listing_history_rows(landing.rows(pending), rules, pending).select(*history.HISTORY_COLUMNS)
        result = extra if result is None else result.select(*history.HISTORY_COLUMNS).unionByName(extra)
    return result.select(*history.HISTORY_COLUMNS)


STAGED_COLUMNS = [
    "doc_id", "listing_id", "microzone", "sqm", "price", "floor", "excluded", "bathrooms", "snapshot_date",
]
STAGED_SCHEMA = (
    "doc_id bigint, listing_id string, microzone string, sqm int, price bigint, floor string, "
    "excluded boolean, bathrooms int, snapshot_date date"
)


def stream_staged_documents(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                            output_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Normalize advert documents as they arrive into listing rows per snapshot.

    A document is stamped with its own snapshot date however late it arrives.
    Each micro-batch is parsed once; its rows go to ``listings/`` partitioned
    by snapshot date and then by micro-batch, its rejects to
    ``quarantine/epoch=<id>/``. Writes replace only the folders of their own
    micro-batch, so a batch replayed after a restart is neither lost nor
    counted twice.
    """
    out = output_dir or workspace(spark, "stream_staged_documents")

    def add_documents(batch: DataFrame, epoch_id: int) -> None:
        checked = materialize(docs_ops.check_documents(batch, None, rules))
        (
            docs_ops.loadable(checked).select(*STAGED_COLUMNS).withColumn("epoch", F.lit(epoch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date", "epoch").parquet(f"{out}/listings")
        )
        docs_ops.rejected(checked).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch_id}")

    query = (
        table_stream(spark, base_dir, "advert_docs", files_per_batch)
        .writeStream.foreachBatch(add_documents)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    if not sinks.path_exists(spark, f"{out}/listings"):
        return spark.createDataFrame([], STAGED_SCHEMA)
    return spark.read.parquet(f"{out}/listings").select(*STAGED_COLUMNS)


def _load_times(loads, date: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """(earliest, latest) load time of ``date``."""
    times = [t for d, t in loads if d == date]
    return min(times), max(times)


def _chain(landed: DataFrame, date: dt.date, loaded_at: dt.datetime, rules: Rules) -> SnapshotChain:
    return SnapshotChain(load_rows(landed, date, loaded_at), date, loaded_at, rules)


def commit_snapshots(spark: SparkSession, landing: Landing, loads, start: DataFrame, out: str,
                     rules: Rules = DEFAULT_RULES, before: dt.date | None = None) -> list[dt.date]:
    """Advance the state over every complete landed snapshot not yet committed,
    in date order: all dates strictly before ``before`` (all dates when None).

    Cleaning, benchmarks and scores of all pending dates are computed in one
    pass (their keys include the snapshot date) and stored once, partitioned
    by date; only the state step runs date by date, each reading the previous
    version and writing ``state/version=<date>`` once. Listing and benchmark
    histories come from each date's earliest load (the first load of a day
    wins) and are appended once per date.
    """
    state_root = f"{out}/state"
    dates = sorted({d for d, _ in loads if before is None or d < before})
    dates = [d for d in dates if not sinks.is_complete(spark, f"{state_root}/version={d.isoformat()}")]
    if not dates:
        return []
    landed = landing.rows(dates)
    first = {d: _load_times(loads, d)[0] for d in dates}
    latest = {d: _load_times(loads, d)[1] for d in dates}
    sinks.append_dated(history.listing_history_rows(landed, rules, first), f"{out}/listing_history", dates=dates)
    first_clean = materialize(clean_listings(rows_of_loads(landed, first), rules))
    sinks.append_dated(bm.trim_segments(first_clean, rules).benchmarks.select("snapshot_date", *bm.BENCHMARK_COLUMNS),
                       f"{out}/benchmark_history", dates=dates)
    latest_clean = first_clean if first == latest else materialize(clean_listings(rows_of_loads(landed, latest), rules))
    scored = sinks.replace_table(bm.score(bm.trim_segments(latest_clean, rules), rules),
                                 workspace(spark, "scored"), partition_by=["snapshot_date"])
    advance_dates(scored, dates, start, state_root, rules)
    return dates


def stream_snapshots(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                     output_dir: str | None = None, files_per_batch: int | None = None,
                     close_last: bool = False) -> DataFrame:
    """Carry the opportunity state forward one whole snapshot at a time.

    Loads are landed as they arrive (see ``Landing``). A snapshot is complete
    once a later date has landed; complete snapshots are committed in date
    order, each on its latest load, starting from ``tracked_opportunities``.

    The newest date may still receive another load, so it is not committed:
    its state is returned computed from the last committed version, and a
    later run (or ``close_last=True``, when the input is known to be
    finished) commits it. Returns the state after the last landed snapshot.
    """
    out = output_dir or workspace(spark, "stream_snapshots")
    source = table_stream(spark, base_dir, "listing_rows", files_per_batch)
    landing = Landing(spark, f"{out}/landing", source.schema)
    start = read_table(spark, base_dir, "tracked_opportunities")

    def land(batch: DataFrame, epoch_id: int) -> None:
        landing.add(batch, epoch_id)
        loads = landing.loads()
        commit_snapshots(spark, landing, loads, start, out, rules, before=max(d for d, _ in loads))

    query = (
        source.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    loads = landing.loads()
    if not loads:
        return start.select(*STATE_COLUMNS)
    last = max(d for d, _ in loads)
    commit_snapshots(spark, landing, loads, start, out, rules, before=None if close_last else last)
    if close_last:
        return spark.read.parquet(f"{out}/state/version={last.isoformat()}").select(*STATE_COLUMNS)
    _, latest = _load_times(loads, last)
    prior = prior_state(spark, f"{out}/state", last, start)
    return advance_state(_chain(landing.rows([last]), last, latest, rules), prior, rules).select(*STATE_COLUMNS)
