"""Streaming jobs equal their batch counterparts, also across a stop and restart.

Each input table is split into files that arrive one after another (one file
per listing load, or per slice of staged documents). A run sees only the
first files, stops, and a second run on the same output folder sees the
rest; the final rows must equal the batch job over the whole table.
"""

import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from casascope.plans import history_jobs
from casascope.plans.opportunity_jobs import advance_state
from casascope.plans.snapshot import snapshot_chain
from casascope.session import materialize
from casascope.sources.tables import chosen_loads, read_table
from casascope.streaming import jobs
from tests.helpers import _norm


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _split(table: pa.Table, key: str, parts: int | None = None) -> list[pa.Table]:
    """Pieces of ``table`` in ``key`` order: one per distinct key, or ``parts`` slices."""
    table = table.sort_by(key)
    if parts is None:
        return [table.filter(pc.equal(table[key], v)) for v in pc.unique(table[key]).to_pylist()]
    step = -(-table.num_rows // parts)
    return [table.slice(i, step) for i in range(0, table.num_rows, step)]


class Arrivals:
    """A base folder whose table ``name`` is a folder that grows file by file."""

    def __init__(self, src: str, dest: str, name: str, pieces: list[pa.Table], extra=()):
        self.folder = os.path.join(dest, f"{name}.parquet")
        os.makedirs(self.folder)
        for other in extra:
            shutil.copy(os.path.join(src, f"{other}.parquet"), dest)
        self.pieces = pieces
        self.sent = 0

    def send(self, n: int) -> None:
        for piece in self.pieces[self.sent:self.sent + n]:
            path = os.path.join(self.folder, f"part-{self.sent:05d}.parquet")
            pq.write_table(piece, path)
            # Arrival order is modification-time order for the file source.
            os.utime(path, (1_700_000_000 + self.sent, 1_700_000_000 + self.sent))
            self.sent += 1


def test_listing_history_stream_restart(spark, sf0001, tmp_path):
    loads = _split(pq.read_table(os.path.join(sf0001, "listing_rows.parquet")), "loaded_at")
    base = str(tmp_path / "in")
    arrivals = Arrivals(sf0001, base, "listing_rows", loads)
    out = str(tmp_path / "out")
    arrivals.send(len(loads) // 2)
    jobs.stream_listing_history(spark, base, output_dir=out, files_per_batch=2)
    arrivals.send(len(loads))
    streamed = jobs.stream_listing_history(spark, base, output_dir=out, files_per_batch=2)
    batch = history_jobs.append_listing_history(spark, sf0001)
    assert _rows(streamed) == _rows(batch)


def test_listing_history_stream_with_loads_split_across_batches(spark, sf0001, tmp_path):
    loads = _split(pq.read_table(os.path.join(sf0001, "listing_rows.parquet")), "loaded_at")
    # Each load arrives as two files, one micro-batch each, and the run stops
    # between the two halves of a load.
    halves = [half for load in loads for half in (load.slice(0, load.num_rows // 2),
                                                  load.slice(load.num_rows // 2))]
    base = str(tmp_path / "in")
    arrivals = Arrivals(sf0001, base, "listing_rows", halves)
    out = str(tmp_path / "out")
    arrivals.send(5)
    partial = jobs.stream_listing_history(spark, base, output_dir=out, files_per_batch=1)
    assert partial.count() > 0
    arrivals.send(len(halves))
    streamed = jobs.stream_listing_history(spark, base, output_dir=out, files_per_batch=1)
    assert _rows(streamed) == _rows(history_jobs.append_listing_history(spark, sf0001))


def _batch_states(spark, base_dir):
    rows = read_table(spark, base_dir, "listing_rows")
    state = read_table(spark, base_dir, "tracked_opportunities")
    for date in sorted(chosen_loads(rows, "latest")):
        state = materialize(advance_state(snapshot_chain(rows, date), state))
    return state


def test_snapshot_stream_restart_between_two_loads_of_a_day(spark, sf0001, tmp_path):
    loads = _split(pq.read_table(os.path.join(sf0001, "listing_rows.parquet")), "loaded_at")
    dates = [piece["snapshot_date"][0].as_py() for piece in loads]
    twice = next(i for i in range(1, len(dates)) if dates[i] == dates[i - 1])
    base = str(tmp_path / "in")
    arrivals = Arrivals(sf0001, base, "listing_rows", loads, extra=["tracked_opportunities"])
    out = str(tmp_path / "out")
    # Stop right after the first of two loads of one day: that day must not be frozen.
    arrivals.send(twice)
    jobs.stream_snapshots(spark, base, output_dir=out, files_per_batch=3)
    arrivals.send(len(loads))
    streamed = jobs.stream_snapshots(spark, base, output_dir=out, files_per_batch=3)
    expected = _rows(_batch_states(spark, sf0001))
    assert _rows(streamed) == expected
    closed = jobs.stream_snapshots(spark, base, output_dir=out, close_last=True)
    assert _rows(closed) == expected
    versions = sorted(os.listdir(os.path.join(out, "state")))
    assert len(versions) == len(set(dates))
    history = spark.read.parquet(os.path.join(out, "listing_history"))
    assert history.select("snapshot_date").distinct().count() == len(set(dates))


@pytest.mark.parametrize("which", ["odd_dir"])
def test_snapshot_stream_on_odd_rows(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    streamed = jobs.stream_snapshots(spark, base, output_dir=str(tmp_path / "out"))
    assert _rows(streamed) == _rows(_batch_states(spark, base))
