"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings.

Each tree hashes every vector to a long bit string, one bit per random hyperplane, and keeps the
strings in a sorted array: vectors that share a prefix are neighbours in it. A query descends to
its longest matching prefix in every tree, then ascends in all trees at once, one bit at a time,
until the rows below its prefixes are enough candidates. Prefixes are as long as the data near
the query allow, so dense regions give near candidates and sparse ones still give some. The
candidates' true cosines decide.

Rows are dealt at random into blocks of bounded size, each with a forest of its own, and every
query visits every block. So no prefix, however common, ends in one large task, and recall is
that of one block at any size of the table. A block's forest is built once for tens of thousands of
queries, which stream past it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
#: Queries that descend together.
QUERIES_AT_ONCE = 1024
#: Cosines of unit vectors in single precision are nearer than this to the true ones.
ROUNDING = 1e-4


class HashForest:
    """Sorted hash strings of the rows of ``vectors``, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        self.planes = planes.astype(np.float32)
        strings = self._hash(vectors)
        self.rows = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.rows, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        place = np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        return np.stack([(unit @ planes > 0) @ place for planes in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query a mask of the rows that share its prefixes, at least ``wanted`` of them.

        All trees use the same prefix length, the longest that gives enough rows; with every
        prefix whole, rows with equal vectors are found together.
        """
        strings = self._hash(queries)
        wanted = min(wanted, self.rows.shape[1])
        spans = []
        for length in range(BITS + 1):
            first = strings >> (BITS - length) << (BITS - length)
            last = first + (1 << (BITS - length)) - 1
            spans.append(np.array([
                (np.searchsorted(own, first[tree], "left"), np.searchsorted(own, last[tree], "right"))
                for tree, own in enumerate(self.strings)
            ]))
            # Longer prefixes have fewer rows still.
            if ((spans[-1][:, 1] - spans[-1][:, 0]).sum(axis=0) < wanted).all():
                break
        spans = np.stack(spans)
        below = (spans[:, :, 1] - spans[:, :, 0]).sum(axis=1)
        for query in range(len(queries)):
            length = int(np.flatnonzero(below[:, query] >= wanted)[-1])
            while True:
                mask = np.zeros(self.rows.shape[1], bool)
                below_prefix = spans[length, :, :, query].tolist()
                mask[np.concatenate([own[start:end] for own, (start, end) in zip(self.rows, below_prefix)])] = True
                if length == 0 or mask.sum() >= wanted:
                    break
                length -= 1
            yield mask


def usable(vector: Column) -> Column:
    """True if the vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and their vectors as a matrix."""
    ids, first = np.unique(table["id"].to_numpy(), return_index=True)
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(table.num_rows, -1)[first].astype(np.float64)


class Block:
    """Rows of one vector length with their forest, ready for any number of queries."""

    def __init__(self, rows: pa.Table, trees: int):
        self.ids, self.vectors = _by_id(rows)
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.units = (self.vectors / self.lengths[:, None]).astype(np.float32)
        self.forest = HashForest(self.vectors, trees)

    def nearest(self, queries: pa.Table, k: int, candidate_share: float) -> pa.RecordBatch:
        """The ``k`` candidates of largest cosine for every query, ties to the smaller id."""
        query_ids, vectors = _by_id(queries)
        wanted = max(k + 1, math.ceil(candidate_share * len(self.ids)))
        out = []
        for query_id, vector, mask in zip(query_ids, vectors, self.forest.candidates(vectors, wanted)):
            length = np.sqrt(np.einsum("i,i->", vector, vector))
            found = np.flatnonzero(mask & (self.ids != query_id))
            if len(found) > k:
                rough = self.units[found] @ (vector / length).astype(np.float32)
                found = found[rough >= np.partition(rough, -k)[-k] - ROUNDING]
            scores = np.einsum("ij,j->i", self.vectors[found], vector) / (self.lengths[found] * length)
            best = np.lexsort((self.ids[found], -scores))[:k]
            out.append((np.full(len(best), query_id), self.ids[found][best], scores[best]))
        return pa.record_batch([np.concatenate(c) for c in zip(*out)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    trees: int = 128,
    candidate_share: float = 0.4,
    rows_per_block: int = 16384,
    queries_per_block: int = 65536,
) -> DataFrame:
    """(``query_id``, ``rank`` from 1, ``vec_id``, ``score``): the ``k`` rows nearest to each query.

    ``score`` is the cosine of the original vectors in double precision; ties go to the smaller
    id. A row is never its own neighbour, by id. In each block the forest ascends until it has
    ``candidate_share`` of the rows: 0.4 finds over nine tenths of the true neighbours even if
    vectors have no clusters, clustered ones need less. With fewer than ``k`` rows to offer, a
    query gets all of them.

    Vectors that are null or zero, or hold null or non-finite components, take no part, nor
    do rows with a null id. Vectors are compared to those of the same length only. Rows that
    repeat an id count once. An empty table gives an empty result.
    """
    def numbered(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        return table.where(usable(vector) & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length")
        )

    rows, queries = numbered(rows), numbered(queries)
    row_blocks = max(1, math.ceil(rows.count() / rows_per_block))
    query_blocks = max(1, math.ceil(queries.count() / queries_per_block))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    place = (F.col("row_block") * query_blocks + F.col("query_block")).cast("int").alias("place")
    dealt = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = (
        queries.dropDuplicates(["id", "length"])
        .withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    )
    columns = ["id", "vector", "length"]
    met = (
        dealt.select(*columns, F.lit(False).alias("asks"), place)
        .union(asked.select(*columns, F.lit(True).alias("asks"), place))
        .repartitionById(row_blocks * query_blocks, F.col("place"))
        .sortWithinPartitions("length", "asks")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each vector length the rows come first and make a block; the queries after them search it."""
        length, rows, block = None, [], None
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = pa.Table.from_batches([batch.slice(at, QUERIES_AT_ONCE)])
                for own_length in part["length"].unique().to_pylist():
                    own = part.filter(pc.equal(part["length"], own_length))
                    if own_length != length:
                        length, rows, block = own_length, [], None
                    offered, asking = own.filter(pc.invert(own["asks"])), own.filter(own["asks"])
                    if offered.num_rows:
                        rows.append(offered)
                    if asking.num_rows and rows:
                        block = block or Block(pa.concat_tables(rows), trees)
                        yield block.nearest(asking, k, candidate_share)

    found = met.mapInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
