import math
import os

import numpy as np

from casascope.llm import jobs
from casascope.llm.hash_forest import nearest_neighbours


def brute_force(vectors, queries, k):
    """Vectors by id; the k nearest ids and cosines of each query."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = x @ x[np.flatnonzero(ids == q)[0]]
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def test_recall_on_embeddings(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()
    vectors = {r.vec_id: r.embedding for r in rows}
    want = brute_force(vectors, [i for i in vectors if i % 50 == 0], 5)
    found = {}
    for r in jobs.embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(want) and all(len(f) == 5 for f in found.values())
    hits = sum(len(set(found[q]) & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_copies_odd_vectors_and_blocks(spark):
    rng = np.random.default_rng(1)
    same = rng.standard_normal(8).tolist()
    rows = [(i, same) for i in range(60)] + [(i, rng.standard_normal(8).tolist()) for i in range(60, 200)]
    odd = [(200, None), (201, [0.0] * 8), (202, [math.nan] + same[1:]), (203, [math.inf] + same[1:]),
           (204, [None] + same[1:]), (205, [1.0, 2.0]), (206, []), (None, same), (3, same)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    queries = frame.where("vec_id % 50 = 0 or vec_id > 200")
    found = nearest_neighbours(frame, queries, candidate_share=1.0, rows_per_block=40, queries_per_block=2).collect()
    want = brute_force(dict(rows), [0, 50, 100, 150], 5)
    assert {r.query_id for r in found} == set(want)
    for query, near in want.items():
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(g[0], g[1]) for g in got] == [(i + 1, n[0]) for i, n in enumerate(near)]
        assert np.allclose([g[2] for g in got], [n[1] for n in near])
    assert nearest_neighbours(frame.limit(0), queries.limit(0)).count() == 0
    assert nearest_neighbours(frame.where("vec_id in (0, 70)"), queries.where("vec_id = 0")).count() == 1
