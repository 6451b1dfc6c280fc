import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from casascope.llm import jobs
from casascope.llm.toxicity import choose_least_toxic, fit_positive_unlabelled, learn_toxicity, stem_buckets, toxicity_score

# Made-up texts: the insult stands for toxic content and is inflected.
CLEAN = ["the garden is green today", "we walked along the river", "bread and butter for lunch", "rain fell on the hills"]
TOXIC = ["you blorgest of people", "what a blorger he is", "they are blorged and sad"]


def corpus(spark):
    rows = [(i, f"{CLEAN[i % 4]} n{i}", 0) for i in range(160)] + [(i, f"{TOXIC[i % 3]} n{i}", 1) for i in range(160, 200)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_learns_from_a_part_of_the_toxic_texts(spark):
    docs = corpus(spark)
    confirmed = docs.where("toxic = 1 and doc_id % 2 = 0").select("doc_id")
    weights = learn_toxicity(docs, confirmed, prior=0.2)
    scored = docs.select("doc_id", "toxic", toxicity_score(F.col("text"), weights).alias("score")).collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in scored)


def test_odd_texts_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "\U0001f600 ?!"), (5, "x" * 3_000_000)], "doc_id long, text string")
    weights = learn_toxicity(docs, docs.where("doc_id < 0").select("doc_id"), prior=0.1)
    scores = [r.score for r in docs.select(toxicity_score(F.col("text"), weights).alias("score")).collect()]
    assert np.allclose(scores, 0.1)
    assert docs.limit(0).select(toxicity_score(F.col("text"), weights)).count() == 0


def test_stems_do_not_depend_on_case_endings_or_place():
    assert set(stem_buckets("Blorgest")) & set(stem_buckets("a blorger!"))
    far = stem_buckets("word " * 250_000 + "blorgest")
    assert set(stem_buckets("blorgest")) <= set(far)
    assert set(far) == set(stem_buckets("word word blorgest"))


def test_frequent_stems_count_more_than_one_in_a_long_text():
    """One insult in a long text leaves a trace of it; a text full of them leaves another besides."""
    filler = " ".join(f"{i}word" for i in range(1000, 2000))
    once, often = stem_buckets(f"{filler} blorgest"), stem_buckets(f"{filler} {'blorgest ' * 20}")
    assert set(once) < set(often)
    assert set(stem_buckets(f"{filler} {'blorgest ' * 2}")) == set(once)


def test_negative_clean_risk_is_not_followed():
    """With the same texts on both sides, nothing tells toxic from clean, and scores stay moderate."""
    rows = [np.array([i % 7, 50]) for i in range(70)]
    weights = fit_positive_unlabelled(rows, rows, prior=0.3)
    assert np.abs(weights).max() < 5


def test_every_document_is_scored_without_its_own_label(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id").collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    found = {r.doc_id: r for r in jobs.document_toxicity(spark, sf001).collect()}
    assert set(found) == {d.doc_id for d in docs}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in found.values())
    judged = [(r.predicted, labels[i]) for i, r in found.items() if r.held_out and i in labels]
    toxic, clean = ([p for p, label in judged if label == wanted] for wanted in (1, 0))
    assert np.mean(toxic) > 0.5 and np.mean(clean) < 0.1


def test_the_limit_for_stems_is_chosen_within_the_sample():
    """Five of six texts with bucket 1 are toxic; a limit of nine tenths would leave nothing to learn."""
    toxic, anyone = [np.array([1])] * 40, ([np.array([1])] + [np.array([3])] * 16) * 12
    assert choose_least_toxic(toxic, anyone, 0.05, values=(0.9, 0.5)) == 0.5
    assert choose_least_toxic([], anyone, 0.05) == 2 / 3
