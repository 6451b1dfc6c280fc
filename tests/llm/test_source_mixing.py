import os

import pytest
from pyspark.sql import functions as F

from casascope.llm import jobs
from casascope.llm.source_mixing import fit_rates, mix_documents, mixing_rates


def test_languages_reach_their_targets(spark, sf001):
    rates = jobs.language_mixing_rates(spark, sf001)
    totals = rates.select(F.explode("shares").alias("domain", "share"), (F.col("n_tokens") * F.col("rate")).alias("tokens")).groupBy(
        "domain").agg(F.sum(F.col("share") * F.col("tokens")).alias("tokens")).collect()
    whole = sum(r.tokens for r in totals)
    assert {r.domain: r.tokens / whole for r in totals} == pytest.approx(jobs.LANGUAGE_TARGETS, abs=0.01)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = rates.join(docs, "doc_id").agg(F.avg(F.expr("shares[lang] > 0.5").cast("int"))).first()[0]
    assert right > 0.95


def test_rates_solve_a_small_problem(spark):
    members = spark.createDataFrame([(100, [1.0, 0.0]), (100, [0.0, 1.0]), (100, [0.5, 0.5])], "n_tokens int, shares array<double>")
    rows = fit_rates(members, [3.0, 1.0], tolerance=1e-6, max_steps=200).collect()
    assert all(r.rate >= 0 for r in rows)
    assert sum(r.n_tokens * r.rate * r.shares[0] for r in rows) == pytest.approx(225, abs=0.1)
    assert sum(r.n_tokens * r.rate * r.shares[1] for r in rows) == pytest.approx(75, abs=0.1)


def test_odd_rows(spark):
    rows = [(i, "the cat and dog", "en") for i in range(8)] + [(8, "der hund", "de"), (8, "der hund", "de"), (9, None, "en"), (10, "", None), (None, "x", "zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("rate", F.lit("clash"))
    rates = mixing_rates(docs, {"en": 0.5, "de": 0.5}).collect()
    assert len(rates) == len(rows) and all(r.rate >= 0 and r.copies >= 0 for r in rates)
    mixed = mix_documents(docs, {"en": 0.5, "de": 0.5})
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r.copies for r in rates}
    assert mixed.where("doc_id = 8").count() == 2 * copies[8] and mixed.where("doc_id is null").count() == 1
    assert mix_documents(docs.limit(0), {"en": 1.0}).count() == 0
