from pyspark.sql import functions as F

from casascope.llm.sampling import sample_ids, within_bytes


def test_sample_is_spread_over_the_whole_table(spark):
    rows = spark.range(1_000_000).withColumn("half", F.col("id") % 2)
    ids = sorted(r.id for r in sample_ids(rows, "id", 400, "half").collect())
    assert 790 <= len(ids) <= 800
    for tenth in range(10):
        assert 40 <= sum(tenth * 100_000 <= i < (tenth + 1) * 100_000 for i in ids) <= 120
    again = sample_ids(rows.union(rows).repartition(5), "id", 400, "half").collect()
    assert sorted(r.id for r in again) == ids


def test_sample_within_bytes(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 2 == 0).alias("even"), F.expr("repeat('x', 10)").alias("data"))
    kept = within_bytes(rows, "id", "data", 1005, "even").groupBy("even").count().collect()
    assert {r.even: r["count"] for r in kept} == {True: 100, False: 100}
    assert within_bytes(rows, "id", "data", 10_000, "even").count() == 1000
    assert within_bytes(rows.limit(0), "id", "data", 10, "even").count() == 0
