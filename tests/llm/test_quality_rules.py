import os
import re
from collections import Counter

from pyspark.sql import functions as F

from casascope.llm import jobs
from casascope.llm.quality_rules import judge_quality

# Made up for the test: repeats, odd white space, non-ASCII text, symbols, long and empty texts.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h",
    " ".join("abcdefghi") + " x " + " ".join("abcdefghi") + " y z", "same line\nsame line\n\n\nother\x0bline\nsame line",
    "éè über x \U0001f600 # * $ | <a> & %", "to " * 3000, "a b " * 50 + "c", "word " * 7, "word " * 8, "word " * 9,
]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_counts_equal_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in judge_quality(docs).collect():
        counts = brute_force(TEXTS[row.doc_id])
        assert tuple(row)[1:6] == counts, TEXTS[row.doc_id]
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)


def test_counts_equal_brute_force_on_corpus(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text")
    for row in judge_quality(docs).join(docs, "doc_id").collect():
        assert tuple(row)[1:6] == brute_force(row.text)


def test_votes_separate_good_from_bad(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    judged = jobs.document_quality(spark, sf001).join(labels, "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in judged.groupBy(labels.quality).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98
    assert kept[0] < 0.15


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, n_words string")).count() == 0
