"""Corpus jobs over a folder of tables, one function of ``(spark, base_dir)`` each.

``base_dir`` holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``toxic``), ``embeddings`` (``vec_id``, ``embedding``), ``pages`` (``page_id``, ``url``, ``html``) and
``benchmark`` (``item_id``, ``text``) as ``<name>.parquet``. A quarter of the documents, by a checksum of the id, is held out: the models of
language and toxicity don't learn from it, so its rows show how well they do.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.llm.curve_packing import pack_documents
from casascope.llm.decontamination import find_contamination
from casascope.llm.fill_in_middle import fill_in_middle, restore_text
from casascope.llm.hash_forest import nearest_neighbours
from casascope.llm.language_id import identify_language, learn_languages
from casascope.llm.license_scan import scan_licenses
from casascope.llm.quality_rules import judge_quality
from casascope.llm.simhash_dedup import near_duplicate_groups
from casascope.llm.source_mixing import mixing_rates
from casascope.llm.toxicity import learn_toxicity, toxicity_score
from casascope.llm.url_filter import judge_urls
from casascope.llm.warc import read_archives, resolve_revisits, write_archives
from casascope.session import workspace

#: Wanted share of the corpus's tokens by language.
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}

#: Host, start of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Toxicity probability from which a document is called toxic.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language and confidence of every document."""
    docs = _table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return docs.select(
        "doc_id", held_out().alias("held_out"), identify_language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document."""
    return judge_quality(_table(spark, base_dir, "documents"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector of the embeddings."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def archive_pages(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all pages as de-duplicated web archives, then read these back."""
    path = output_dir or workspace(spark, "archives")
    write_archives(resolve_revisits(_table(spark, base_dir, "pages")), path)
    return read_archives(spark, path).drop("url")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document states, and where."""
    return scan_licenses(_table(spark, base_dir, "documents"))


def language_mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use every document so that the languages reach their target shares."""
    return mixing_rates(_table(spark, base_dir, "documents"), LANGUAGE_TARGETS)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from confirmed toxic ones and unlabelled text."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(~held_out())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    weights = learn_toxicity(docs.where(~held_out()), labels.where("toxic = 1").select("doc_id"), prior)
    score = F.col("score")
    return docs.select(
        "doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), weights).alias("score")
    ).withColumn("predicted", F.when(score >= TOXIC_FROM, 1).otherwise(0))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is passages of ten words or more from the benchmark."""
    return find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def gap_filling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for gap filling, with digests of the result and of the text restored from it."""
    made = fill_in_middle(_table(spark, base_dir, "documents"))
    restored = restore_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
