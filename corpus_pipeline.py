"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. All but the last return documents; the
last returns the pieces of the training sequences with their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casascope.llm.curve_packing import pack_documents
from casascope.llm.jobs import LANGUAGE_TARGETS, held_out
from casascope.llm.language_id import keep_known_languages, learn_languages
from casascope.llm.quality_rules import keep_good_documents
from casascope.llm.simhash_dedup import drop_near_duplicates
from casascope.llm.source_mixing import mix_documents
from casascope.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Fill ``lang`` from the text; texts without a language go."""
    return keep_known_languages(docs, learn_languages(docs.where(~held_out())))


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are probably junk."""
    return keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the languages reach their target shares."""
    return mix_documents(docs, LANGUAGE_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize and pack the documents; the tokenizer's folder is in ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], with_tokens=True)


STAGES = [
    ("language ID", identify_languages),
    ("quality rules", filter_quality),
    ("near-duplicates", remove_near_duplicates),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``; each stage's result is stored."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir))
    return docs
