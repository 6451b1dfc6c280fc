"""The five stages one after another, with every document accounted for."""

import os
from collections import Counter

import corpus_pipeline
from casascope.llm.language_id import identify_language, learn_languages
from casascope.llm.jobs import held_out
from casascope.llm.quality_rules import judge_quality
from casascope.llm.simhash_dedup import near_duplicate_groups
from casascope.session import materialize


def test_every_document_is_accounted_for(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(materialize(stage(spark, kept[-1], sf0001)))
    ids = [{r.doc_id for r in df.select("doc_id").collect()} for df in kept]
    given, known, good, single, mixed, packed = ids
    # A stage drops just what its operator rejects.
    found = docs.select("doc_id", identify_language(docs.text, learn_languages(docs.where(~held_out()))).alias("found"))
    assert known == {r.doc_id for r in found.where("found.lang_pred != 'und'").collect()} and known < given | {None}
    assert good == {r.doc_id for r in judge_quality(kept[1]).where("kept").collect()} and good < known
    assert single == {r.component_id for r in near_duplicate_groups(kept[2]).collect()} and single < good
    assert mixed <= single and packed == mixed
    assert all(df.columns == docs.columns for df in kept[1:5])
    # Every token of every copy is in one piece: the pieces of a document join up without a gap.
    pieces = Counter()
    for p in kept[5].collect():
        pieces[p.doc_id] += p.length
    copies = Counter(r.doc_id for r in kept[4].select("doc_id").collect())
    tokens = {r.doc_id: r.doc_tokens for r in kept[5].collect()}
    assert pieces == {i: n * tokens[i] for i, n in copies.items()}


def test_unlabelled_documents_stay(spark, sf0001):
    docs = spark.createDataFrame(
        [(i, f"An ordinary English sentence, number {i}.", None, "web", 40) for i in range(20)] + [(99, "123", None, "web", 3)],
        "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_languages(spark, docs, sf0001)
    assert {r.doc_id for r in kept.collect()} == set(range(20)) and kept.columns == docs.columns
