"""Licence detection with a positional index of the rarest licence words.

Licence notices are mostly everyday words; a few, such as ``sublicense``, hardly occur elsewhere.
Each template is therefore posted under the two words of its mandatory phrase that are in the fewest
documents of the corpus, with their positions. A document looks up only those of its words that have
postings. Where both words of a template propose the same place, the template is laid over the text
there, and counts if its mandatory phrase stands in full. The rest of the template may differ; the
share of words that agree is the score. Templates without a rare word in a document cost it nothing,
so there may be hundreds of them.

All of it is built-in column expressions over each document's words: no text leaves its row.
"""

from __future__ import annotations

import json
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A licence notice in lower-case words, and the part of it that must stand in full."""

    label: str
    words: str
    phrase: str


#: Short names by which texts state their licence.
STATEMENTS = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)

#: The notices that common licences ask to be added to a work.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file "
             "except in compliance with the license", "under the apache license version 2 0"),
    Template("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    *(Template(f"gpl-{version}", f"under the terms of the gnu general public license as published by the free software "
               f"foundation {either}version {version} of the license", "gnu general public license as published by the "
               f"free software foundation {either}version {version} of the license")
      for version in (2, 3) for either in ("either ", "")),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Template("cc-by-sa", "creative commons attribution sharealike 4 0 international license",
             "creative commons attribution sharealike"),
    Template("cc-by-nc", "creative commons attribution noncommercial 4 0 international license",
             "creative commons attribution noncommercial"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software released into the public domain"),
)

_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))


def text_words(text: Column) -> Column:
    """Words of the whole text with A-Z in lower case: runs of letters, digits and non-ASCII characters.

    Full lower-casing is faster and cuts the same words, except that it turns two non-ASCII
    letters, the dotted capital I and the Kelvin sign, into ASCII ones.
    """
    exact = F.contains(text, F.lit("İ")) | F.contains(text, F.lit("K"))
    lowered = F.when(exact, F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(_WORD), F.lit(0))


def _constant(value: object, schema: str) -> Column:
    """A nested constant, which Spark parses once while it plans the query."""
    return F.from_json(F.lit(json.dumps({"value": value})), f"value {schema}")["value"]


def document_frequencies(docs: DataFrame, words: list[str], text_column: str = "text") -> dict[str, int]:
    """In how many documents each of ``words`` occurs, over all of ``docs``."""
    present = F.array_intersect(text_words(F.col(text_column)), _constant(words, "array<string>"))
    counts = docs.select(F.explode(present).alias("word")).groupBy("word").count()
    return {word: 0 for word in words} | dict(counts.toLocalIterator())


def template_postings(
    templates: tuple[Template, ...], frequencies: dict[str, int]
) -> tuple[dict[str, list[int]], dict[str, list[int]]]:
    """Two indexes from word to postings: of each template's rarest phrase word, and of the next rarest.

    A posting is the template's number in the upper 32 bits, and in the lower ones how many words of the phrase
    follow. Added to the word's position in a text, it names the template and the place where its phrase would end. A
    phrase of one word is posted under that word in both.
    """
    indexes = defaultdict(list), defaultdict(list)
    for number, template in enumerate(templates):
        phrase = template.phrase.split()
        rarest = sorted(range(len(phrase)), key=lambda i: (frequencies[phrase[i]], i))
        for index, i in zip(indexes, (rarest[0], rarest[min(1, len(rarest) - 1)])):
            index[phrase[i]].append((number << 32) + len(phrase) - 1 - i)
    return indexes


def _proposed(hits: Column, postings: dict[str, list[int]]) -> Column:
    """Every template and place that the postings of the looked-up words propose."""
    index = _constant(postings, "map<string, array<bigint>>")
    own = F.filter(hits, lambda hit: hit["word"].isin(list(postings)))
    return F.flatten(F.transform(own, lambda hit: F.transform(index[hit["word"]], lambda p: p + hit["position"])))


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    statements: tuple[Template, ...] = STATEMENTS,
    notices: tuple[Template, ...] = NOTICES,
) -> DataFrame:
    """One row per document: the licences that it states and where.

    ``n_words``; ``n_base``, how often a phrase of ``statements`` stands in the text, and
    ``first_word`` and ``last_word``, the smallest and largest start of these (null if none);
    ``base_labels``, their labels, and ``labels``, those of ``notices`` too, distinct, sorted and
    joined by commas; ``score``, how much of the best-fitting template stands in the text.

    Null texts count as empty. Repeated rows and null ids are scanned like any other row. An empty
    table gives an empty result.
    """
    templates = (*statements, *notices)
    frequencies = document_frequencies(docs, sorted({w for t in templates for w in t.phrase.split()}), text_column)
    rarest, next_rarest = template_postings(templates, frequencies)
    lookup = sorted({*rarest, *next_rarest})
    known = _constant([
        {
            "label": t.label, "stated": t in statements, "phrase": t.phrase.split(), "whole": t.words.split(),
            "before": len(f" {t.words} ".partition(f" {t.phrase} ")[0].split()),
        } for t in templates
    ], "array<struct<label: string, stated: boolean, phrase: array<string>, whole: array<string>, before: int>>")

    words = F.col("words")
    marked = F.transform(
        words, lambda w, i: F.when(w.isin(lookup), F.struct(i.cast("long").alias("position"), w.alias("word")))
    )
    looked_up = docs.select(F.col(id_column), text_words(F.col(text_column)).alias("words")).select(
        id_column, "words", F.filter(marked, lambda hit: hit.isNotNull()).alias("hits")
    )
    agreed = F.array_intersect(_proposed(F.col("hits"), rarest), _proposed(F.col("hits"), next_rarest))

    def placed(code: Column) -> Column:
        template = F.get(known, F.shiftright(code, 32).cast("int"))
        end = code.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        return F.struct(template.alias("template"), (end + 1 - F.size(template["phrase"])).alias("start"))

    def in_full(place: Column) -> Column:
        phrase = place["template"]["phrase"]
        return F.when(place["start"] >= 0, F.slice(words, place["start"] + 1, F.size(phrase)) == phrase).otherwise(False)

    def agreement(place: Column) -> Column:
        """Share of the template's words that stand in their place around the phrase."""
        whole, first = place["template"]["whole"], place["start"] - place["template"]["before"]
        return F.size(F.filter(whole, lambda w, i: F.get(words, first + i).eqNullSafe(w))) / F.size(whole)

    def names(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda f: f["label"]))), ",")

    found = looked_up.select(id_column, "words", F.filter(F.transform(agreed, placed), in_full).alias("places")).select(
        id_column, F.size("words").cast("long").alias("n_words"),
        F.transform("places", lambda p: F.struct(
            p["template"]["label"].alias("label"), p["template"]["stated"].alias("stated"), p["start"].alias("start"),
            agreement(p).alias("share"),
        )).alias("found"),
    )
    stated = F.filter("found", lambda f: f["stated"])
    starts = F.transform(stated, lambda f: f["start"])
    return found.select(
        id_column, "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        names(stated).alias("base_labels"), names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"),
    )
