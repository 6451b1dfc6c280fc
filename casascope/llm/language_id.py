"""Language identification in two steps: the language family, then the language within it.

Telling German from Spanish is easy, telling Spanish from Portuguese is not. One classifier
therefore picks the family; within it, a linear support vector machine for every two
languages separates them, and the language that wins most duels is taken. All machines see a
text as the frequencies of its letter trigrams, hashed into a fixed number of buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casascope.llm.linear import fit_pairwise, vote
from casascope.llm.sampling import sample_ids

UNKNOWN = "und"
BUCKET_BITS = 12
BYTES_AT_ONCE = 1 << 20

#: Languages of each family. A language named in none is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the trigram frequencies of the whole text, a vector of length one.

    Letters are lower-cased; everything between words is one space.
    """
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(1 << BUCKET_BITS)
    for at in range(0, len(raw), BYTES_AT_ONCE):
        letters = _LETTERS[raw[at:at + BYTES_AT_ONCE + 2]]
        apart = letters == ord(" ")
        apart[1:] &= apart[:-1]
        apart[0] = False
        x = letters[~apart].astype(np.uint32)
        if len(x) > 2:
            mixed = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Duels between families, and between the languages of each."""

    members: dict[str, list[str]]
    families: dict[tuple[str, str], np.ndarray]
    languages: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Language and confidence (0 to 1), the product of those of both steps."""
        if not self.members:
            return UNKNOWN, 0.0
        profile = trigram_profile(text)
        family, sure = vote(sorted(self.members), self.families, profile)
        language, sure_within = vote(self.members[family], self.languages, profile)
        return language, sure * sure_within


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = 800,
    in_total: int = 16_000,
    families: dict[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Fit the model on at most ``per_language`` documents of each language.

    With very many languages each gives fewer documents, one at least, so that there are about ``in_total``
    of them. Only their profiles of 16 KB reach the driver. Rows whose id, text or language is
    null are not learned from, and of rows that repeat an id and language one is. An empty table teaches no language.
    """
    known = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    ).where(F.col("text").isNotNull())
    languages = known.select(F.count_distinct("language")).first()[0]
    chosen = sample_ids(known, "id", max(1, min(per_language, in_total // max(1, languages))), "language")

    @F.arrow_udf("binary")
    def profiles(texts: pa.Array) -> pa.Array:
        return pa.array((trigram_profile(t.as_py()).tobytes() for t in texts), pa.binary())

    sample = known.join(F.broadcast(chosen), ["id", "language"]).dropDuplicates(["id", "language"])
    rows = sample.select("language", profiles("text").alias("profile")).toArrow().sort_by("language")
    if not rows.num_rows:
        return LanguageModel({}, {}, {})
    x = np.stack([np.frombuffer(p.as_py(), np.float32) for p in rows["profile"]])
    language = np.array(rows["language"].to_pylist())
    family_of = {name: family for family, names in families.items() for name in names}
    family = np.array([family_of.get(name, name) for name in language])
    machines: dict[tuple[str, str], np.ndarray] = {}
    members = {}
    for name in sorted(set(family)):
        own = family == name
        members[name] = sorted(set(language[own]))
        machines |= fit_pairwise(x[own], language[own])
    return LanguageModel(members, fit_pairwise(x, family), machines)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct column (``lang_pred``, ``score``) for whole texts.

    A null text, or one without a letter, has no language: ``und`` with score zero. So has every text if the
    model has learned no language.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) if t.is_valid else (UNKNOWN, 0.0) for t in texts]
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    # Called non-deterministic, as Spark would compute it once more for a filter on the result.
    return predict.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with the predicted one in ``language_column``.

    Texts that are null or have no letter go. If the model has learned no language, as nothing was labelled, all
    texts with a letter stay, and ``language_column`` stays as it is. Repeated rows and null ids are treated like any
    other row. An empty table gives an empty result.
    """
    if not model.members:
        return docs.where(F.col(text_column).rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("row"), identify_language(F.col(text_column), model).alias("found"))
    return found.where(F.col("found.lang_pred") != UNKNOWN).select(*(
        F.col("found.lang_pred").alias(c) if c == language_column else F.col(f"row.{c}").alias(c) for c in docs.columns
    ))
