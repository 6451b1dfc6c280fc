"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts, but nobody confirms that the rest of a corpus is clean: some of
it is toxic too. Treating it as clean would teach the classifier to miss such texts. Here the
risk on clean text is estimated as the risk on unlabelled text less the part that toxic texts,
of known share, must have in it. That difference can't be negative; when the fit drives it below
zero the classifier has begun to memorise its sample, and the step is reversed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casascope.llm.sampling import sample_ids, within_bytes
from casascope.session import materialize

BUCKET_BITS = 18
#: Letters kept of each word: insults are inflected, and their stems carry the meaning.
STEMS = (4, 6)
#: A stem that is repeated and makes up this share of all words says more than one that merely occurs.
FREQUENT_SHARE = 0.006
LETTERS_AT_ONCE = 1 << 20


def stem_buckets(text: str | None) -> np.ndarray:
    """The distinct hash buckets of the first four and six letters of every word of the text.

    Stems that are frequent in the text have a second bucket, so that a long text isn't judged by
    words that any long text holds. Letters are lower-cased; ASCII characters other than letters
    and digits end a word.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = [np.empty(0, np.uint32)]
    for at in range(0, len(codes), LETTERS_AT_ONCE):
        before = codes[at - 1:at] if at else np.zeros(1, np.uint32)
        x = np.concatenate([before, codes[at:at + LETTERS_AT_ONCE + max(STEMS)], np.zeros(max(STEMS), np.uint32)])
        word = (x >= 128) | ((x >= 97) & (x <= 122)) | ((x >= 48) & (x <= 57))
        starts = np.flatnonzero(word[1:LETTERS_AT_ONCE + 1] & ~word[:LETTERS_AT_ONCE][:len(word) - 1]) + 1
        mixed = np.zeros(len(starts), np.uint32)
        inside = np.ones(len(starts), bool)
        for i in range(max(STEMS)):
            inside = inside & word[starts + i]
            mixed = (mixed ^ np.where(inside, x[starts + i], 0)) * np.uint32(0x01000193) + np.uint32(i)
            if i + 1 in STEMS:
                found.append(mixed * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS))
    buckets, times = np.unique(np.concatenate(found), return_counts=True)
    frequent = buckets[times >= max(2, FREQUENT_SHARE * times.sum() / len(STEMS))]
    again = (frequent + np.uint32(1)) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    return np.union1d(buckets, again).astype(np.int32)


def fit_positive_unlabelled(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 150,
    rate: float = 0.1,
    penalty: float = 1e-4,
    least_share: float = 0.01,
    least_toxic: float = 2 / 3,
) -> np.ndarray:
    """Weights by bucket, the last one the intercept, that minimise the non-negative risk.

    ``prior`` is the share of toxic texts among the unlabelled. A bucket gets a weight if it is in
    ``least_share`` of the positive texts, and in five of them, for rarer ones can only be
    memorised; and if, by the prior, over ``least_toxic`` of the texts that have it are toxic. Logistic loss, full
    gradients, steps scaled by each weight's own gradient history.
    """
    size = 1 << BUCKET_BITS
    weights = np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    if not positive or not unlabelled:
        return weights.astype(np.float32)
    seen = np.bincount(np.concatenate(positive), minlength=size)
    seen_anywhere = np.bincount(np.concatenate(unlabelled), minlength=size)
    useful = (seen >= max(5, least_share * len(positive))) & (
        prior * seen / len(positive) > least_toxic * seen_anywhere / len(unlabelled)
    )
    rows = [np.append(r[useful[r]], size) for r in (*positive, *unlabelled)]
    flat, lengths = np.concatenate(rows), np.array([len(r) for r in rows])
    starts = np.cumsum(lengths) - lengths
    is_positive = np.arange(len(rows)) < len(positive)
    share = np.where(is_positive, prior / len(positive), 1 / len(unlabelled))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        margin = np.add.reduceat(weights[flat], starts)
        toxic = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        clean_loss = np.logaddexp(0, margin) * np.where(is_positive, -share, share)
        clean_slope = toxic * np.where(is_positive, -share, share)
        if clean_loss.sum() >= 0:
            slope = clean_slope + np.where(is_positive, (toxic - 1) * share, 0)
        else:
            slope = -clean_slope
        gradient = np.bincount(flat, np.repeat(slope, lengths), minlength=size + 1) + penalty * weights
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        weights -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return weights.astype(np.float32)


def margins(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[r].sum() for r in rows], float) + weights[-1]


def choose_least_toxic(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
    values: tuple[float, ...] = (2 / 3, 0.5, 0.8), folds: int = 2,
) -> float:
    """The one of ``values`` whose classifiers have the least risk on the part of the sample that they didn't learn from.

    The risk is that of the fit itself: on clean texts, that on unlabelled ones less the part of the toxic texts in them,
    and never below zero. Ties go to the earlier value.
    """
    def risk(value: float) -> float:
        total = 0.0
        for fold in range(folds):
            learned = [[r for i, r in enumerate(rows) if i % folds != fold] for rows in (positive, unlabelled)]
            weights = fit_positive_unlabelled(*learned, prior, steps=50, least_toxic=value)
            toxic, anyone = (margins(rows[fold::folds], weights) for rows in (positive, unlabelled))
            clean = np.logaddexp(0, anyone).mean() - prior * np.logaddexp(0, toxic).mean()
            total += prior * np.logaddexp(0, -toxic).mean() + max(0.0, clean)
        return total

    if min(len(positive), len(unlabelled)) < 2 * folds:
        return values[0]
    return min(values, key=risk)


def learn_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_toxic: int = 4000,
    max_unlabelled: int = 10000,
    max_bytes: int = 1 << 29,
) -> np.ndarray:
    """Fit the classifier on bounded samples of ``docs``: confirmed toxic ones, and any.

    ``toxic_ids`` holds ids of confirmed toxic texts in a column named like ``id_column``. Only the buckets of
    sampled texts reach the driver, up to ``max_bytes`` of toxic ones and as many of others; if very long texts
    exceed that, fewer texts are learned from.
    With no toxic text to learn from, every text later scores ``prior``. Rows with a null id are not learned
    from, and of rows that repeat an id all are. An empty table teaches nothing.
    """
    toxic = sample_ids(toxic_ids, id_column, max_toxic).distinct().withColumn("confirmed", F.lit(True))
    anyone = sample_ids(docs, id_column, max_unlabelled).withColumn("confirmed", F.lit(False))

    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array((stem_buckets(t.as_py()).tobytes() for t in texts), pa.binary())

    stored = materialize(
        docs.select(id_column, F.col(text_column).alias("text"))
        .join(F.broadcast(toxic.unionByName(anyone)), id_column)
        .select(id_column, "confirmed", buckets("text").alias("buckets"))
    )
    sample = within_bytes(stored, id_column, "buckets", max_bytes, "confirmed").toArrow().sort_by(
        [("confirmed", "ascending"), (id_column, "ascending")]
    )
    rows = [np.frombuffer(b.as_py(), np.int32) for b in sample["buckets"]]
    confirmed = sample["confirmed"].to_pylist()
    sides = [r for r, c in zip(rows, confirmed) if c], [r for r, c in zip(rows, confirmed) if not c]
    prior = min(max(prior, 1e-3), 0.999)
    return fit_positive_unlabelled(*sides, prior, least_toxic=choose_least_toxic(*sides, prior))


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """Probability (0 to 1) that each whole text is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = np.array([weights[stem_buckets(t.as_py())].sum() for t in texts], float) + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(found, -50, 50))))

    return score(text)
