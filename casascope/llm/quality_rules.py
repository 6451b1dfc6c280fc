"""Quality filtering by weak supervision: many rough rules vote, a label model weighs them.

A hard filter drops a document that breaks any one rule, so each rule must be almost always
right. Here a rule may be wrong: it votes for good or bad text or abstains. Good documents and
bad ones show different patterns of votes, and expectation-maximisation over how often each
pattern occurs in the whole corpus estimates, with no labelled data, how often each rule is
right. Every document then gets the probability that it is good, given its votes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casascope.session import materialize

WINDOW_WORDS = 8

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_marks", "n_bare_words",
)

_SPACE, _SYMBOL, _MARK, _CAPITAL, _SMALL, _OTHER, _INNER = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[33:127] = _MARK
    kinds[ord("0"):ord("9") + 1] = _OTHER
    kinds[ord("A"):ord("Z") + 1] = _CAPITAL
    kinds[ord("a"):ord("z") + 1] = _SMALL
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[list(b"#*$%&|<>")] = _SYMBOL
    kinds[0x80:0xC0] = _INNER  # bytes after the first of a character
    return kinds


_KINDS = _byte_kinds()


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words lying in a window of ``width`` words that occurs twice or more in ``words``.

    Windows are numbered exactly: those of one word first, then pairs of numbered windows
    give windows of up to twice the length.
    """
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    window = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    span, times = 1, np.bincount(window)
    while span < width:
        if len(times) == len(window):
            return 0
        step = min(span, width - span)
        pairs = window[:-step] * len(times) + window[step:]
        _, window, times = np.unique(pairs, return_inverse=True, return_counts=True)
        span += step
    starts = np.flatnonzero(times[window] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts), width).sum()) + width


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; words end at ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    kinds = np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=7)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(raw) - int(kinds[_INNER] + kinds[_SPACE]),
        int(kinds[_SYMBOL]),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        int(kinds[_CAPITAL] + kinds[_SMALL]),
        int(kinds[_CAPITAL]),
        int(kinds[_MARK] + kinds[_SYMBOL]),
        sum(len(w) == 1 and not w.isalnum() and w < b"\x80" for w in words),
    )


def count_text(text: Column) -> Column:
    """Struct column of ``COUNTS``; a null text counts as empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in COUNTS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        table = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(COUNTS))

    return counts(text)


def _rule(value: Column, good_to: float, bad_from: float) -> Column:
    """Vote 1 up to ``good_to``, -1 from ``bad_from``; between them the rule abstains with 0."""
    return F.when(value >= bad_from, -1).when(value <= good_to, 1).otherwise(0)


def rules(counts: Column) -> dict[str, Column]:
    """Every rule's vote by name, from a column made by ``count_text``."""

    def share(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "symbols": _rule(share("n_symbols", "n_words"), 0.02, 0.1),
        "capitals": _rule(share("n_capitals", "n_letters"), 0.15, 0.4),
        "marks": _rule(share("n_marks", "n_words"), 0.4, 0.9),
        "mark_share": _rule(share("n_marks", "word_chars"), 0.08, 0.2),
        "bare_marks": _rule(share("n_bare_words", "n_words"), 0.02, 0.1),
        "repeats": _rule(share("n_repeat_words", "n_words"), 0.02, 0.2),
        "repeated_lines": _rule(share("n_dup_lines", "n_lines"), 0.1, 0.3),
        "word_length": _rule(share("word_chars", "n_words"), 9, 14),
    }


#: First guess of how a rule that doesn't abstain votes, bad or good, on bad and on good text: a
#: bad text breaks some rules, not all, and a good text seldom breaks any.
FIRST_GUESS = np.array([[0.35, 0.65], [0.05, 0.95]])


def fit_label_model(votes: np.ndarray, times: np.ndarray, steps: int = 100) -> tuple[np.ndarray, float]:
    """How accurate each rule is on bad and on good text, and the share of good text.

    ``votes`` has a row per pattern (-1 bad, 0 abstains, 1 good) that occurs ``times`` times.
    The first result holds, by rule and class (0 bad, 1 good), how often the rule votes bad and
    good when it votes. Expectation: each pattern's probability of being good. Maximisation:
    vote frequencies in either class, with the first guess counted as ten documents.
    """
    cast = np.stack([votes < 0, votes > 0], axis=2).astype(float)
    chances = np.tile(FIRST_GUESS, (votes.shape[1], 1, 1))
    prior = 0.8
    for _ in range(steps):
        odds = np.log(prior / (1 - prior)) + np.einsum("prv,rv->p", cast, vote_weights(chances))
        good = 1 / (1 + np.exp(-odds))
        for kind, share in enumerate((1 - good, good)):
            seen = np.einsum("p,prv->rv", times * share, cast) + 10 * FIRST_GUESS[kind]
            chances[:, kind] = seen / seen.sum(axis=1, keepdims=True)
        prior = float((times @ good + 8) / (times.sum() + 10))
    return chances, prior


def vote_weights(chances: np.ndarray) -> np.ndarray:
    """What a bad and a good vote of each rule add to the log-odds of good text.

    An abstention adds nothing, and a vote never counts against what it says.
    """
    weights = np.log(chances[:, 1] / chances[:, 0])
    return np.column_stack([np.minimum(weights[:, 0], 0), np.maximum(weights[:, 1], 0)])


def _judged(counted: DataFrame, min_words: int, max_repeat_percent: int, min_quality: float) -> DataFrame:
    """``counted``, a stored table with the column ``counts``, with the three columns of the verdict."""
    counts = F.col("counts")
    failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    votes = rules(counts)
    patterns = (
        counted.where(~failed).groupBy(*(vote.alias(name) for name, vote in votes.items()))
        .count().orderBy(*votes).toPandas().to_numpy(np.float64).reshape(-1, len(votes) + 1)
    )
    chances, prior = fit_label_model(patterns[:, :-1], patterns[:, -1])
    logit = F.lit(float(np.log(prior / (1 - prior))))
    for vote, weights in zip(votes.values(), vote_weights(chances)):
        bad, good = (F.lit(float(w)) for w in weights)
        logit += F.when(vote == -1, bad).when(vote == 1, good).otherwise(0.0)
    quality = 1 / (1 + F.exp(-logit))
    return counted.select(
        "*", failed.alias("base_failed"), quality.alias("quality"), (~failed & (quality >= min_quality)).alias("kept")
    )


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_quality: float = 0.5,
) -> DataFrame:
    """One row per document: id, the values of ``COUNTS``, ``base_failed``, ``quality``, ``kept``.

    ``base_failed`` marks texts that no vote can save: fewer than ``min_words`` words, or more
    than ``max_repeat_percent`` percent of them in repeated windows. The rest are kept if their
    posterior ``quality`` is at least ``min_quality``. The label model is fitted on the vote
    patterns of all of the rest; there are at most three to the power of the number of rules.

    Null and empty texts have no words and fail. Repeated rows and null ids are judged like any
    other row. An empty table gives an empty result.
    """
    counted = materialize(docs.select(id_column, count_text(F.col(text_column)).alias("counts")))
    return _judged(counted, min_words, max_repeat_percent, min_quality).select(
        id_column, "counts.*", "base_failed", "quality", "kept"
    )


def keep_good_documents(
    docs: DataFrame,
    text_column: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_quality: float = 0.5,
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, each judged by its own text whatever its id."""
    counted = materialize(docs.select(F.struct(*docs.columns).alias("row"), count_text(F.col(text_column)).alias("counts")))
    return _judged(counted, min_words, max_repeat_percent, min_quality).where("kept").select("row.*")
