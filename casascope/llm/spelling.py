"""Spelling variants: words that differ in one letter, and the common form that a rare one stands for.

Two words that differ by one replaced, inserted or missing letter are equal apart from that letter. Each
word gets an end mark and is turned round and round: wherever the letter sits, one rotation has it at
its end, so that all the rest is a common prefix. In the sorted rotations the words of one prefix stand together,
told apart by their last letter; the rotation of a word that lacks the letter is the prefix itself. Such a stretch is as
long as the alphabet at most, however many words there are, and one look over it tells each word's neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casascope.llm.decontamination import lower_ascii
from casascope.session import materialize

END = "$"


def letter_runs(docs: DataFrame, text_column: str = "text", letters: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every run of at least ``letters`` Latin letters in ``docs`` as ``word``, A-Z in lower case, beside the columns in ``keep``."""
    pattern = F.lit(rf"[a-z\x{{C0}}-\x{{FF}}]{{{letters},}}")
    return docs.select(*keep, F.explode(F.regexp_extract_all(lower_ascii(F.col(text_column)), pattern, F.lit(0))).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations of ``word`` as ``prefix`` and ``last`` letter, and once more whole, with an empty ``last``.

    ``leads`` is false for a letter that repeats the one before it: leaving out either gives the same word.
    """
    word = F.col("word")

    def around(i: Column, skipped: int) -> Column:
        return F.concat(F.substr(word, i + 1), F.lit(END), F.substr(word, F.lit(1), i - skipped))

    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        around(i, 1).alias("prefix"), F.substr(word, i, F.lit(1)).alias("last"),
        ((i == 1) | (F.substr(word, i, F.lit(1)) != F.substr(word, i - 1, F.lit(1)))).alias("leads")))
    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.struct(
        around(i, 0).alias("prefix"), F.lit("").alias("last"), (i == 0).alias("leads")))
    return words.select("n", F.inline(F.concat(without, whole)))


def near_words(words: DataFrame) -> DataFrame:
    """Each of the distinct ``words`` (``word``, ``n``) with its number of near words, ``n_near``, and the most frequent of them.

    ``best`` holds that one's ``word`` and ``less``, its negative ``n``; null without near words. Ties go to the first in
    code-point order.
    """
    stretch = Window.partitionBy("prefix")
    is_whole = F.col("last") == ""
    spelled = F.concat(F.substring_index("prefix", END, -1), "last", F.substring_index("prefix", END, 1))
    rows = _rotations(words).withColumn("own", F.struct((-F.col("n")).alias("less"), spelled.alias("word")))
    first = rows.withColumns({
        "whole": F.min(F.when(is_whole, F.col("own"))).over(stretch),
        "best": F.min(F.when(~is_whole, F.col("own"))).over(stretch),
        "n_others": F.count_if(~is_whole).over(stretch) - 1,
        "n_longer": F.count_if(~is_whole & F.col("leads")).over(stretch),
    })
    second = first.withColumn("next", F.min(F.when(~is_whole & (F.col("own") != F.col("best")), F.col("own"))).over(stretch))
    other = F.when(F.col("own") == F.col("best"), F.col("next")).otherwise(F.col("best"))
    found = second.select(
        "own", (is_whole & F.col("leads")).alias("always"),
        F.when(is_whole, F.col("best")).otherwise(F.least(other, "whole")).alias("best"),
        F.when(is_whole, F.col("n_longer"))
        .otherwise(F.col("n_others") + (F.col("whole").isNotNull() & F.col("leads")).cast("int")).alias("n_near"),
    )
    return found.where(F.col("best").isNotNull() | F.col("always")).groupBy(F.col("own.word").alias("word")).agg(
        F.first(-F.col("own.less")).alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where each ``word`` ends when its ``form`` is followed as often as there is one; each round doubles the steps."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, letters: int = 7, occurrences: int = 2, times: int = 10) -> DataFrame:
    """One row per distinct word of ``words`` (``word``, a row per occurrence) with the form that it is a variant of.

    Words of fewer than ``letters`` letters or ``occurrences`` are left out. ``n`` is how often a word occurs, ``n_near`` how
    many others differ from it in one replaced, inserted or missing letter. ``form`` is the most frequent of these if it occurs
    at least ``times`` as often (ties: the first in code-point order), with its ``form_n``; else both are null. ``root`` is
    where following the forms ends, the word itself without one.

    Null words are left out; words must not hold a dollar sign. An empty table gives an empty result.
    """
    counts = materialize(
        words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences))
    best = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    found = materialize(near_words(counts).withColumn("best", best).select(
        "word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")))
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
