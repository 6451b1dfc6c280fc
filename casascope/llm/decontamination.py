"""Benchmark passages in training documents, found by winnowing.

A passage of ``window`` words that a document shares with a benchmark item spoils the benchmark. To
find all of these without comparing everything, both sides keep few of the hashes of their word groups: in every
run of neighbouring groups, that with the smallest hash. Both choose alike, so a shared passage of full length leaves
at least one common hash. Equal hashes are joined; each says that document and item may run in parallel
from there, and comparing the words along that line shows how far they do.

All of it is built-in expressions. Documents are told apart by a digest of their text, so ids may
be missing or repeated, and the text itself is only read again where hashes met.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casascope.session import bounded_broadcast, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

#: Tables of at most this many rows of a few numbers each are sent to every task.
SMALL_TABLE = 200_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_words(text: Column) -> Column:
    """Words of the whole text, runs of letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return F.regexp_extract_all(F.coalesce(lower_ascii(text), F.lit("")), F.lit(WORD), F.lit(0))


def _slide(rows: DataFrame, column: str, width: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each element of an array by what ``combine`` makes of it and the ``width - 1`` after it.

    Each pass doubles the width, so a wide window costs few passes. Every pass is a projection of its own:
    within one expression Spark would repeat the earlier passes.
    """
    done = 1
    while done < width:
        step = min(done, width - done)
        later = F.slice(column, step + 1, F.greatest(F.size(column) - step, F.lit(0)))
        rows = rows.withColumn(column, F.zip_with(column, later, lambda this, next_: combine(this, next_)))
        done += step
    return rows


def _hash_groups(rows: DataFrame, column: str, size: int) -> DataFrame:
    """Replace an array of word hashes by the hashes of all groups of ``size`` neighbouring words."""
    # The last ones would reach beyond the end.
    full = F.greatest(F.size(column) - (size - 1), F.lit(0))
    return _slide(rows, column, size, F.xxhash64).withColumn(column, F.slice(column, 1, full))


def fingerprints(texts: DataFrame, window: int, short: list[int]) -> DataFrame:
    """Chosen word groups of each row's ``words``, as ``hash`` and ``position``, beside its ``key``.

    Any ``window`` neighbouring words hold a chosen group of more than half as many. For each length in ``short``,
    all groups of that length come too.
    """
    size = 1 << (window.bit_length() - 1)
    run = window - size + 1
    hashed = texts.select("key", F.transform("words", lambda word: F.xxhash64(word)).alias("groups"))
    groups = _hash_groups(hashed, "groups", size)
    # A group is chosen if it is the smallest of any run that it lies in, that is, of the run with the largest minimum.
    least = _slide(groups.withColumn("least", F.col("groups")), "least", run, F.least)
    before = F.array_repeat(F.lit(None).cast("bigint"), run - 1)
    largest = _slide(least.withColumn("least", F.concat(before, "least")), "least", run, F.greatest)
    chosen = F.zip_with("groups", "least", lambda group, bound: F.when(group == bound, group))
    parts = [largest.select("key", F.posexplode(chosen).alias("position", "hash")).where("hash IS NOT NULL")]
    for length in short:
        every = _hash_groups(hashed, "groups", length).select("key", F.posexplode("groups").alias("position", "hash"))
        parts.append(every.withColumn("hash", F.xxhash64(F.lit(length), "hash")))
    return reduce(DataFrame.unionByName, parts)


def _parallel_runs(ours: Column, theirs: Column, least: Column) -> Column:
    """Stretches (``first``, ``end``) of at least ``least`` places in which two arrays of words agree."""
    agree = F.zip_with(ours, theirs, lambda a, b: a == b)
    breaks = F.filter(F.transform(agree, lambda same, i: F.when(~same, i)), lambda i: i.isNotNull())
    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), breaks), F.concat(breaks, F.array(F.size(ours))),
        lambda before, after: F.struct((before + 1).alias("first"), after.alias("end")))
    return F.filter(runs, lambda run: run["end"] - run["first"] >= least)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document: how many of its words lie in passages that it shares with benchmark items.

    A passage is ``window`` neighbouring words of an item, or a shorter item as a whole. ``n_words`` and
    ``n_hit`` count the document's words and those in such passages; ``n_items`` the items found,
    ``items_sha256`` the SHA-256 of their sorted ids, joined by commas; ``contaminated`` says if any was found.

    Null texts have no words. Repeated rows and null ids are judged like any other row. Items that repeat an
    id are one item; those without an id are found but not counted. An empty table gives an empty result, an empty
    benchmark finds nothing.
    """
    key = F.md5(F.coalesce(F.col(text_column), F.lit("")))
    items = materialize(
        benchmark.select(F.col(item_column).cast("string").alias("item_id"), text_words(F.col(item_text_column)).alias("words"))
        .where(F.size("words") > 0).withColumn("key", F.md5(F.to_json("words"))).distinct()
    )
    short = sorted(r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect())
    wanted = materialize(items.select("key", "words").distinct())
    marks, _ = bounded_broadcast(
        fingerprints(wanted, window, short).select("hash", F.col("key").alias("item"), F.col("position").alias("item_position")),
        SMALL_TABLE)
    texts = docs.select(key.alias("key"), text_words(F.col(text_column)).alias("words"))
    lines = materialize(
        fingerprints(texts, window, short).join(marks, "hash")
        .groupBy("key", "item", (F.col("position") - F.col("item_position")).alias("shift")).agg(F.lit(1).alias("found"))
    )
    suspects, _ = bounded_broadcast(lines.select("key").distinct(), SMALL_TABLE)
    reread = (
        docs.select(key.alias("key"), F.col(text_column).alias("text")).join(suspects, "key")
        .dropDuplicates(["key"]).select("key", text_words(F.col("text")).alias("words"))
    )
    sizes = wanted.select(F.col("key").alias("item"), F.size("words").alias("size"))
    stretches = (
        lines.join(sizes, "item").groupBy("key").agg(F.collect_list(F.struct("item", "shift", "size")).alias("lines"))
        .join(reread, "key")
        .select("key", F.inline(F.transform("lines", lambda line: F.struct(
            line["item"].alias("item"), line["shift"].alias("shift"),
            F.slice("words", F.greatest(line["shift"], F.lit(0)) + 1, line["size"] + F.least(line["shift"], F.lit(0))).alias("ours"),
        ))))
        .join(wanted.select(F.col("key").alias("item"), F.col("words").alias("theirs")), "item")
        .withColumn("theirs_there", F.slice("theirs", 1 - F.least("shift", F.lit(0)), F.size("ours")))
    )
    least = F.least(F.lit(window), F.size("theirs"))
    hits = materialize(stretches.select(
        "key", "item", F.greatest("shift", F.lit(0)).alias("start"),
        F.inline(_parallel_runs(F.col("ours"), F.col("theirs_there"), least)),
    ).select("key", "item", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end")))
    so_far = F.max("end").over(Window.partitionBy("key").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("first", F.coalesce(so_far, F.lit(0))), F.lit(0))
    counts = hits.withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    names = (
        hits.select("key", "item").distinct().join(items.select(F.col("key").alias("item"), "item_id"), "item")
        .groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        docs.select(F.col(id_column), key.alias("key"), F.size(text_words(F.col(text_column))).cast("long").alias("n_words"))
        .join(counts.join(names, "key"), "key", "left")
        .select(
            id_column, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
