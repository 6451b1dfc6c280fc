"""URL filtering against a table of allow and block rules, as an equality join.

A rule names a host and the start of a path; it holds for the host, all its subdomains and all
paths that start so. Asking every rule about every URL would be a cross join. Instead each URL is
expanded into the host endings and path beginnings that a rule could have, and these expressions
are joined to the rules on a short hash prefix. The full digest then confirms a match, and of
several rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casascope.session import materialize

DIGEST_BITS = 256
#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8


def _hashed(expression: str) -> list:
    digest = F.sha2(F.col(expression), DIGEST_BITS)
    return [F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"), digest.alias("digest")]


def split_url(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host`` and ``path``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path from there to ``?``, ``#`` or the end. Both are empty if the URL is
    null or has no ``://``.
    """
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    host = F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower())
    return pages.select(
        *(F.col(c) for c in pages.columns if c not in ("host", "path")),
        host.alias("host"), F.regexp_extract(url, parts, 2).alias("path"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (host and path) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that fits wins; of equally
    long ones that with the longer host, and ``block`` if the same rule has two verdicts. A URL
    that no rule fits has a null rule and the ``default`` verdict. Columns of ``pages`` named like
    a new one are replaced.

    Each distinct host and path is judged once, so pages that share a URL cost one look-up, and
    the join back to the pages can be split at run time however many share it.
    """
    new = ("host", "path", "rule", "verdict")
    located = split_url(pages, url_column)
    located = located.select(*(c for c in located.columns if c not in new[2:]))
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"),
    )
    # Only these numbers of host labels and path characters can match: a few small numbers.
    labels, lengths = known.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    parts = F.split("host", r"\.")
    sizes = F.array(*map(F.lit, labels)).cast("array<int>")
    starts = F.array(*map(F.lit, lengths)).cast("array<int>")
    endings = F.transform(
        F.filter(sizes, lambda n: n <= F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), ".")
    )
    beginnings = F.transform(
        F.filter(starts, lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n)
    )
    expressions = F.flatten(F.transform(endings, lambda h: F.transform(beginnings, lambda p: F.concat(h, p))))
    asked = (
        located.select("host", "path").distinct()
        .select("host", "path", F.explode(expressions).alias("expression"))
        .select("host", "path", *_hashed("expression"))
    )
    index = known.select("rule", "host_length", "verdict", *_hashed("rule"))
    # Stored, so that the join back shuffles both sides by itself and can split a URL of very many pages.
    decided = materialize(
        asked.alias("a").join(index.alias("i"), F.col("a.prefix") == F.col("i.prefix"))
        .where(F.col("a.digest") == F.col("i.digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return located.join(decided, ["host", "path"], "left").select(
        *located.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
