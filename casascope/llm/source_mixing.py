"""Mixing documents to target shares of domains when a document's domain is uncertain.

The usual recipe gives every document one domain and each domain one sampling rate. A classifier
learned from a labelled table gives each document a probability for every domain instead, so a
text in two languages counts partly for each. Sampling rates are then fitted per document: a
document used at rate ``r`` adds ``r`` times its tokens, split by its probabilities, and the
totals should meet the targets. Projected gradient steps solve this least-squares problem for
rates that can't be negative. Only the domains' totals pass through the driver.

All of it is built-in column expressions and grouped sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casascope.llm.sampling import sample_ids
from casascope.session import materialize

BUCKETS = 4096


def _word_buckets(text: Column) -> Column:
    """Hash bucket of every word of the whole text; white space ends words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def learn_domains(
    labelled: DataFrame,
    domains: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "lang",
    per_domain: int = 500,
) -> dict[str, list[float]]:
    """Log-probability of each word bucket in every domain, from at most ``per_domain`` texts of each.

    A domain without labelled texts gets equal probabilities.
    """
    known = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(domain_column).alias("domain")
    ).where(F.col("domain").isin(domains))
    chosen = sample_ids(known, "id", per_domain, "domain")
    counts = (
        known.join(F.broadcast(chosen), ["id", "domain"])
        .select("domain", F.explode(_word_buckets(F.col("text"))).alias("bucket"))
        .groupBy("domain", "bucket").count()
    )
    seen = {domain: [1.0] * BUCKETS for domain in domains}
    for domain, bucket, count in counts.toLocalIterator():
        seen[domain][bucket] += count
    return {domain: [math.log(n / sum(own)) for n in own] for domain, own in seen.items()}


def domain_shares(
    docs: DataFrame,
    model: dict[str, list[float]],
    id_column: str = "doc_id",
    text_column: str = "text",
    evidence_words: int = 5,
) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``shares``: each document's probability of every domain of ``model``.

    Words of one text aren't independent evidence, so a text counts as ``evidence_words`` of its
    average words, or as its own number if that is smaller. A text without words could be of any
    domain: equal shares.
    """
    buckets, count = F.col("buckets"), F.col("n_tokens")

    def fit_to(chances: list[float]) -> Column:
        table = F.split(F.lit(",".join(map(str, chances))), ",").cast("array<double>")
        return F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))

    scaled = F.transform("fit", lambda x: x * F.least(F.lit(1.0), evidence_words / F.greatest(count, F.lit(1))))
    odds = F.transform("scaled", lambda x: F.exp(x - F.array_max("scaled")))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    return (
        docs.select(F.col(id_column), _word_buckets(F.col(text_column)).alias("buckets"))
        .select(id_column, F.size("buckets").alias("n_tokens"), "buckets")
        .select(id_column, "n_tokens", F.array(*map(fit_to, model.values())).alias("fit"))
        .select(id_column, "n_tokens", scaled.alias("scaled"))
        .select(id_column, "n_tokens", odds.alias("odds"))
        .select(id_column, "n_tokens", F.transform("odds", lambda x: x / total).alias("shares"))
    )


def fit_rates(
    members: DataFrame,
    targets: list[float],
    total_tokens: float | None = None,
    tolerance: float = 0.002,
    max_steps: int = 30,
) -> DataFrame:
    """``members`` (``n_tokens``, ``shares``) with a ``rate`` of at least zero per document.

    Minimises the squared differences between the domains' expected tokens and their ``targets``
    (shares, of ``total_tokens``; default: as many as there are), each relative to the domain's
    own size. Starts at rate 1 for all, so the fit changes as little as it must. With shares that
    sum to 1 per document, a step of length 1 can't overshoot. Stops when no domain is further
    from its target than ``tolerance`` of the total, or after ``max_steps``.

    A document's rate follows from its shares and the steps so far, so no rates are stored
    between steps: each reads the compact table once and returns one sum per domain.
    """
    n = len(targets)

    def rate(steps: list[list[float]]) -> Column:
        if not steps:
            return F.lit(1.0)
        moves = F.array(*(F.array(*map(F.lit, step)) for step in steps))
        return F.aggregate(moves, F.lit(1.0), lambda r, move: F.greatest(F.lit(0.0), r - sum(
            (F.col("shares")[i] * move[i] for i in range(n)), F.lit(0.0)
        )))

    steps: list[list[float]] = []
    sizes = goals = None
    while True:
        row = members.agg(*(
            F.sum(F.col("n_tokens") * rate(steps) * F.col("shares")[i]) for i in range(n)
        )).first()
        totals = [x or 0.0 for x in row]
        if sizes is None:
            sizes = [max(x, 1.0) for x in totals]
            whole = total_tokens or sum(totals)
            goals = [whole * t / sum(targets) for t in targets]
        apart = [have - want for have, want in zip(totals, goals)]
        if max(map(abs, apart)) <= tolerance * max(sum(goals), 1.0) or len(steps) == max_steps:
            return members.withColumn("rate", rate(steps))
        steps.append([x / size for x, size in zip(apart, sizes)])


def mixing_rates(
    docs: DataFrame,
    targets: dict[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "lang",
    labelled: DataFrame | None = None,
) -> DataFrame:
    """One row per document: ``n_tokens``, ``shares`` (map by domain), ``rate`` and ``copies``.

    ``targets`` gives each domain's wanted share of all tokens. ``labelled`` is a table with known
    domains to learn from; by default ``docs`` itself, where its domain is not null. ``copies`` is
    how often to use the document: the rate rounded up or down by a hash of its id, so that
    expected totals are kept and every run agrees.

    Texts that are null or without words have no tokens and equal shares. Repeated rows get the same
    rate each; rows with a null id are rounded alike. An empty table gives an empty result.
    """
    domains = sorted(targets)
    model = learn_domains(docs if labelled is None else labelled, domains, id_column, text_column, domain_column)
    members = materialize(domain_shares(docs, model, id_column, text_column))
    rated = fit_rates(members, [targets[d] for d in domains])
    chance = F.pmod(F.xxhash64(F.lit("copies"), id_column), F.lit(1 << 20)) / (1 << 20)
    return rated.select(
        id_column, "n_tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "shares").alias("shares"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def mix_documents(
    docs: DataFrame,
    targets: dict[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "lang",
) -> DataFrame:
    """``docs`` with every document as often as ``mixing_rates`` says: not at all, once or more.

    Rows with a null id stay once. Rows that repeat an id are each used that often.
    """
    rates = mixing_rates(docs, targets, id_column, text_column, domain_column)
    copies = rates.where("copies > 0").groupBy(id_column).agg(F.max("copies").alias("__copies"))
    times = F.when(F.col(id_column).isNull(), 1).otherwise(F.coalesce("__copies", F.lit(0)))
    return (
        docs.join(copies, id_column, "left")
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times)))
        .select(docs.columns)
    )
