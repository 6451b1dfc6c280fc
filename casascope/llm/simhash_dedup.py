"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants.

Each document gets a 64-bit fingerprint in which a bit is the majority vote of its
shingles' hashes. Two fingerprints within ``max_bits`` bits are linked, and linked
documents form groups.

Links are found without comparing all pairs. A fingerprint is cut into
``max_bits // 2 + 1`` segments, so few that the differing bits of a linked pair leave at
least one segment with one difference at most. Each segment is indexed once for every bit,
with that bit left out: two segments that differ in one bit agree in the variant without
it. An equality join on the variants gives the candidates; counting the differing bits of
whole fingerprints confirms them.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casascope.operators.components import connected_components
from casascope.session import materialize

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text: bit ``i`` is set if over half the shingle hashes set it.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    last = ends[min(shingle_words, len(words)) - 1:]
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        spans = zip(starts[at:], last[at:at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column of 64-bit SimHash fingerprints, as signed numbers."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprints(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (``a`` < ``b``) of the distinct values in ``fingerprint`` within ``max_bits`` bits."""
    width = -(-BITS // (max_bits // 2 + 1))
    segments = [((1 << min(width, BITS - at)) - 1) << at for at in range(0, BITS, width)]
    owner = [segments[bit // width] for bit in range(BITS)]
    variants = F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(_signed(mask & ~(1 << bit))))
        for bit, mask in enumerate(owner)
    ))
    index = prints.select("fingerprint", F.posexplode(variants).alias("wildcard", "rest"))
    # Spark takes the index to be as small as the fingerprints alone and would broadcast it without the hint.
    a, b = index.alias("a"), index.alias("b").hint("merge")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Equal segments agree in every variant; only that of their first bit counts.
    first = (F.col("a.wildcard") % width == 0) | (F.getbit(differing, F.col("a.wildcard")) == 1)
    return (
        a.join(
            b,
            (F.col("a.wildcard") == F.col("b.wildcard")) & (F.col("a.rest") == F.col("b.rest"))
            & (F.col("a.fingerprint") < F.col("b.fingerprint"))
            & first & (F.bit_count(differing) <= max_bits),
        )
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )


def _first_members(signed: DataFrame, max_bits: int) -> DataFrame:
    """For every ``fingerprint`` of ``signed``, the smallest ``member`` of its group of linked fingerprints.

    Equal fingerprints meet in one row before links are searched, so a text with very many copies
    costs no more than a text of its own.
    """
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("member").alias("own_first")))
    components = connected_components(link_fingerprints(distinct, max_bits))
    grouped = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    # Dealt anew after the grouping, so that the join can split a component of very many fingerprints.
    names = grouped.groupBy("component").agg(F.min("own_first").alias("first")).hint("rebalance")
    return grouped.join(names, "component").select("fingerprint", "first")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``fingerprint`` has 16 lower-case hex digits. ``component_id`` is the smallest id that can
    be reached over links, so it names the group and the document that stands for it.

    Null texts count as empty; all texts without a word share fingerprint zero. Rows with a
    null id join their group without naming it, and a group of such rows only has a null
    ``component_id``. Repeated rows stay repeated. An empty table gives an empty result.
    """
    signed = materialize(docs.select(
        F.col(id_column).alias("member"),
        fingerprint(F.col(text_column), shingle_words).alias("fingerprint"),
    ))
    # Copies compress so well that Spark takes millions of rows to be small and would broadcast them without the hint.
    return (
        signed.hint("merge").join(_first_members(signed, max_bits), "fingerprint")
        .select(
            F.col("member").alias(id_column),
            F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
            F.col("first").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest id.

    Documents are told apart by id and text together, so different texts that share an id are judged each on
    its own, and rows without an id like all others; these stand for a group only if no row in it has an id. Of rows that
    agree in both, one stays. Null texts count as empty. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    member = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.sha2(text, 256).alias("digest"))
    signed = materialize(docs.select(member.alias("member"), fingerprint(text, shingle_words).alias("fingerprint")))
    first = _first_members(signed, max_bits).select("first.*").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), member.alias("member")).select("row", "member.id", "member.digest")
    same = (F.col("rows.digest") == F.col("first.digest")) & F.col("rows.id").eqNullSafe(F.col("first.id"))
    kept = rows.alias("rows").join(first.alias("first"), same, "left_semi").dropDuplicates(["id", "digest"])
    return kept.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
