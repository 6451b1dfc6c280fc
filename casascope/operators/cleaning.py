"""Cleaning one snapshot: filters, de-duplication and size banding.

De-duplication keeps one row per key with a lexicographic ``min``/``max`` over
a struct whose leading fields are the tie-break order. That is a grouped
aggregate, so Spark combines rows map-side before the shuffle: a key with a
huge number of copies is reduced to one row per input partition instead of
being sent whole to one task, as a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casascope.functions.scoring import band_of, basis_of, factor_of, segment_of
from casascope.rules import DEFAULT_RULES, Rules

# Columns of a listing after filtering, in output order.
LISTING_COLUMNS = [
    "listing_id", "microzone", "url", "agency", "address", "sqm", "floor",
    "bathrooms", "snapshot_date", "price",
]

# What makes two adverts the same home on the same terms.
FINGERPRINT = ["address", "microzone", "sqm", "price", "floor", "bathrooms", "agency"]

CLEAN_COLUMNS = LISTING_COLUMNS + ["band", "factor", "segment"]


def keep_plausible(rules: Rules = DEFAULT_RULES) -> Column:
    """Keep condition of ``filter_listings``: not excluded, non-zero price,
    surface within the plausible range (a null surface is dropped)."""
    return (
        (~F.col("excluded"))
        & (F.col("price") != 0)
        & F.col("sqm").between(rules.min_sqm, rules.max_sqm)
    )


def reject_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """First filter rule that removes a row, or null when the row is kept."""
    return (
        F.when(F.coalesce(F.col("excluded"), F.lit(False)), F.lit("excluded"))
        .when(F.col("price") == 0, F.lit("zero_price"))
        .when(
            ~F.coalesce(F.col("sqm").between(rules.min_sqm, rules.max_sqm), F.lit(False)),
            F.lit("bad_surface"),
        )
    )


def filter_listings(rows: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop auctions and new builds, zero prices and implausible surfaces.

    Negative prices stay; repeated rows stay repeated. ``extra`` names further columns to keep.
    """
    return rows.filter(keep_plausible(rules)).select(*LISTING_COLUMNS, *extra)


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def pick_one(df: DataFrame, keys: list[str], order: list[str], largest: bool = False,
             count: str | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``keys``: the smallest (or largest) by ``order``, then by
    the remaining columns. Ties left after ``order`` are exact repeats or
    interchangeable rows. ``count`` names a further column for the number of rows
    that each stands for. ``columns`` names those wanted besides ``keys``, all by default.

    A lexicographic min/max over one struct keeps the choice deterministic, so
    a recomputed partition picks the same row; columns that cannot be ordered
    (maps) ride along with ``min_by``/``max_by`` keyed on the ordered fields.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    ordered = order + [c for c in rest if _orderable(types[c])]
    carried = [c for c in rest if not _orderable(types[c])]
    wanted = [c for c in df.columns if columns is None or c in keys or c in columns]
    carried = [c for c in carried if c in wanted]
    # The smallest row begins with the smallest first fields, so the fields after the last wanted one
    # can't change it and need not be shuffled.
    while not carried and len(ordered) > 1 and ordered[-1] not in wanted:
        ordered.pop()
    key = F.struct(*[F.col(c) for c in ordered])
    if carried:
        value = F.struct(*[F.col(c) for c in ordered + carried])
        chosen = F.max_by(value, key) if largest else F.min_by(value, key)
    else:
        chosen = F.max(key) if largest else F.min(key)
    counts = [F.count("*").alias(count)] if count else []
    return df.groupBy(*keys).agg(chosen.alias("_row"), *counts).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in ordered + carried], *([count] if count else [])
    ).select(*wanted, *([count] if count else []))


def dedupe_across_zones(listings: DataFrame, ties: tuple[str, ...] = (),
                        columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``listing_id`` (per snapshot date): smallest micro-zone in
    text order, then smallest price, then smallest url, then smallest ``ties``.
    ``columns`` names those wanted besides id and date, all by default."""
    return pick_one(listings, ["snapshot_date", "listing_id"], ["microzone", "price", "url", *ties], columns=columns)


def dedupe_reposts(listings: DataFrame, count: str | None = None,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per fingerprint: latest ``snapshot_date``, then greatest
    ``listing_id`` in text order. Nulls in the fingerprint compare equal.

    Over several snapshots each date is de-duplicated on its own, so the date
    joins the grouping key and the greatest id decides. ``columns`` names those
    wanted besides fingerprint and date, all by default.
    """
    return pick_one(listings, FINGERPRINT + ["snapshot_date"], ["listing_id"], largest=True, count=count, columns=columns)


def dedupe_across_zones_compat(listings: DataFrame) -> DataFrame:
    """Cross-zone de-duplication as the legacy job numbers joined pairs.

    Per id with n rows: all rows stay when they share one micro-zone; with
    n = 2 over two zones the smaller zone stays; three or more rows over two
    or more zones all go.
    """
    stats = listings.groupBy("snapshot_date", "listing_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("microzone").alias("_zmin"),
        F.max("microzone").alias("_zmax"),
    )
    keep = (F.col("_zmin") == F.col("_zmax")) | (
        (F.col("_n") == 2) & (F.col("microzone") == F.col("_zmin"))
    )
    return listings.join(stats, ["snapshot_date", "listing_id"]).filter(keep).select(*LISTING_COLUMNS)


def _fingerprint() -> Column:
    return F.struct(*[F.col(c) for c in FINGERPRINT + ["snapshot_date"]])


def dedupe_reposts_compat(listings: DataFrame) -> DataFrame:
    """Re-post removal as the legacy job does it.

    For each row, matches = rows with the same fingerprint and another id; an
    id goes (all its rows) when its rows' matches sum to more than one. So two
    alike ids both stay and three or more alike ids all go.
    """
    keyed = listings.withColumn("_fp", _fingerprint())
    per_id = keyed.groupBy("_fp", "listing_id").agg(F.count(F.lit(1)).alias("_n_id"))
    per_fp = keyed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n_fp"))
    matches = (
        per_id.join(per_fp, "_fp")
        .groupBy(F.col("_fp.snapshot_date").alias("snapshot_date"), "listing_id")
        .agg(F.sum(F.col("_n_id") * (F.col("_n_fp") - F.col("_n_id"))).alias("_matches"))
        .filter(F.col("_matches") > 1)
        .select("snapshot_date", "listing_id")
    )
    return listings.join(matches, ["snapshot_date", "listing_id"], "left_anti").select(*LISTING_COLUMNS)


def assign_size_band(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``band``, ``factor`` and ``basis`` by surface (null surface: nulls)."""
    return df.withColumns(
        {
            "band": band_of("sqm", rules),
            "factor": factor_of("sqm", rules),
            "basis": basis_of("sqm", rules),
        }
    )


def band_listings(df: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = (),
                  columns: tuple[str, ...] = tuple(CLEAN_COLUMNS)) -> DataFrame:
    """Clean-listing shape: listing columns plus band, factor and segment (or ``columns`` of these), and ``extra``."""
    return df.withColumns(
        {"band": band_of("sqm", rules), "factor": factor_of("sqm", rules)}
    ).withColumn("segment", segment_of()).select(*columns, *extra)


def clean_listings(snapshot: DataFrame, rules: Rules = DEFAULT_RULES, compat: bool = False,
                   extra: tuple[str, ...] = (), ties: tuple[str, ...] = (), count: str | None = None,
                   columns: tuple[str, ...] = tuple(CLEAN_COLUMNS)) -> DataFrame:
    """Filter, de-duplicate across zones, remove re-posts, then band.

    ``snapshot`` holds the rows of one load. ``compat`` reproduces the legacy
    de-duplication, which keeps repeats and drops whole groups. ``extra`` names
    further columns to carry from the kept rows, ``ties`` those that also decide between
    otherwise equal rows of an advert, and ``count`` one for the number of adverts that
    each row stands for, all without ``compat`` only. ``columns`` names the clean columns wanted.
    """
    if compat:
        kept = dedupe_reposts_compat(dedupe_across_zones_compat(filter_listings(snapshot, rules)))
        return band_listings(kept, rules, columns=columns)
    carried = (*extra, *ties)
    by_id = dedupe_across_zones(filter_listings(snapshot, rules, carried), ties)
    kept = dedupe_reposts(by_id, count, (*columns, *carried))
    return band_listings(kept, rules, (*carried, count) if count else carried, columns)
