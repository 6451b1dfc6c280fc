"""Size bands, segment names and the relative price deviation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casascope.rules import Rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _band_attr(sqm, rules: Rules, attr: str) -> Column:
    sqm = _col(sqm)
    expr = None
    for band in rules.bands:
        cond = sqm >= F.lit(band.min_sqm)
        if band.max_sqm is not None:
            cond = cond & (sqm <= F.lit(band.max_sqm))
        value = F.lit(getattr(band, attr))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def band_of(sqm, rules: Rules) -> Column:
    """Band name by surface; the last band is open-ended; null/negative -> null.

    A CASE over the few static bands replaces a range join: no join, no
    broadcast, and the expression is code-generated with the scan.
    """
    return _band_attr(sqm, rules, "name")


def factor_of(sqm, rules: Rules) -> Column:
    return _band_attr(sqm, rules, "factor").cast("double")


def basis_of(sqm, rules: Rules) -> Column:
    return _band_attr(sqm, rules, "basis")


def segment_of(microzone="microzone", band="band") -> Column:
    """Segment name: micro-zone followed by band, no separator."""
    return F.concat(_col(microzone), _col(band))


def is_total_basis(band, rules: Rules) -> Column:
    return _col(band).isin(rules.total_basis_bands())


def int_div(a, b) -> Column:
    """Integer division truncated toward zero in 64 bits; null for a zero divisor."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a, b))


def price_per_sqm(price="price", sqm="sqm") -> Column:
    """Integer price per m² (``price div sqm``)."""
    return int_div(price, sqm)


def deviation(rules: Rules, price="price", sqm="sqm", band="band",
              target_price="target_price", target_price_sqm="target_price_sqm") -> Column:
    """Relative distance of a price from its segment's discounted target.

    Total-price bands compare the price with ``target_price``; the others
    compare the price per m² (real division) with ``target_price_sqm``. A zero
    target gives null.
    """
    p, s, tp, tps = _col(price), _col(sqm), _col(target_price), _col(target_price_sqm)
    total = F.try_divide(p - tp, tp)
    per_sqm = F.try_divide(F.try_divide(p, s) - tps, tps)
    return F.when(is_total_basis(band, rules), total).otherwise(per_sqm)


def compat_total_outlier_score(price="price", target_price="target_price") -> Column:
    """``(price - target) div target`` in integers, null for a zero target."""
    p, tp = _col(price), _col(target_price)
    return int_div(p - tp, tp)
