"""Pairwise statistics as aggregate expressions.

Each pair uses only the rows where both values are present (``regr_*`` aggregates skip
a row when either side is NULL), so one scan computes every pair at once, and the
partial aggregates combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def pair_moment_aggs(prefix: str, y: Column, x: Column) -> list[Column]:
    """Count, co-moment and the two second moments of the complete (x, y) pairs."""
    return [
        F.regr_count(y, x).alias(f"{prefix}__n"),
        F.regr_sxy(y, x).alias(f"{prefix}__sxy"),
        F.regr_sxx(y, x).alias(f"{prefix}__sxx"),
        F.regr_syy(y, x).alias(f"{prefix}__syy"),
        # Merged moments of a constant column are rarely exactly zero; its extremes are equal.
        both_vary(y, x).alias(f"{prefix}__varies"),
    ]


def both_vary(y: Column, x: Column) -> Column:
    """Aggregate: whether x and y each take at least two values over the complete pairs."""
    both = y.isNotNull() & x.isNotNull()
    spread = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (x, y)]
    return F.struct(spread[0].alias("x"), spread[1].alias("y"))


def pearson(prefix: str) -> Column:
    """Pearson r from :func:`pair_moment_aggs`; NULL with fewer than two pairs or no variance."""
    n, sxy, sxx, syy = (F.col(f"{prefix}__{k}") for k in ("n", "sxy", "sxx", "syy"))
    return F.when((n >= 2) & F.col(f"{prefix}__varies.x") & F.col(f"{prefix}__varies.y") & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def half_even(c: Column, digits: int) -> Column:
    """Round half to even."""
    return F.bround(c, digits)


def two_decimal_label(c: Column) -> Column:
    """The value written with exactly two decimals, rounded half to even; NULL stays NULL.

    A negative value keeps its minus sign even when it rounds to zero ('-0.00').
    """
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, F.format_string("%.2f", F.abs(F.bround(c, 2)))))
