"""Reading measurement values from their text.

A value is present when its text is a decimal number (optional sign, digits,
optional fraction). NULL, '-', the empty string and any other text are missing.
All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Exact representation used for sums and means; wide enough that sums never overflow.
EXACT = T.DecimalType(28, 6)
# The decimal numbers that it holds without rounding.
EXACT_PATTERN = r"^[+-]?0*[0-9]{1,22}(\.[0-9]{1,6}0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: Column | str) -> Column:
    """True when the text is a decimal number, False otherwise (never NULL)."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def as_decimal(c: Column | str) -> Column:
    """The exact value of a decimal-number text, NULL when missing.

    A number with more than 22 digits before or 6 behind the point is an error: it could
    only be rounded or dropped, and then the exact means would be wrong without a sign.
    """
    c = _col(c)
    unfit = F.raise_error(F.concat(F.lit("no exact value for the number "), c)).cast(EXACT)
    return F.when(c.rlike(EXACT_PATTERN), c.try_cast(EXACT)).when(is_decimal(c), unfit)


def as_double(c: Column | str) -> Column:
    """The value of a decimal-number text as a double, NULL when missing."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast(T.DoubleType()))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of the present values."""
    return F.sum(as_decimal(c))


def present_count(c: Column | str) -> Column:
    """Aggregate: number of present values."""
    return F.count(as_decimal(c))


def rounded_mean_aggs(name: str, source: Column | str) -> list[Column]:
    """Partial aggregates for :func:`rounded_mean`: the exact sum and count of present values.

    They are named ``<name>__sum`` and ``<name>__n`` and combine map-side like any sum/count.
    """
    return [exact_sum(source).alias(f"{name}__sum"), present_count(source).alias(f"{name}__n")]


def rounded_mean(name: str, digits: int) -> Column:
    """The mean from :func:`rounded_mean_aggs`, rounded half away from zero to ``digits``.

    Rounding is done on the exact mean with integer division, so ties such as 1.005
    round to 1.01 whatever the group size; the result is the double nearest to the
    rounded decimal. NULL when no value is present.
    """
    s, n = f"`{name}__sum`", f"`{name}__n`"
    scale = 10 ** digits
    units = F.expr(f"(abs({s}) * {2 * scale} + {n}) div (2 * {n})")
    signed = F.when(F.col(f"{name}__sum") < 0, -units).otherwise(units)
    return F.when(F.col(f"{name}__n") > 0, signed / F.lit(float(scale))).alias(name)


def exact_mean(name: str) -> Column:
    """The unrounded mean from :func:`rounded_mean_aggs` as a double, NULL when none present."""
    s, n = F.col(f"{name}__sum"), F.col(f"{name}__n")
    return F.when(n > 0, s.cast(T.DoubleType()) / n).alias(name)


def micro_units(total: Column) -> Column:
    """An exact sum in millionths, as a double that holds a whole number."""
    return (total * 1_000_000).cast(T.DoubleType())


def comparable_mean(total: Column, n: Column) -> Column:
    """The mean as a double; equal means give the same double, whatever sums they come from."""
    return F.when(n > 0, micro_units(total) / n / 1_000_000)


def ordered_mean(name: str) -> Column:
    """The mean from :func:`rounded_mean_aggs` as a decimal with 14 fraction digits, for ordering.

    Means that are equal compare equal, unlike doubles computed from different sums.
    """
    s, n = F.col(f"{name}__sum"), F.col(f"{name}__n")
    return F.when(n > 0, s.cast(T.DecimalType(30, 6)) / n.cast(T.DecimalType(20, 0)))


def numeric_max(c: Column | str) -> Column:
    """Aggregate: numeric maximum of the present values ('10' beats '9')."""
    return F.max(as_double(c))


# Index grades and their labels: 1 good, 2 moderate, 3 bad, 4 very bad; anything else is "not measured".
GRADE_LABELS = {"1": "좋음", "2": "보통", "3": "나쁨", "4": "매우나쁨"}
UNMEASURED_LABEL = "미측정"
GRADES = ["1", "2", "3", "4"]


def grade_label(c: Column | str) -> Column:
    """Label of a raw grade text; anything but exactly '1'..'4' (NULL included) is unmeasured."""
    c = _col(c)
    expr = F.when(c == GRADES[0], GRADE_LABELS[GRADES[0]])
    for g in GRADES[1:]:
        expr = expr.when(c == g, GRADE_LABELS[g])
    return expr.otherwise(UNMEASURED_LABEL)


def is_grade(c: Column | str) -> Column:
    """True when the text is exactly one of the four grades."""
    return F.coalesce(_col(c).isin(*GRADES), F.lit(False))
