"""Whole rows of text columns written as one text that compares like the row.

Each text column of a row takes at least 16 bytes in a sort or an aggregation, though most
readings are shorter. As one text, a row of the measurement table takes a fraction of that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# NULL, the end of a column, and what stands before an escaped character; all sort below other text.
_NULL, _END, _ESCAPE = "\x00", "\x01", "\x02"
_ESCAPED = {_ESCAPE: "\x02\x04", _END: "\x02\x03", _NULL: "\x02\x02"}


def row_text(columns: list[str]) -> Column:
    """The columns as one text. Such texts are equal, or sort, as the columns do one by one, NULL lowest."""

    def escaped(value: Column) -> Column:
        for plain, code in _ESCAPED.items():
            value = F.replace(value, F.lit(plain), F.lit(code))
        return value

    joined = F.concat_ws("", *columns)
    special = F.lit(False)
    for c in _ESCAPED:
        special |= joined.contains(c)
    rare = F.array_join(F.transform(F.array(*columns, F.lit("")), escaped), _END, _NULL)
    return F.when(special, rare).otherwise(F.concat_ws(_END, *[F.coalesce(F.col(c), F.lit(_NULL)) for c in columns], F.lit("")))


def split_row(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``rows`` with the columns that :func:`row_text` wrote into the column ``text``, instead of it."""

    def restored(value: Column) -> Column:
        plain = value
        for char, code in reversed(_ESCAPED.items()):
            plain = F.replace(plain, F.lit(code), F.lit(char))
        return F.when(value != _NULL, plain)

    others, values = [c for c in rows.columns if c != text], F.split(text, _END, -1)
    rare = F.col(text).contains(_ESCAPE)
    parts = rows.select(*others, rare.alias("_rare"), F.when(rare, F.transform(values, restored)).otherwise(values).alias("_values"))
    value = lambda i: F.col("_values")[i]
    return parts.select(*others, *[F.when(F.col("_rare") | (value(i) != _NULL), value(i)).alias(c) for i, c in enumerate(columns)])
