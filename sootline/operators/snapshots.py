"""Selecting snapshots and collection windows of the measurement table.

A snapshot is the set of rows of one poll; they share one ``collected_at`` text.
Bounds are computed once as scalars and applied as plain comparisons on the raw text
column, so they reach the Parquet scan as pushed filters (row groups are skipped by
their min/max statistics).

When the table is partitioned by local day (a ``day`` column, as written by history
compaction), each bound is also applied to ``day``. The day is the stamp's first ten
characters, so the result is the same, but whole day folders are pruned before any
file is opened, and the latest day is read from the partition paths alone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.times import PY_STAMP_FORMAT, cutoff_stamp_text, is_stamp


DAY = "day"
_DAY_IN_PATH = re.compile(r"/day=([0-9]{4}-[0-9]{2}-[0-9]{2})/")


def _is_day_partitioned(readings: DataFrame) -> bool:
    return DAY in readings.columns


def latest_partition_day(readings: DataFrame) -> str | None:
    """The greatest ``day=`` partition among the table's files (file listing only)."""
    days = {m.group(1) for f in readings.inputFiles() if (m := _DAY_IN_PATH.search(f))}
    return max(days) if days else None


def _since_day(readings: DataFrame, bound: str) -> Column:
    return F.col(DAY) >= F.lit(bound[:10]) if _is_day_partitioned(readings) else F.lit(True)


def latest_stamp(readings: DataFrame) -> str | None:
    """The greatest non-NULL ``collected_at`` text of the table (one scalar).

    On a day-partitioned table the latest day's partition is scanned first, and the others
    only if it holds no stamp, as when ``readings`` is filtered to a region without rows that day.
    """
    if _is_day_partitioned(readings):
        day = latest_partition_day(readings)
        newest = readings.where(F.col(DAY) == F.lit(day)).agg(F.max("collected_at")).first()[0] if day else None
        if newest is not None:
            return newest
    return readings.agg(F.max("collected_at")).first()[0]


def latest_snapshot(readings: DataFrame) -> DataFrame:
    """Rows of the table-wide latest snapshot (not each station's latest)."""
    stamp = latest_stamp(readings)
    same_day = F.col(DAY) == F.lit(stamp[:10]) if stamp and _is_day_partitioned(readings) else F.lit(True)
    return readings.where((F.col("collected_at") == F.lit(stamp)) & same_day)


def greatest_valid_stamp(readings: DataFrame) -> str | None:
    """The greatest ``collected_at`` that is a valid stamp, or None.

    The plain column maximum is tried first (a cheap aggregate); only when it is not a
    valid stamp is the maximum taken again over valid stamps.
    """
    top = latest_stamp(readings)
    if top is None or _valid_text(top):
        return top
    return readings.where(is_stamp("collected_at")).agg(F.max("collected_at")).first()[0]


def _valid_text(text: str) -> bool:
    try:
        dt.datetime.strptime(text, PY_STAMP_FORMAT)
    except ValueError:
        return False
    return len(text) == 19


def collected_since(
    readings: DataFrame,
    span: dt.timedelta,
    as_of: dt.datetime | None = None,
    offset: str = "+00:00",
) -> DataFrame:
    """Rows whose stamp, read at ``offset``, is at or after ``as_of - span``; no upper bound.

    ``as_of`` defaults to the greatest valid stamp (then the offset cancels out). An aware
    ``as_of`` is an instant; with ``offset='+00:00'`` the stamps are compared as if UTC,
    while ``+09:00`` gives the true window. Rows with NULL or invalid stamps are out.
    """
    if as_of is None:
        latest = greatest_valid_stamp(readings)
        if latest is None:
            return readings.where(F.lit(False))
        as_of = dt.datetime.strptime(latest, PY_STAMP_FORMAT)
    bound = cutoff_stamp_text(as_of, span, offset)
    return readings.where(
        (F.col("collected_at") >= F.lit(bound)) & is_stamp("collected_at") & _since_day(readings, bound)
    )
