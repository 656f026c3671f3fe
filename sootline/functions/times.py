"""Reading the two clocks of a reading from their text.

``collected_at`` (the collection clock) is 'yyyy-MM-dd HH:mm:ss' UTC+9 wall time.
``dataTime`` (the measurement clock) is 'yyyy-MM-dd HH:mm', where midnight is written
'24:00' of the previous day; such labels are not valid times here and are dropped.
Both are parsed to ``timestamp_ntz`` so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MEASURE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}$"

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
MEASURE_FORMAT = "yyyy-MM-dd HH:mm"
PY_STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"

# The wall-clock offset of collection stamps.
LOCAL_OFFSET = "+09:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_time(c: Column | str = "collected_at") -> Column:
    """The collection stamp as a wall-clock ``timestamp_ntz``; NULL when not a valid stamp."""
    c = _col(c)
    return F.when(c.rlike(STAMP_PATTERN), F.try_to_timestamp(c, F.lit(STAMP_FORMAT)).cast("timestamp_ntz"))


def is_stamp(c: Column | str = "collected_at") -> Column:
    """True when the text is a valid 'yyyy-MM-dd HH:mm:ss' time."""
    return stamp_time(c).isNotNull()


def stamp_number(c: Column | str = "collected_at") -> Column:
    """The 14 digits of a text written like a stamp, as a number that sorts like it; NULL for other text.

    The extremes of numbers are found by hashing, those of texts only after a sort.
    """
    c = _col(c)
    return F.when(c.rlike(STAMP_PATTERN) & (F.length(c) == 19), F.translate(c, "- :", "").cast("bigint"))


def stamp_text(number: Column | str) -> Column:
    """Undoes :func:`stamp_number`."""
    digits = F.lpad(_col(number).cast("string"), 14, "0")
    return F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")


def measure_time(c: Column | str = "dataTime") -> Column:
    """The measurement time as ``timestamp_ntz``; NULL for '24:00', empty, NULL or other text."""
    c = _col(c)
    return F.when(c.rlike(MEASURE_PATTERN), F.try_to_timestamp(c, F.lit(MEASURE_FORMAT)).cast("timestamp_ntz"))


def stamp_instant(c: Column | str = "collected_at", offset: str = LOCAL_OFFSET) -> Column:
    """The collection stamp read as wall time at ``offset``, as an instant (``timestamp``)."""
    c = _col(c)
    return F.when(
        c.rlike(STAMP_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit(offset)), F.lit(STAMP_FORMAT + "XXX")),
    )


def stamp_seconds(c: Column | str = "collected_at") -> Column:
    """Seconds since the epoch of the stamp's wall time (read as if UTC); NULL when invalid.

    Differences between two such values are wall-clock differences, whatever the
    session time zone.
    """
    return F.unix_seconds(stamp_instant(c, "+00:00"))


def measure_seconds(c: Column | str = "dataTime") -> Column:
    """Seconds since the epoch of the measurement time's wall time; NULL when not a valid time."""
    c = _col(c)
    return F.when(
        measure_time(c).isNotNull(),
        F.unix_seconds(F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(MEASURE_FORMAT + "XXX"))),
    )


def measured_seconds(c: Column | str = "dataTime", offset: str = "+00:00") -> Column:
    """Like :func:`measure_seconds`, with '24:00' read as the midnight that ends its day."""
    c = _col(c)
    midnight = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 24:00\z")
    text = F.when(midnight, F.concat(F.substring(c, 1, 11), F.lit("00:00"))).when(c.rlike(MEASURE_PATTERN), c)
    start = F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(MEASURE_FORMAT + "XXX")))
    return start + F.when(midnight, 24 * 3600).otherwise(0)


def hour_text(hours: Column | str) -> Column:
    """Whole hours since the epoch as 'yyyy-MM-dd HH:00', whatever the session time zone."""
    wall = F.timestamp_add("HOUR", _col(hours).cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(F.substring(wall.cast("string"), 1, 13), F.lit(":00"))


def lag_minutes(stamp: Column | str = "collected_at", measured: Column | str = "dataTime") -> Column:
    """Whole minutes by which the measurement time lags the collection time (same clock)."""
    return F.floor((stamp_seconds(stamp) - measure_seconds(measured)) / F.lit(60)).cast("bigint")


def local_day(c: Column | str = "collected_at") -> Column:
    """The 'yyyy-MM-dd' day of a stamp: its first 10 characters (its UTC+9 date)."""
    return F.substring(_col(c), 1, 10)


def parse_offset(offset: str) -> dt.timezone:
    """'+09:00' -> timezone(+9h)."""
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset.lstrip("+-").split(":")
    return dt.timezone(sign * dt.timedelta(hours=int(hh), minutes=int(mm)))


def cutoff_stamp_text(as_of: dt.datetime, span: dt.timedelta, offset: str) -> str:
    """The smallest stamp text whose time, read at ``offset``, is at or after ``as_of - span``.

    The stamp text sorts like the time it writes, so a string bound on the raw column
    selects the same rows as a time comparison and can be pushed down to the scan.
    A naive ``as_of`` is taken as wall time at ``offset``.
    """
    tz = parse_offset(offset)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=tz)
    cutoff = (as_of - span).astimezone(tz)
    if cutoff.microsecond:
        cutoff = cutoff.replace(microsecond=0) + dt.timedelta(seconds=1)
    return cutoff.strftime(PY_STAMP_FORMAT)


def format_local(ts: Column | str, offset: str = LOCAL_OFFSET, pattern: str = STAMP_FORMAT) -> Column:
    """An instant written as wall time at ``offset`` (fraction of a second dropped).

    Independent of the session time zone: the instant is taken to the session's wall
    clock and converted from there to ``offset``.
    """
    ts = _col(ts)
    wall = F.convert_timezone(F.current_timezone(), F.lit(offset), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
