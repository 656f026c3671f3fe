"""Combining and stamping frames of measurement rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..functions.times import LOCAL_OFFSET, PY_STAMP_FORMAT, parse_offset
from ..sources.sinks import conform


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns become NULL.

    Every frame is first bound to the 29 text columns, so frames whose columns differ
    in order or number (a five-column manual export next to hourly files) line up.
    """
    return reduce(lambda a, b: a.unionByName(b), [conform(f) for f in frames])


def stamp_poll(rows: DataFrame, instant: dt.datetime, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Set ``collected_at`` of every row to one collection instant, written at ``offset``.

    The instant is formatted once, so all rows of a poll share the same stamp and a run
    that crosses an hour still files the whole poll under one hour.
    """
    if instant.tzinfo is None:
        raise ValueError("the collection instant must carry a time zone")
    text = instant.astimezone(parse_offset(offset)).strftime(PY_STAMP_FORMAT)
    return rows.withColumn("collected_at", F.lit(text))
