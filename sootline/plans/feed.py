"""Reports over stored feed responses: status, items, rejects and page completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.times import format_local
from ..sources.feed import _env, accepted_items, envelope_status, rejected_responses


def xml_envelope_status(pages: DataFrame) -> DataFrame:
    """Each response's HTTP status, well-formedness, result code, paging fields and item count."""
    return envelope_status(pages)


def feed_items(pages: DataFrame) -> DataFrame:
    """One wide row per station item of every accepted response, linked to its request."""
    return accepted_items(pages)


def feed_quarantine(pages: DataFrame) -> DataFrame:
    """Responses that cannot be ingested: http_error, malformed or result_code."""
    return rejected_responses(pages).drop("payload")


def feed_page_completeness(pages: DataFrame) -> DataFrame:
    """Per poll, the pages its first page's totalCount requires and which of them are missing.

    A poll is the set of responses requested in one local (UTC+9) hour for one page size.
    The required page count is ``ceil(totalCount / numOfRows)`` from the accepted first
    page; pages held by no accepted response are listed as missing. Polls without an
    accepted first page have unknown requirements (NULL) and are never complete.
    """
    env = _env(pages).select(
        format_local("requested_at", pattern="yyyy-MM-dd HH:00").alias("poll_hour"),
        "num_of_rows", "page_no", "accepted",
        F.col("doc.body.totalCount").try_cast("int").alias("total_count"),
    )
    polls = env.groupBy("poll_hour", "num_of_rows").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("n_accepted"),
        F.max(F.when(F.col("accepted") & (F.col("page_no") == 1), F.col("total_count"))).alias("total_count"),
        F.sort_array(F.collect_set(F.when(F.col("accepted"), F.col("page_no")))).alias("pages_present"),
    )
    required = F.when(
        F.col("total_count").isNotNull(),
        F.greatest(F.lit(1), F.ceil(F.col("total_count") / F.col("num_of_rows")).cast("int")),
    )
    out = polls.withColumn("pages_required", required).withColumn(
        "missing_pages",
        F.when(
            F.col("pages_required").isNotNull(),
            F.filter(F.sequence(F.lit(1), F.col("pages_required")), lambda p: ~F.array_contains(F.col("pages_present"), p)),
        ),
    )
    return out.select(
        "poll_hour", "num_of_rows", "n_responses", "n_accepted", "total_count", "pages_required",
        "pages_present", "missing_pages",
        F.coalesce(F.size("missing_pages") == 0, F.lit(False)).alias("complete"),
    )


def feed_landing_reconciliation(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Per collection hour, stations delivered by the feed path, the landing path, or only one.

    The hour is the first 13 characters of the stamp followed by ':00'; a station is a
    (region, name) pair. Both paths are tagged and combined with a union and two
    aggregations (no join), so a hot hour or station adds no single-task work.
    """
    from ..sources.feed import feed_readings
    from ..sources.landing import landed_records

    def keyed(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("collected_at").isNotNull()).select(
            F.concat(F.substring("collected_at", 1, 13), F.lit(":00")).alias("hour"),
            "sidoName", "stationName",
            F.lit(source == "feed").alias("in_feed"),
            F.lit(source == "landing").alias("in_landing"),
        )

    both = keyed(feed_readings(pages), "feed").unionByName(keyed(landed_records(files), "landing"))
    stations = both.groupBy("hour", "sidoName", "stationName").agg(
        F.max("in_feed").alias("in_feed"), F.max("in_landing").alias("in_landing")
    )
    return stations.groupBy("hour").agg(
        F.count(F.when(F.col("in_feed"), F.lit(1))).alias("n_feed"),
        F.count(F.when(F.col("in_landing"), F.lit(1))).alias("n_landing"),
        F.count(F.when(F.col("in_feed") & F.col("in_landing"), F.lit(1))).alias("n_both"),
        F.count(F.when(F.col("in_feed") & ~F.col("in_landing"), F.lit(1))).alias("n_feed_only"),
        F.count(F.when(~F.col("in_feed") & F.col("in_landing"), F.lit(1))).alias("n_landing_only"),
    )
