"""Feed responses: parsing the XML envelope and its items with Spark's XML support.

A response body is XML ``response/header/{resultCode,resultMsg}`` and
``response/body/{items/item*, numOfRows, pageNo, totalCount}``. Each payload is parsed
once with ``from_xml`` under a fixed schema (nothing is inferred). A payload that is
not well-formed XML (truncated, an HTML error page cut short, ...) lands in the corrupt
record column instead of failing the job. Text is kept as sent: surrounding spaces are
not trimmed and entities are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from ..functions.times import format_local
from ..schema import ITEM_COLUMNS, ITEM_SCHEMA, MANUAL_COLUMNS

CORRUPT = "_corrupt_record"

# The result code of a successful response.
SUCCESS_CODE = "00"

# Why a response is rejected, in the order the checks apply.
HTTP_ERROR, MALFORMED, RESULT_CODE = "http_error", "malformed", "result_code"

# What may stand beside the root element: white space, comments and processing instructions.
_BESIDE = r"\s|<!--(?:[^-]|-(?!->))*+-->|<\?(?:[^?]|\?(?!>))*+\?>"
_BEFORE, _BEHIND = rf"^(?:\uFEFF|<!DOCTYPE[^>]*+>|{_BESIDE})*+", rf"(?:{_BESIDE})*+\z"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}


def envelope_schema(item_schema: T.StructType = ITEM_SCHEMA) -> T.StructType:
    """The response envelope with items of ``item_schema``; paging fields are read as text."""
    text = T.StringType()
    return T.StructType([
        T.StructField("header", T.StructType([
            T.StructField("resultCode", text), T.StructField("resultMsg", text),
        ])),
        T.StructField("body", T.StructType([
            T.StructField("items", T.StructType([T.StructField("item", T.ArrayType(item_schema))])),
            T.StructField("numOfRows", text),
            T.StructField("pageNo", text),
            T.StructField("totalCount", text),
        ])),
        T.StructField(CORRUPT, text),
    ])


def parse_payload(payload: Column | str = "payload", item_schema: T.StructType = ITEM_SCHEMA) -> Column:
    """The parsed envelope struct of a response body."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_xml(p, envelope_schema(item_schema), XML_OPTIONS)


def ends_with_root(payload: Column) -> Column:
    """Whether nothing but comments and white space follows the root element, which the parser doesn't check."""
    root = F.regexp_extract(payload, _BEFORE + r"<([^\s/>]++)", 1)
    last = F.regexp_extract(payload, r"</([^\s>]++)\s*+>" + _BEHIND, 1)
    # An envelope never holds another one, so text after its end is a second root.
    second = payload.rlike(rf"</response\s*+>(?:{_BESIDE})*+<")
    return ((root != "") & (root == last) & ~second) | payload.rlike(_BEFORE + r"<[^<>!?/][^<>]*+(?<=/)>" + _BEHIND)


def with_envelope(pages: DataFrame, item_schema: T.StructType = ITEM_SCHEMA) -> DataFrame:
    """Add ``doc`` (parsed envelope), ``well_formed``, ``result_code``, ``accepted`` and ``reason``."""
    # The parse is the output of a one-row generator, so it runs once per response:
    # predicates on its fields cannot be pushed below it and re-evaluate the parse.
    parsed = pages.select("*", F.explode(F.array(parse_payload("payload", item_schema))).alias("doc"))
    well_formed = F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull() & ends_with_root(F.col("payload"))
    code = F.when(well_formed, F.col("doc.header.resultCode"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit(HTTP_ERROR))
        .when(~well_formed, F.lit(MALFORMED))
        .when(~F.coalesce(code == SUCCESS_CODE, F.lit(False)), F.lit(RESULT_CODE))
    )
    return (
        parsed.withColumn("well_formed", well_formed)
        .withColumn("result_code", code)
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
    )


def _env(df: DataFrame, item_schema: T.StructType = ITEM_SCHEMA) -> DataFrame:
    """Responses with their parsed envelope; already parsed responses are used as they are."""
    return df if "accepted" in df.columns else with_envelope(df, item_schema)


def _count_items(items: Column) -> Column:
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items))


def envelope_status(pages: DataFrame) -> DataFrame:
    """Per response: HTTP status, well-formedness, result code and message, paging, items."""
    env = _env(pages)
    ok = F.col("well_formed")
    body = "doc.body"
    return env.select(
        "request_id",
        "http_status",
        "well_formed",
        "result_code",
        F.when(ok, F.col("doc.header.resultMsg")).alias("result_msg"),
        F.when(ok, F.col(f"{body}.totalCount").try_cast("int")).alias("total_count"),
        F.when(ok, F.col(f"{body}.pageNo").try_cast("int")).alias("page_no_reported"),
        F.when(ok, F.col(f"{body}.numOfRows").try_cast("int")).alias("num_of_rows_reported"),
        F.when(ok, _count_items(F.col(f"{body}.items.item"))).otherwise(F.lit(0)).alias("n_items"),
    )


def rejected_responses(pages: DataFrame) -> DataFrame:
    """Responses that cannot be ingested, with the reason and the result code when readable."""
    env = _env(pages)
    return env.where(~F.col("accepted")).select(
        "request_id", "requested_at", "http_status", "result_code", "reason", "payload",
    )


def accepted_items(pages: DataFrame) -> DataFrame:
    """One row per item of every accepted response: request id, time, 1-based item number, 28 fields.

    Empty or absent tags are NULL; unknown tags are ignored.
    """
    env = _env(pages).where("accepted")
    items = env.select(
        "request_id", "requested_at",
        F.posexplode(F.col("doc.body.items.item")).alias("pos", "item"),
    )
    return items.select(
        "request_id", "requested_at",
        (F.col("pos") + 1).cast("int").alias("item_no"),
        *[F.when(F.col(f"item.{c}") != "", F.col(f"item.{c}")).alias(c) for c in ITEM_COLUMNS],
    )


def feed_readings(pages: DataFrame) -> DataFrame:
    """Accepted items as measurement rows, stamped with the response time in UTC+9."""
    items = accepted_items(pages)
    return items.select(*ITEM_COLUMNS, format_local("requested_at").alias("collected_at"))


MANUAL_ITEM_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MANUAL_COLUMNS])


def manual_items(pages: DataFrame) -> DataFrame:
    """The five manual-export fields of every accepted item: absent tags NULL, empty tags ''."""
    env = _env(pages, MANUAL_ITEM_SCHEMA).where("accepted")
    items = env.select(F.explode(F.col("doc.body.items.item")).alias("item"))
    return items.select(*[F.col(f"item.{c}").alias(c) for c in MANUAL_COLUMNS])
