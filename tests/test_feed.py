"""Feed parsing against a brute-force parse with Python's ElementTree."""

import xml.etree.ElementTree as ET

import pytest

from sootline.schema import ITEM_COLUMNS, MANUAL_COLUMNS, READING_COLUMNS
from sootline.sources.feed import accepted_items, envelope_status, manual_items, rejected_responses
from sootline.sources.tables import read_table


def parse(payload):
    try:
        return ET.fromstring(payload.encode("utf-8"))
    except ET.ParseError:
        return None


def brute(pages):
    status, items, manual, rejects = [], [], [], []
    for p in pages:
        root = parse(p.payload)
        code = root.findtext("header/resultCode") if root is not None else None
        n = len(root.findall("body/items/item")) if root is not None else 0
        status.append((p.request_id, p.http_status, root is not None, code, n))
        if p.http_status != 200:
            rejects.append((p.request_id, "http_error", None if root is None else code))
        elif root is None:
            rejects.append((p.request_id, "malformed", None))
        elif code != "00":
            rejects.append((p.request_id, "result_code", code))
        else:
            for i, item in enumerate(root.findall("body/items/item"), start=1):
                vals = [item.findtext(c) for c in ITEM_COLUMNS]
                items.append((p.request_id, i, *[v if v else None for v in vals]))
                manual.append(tuple(item.findtext(c) for c in MANUAL_COLUMNS))
    return status, items, manual, rejects


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feed_matches_elementtree(spark, request, which):
    pages = read_table(spark, request.getfixturevalue(which), "feed_pages")
    status, items, manual, rejects = brute(pages.collect())
    got_status = [(r.request_id, r.http_status, r.well_formed, r.result_code, r.n_items)
                  for r in envelope_status(pages).collect()]
    assert sorted(got_status, key=repr) == sorted(status, key=repr)
    got_items = [(r.request_id, r.item_no, *[r[c] for c in ITEM_COLUMNS]) for r in accepted_items(pages).collect()]
    assert sorted(got_items, key=repr) == sorted(items, key=repr)
    assert sorted(map(tuple, manual_items(pages).collect()), key=repr) == sorted(manual, key=repr)
    got_rej = [(r.request_id, r.reason, r.result_code) for r in rejected_responses(pages).collect()]
    assert sorted(got_rej, key=repr) == sorted(rejects, key=repr)


def test_hand_written_payloads(spark):
    # Made-up responses: an empty, an absent and an extra tag; a quota error; a truncated body.
    good = (
        "<response><header><resultCode>00</resultCode><resultMsg>OK</resultMsg></header><body><items>"
        "<item><stationName> A&amp;B </stationName><pm10Value>-</pm10Value><pm25Value></pm25Value>"
        "<stationCode>7</stationCode></item></items><numOfRows>10</numOfRows><pageNo>1</pageNo>"
        "<totalCount>1</totalCount></body></response>"
    )
    quota = "<response><header><resultCode>22</resultCode><resultMsg>LIMIT</resultMsg></header></response>"
    pages = spark.createDataFrame(
        [(1, 200, good), (2, 200, quota), (3, 200, good[:60]), (4, 503, "<html>busy")],
        "request_id bigint, http_status int, payload string",
    ).selectExpr("*", "timestamp'2026-01-01 00:00:00' as requested_at")
    item = accepted_items(pages).collect()
    assert len(item) == 1
    assert item[0].stationName == " A&B " and item[0].pm10Value == "-" and item[0].pm25Value is None
    assert item[0].sidoName is None
    five = manual_items(pages).collect()[0]
    assert five.pm25Value == "" and five.sidoName is None
    reasons = {r.request_id: r.reason for r in rejected_responses(pages).collect()}
    assert reasons == {2: "result_code", 3: "malformed", 4: "http_error"}
    st = {r.request_id: r for r in envelope_status(pages).collect()}
    assert st[1].total_count == 1 and st[1].n_items == 1 and st[3].n_items == 0 and st[3].result_code is None


def test_page_completeness(spark):
    from sootline.plans.feed import feed_page_completeness

    # Made-up poll: 250 items in pages of 100 need 3 pages; page 2 only failed, page 3 arrived.
    def page(n, total=250):
        return (
            "<response><header><resultCode>00</resultCode></header><body><items><item><stationName>S"
            f"</stationName></item></items><numOfRows>100</numOfRows><pageNo>{n}</pageNo>"
            f"<totalCount>{total}</totalCount></body></response>"
        )

    rows = [
        (1, "2026-01-01 03:00:05", 1, 100, 200, page(1)),
        (2, "2026-01-01 03:00:06", 2, 100, 503, "<html>busy</html>"),
        (3, "2026-01-01 03:00:07", 3, 100, 200, page(3)),
        (4, "2026-01-01 04:00:05", 1, 1000, 200, page(1)),
    ]
    pages = spark.createDataFrame(rows, "request_id bigint, requested_at string, page_no int, num_of_rows int, http_status int, payload string")
    pages = pages.withColumn("requested_at", pages.requested_at.cast("timestamp"))
    got = {(r.poll_hour, r.num_of_rows): r for r in feed_page_completeness(pages).collect()}
    first = got[("2026-01-01 12:00", 100)]
    assert (first.total_count, first.pages_required, first.pages_present, first.missing_pages, first.complete) == (250, 3, [1, 3], [2], False)
    second = got[("2026-01-01 13:00", 1000)]
    assert second.pages_required == 1 and second.complete is True


def test_reconciliation_matches_brute_force(spark, odd_dir):
    import datetime as dt

    from sootline.plans.feed import feed_landing_reconciliation

    from .test_landing import brute_records

    pages = read_table(spark, odd_dir, "feed_pages")
    files = read_table(spark, odd_dir, "landing_files")
    feed_keys, land_keys = set(), set()
    for p in pages.collect():
        root = parse(p.payload)
        if p.http_status != 200 or root is None or root.findtext("header/resultCode") != "00":
            continue
        local = (p.requested_at.replace(tzinfo=dt.timezone.utc) if p.requested_at.tzinfo is None else p.requested_at)
        stamp = local.astimezone(dt.timezone(dt.timedelta(hours=9))).strftime("%Y-%m-%d %H:00")
        for item in root.findall("body/items/item"):
            feed_keys.add((stamp, item.findtext("sidoName") or None, item.findtext("stationName") or None))
    cols = ["file_path", "line_no"] + READING_COLUMNS
    for rec in brute_records([(r.file_path, r.content) for r in files.collect()]):
        row = dict(zip(cols, rec))
        if row["collected_at"]:
            land_keys.add((row["collected_at"][:13] + ":00", row["sidoName"], row["stationName"]))
    expected = {}
    for key in feed_keys | land_keys:
        h = expected.setdefault(key[0], [0, 0, 0, 0, 0])
        f, l = key in feed_keys, key in land_keys
        h[0] += f
        h[1] += l
        h[2] += f and l
        h[3] += f and not l
        h[4] += l and not f
    got = {r.hour: [r.n_feed, r.n_landing, r.n_both, r.n_feed_only, r.n_landing_only] for r in feed_landing_reconciliation(pages, files).collect()}
    assert got == expected
