"""Loads into named and typed tables, consumed files, and requests that share a limit, on made-up rows."""

import uuid
from types import SimpleNamespace

import pytest

from sootline.jobs.feed_ingest import FeedIngestOutputs, hourly_feed_ingest
from sootline.jobs.typed_load import landing_typed_load, typed_records
from sootline.schema import READING_COLUMNS
from sootline.sources.feed import envelope_status
from sootline.sources.fetch import FeedReader
from sootline.streaming.feed_stream import FEED_PAGE_SCHEMA
from sootline.streaming.landing_load import load_landed_files

ITEM = "<item><stationName>{}</stationName></item>"
BODY = "<response><header><resultCode>00</resultCode></header><body><items>{}</items></body></response>"


@pytest.fixture
def name(spark):
    table = f"loaded_{uuid.uuid4().hex}"
    yield table
    spark.sql(f"drop table if exists {table}")


def pages(spark, payloads):
    return spark.createDataFrame([(i, None, None, 1, 10, 200, p) for i, p in enumerate(payloads)], FEED_PAGE_SCHEMA)


def test_nothing_but_comments_follows_the_root(spark):
    good = BODY.format(ITEM.format("A"))
    cases = {
        good: True, good + " \n": True, f"<?xml version='1.0'?><!-- <a> -->\n{good}<!-- done > -- -> --> ": True, "<html><p>x</p></html>": True,
        "<response/>": True, "<response />\n": True, good + "<!--" + "-x" * 50_000 + "-->": True,
        good + "<extra/>": False, good + "junk>": False, good + good: False, good + "<a></a>": False, good + "x": False, good[:-3]: False, "": False, "a > b": False,
    }
    found = {r.request_id: r.well_formed for r in envelope_status(pages(spark, cases)).collect()}
    assert [found[i] for i in range(len(cases))] == [*cases.values()]


def test_ingest_creates_and_extends_a_named_table(spark, tmp_path, name):
    for run in ("one", "two"):
        base = str(tmp_path / run)
        out = FeedIngestOutputs(base, str(tmp_path / "landing"), str(tmp_path / "readings"), f"{base}/status", f"{base}/bad", name)
        hourly_feed_ingest(spark, pages(spark, [BODY.format(ITEM.format(run))]), out)
    assert sorted(r.stationName for r in spark.table(name).collect()) == ["one", "two"] and spark.table(name).columns == READING_COLUMNS


def test_stream_fills_a_named_table_and_moves_consumed_files(spark, tmp_path, name):
    landing, consumed = tmp_path / "landing", tmp_path / "consumed"
    (landing / "2026-01-01").mkdir(parents=True)

    def load(*stations):
        for s in stations:
            (landing / "2026-01-01" / f"{s}.csv").write_text(f"sidoName,stationName\nR,{s}\n")
        load_landed_files(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c"), 1, table_name=name, consumed=str(consumed))
        spark.catalog.refreshTable(name)
        return sorted(r.stationName for r in spark.table(name).collect())

    assert load("A", "B", "C") == ["A", "B", "C"] == load()
    assert load("D") == ["A", "B", "C", "D"]
    left, moved = ({f.name for f in folder.rglob("*.csv")} for folder in (landing, consumed))
    assert left | moved == {"A.csv", "B.csv", "C.csv", "D.csv"} and not left & moved and len(moved) >= 2
    with pytest.raises(ValueError, match="headers"):
        load_landed_files(spark, str(landing), "t", "c", header_report="h", consumed=str(consumed))


def test_later_loads_may_widen_a_type(spark, tmp_path):
    table = str(tmp_path / "typed")
    for text in ("pm10Value,o3Value,khaiValue\n1,1,1\n", "pm10Value,o3Value,khaiValue\n-,0.5,\n", "o3Value,pm10Value\n2,3\n"):
        landing_typed_load(spark.createDataFrame([("/l/a.csv", text)], "file_path string, content string"), table)
    found = typed_records(spark, table)
    types = dict(found.dtypes)
    assert (types["pm10Value"], types["o3Value"], types["khaiValue"], types["so2Value"]) == ("string", "double", "bigint", "string")
    assert sorted((r.pm10Value, r.o3Value, r.khaiValue or 0) for r in found.collect()) == [("-", 0.5, 0), ("1", 1.0, 1), ("3", 2.0, 0)]


def test_retries_outlast_an_outage_within_the_limit(monkeypatch):
    """Every page's task has a clock of its own; the feed answers again after 30 seconds."""
    clock, sent, down = SimpleNamespace(now=1000.0), [], [1030.0]

    def transport(*_):
        sent.append(clock.now)
        if clock.now < down[0]:
            raise ConnectionError("down")
        return 200, "<response><body><totalCount>1200</totalCount></body></response>"

    monkeypatch.setattr("sootline.sources.fetch._transport", lambda _: transport)
    wait = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr("sootline.sources.fetch.time", SimpleNamespace(time=lambda: clock.now, sleep=wait))
    reader = FeedReader({"url": "http://feed.invalid", "numOfRows": "100", "requestsPerSecond": "5"})
    parts = reader.partitions()
    planned = clock.now
    assert len(parts) == 12 and planned >= 1030
    down[0] = planned + 30
    for i, part in enumerate(parts):
        clock.now = planned + i % 3 * 0.7  # tasks start at different times
        assert next(reader.read(part))[-2] == 200
    sent.sort()
    assert len(sent) > 50 and min(b - a for a, b in zip(sent, sent[1:])) > 0.199
