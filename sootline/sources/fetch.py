"""The live feed as a Spark data source: every page of one poll, fetched on executors.

The first page is requested while planning, to learn ``totalCount``; the reader then
plans one partition per page and fetches them in parallel. Pages take turns: each may only
be requested at its own moments, so all tasks together stay within the feed's rate limit, also
when they ask again. Pages without a readable response are asked for again after growing waits. Each row is one response, in the same
shape as stored responses (``feed_pages``), so the same parsers and jobs apply.

The transport is pluggable: option ``transport`` names a ``module:function`` taking
``(url, params, timeout)`` and returning ``(http_status, body_text)``. By default a
plain HTTP GET is used.
"""

from __future__ import annotations

import datetime as dt
import importlib
import math
import time
import urllib.error
import urllib.parse
import urllib.request
import xml.etree.ElementTree as ET
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "request_id bigint, requested_at timestamp, sido_param string, page_no int, "
    "num_of_rows int, http_status int, payload string"
)

# The nationwide region parameter.
NATIONWIDE = "전국"


def http_get(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with ``params``; HTTP errors are returned as (status, body), not raised."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _transport(name: str | None):
    if not name:
        return http_get
    module, func = name.split(":")
    return getattr(importlib.import_module(module), func)


def total_count(body: str) -> int | None:
    """``response/body/totalCount`` of a response body, or None when unreadable."""
    try:
        text = ET.fromstring(body.encode("utf-8")).findtext("body/totalCount")
        return int(text) if text is not None else None
    except (ET.ParseError, ValueError):
        return None


@dataclass(frozen=True)
class Turns:
    """The moments at which one of several requesters may send a request: every ``of`` / ``rate`` seconds."""

    start: float
    place: int
    of: int
    rate: float

    def next(self, earliest: float) -> float:
        """The requester's first moment from ``earliest`` on."""
        first = self.start + self.place / self.rate
        return first + max(0, math.ceil((earliest - first) * self.rate / self.of)) * self.of / self.rate


def growing_waits(patience: float) -> list[float]:
    """Seconds before each request for a page: none, then 1, 2, 4, ... until they add up to ``patience``."""
    waits = [0.0]
    while sum(waits) < patience:
        waits.append(2.0 ** (len(waits) - 1))
    return waits


class PagePartition(InputPartition):
    def __init__(self, page: int, turns: Turns | None = None, first: tuple | None = None):
        super().__init__(page)
        self.page = page
        self.turns = turns
        self.first = first


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.key = options.get("serviceKey", "")
        self.region = options.get("sidoName", NATIONWIDE)
        self.rows = int(options.get("numOfRows", "1000"))
        self.version = options.get("ver", "1.3")
        self.timeout = float(options.get("timeout", "30"))
        self.rate = float(options.get("requestsPerSecond", "50"))
        self.patience = float(options.get("retrySeconds", "60"))
        self.transport = options.get("transport")

    def _params(self, page: int) -> dict:
        return {
            "serviceKey": self.key, "returnType": "xml", "numOfRows": self.rows,
            "pageNo": page, "sidoName": self.region, "ver": self.version,
        }

    def _fetch(self, page: int) -> tuple:
        status, body = _transport(self.transport)(self.url, self._params(page), self.timeout)
        now = dt.datetime.now(dt.timezone.utc)
        request_id = (int(now.timestamp() * 1_000_000) << 8) | (page & 0xFF)
        return (request_id, now, self.region, page, self.rows, int(status), body)

    def _fetch_retrying(self, page: int, turns: Turns) -> tuple:
        """The page's response, asked for again while it holds no count; the last one if none does."""
        response = failure = None
        for wait in growing_waits(self.patience):
            now = time.time()
            time.sleep(turns.next(now + wait) - now)
            try:
                response = self._fetch(page)
            except OSError as error:  # no connection, or none in time
                failure = error
                continue
            if response[-2] == 200 and total_count(response[-1]) is not None:
                break
        if response is None:
            raise failure
        return response

    def partitions(self):
        first = self._fetch_retrying(1, Turns(time.time(), 0, 1, self.rate))
        total = total_count(first[-1]) if first[-2] == 200 else None
        if total is None:
            raise RuntimeError(f"the feed's first page can't be read (HTTP status {first[-2]}), so its pages are unknown")
        others = max(1, math.ceil(total / self.rows)) - 1
        start = time.time() + 1 / self.rate
        return [PagePartition(1, first=first)] + [PagePartition(p + 2, Turns(start, p, others, self.rate)) for p in range(others)]

    def read(self, partition: PagePartition):
        if partition.first is not None:
            yield partition.first
        else:
            yield self._fetch_retrying(partition.page, partition.turns)


class FeedSource(DataSource):
    """``spark.read.format("airquality_feed").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "airquality_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(dict(self.options))


def register(spark) -> None:
    """Make the ``airquality_feed`` format available in this session."""
    spark.dataSource.register(FeedSource)


def fetch_poll(spark, url: str, service_key: str = "", **options):
    """Every page of one poll as a DataFrame of responses (see the module docstring)."""
    register(spark)
    reader = spark.read.format("airquality_feed").option("url", url).option("serviceKey", service_key)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
