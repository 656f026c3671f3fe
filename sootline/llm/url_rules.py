"""Allow and block rules for URLs, matched by one sorted sweep over URLs and rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ..session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MATCHES = "row long, page_id long, host string, path string, size int, host_size int, rule string, verdict string"


def _visit(stack: list, host: str, path: str) -> None:
    """Closes the rules whose interval ended before this key; those left nest, the longest on top."""
    while stack and not (stack[-1][0] == host and path.startswith(stack[-1][1])):
        stack.pop()


def _open_at_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's first key, and the rules that are still open behind its last."""
    stack, first = [], None
    for batch in batches:
        for host, path, verdict in zip(*(batch[c].to_pylist() for c in ("reversed_host", "path", "verdict"))):
            first = first or (host, path)
            _visit(stack, host, path)
            if verdict is not None:
                stack.append((host, path, verdict))
    if first:
        rows = [{"part": TaskContext.get().partitionId(), "host": h, "path": p, "verdict": v} for h, p, v in [(*first, None), *stack]]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("host", pa.string()), ("path", pa.string()), ("verdict", pa.string())]))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest rule that fits each page's URL, and its verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the URL's
    path starts with the rule's. Each URL is looked up under its host and every parent domain,
    written with the labels reversed; there a rule covers one interval of sorted keys. Intervals
    nest, so a sweep over URLs and rules in one order keeps the open rules on a stack. Keys sort
    by page as well, so a frequent host spreads over many tasks. Each partition starts with the
    rules open at its first key: a chain no longer than that key, found by a first pass.

    Returns page_id, host, path, rule (``host`` + ``path``, or null) and verdict, which is
    ``default`` without a rule. Null URLs and those without ``://`` have an empty host and path.
    If a rule is listed with both verdicts, ``block`` holds; rules with a null are ignored.
    Repeated pages are judged each.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    labels = F.reverse(F.split("host", r"\."))
    suffixes = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda k: F.array_join(F.slice("labels", 1, k), "."))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    urls = urls.withColumn("labels", labels).select("row", "page_id", "path", F.posexplode(suffixes).alias("at", "reversed_host"), (F.size("labels") - 1).alias("last"))
    urls = urls.select("reversed_host", "path", F.lit(None).cast("string").alias("verdict"), "row", "page_id", (F.col("at") == F.col("last")).alias("own_host"))
    host = F.array_join(F.reverse(F.split(F.translate("host", UPPER, LOWER), r"\.")), ".")
    ruled = rules.select(host.alias("reversed_host"), "path", "verdict").dropna().groupBy("reversed_host", "path").agg(F.max("verdict").alias("verdict"))
    ruled = ruled.withColumns({"row": F.lit(-1).cast("long"), "page_id": F.lit(None).cast("long"), "own_host": F.lit(False)})
    order = ["reversed_host", "path", "row"]
    shared_dir(pages.sparkSession)  # the checkpoint's folder; a local session may not have one yet
    keys = urls.unionByName(ruled).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    carried, open_rules, parts = {}, [], {}
    for r in keys.mapInArrow(_open_at_end, "part int, host string, path string, verdict string").collect():
        parts.setdefault(r.part, []).append((r.host, r.path, r.verdict))
    for number, ((host, path, _), *left) in sorted(parts.items()):
        _visit(open_rules, host, path)
        carried[number] = list(open_rules)
        open_rules = [*open_rules, *left]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = list(carried.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            found = []
            for host, path, verdict, row, page_id, own_host in zip(*(c.to_pylist() for c in batch.columns)):
                _visit(stack, host, path)
                if verdict is not None:
                    stack.append((host, path, verdict))
                elif stack or own_host:
                    rule = (len(host) + len(stack[-1][1]), len(host), ".".join(reversed(host.split("."))) + stack[-1][1], stack[-1][2]) if stack else (None,) * 4
                    found.append((row, page_id, *((".".join(reversed(host.split("."))), path) if own_host else (None, None)), *rule))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string()]
            columns = list(zip(*found)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in MATCHES.split(", ")])

    best = F.max(F.when(F.col("rule").isNotNull(), F.struct("size", "host_size", "rule", "verdict"))).alias("best")
    matched = keys.mapInArrow(sweep, MATCHES).groupBy("row").agg(F.max("page_id").alias("page_id"), F.max("host").alias("host"), F.max("path").alias("path"), best)
    return matched.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
