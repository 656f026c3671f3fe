"""Near-duplicate documents by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .components import components
from .files import settled

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: So many fingerprints, those with the smallest hashes, show how bits go together.
FIT_ROWS = 4096
#: More fingerprints than this under one key are compared in blocks, in separate tasks.
BLOCK = 4096


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of its word shingles' hashes have it.

    Words are runs without ASCII white space, with A-Z lower-cased. Repeated shingles count
    each time. A text with fewer words is one shingle; one without words gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not parts:
        return 0
    joined, n = b" ".join(parts), max(1, len(parts) - words + 1)
    sizes = np.fromiter(map(len, parts), "int64", len(parts))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[:n], ends[len(parts) - n :]
    votes, hashed = np.zeros(64, "int64"), xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        votes += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def partition_bits(bits: np.ndarray, parts: int) -> list[np.ndarray]:
    """Splits bit positions into equal groups so that bits which vary together share a group."""
    with np.errstate(invalid="ignore", divide="ignore"):
        tied = np.nan_to_num(np.abs(np.corrcoef(bits.T)))
    free, groups = set(range(64)), []
    for k in range(parts):
        size = -(-len(free) // (parts - k))
        group = [min(free)]
        free -= {group[0]}
        while len(group) < size:
            best = max(free, key=lambda b: (tied[b, group].sum(), -b))
            group.append(best)
            free -= {best}
        groups.append(np.sort(np.array(group)))
    return groups


def probe_plan(sample: np.ndarray, rows: int, distance: int) -> list[tuple[np.ndarray, int]]:
    """Groups of bits, each with the number of bits that may differ in it.

    Two fingerprints within ``distance`` agree in some group up to its threshold if the
    thresholds add up to ``distance - groups + 1``; a group at -1 is not searched. For each
    number of groups, dynamic programming shares out the thresholds so that the keys to write
    plus the candidate pairs expected from the sample are fewest; the cheapest plan wins.
    """
    bits = np.unpackbits(sample.view("uint8").reshape(-1, 8), axis=1, bitorder="little")
    mixed = np.random.default_rng(0).permutation(len(sample))
    plans = []
    for n in range(1, distance + 2):
        groups, spare = partition_bits(bits, n), distance - n + 1
        best = {0: (0.0, [])}  # thresholds plus one handed out so far: cost and thresholds
        for group in groups:
            apart = [(bits[:, group] != bits[np.roll(mixed, k)][:, group]).sum(1) for k in range(1, 65)]
            seen = np.bincount(np.concatenate(apart), minlength=distance + 1).cumsum() / (64 * len(bits))
            keys = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            cost = [0.0] + [rows * (1.0 + k) / 2 * 20 + rows * rows / 2 * p for k, p in zip(keys, seen)]
            step = {}
            for used, (spent, chosen) in best.items():
                for t in range(-1, spare + n - used):
                    if t <= distance and (at := used + t + 1) <= spare + n:
                        step[at] = min(step.get(at, (np.inf, [])), (spent + cost[t + 1], [*chosen, t]))
            best = step
        plans.append((best[spare + n][0], [(g, t) for g, t in zip(groups, best[spare + n][1]) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _keys(plan: list[tuple[np.ndarray, int]]):
    """Adds to each fingerprint the keys under which it meets its neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch["fingerprint"].to_numpy().view("uint64")
            for number, (group, threshold) in enumerate(plan):
                mask = np.uint64(sum(1 << int(b) for b in group))
                own = value & mask
                for flips in (f for t in range(threshold + 1) for f in combinations(group.tolist(), t)):
                    other = own ^ np.uint64(sum(1 << b for b in flips))
                    use = other >= own  # of two keys that differ, the smaller one's rows visit the larger one's
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(use.sum(), number, "int32")), pa.array(other[use].view("int64")), pa.array(value[use].view("int64"))], ["part", "key", "fingerprint"])

    return run


def _join_up(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``distance``, directly or in steps; fewer than values."""
    root, links = np.arange(len(values)), []
    for at in range(0, len(values), 256):
        near = np.bitwise_count(values[at : at + 256, None] ^ values[None, at:]) <= distance
        near &= root[at : at + 256, None] != root[None, at:]
        for a, b in (np.argwhere(near) + at).tolist():
            if root[a] != root[b]:
                root[root == max(root[a], root[b])] = min(root[a], root[b])
                links.append((a, b))
    return links


def _links(distance: int):
    """Links between the fingerprints of each key; rows come sorted by key."""

    def found(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        starts = np.concatenate([[0], edges])
        sizes = np.diff(starts, append=len(keys))
        a, b = [], []
        for start, size in zip(starts[sizes > 64].tolist(), sizes[sizes > 64].tolist()):
            pairs = np.array(_join_up(values[start : start + size], distance), "int64").reshape(-1, 2) + start
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        left = np.repeat(np.where(sizes > 64, 0, starts + sizes), sizes)  # where each row's small group ends
        at = np.arange(len(keys))
        for step in range(1, 64):
            at = at[at + step < left[at]]
            near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
            a.append(near)
            b.append(near + step)
        a, b = values[np.concatenate(a)].view("int64"), values[np.concatenate(b)].view("int64")
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros((0, 4), "int64"), np.zeros(0, "uint64")
        for batch in batches:
            if batch.num_rows:
                keys = np.concatenate([keys, np.column_stack([batch[c].to_numpy() for c in ("part", "key", "x", "y")])])
                values = np.concatenate([values, batch["fingerprint"].to_numpy().view("uint64")])
                last = len(keys) - int((keys[::-1] != keys[-1]).any(1).argmax()) if (keys[0] != keys[-1]).any() else 0
                if last:  # the last key may go on in the next batch
                    yield found(keys[:last], values[:last])
                    keys, values = keys[last:], values[last:]
        if len(keys):
            yield found(keys, values)

    return run


def near_links(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``distance`` bits, directly or in steps.

    Every row is searched exactly; only the choice of bit groups rests on a sample. A key with
    more than ``BLOCK`` fingerprints is cut into blocks, and each pair of blocks is compared in
    a task of its own. Within a large group only connecting links come out, not all pairs.
    """
    rows = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(FIT_ROWS).collect()
    if rows < 2:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    plan = probe_plan(np.array([r.fingerprint for r in sample], "int64").view("uint64"), rows, distance)
    keyed = fingerprints.mapInArrow(_keys(plan), "part int, key long, fingerprint long")
    keyed = settled(keyed, "fingerprint_keys")
    hot = keyed.groupBy("part", "key").count().where(F.col("count") > BLOCK)
    hot = hot.select("part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    mates = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = keyed.join(settled(hot, "hot_keys"), ["part", "key"], "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("mate", F.explode(mates))
    met = met.select("part", "key", F.least("own", "mate").alias("x"), F.greatest("own", "mate").alias("y"), "fingerprint")
    return met.repartition("part", "key", "x", "y").sortWithinPartitions("part", "key", "x", "y").mapInArrow(_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Groups documents whose fingerprints differ in at most ``distance`` bits, directly or in steps.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the
    group. Null and empty texts have the fingerprint zero and are linked like any other.
    Repeated rows stay repeated. A null doc_id gets its group's smallest other id, or null if
    the group has none. Equal fingerprints are searched once, so copies cost no pairs.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    own = settled(docs.select(F.col("doc_id").cast("long"), hashed(F.col("text").cast("string")).alias("fingerprint")), "fingerprints")
    distinct = settled(own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = settled(rooted.join(groups, "root").select("fingerprint", "component_id"), "components")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return own.join(named, "fingerprint").select("doc_id", hexed, "component_id")


def keep_one(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest doc_id.

    Rows that repeat a doc_id count once. Documents without an id can't be matched and stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), words, distance)
    keepers = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(keepers, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)
