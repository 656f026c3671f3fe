"""Near-duplicate embeddings: learned binary codes, Hamming tables to find candidates, exact cosines to decide."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import components
from .files import settled
from .groups import group_edges, key_groups

#: About so many vectors, those with the smallest hashes, teach the rotations; every vector is indexed and compared.
FIT_ROWS = 4096
#: Share of the pairs just at the threshold that the tables must bring together. Closer pairs meet more often.
RECALL, MAX_TABLES = 0.99, 256
#: Vectors under one key are compared in blocks of this size, each pair of blocks in a task of its own.
BLOCK = 1024
#: Codes of a pair at the threshold differ in fewer bits than this many standard deviations above the mean.
SPARE = 4.0
CHECK_BITS = 64


def packed_vectors(embeddings: DataFrame) -> DataFrame:
    """The vectors that have a direction, as bytes: vec_id and ``vector`` (little-endian doubles or floats).

    Vectors that are null, empty or zero, or hold a null or a non-finite component, are left
    out, as are rows without an id. Shorter vectors are compared as if filled up with zeros.
    """
    single = embeddings.schema["embedding"].dataType.elementType.simpleString() == "float"
    kind = "<f4" if single else "<f8"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = [], []
            for i, row in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                x = row.values
                if x.null_count == 0:
                    v = np.trim_zeros(x.to_numpy().astype(kind), "b")
                    if len(v) and np.isfinite(v).all():
                        ids.append(i)
                        vectors.append((v + 0).tobytes())  # adding zero makes a negative zero positive
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    element = "float" if single else "double"
    rows = embeddings.where("vec_id is not null and embedding is not null")
    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element}>")).mapInArrow(run, "vec_id long, vector binary")


def directions(vectors: list[bytes], kind: str, size: int) -> np.ndarray:
    """Unit vectors of ``size`` doubles."""
    width = size * int(kind[2])
    out = np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), kind).reshape(-1, size).astype("float64")
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)  # no square over- or underflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def learn_rotation(centred: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Iterative quantisation: a projection to principal axes, turned until the signs lie close to the data.

    Alternates between the nearest corners of the cube (the signs) and the rotation that brings
    the data closest to them. Each ``seed`` starts from another rotation and ends with other bits.
    """
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[: min(len(axes), 2 * CHECK_BITS)].T
    data = centred @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(data @ turn >= 0, 1.0, -1.0).T @ data)
        turn = (left @ right).T
    return axes @ turn


class Codes:
    """Binary codes of vectors: ``tables`` keys of ``bits`` bits each, and a check code of up to 64 bits.

    Two vectors are candidates if one of their keys is equal and their check codes differ in at
    most ``distance`` bits. Both numbers follow from the sample: it is moved by exactly the angle
    of the threshold, and tables are added until nearly all moved vectors meet their originals.
    """

    def __init__(self, sample: np.ndarray, rows: int, threshold: float):
        self.bits = int(min(30, max(8, ceil(log2(rows + 1)))))
        self.mean = sample.mean(0)
        away = np.random.default_rng(0).normal(size=sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
        moved = threshold * sample + (1 - threshold**2) ** 0.5 * away
        moved /= np.linalg.norm(moved, axis=1, keepdims=True)
        self.planes = np.zeros((sample.shape[1], 0))
        self.tables, apart = 0, np.ones(len(sample), bool)
        while self.tables < MAX_TABLES and (apart.mean() > 1 - RECALL or not self.tables):
            while self.planes.shape[1] < max((self.tables + 1) * self.bits, min(CHECK_BITS, 8 * sample.shape[1])):
                self.planes = np.hstack([self.planes, learn_rotation(sample - self.mean, self.planes.shape[1])])
            self.tables += 1
            last = (self.tables - 1) * self.bits, self.tables * self.bits
            apart &= (self.signs(sample, *last) != self.signs(moved, *last)).any(1)
        differ = np.bitwise_count(self.checks(sample) ^ self.checks(moved))
        self.distance = int(ceil(differ.mean() + SPARE * differ.std()))

    def signs(self, vectors: np.ndarray, first: int, last: int) -> np.ndarray:
        return (vectors - self.mean) @ self.planes[:, first:last] >= 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector, one column per table."""
        signs = self.signs(vectors, 0, self.tables * self.bits).reshape(len(vectors), self.tables, self.bits)
        return (signs @ (1 << np.arange(self.bits))).astype("int32")

    def checks(self, vectors: np.ndarray) -> np.ndarray:
        signs = self.signs(vectors, 0, min(CHECK_BITS, self.planes.shape[1]))
        return np.packbits(np.pad(signs, ((0, 0), (0, CHECK_BITS - signs.shape[1]))), axis=1).view("uint64")[:, 0]


def mark_candidates(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the rows that have another row with their key and nearly their check code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_groups(batches, ["at", "key"]):
            at, key = (rows[c].to_numpy() for c in ("at", "key"))
            check = rows["code"].to_numpy().view("uint64")
            starts = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (key[1:] != key[:-1])]))
            ends = np.repeat(np.append(starts[1:], len(at)), np.diff(starts, append=len(at)))
            found, here, step = np.zeros(len(at), bool), np.arange(len(at)), 1
            while len(here := here[here + step < ends[here]]):
                near = here[np.bitwise_count(check[here] ^ check[here + step]) <= distance]
                found[near] = found[near + step] = True
                step += 1
            yield from rows.select(["vec_id", "at", "key"]).filter(pa.array(found)).to_batches()

    return run


def joined_up(near: np.ndarray) -> list[tuple[int, int]]:
    """Links from one member of each connected part of a symmetric matrix to all its others."""
    free, links = near.any(1), []
    for first in np.flatnonzero(free).tolist():
        if free[first]:
            free[first] = False
            new = np.flatnonzero(near[first] & free)
            while len(new):
                links += [(first, k) for k in new.tolist()]
                free[new] = False
                new = np.flatnonzero(near[new].any(0) & free)
    return links


def count_links(kind: str, size: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact cosines between the vectors under one key: each vector's number of links, and links that connect them.

    A pair that meets in several tables counts only in the first of them.
    """

    def compare(rows: pa.Table) -> tuple[np.ndarray, ...]:
        at, x, y = (rows[c][0].as_py() for c in ("at", "x", "y"))
        ids, own, copies = (rows[c].to_numpy() for c in ("vec_id", "own", "copies"))
        unit = directions(rows["vector"].to_pylist(), kind, size)
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<i4").reshape(len(ids), -1)
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        near &= near.T
        if x != y:
            near &= own[:, None] != own[None, :]
        for earlier in range(at if near.any() else 0):
            near &= keys[:, None, earlier] != keys[None, :, earlier]
        some = np.flatnonzero(near.any(1))
        pairs = np.array(joined_up(near), "int64").reshape(-1, 2)
        return ids[some], near[some] @ copies, ids[pairs[:, 0]], ids[pairs[:, 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = ["at", "key", "x", "y"]
        for rows in key_groups(batches, by):
            edges = group_edges(rows, by)
            some, n, a, b = map(np.concatenate, zip(*(compare(rows.slice(i, j - i)) for i, j in zip(edges, edges[1:]))))
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n), pa.nulls(len(n), pa.int64())], ["a", "n", "b"])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()), pa.array(b)], ["a", "n", "b"])

    return run


def near_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups the rows of ``embeddings`` (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id
    (the smallest vec_id reachable by links, its own included) and kept (true for that one).
    Links always have an exact cosine at or above the threshold; the index finds at least
    ``RECALL`` of those at the threshold and nearly all closer ones. Equal vectors are compared
    once and linked to each other. Vectors without a direction (see :func:`packed_vectors`) have
    no links. A row without an id has no links either, and a null component_id. Repeated rows
    count as vectors of their own. An empty table gives no rows.

    A vector travels once to be grouped, then a few bytes of it for each table, and its whole
    self only to keys where a likely neighbour waits. Under a key with many such vectors the
    work grows with the square of their number, in blocks of bounded size.
    """
    spark = embeddings.sparkSession
    own = settled(packed_vectors(embeddings), "vectors")
    distinct = settled(own.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct_vectors")
    rows, longest = distinct.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    ids = embeddings.select(F.col("vec_id").cast("long"))
    if not rows:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    kind = "<f4" if embeddings.schema["embedding"].dataType.elementType.simpleString() == "float" else "<f8"
    size = longest // int(kind[2])
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) * rows <= FIT_ROWS * (1 << 30)
    sample = [r.vector for r in distinct.where(chance).orderBy("vec_id").select("vector").collect()]
    if not sample:
        sample = [distinct.first().vector]
    codes = spark.sparkContext.broadcast(Codes(directions(sample, kind, size), rows, threshold))
    tables, distance = codes.value.tables, codes.value.distance

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = directions(batch["vector"].to_pylist(), kind, size)
            keys = codes.value.keys(unit)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["copies"], batch["vector"], pa.array([k.astype("<i4").tobytes() for k in keys], pa.binary()), pa.array(codes.value.checks(unit).view("int64"))],
                ["vec_id", "copies", "vector", "keys", "code"],
            )

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["keys"].to_pylist()), "<i4").reshape(-1, tables)
            for t in range(tables):
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(np.full(len(keys), t, "int32")), pa.array(keys[:, t]), batch["code"]], ["vec_id", "at", "key", "code"])

    coded = settled(distinct.mapInArrow(encode, "vec_id long, copies long, vector binary, keys binary, code long"), "coded_vectors")
    listed = coded.select("vec_id", "keys", "code").mapInArrow(entries, "vec_id long, at int, key int, code long")
    crowded = settled(listed.groupBy("at", "key").count().where(F.col("count") > BLOCK).select("at", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "crowded_keys")
    few = listed.join(crowded, ["at", "key"], "left_anti").repartition("at", "key").sortWithinPartitions("at", "key")
    alone = few.mapInArrow(mark_candidates(distance), "vec_id long, at int, key int").withColumn("blocks", F.lit(1))
    wanted = settled(alone.unionByName(listed.join(crowded, ["at", "key"]).select("vec_id", "at", "key", "blocks")), "candidates")

    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    met = wanted.withColumn("own", block).withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("vec_id", "at", "key", F.least("own", "mate").alias("x"), F.greatest("own", "mate").alias("y"), "own")
    by = ["at", "key", "x", "y"]
    compared = met.join(coded.drop("code"), "vec_id").repartition(*by).sortWithinPartitions(*by)
    found = settled(compared.mapInArrow(count_links(kind, size, threshold), "a long, n long, b long"), "links")
    counts = found.where("n is not null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    roots = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "vec_id")
    groups = distinct.join(counts, "vec_id", "left").join(roots, "vec_id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    )
    named = own.join(groups, "vector").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = ids.join(own.select("vec_id"), "vec_id", "left_anti")
    return named.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept")))
