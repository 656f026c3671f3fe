"""Exact search for the highest inner products, with a KD-tree in every shard of vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

SHARD, LEAF, QUERIES = 4096, 64, 256
PACKED = "dim int, ids binary, vectors binary"


def median_order(vectors: np.ndarray) -> np.ndarray:
    """Row order in which each half of a range lies on one side of the median of its widest dimension."""
    order, todo = np.arange(len(vectors)), [(0, len(vectors))]
    while todo:
        a, b = todo.pop()
        if b - a > LEAF:
            rows, mid = order[a:b], (b - a) // 2
            values = vectors[rows]
            widest = int((values.max(0) - values.min(0)).argmax())
            order[a:b] = rows[np.argpartition(values[:, widest], mid)]
            todo += [(a, a + mid), (a + mid, b)]
    return order


class Tree:
    """The KD-tree of vectors in median order: ranges of rows with tight bounding boxes."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.ranges, self.children = vectors, [(0, len(vectors))], []
        for a, b in self.ranges:  # grows while it is read
            leaf = b - a <= LEAF
            self.children.append(0 if leaf else len(self.ranges))
            self.ranges += [] if leaf else [(a, a + (b - a) // 2), (a + (b - a) // 2, b)]
        self.low = np.array([vectors[a:b].min(0) for a, b in self.ranges])
        self.high = np.array([vectors[a:b].max(0) for a, b in self.ranges])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that any point in each box could have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(tree: Tree, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Improves the ``best`` scores and ids of a query, visiting boxes from the highest bound down.

    Ends at the first box whose bound is below the kth score so far, which earlier shards have set.
    """
    scores, found = best
    queue = [(-bounds[0], 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        if len(scores) == k and -bound < scores[-1]:
            break
        if child := tree.children[node]:
            heapq.heappush(queue, (-bounds[child], child))
            heapq.heappush(queue, (-bounds[child + 1], child + 1))
            continue
        a, b = tree.ranges[node]
        new = tree.vectors[a:b] @ query
        use = ids[a:b] != own
        if len(scores) == k:
            use &= new >= scores[-1]
        if use.any():
            scores, found = np.append(scores, new[use]), np.append(found, ids[a:b][use])
            order = np.lexsort((found, -scores))[:k]
            scores, found = scores[order], found[order]
    return scores, found


def _pack(size: int, ordered: bool):
    """Packs vectors of one dimension into rows of at most ``size``, leaving out unusable ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {}

        def packed(dim: int, rows: list) -> pa.RecordBatch:
            ids, vectors = np.array([i for i, _ in rows], "int64"), np.array([v for _, v in rows])
            order = median_order(vectors) if ordered else np.arange(len(ids))
            return pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), pa.array([ids[order].tobytes()], pa.binary()), pa.array([vectors[order].tobytes()], pa.binary())], ["dim", "ids", "vectors"])

        for batch in batches:
            for i, x in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                if i is not None and x.is_valid and len(x):
                    values = np.floor(1024 * x.values.to_numpy(zero_copy_only=False).astype("float64"))
                    if np.isfinite(values).all():
                        rows = kept.setdefault(len(values), [])
                        rows.append((i, values))
                        if len(rows) == size:
                            yield packed(len(values), kept.pop(len(values)))
        for dim, rows in kept.items():
            yield packed(dim, rows)

    return run


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``queries`` marks: the ``k`` best other rows.

    Components become ``floor(1024 * x)``, so scores are exact integers (up to 2**53). Vectors
    are packed into shards with a KD-tree order, queries into blocks of ``QUERIES``. A task
    takes one block and a share of the shards, one shard in memory at a time, and carries each
    query's kth score from shard to shard. Short lists from all tasks are then merged.

    Returns query_id, rank from 1, vec_id and score, ties going to the smaller vec_id. Vectors
    that are null, empty, or hold nulls or non-finite numbers take no part, nor do rows without
    an id; only vectors of equal length meet. A repeated row counts each time, and a repeated
    query id is answered once, for its smallest vector. A query with few others gets them all.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = vectors.where(queries).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-asked.count() // QUERIES)
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    shares = max(1, -(-2 * parallel // max(1, blocks)))
    block = F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int")
    shards = rows.mapInArrow(_pack(SHARD, True), PACKED).select(F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("block"), block.alias("share"), F.lit(1).alias("kind"), "*")
    packed = asked.repartition(max(1, blocks), "vec_id").mapInArrow(_pack(QUERIES * 4, False), PACKED)
    packed = packed.select(F.spark_partition_id().alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(0).alias("kind"), "*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, asking = None, {}

        def answers() -> pa.RecordBatch:
            found = [(q, s, f) for own, _, best in asking.values() for q, (s, f) in zip(own.tolist(), best)]
            columns = [np.repeat([q for q, _, _ in found], [len(s) for _, s, _ in found]), np.concatenate([f for _, _, f in found]), np.concatenate([s for _, s, _ in found])]
            return pa.RecordBatch.from_arrays([pa.array(c.astype("int64")) for c in columns], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                block, share, kind, dim, ids, values = (c[row].as_py() for c in batch.columns)
                if (block, share) != at:
                    if asking:
                        yield answers()
                    at, asking = (block, share), {}
                ids, values = np.frombuffer(ids, "int64"), np.frombuffer(values, "float64").reshape(-1, dim)
                if kind == 0:
                    asking[dim] = (ids, values, [(np.zeros(0), np.zeros(0, "int64"))] * len(ids))
                elif dim in asking:
                    own, asked_for, best = asking[dim]
                    tree = Tree(values)
                    bounds = tree.bounds(asked_for)
                    asking[dim] = (own, asked_for, [search(tree, ids, *x, k) for x in zip(asked_for, own, bounds, best)])
        if asking:
            yield answers()

    dealt = packed.union(shards).repartition("block", "share").sortWithinPartitions("block", "share", "kind")
    found = dealt.mapInArrow(run, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
