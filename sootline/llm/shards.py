"""Reproducible range shards: the same rows always fall into the same shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MAX_SHARDS = 20_000
KEYS_PER_SHARD = 50


def sample_documents(docs: DataFrame, n: int) -> DataFrame:
    """The rows with the ``n`` ids whose hashes are smallest, at most ``n`` distinct ids.

    Only ids are compared, and only they are broadcast; texts stay where they are.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")


def range_shards(df: DataFrame, key: str, size: Column, shard_bytes: int) -> tuple[Column, int]:
    """A shard number that rises with the integer column ``key``, and how many shards there are.

    The count follows from the total of ``size``, and the bounds from the keys with the
    smallest hashes, at most ``MAX_SHARDS * KEYS_PER_SHARD`` of them. Neither depends on how
    Spark splits the input, so a rerun gives the same shards. Null keys go to the first shard.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    n = int(min(MAX_SHARDS, max(1, -(-total // shard_bytes))))
    if n == 1:
        return F.lit(0), 1
    keys = df.select(F.col(key).cast("long").alias("k")).where("k is not null")
    sample = keys.orderBy(F.xxhash64("k"), "k").limit(n * KEYS_PER_SHARD).collect()
    found = np.unique(np.array([r.k for r in sample], dtype="int64"))
    bounds = np.unique(found[np.arange(1, n) * len(found) // n]) if len(found) else found

    @F.pandas_udf("int")
    def shard(k: pd.Series) -> pd.Series:
        at = np.searchsorted(bounds, k.fillna(np.iinfo("int64").min).to_numpy("int64"), side="right")
        return pd.Series(at.astype("int32"))

    return shard(F.col(key).cast("long")), len(bounds) + 1
