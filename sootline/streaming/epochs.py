"""Continuously kept result tables, written as one complete version per micro-batch.

A stateful query in complete mode hands each micro-batch's full result to
``foreachBatch``; it is written to ``<root>/epoch=<batch id>``. A replayed batch
rewrites the same folder, so a restart never doubles anything, and readers take the
newest version that finished writing. A run removes the older versions it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import delete_tree, exists, list_dirs


def epoch_writer(root: str, keep: int = 2):
    """A ``foreachBatch`` function writing each batch's complete result as its own version.

    Versions written by this writer (in this run) beyond the newest ``keep`` are removed
    once a newer one is complete; a reader of the previous version is never cut off.
    Versions from other runs are left alone.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{root.rstrip('/')}/epoch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        while len(written) > keep:
            delete_tree(batch.sparkSession, written.pop(0))

    return write


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version under ``root``."""
    done = [d for d in list_dirs(spark, root) if "epoch=" in d and exists(spark, f"{d}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no finished result under {root}")
    return spark.read.parquet(max(done))
