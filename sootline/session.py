"""Session settings the jobs rely on, and the shared folder for durable intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the queries assume: UTC session zone and adaptive execution.

    The queries never depend on the session zone for their results (times are parsed as
    ``timestamp_ntz`` or with an explicit offset); UTC only fixes how instants are shown.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs keep durable state.

    On a cluster this setting must name storage every executor can reach. Only a local
    session without the setting gets a fresh private folder, set as its checkpoint dir.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext handle (Spark Connect)
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder") from None
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="sootline-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
