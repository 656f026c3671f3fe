"""Files that tasks write themselves: temporary names, atomic moves, and a manifest of what counts."""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read a fixed table: nothing is computed twice, and a lost executor
    costs only the tasks that it ran.
    """
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder in the shared folder, as a URI that tasks can open."""
    return f"{run_dir(spark, 'llm')}/{name}"


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system behind a URI (``file:``, ``hdfs:``, ``s3:``, or a plain path) and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return pafs.FileSystem.from_uri(uri)


class PendingFile:
    """A file under a temporary name that gets its final name only when complete.

    A task that dies leaves a temporary file which nobody reads. A retried task writes the
    same bytes under the same final name, so moving it again changes nothing.
    """

    def __init__(self, folder: str, name: str):
        self.fs, base = open_folder(folder)
        self.fs.create_dir(base, recursive=True)
        self.final, self.temporary, self.size = f"{base}/{name}", f"{base}/_{uuid.uuid4().hex}.tmp", 0
        self.out = self.fs.open_output_stream(self.temporary)

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self.out.close()
        self.fs.move(self.temporary, self.final)


def read_manifest(spark: SparkSession, folder: str) -> list:
    """The rows of a folder's manifest in file order: one per committed file, no document data."""
    return spark.read.parquet(f"{folder}/manifest").orderBy("file").collect()
