"""Listing folders and files on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> list[FileInfo]:
    """The files inside ``folder``, and in its sub-folders if asked (metadata only; no content is read)."""
    fs, p = _fs(spark, folder)
    below = [f for d in list_dirs(spark, folder) for f in list_files(spark, d, True)] if recursive else []
    return below + [
        FileInfo(str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime()))
        for s in fs.listStatus(p)
        if s.isFile()
    ]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """The sub-folders directly inside ``folder``."""
    fs, p = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Gives a finished file its final name in one step, in place of any file that has it."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    source_path, target_path = fs.Path(source), fs.Path(target)
    files, _ = _fs(spark, target)
    files.mkdirs(target_path.getParent())
    how = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    how[0] = getattr(fs, "Options$Rename").OVERWRITE
    context = fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(source_path), files.makeQualified(target_path), how)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote itself (callers pass only their own outputs)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
