"""Folders that this process has written, and may therefore remove again."""

from __future__ import annotations

from pyspark.sql import SparkSession

_made: set[str] = set()


def note(path: str) -> str:
    """Remember that this process writes the folder ``path``."""
    _made.add(path)
    return path


def _located(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``, 0 if it doesn't exist."""
    fs, hpath = _located(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def remove(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process has written it; False for any other folder."""
    if path not in _made:
        return False
    fs, hpath = _located(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
    _made.discard(path)
    return True
