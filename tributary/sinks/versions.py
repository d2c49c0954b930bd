"""Published table versions: readers only ever see complete states.

A job can't safely overwrite the table it reads, so every new state is
written to a new folder ``<base>/v<version>``. Spark writes a ``_SUCCESS``
marker after all of a job's files are committed; readers take the highest
version that has one, so a half-written version is never read. Rewriting
an unfinished version (a retried batch) is safe because no reader looks at
it, and a finished version is never rewritten: a retry that finds it
complete just reuses it.

The history table stays the source of truth; versions can be rebuilt from
it at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.schemas import CHANGE_SCHEMA
from tributary.sinks import folders


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v{version:012d}"


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def complete_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` whose write completed, in order.

    Spark's own file listing hides names that start with ``_``, so the
    ``_SUCCESS`` markers are found with the Hadoop file system API.
    """
    fs, pattern = _filesystem(spark, f"{base.rstrip('/')}/v*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    versions = []
    for status in statuses:
        folder = status.getPath().getParent().getName()
        if folder.startswith("v") and folder[1:].isdigit():
            versions.append(int(folder[1:]))
    return sorted(set(versions))


def is_complete(spark: SparkSession, base: str, version: int) -> bool:
    return path_exists(spark, f"{version_path(base, version)}/_SUCCESS")


def publish(
    df: DataFrame,
    base: str,
    version: int,
    sort_by: list[str] | None = None,
    range_partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as version ``version`` unless that version is complete.

    ``range_partition_by``/``sort_by`` lay the rows out in key order, so that
    Parquet min/max statistics let readers skip files by key.
    """
    spark = df.sparkSession
    path = version_path(base, version)
    if is_complete(spark, base, version):
        return path
    out = df
    if range_partition_by:
        out = out.repartitionByRange(*range_partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").option("compression", "zstd").parquet(folders.note(path))
    return path


def remove_before(spark: SparkSession, base: str, version: int) -> None:
    """Remove the versions below ``version`` that this process has published."""
    for old in complete_versions(spark, base):
        if old < version:
            folders.remove(spark, version_path(base, old))


def stored_changes(changes: DataFrame, path: str) -> DataFrame:
    """Write change rows to the new folder ``path`` and read them back."""
    changes.write.parquet(path)
    return changes.sparkSession.read.schema(CHANGE_SCHEMA).parquet(path)


def latest_complete(spark: SparkSession, base: str) -> int | None:
    versions = complete_versions(spark, base)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The newest complete version, or None when nothing is published yet."""
    version = latest_complete(spark, base)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(base, version))


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)
