"""Current state in parts, so that a merge writes anew only what it changes.

Each part holds one block of consecutive ids of one table: ids from ``block * width`` up to the
next block, so at most ``width`` of them. An index names for every part the merge that wrote it
last. A merge writes the changed parts below a new folder and then publishes a new index.
Readers follow the newest complete index, so they see the old or the new state, never a mixture.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.versioning import TABLE_KEY, latest_version
from tributary.schemas import CHANGE_SCHEMA, VERSION_ORDER
from tributary.sinks import folders
from tributary.sinks import versions as V

IDS_PER_PART = 10_000_000
_INDEX = "part string, written long"


def _index_base(base: str) -> str:
    return f"{base.rstrip('/')}/index"


def _folder(base: str, part: str, written: int) -> str:
    return f"{base.rstrip('/')}/data/{written}/_part={part}"


def _index(spark: SparkSession, base: str, version: int | None = None) -> dict[str, int]:
    """Which merge wrote each part last. One entry per part: a few thousand for a large state."""
    version = version or V.latest_complete(spark, _index_base(base))
    if version is None:
        return {}
    rows = spark.read.schema(_INDEX).parquet(V.version_path(_index_base(base), version)).collect()
    return {r["part"]: r["written"] for r in rows}


def _read(spark: SparkSession, base: str, index: dict[str, int]) -> DataFrame:
    if not index:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(*[_folder(base, part, n) for part, n in sorted(index.items())])


def read_parts(spark: SparkSession, base: str) -> DataFrame:
    """The whole state with two more columns: the row's ``part`` and the merge that ``written`` it."""
    place = F.regexp_extract(F.col("_metadata.file_path"), r"/data/([0-9]+)/_part=([^/]+)/", 0)
    index = _index(spark, base)
    if not index:
        return _read(spark, base, index).withColumns({"part": F.lit(""), "written": F.lit(0).cast("long")})
    return _read(spark, base, index).select(
        "*",
        F.regexp_extract(place, r"_part=([^/]+)/", 1).alias("part"),
        F.regexp_extract(place, r"/data/([0-9]+)/", 1).cast("long").alias("written"),
    )


def merge_batch(spark: SparkSession, base: str, batch: DataFrame, width: int = IDS_PER_PART) -> int | None:
    """Merge change rows into the state; returns the number of the merge, or None if nothing changed.

    Per key the greatest version wins, so older rows change nothing, and merging a batch again
    rewrites nothing. ``width`` is the same for all merges of a state. One merge runs at a time.
    """
    number = (V.latest_complete(spark, _index_base(base)) or 0) + 1
    part = F.concat_ws("-", "table_name", F.floor(F.col("id") / width).cast("string"))
    newest = V.stored_changes(latest_version(batch), f"{base.rstrip('/')}/batches/{number}-{_attempt()}").withColumn("_part", part)
    index = _index(spark, base)
    met = {r["_part"] for r in newest.select("_part").distinct().collect()}
    touched = {p: n for p, n in index.items() if p in met}
    state = _read(spark, base, touched)
    version = F.struct(*VERSION_ORDER)
    winners = newest.withColumn("_new", version).join(state.select(*TABLE_KEY, version.alias("_old")), TABLE_KEY, "left")
    changed = [r["_part"] for r in winners.filter("_old is null or _new > _old").select("_part").distinct().collect()]
    if not changed:
        return None
    kept = _read(spark, base, {p: n for p, n in touched.items() if p in set(changed)}).withColumn("_part", part)
    merged = latest_version(kept.unionByName(newest.filter(F.col("_part").isin(changed))))
    merged.repartition("_part").sortWithinPartitions("_part", "id").write.mode("overwrite").partitionBy("_part").parquet(
        f"{base.rstrip('/')}/data/{number}"
    )
    for p in changed:
        folders.note(_folder(base, p, number))
    entries = spark.createDataFrame(sorted((index | dict.fromkeys(changed, number)).items()), _INDEX)
    V.publish(entries.coalesce(1), _index_base(base), number)
    _remove_unused(spark, base)
    return number


def _attempt() -> str:
    return uuid.uuid4().hex[:8]


def _remove_unused(spark: SparkSession, base: str) -> None:
    """Remove parts that neither the newest index nor the one before it names."""
    versions = V.complete_versions(spark, _index_base(base))
    used = {entry for v in versions[-2:] for entry in _index(spark, base, v).items()}
    for old in versions[:-2]:
        for part, written in set(_index(spark, base, old).items()) - used:
            folders.remove(spark, _folder(base, part, written))
    V.remove_before(spark, _index_base(base), versions[-2:][0])
