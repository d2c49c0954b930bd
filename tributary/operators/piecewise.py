"""Snapshot a source table piece by piece while it keeps changing.

The source needs no lock. Changes are published by the log capture all the time, also for rows
that the snapshot has yet to read. For each piece of ids the snapshot notes how far the topic
has come, reads the piece, and notes it again. A row whose key was published in between may be
older than that change, so it is left out: the change stands for it. All other rows follow as
snapshot reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks import versions as V
from tributary.sources.topics import read_log


def topic_ends(spark: SparkSession, log_dir: str, topic: str) -> dict[int, int]:
    """The last offset of each partition of a topic; few values."""
    if not V.path_exists(spark, log_dir):
        return {}
    ends = read_log(spark, log_dir).filter(F.col("topic") == topic).groupBy("partition").agg(F.max("offset"))
    return dict(map(tuple, ends.collect()))


def keys_published_since(spark: SparkSession, log_dir: str, topic: str, ends: dict[int, int]) -> DataFrame:
    """Ids of all records of a topic behind the given ends."""
    if not V.path_exists(spark, log_dir):
        return spark.createDataFrame([], "id long")
    known = [F.lit(v) for pair in ends.items() for v in pair]
    end = F.coalesce(F.element_at(F.create_map(*known), F.col("partition")), F.lit(-1)) if known else F.lit(-1)
    later = read_log(spark, log_dir).filter((F.col("topic") == topic) & (F.col("offset") > end))
    return later.select(F.get_json_object("key", "$.id").cast("long").alias("id")).distinct()


def snapshot_in_pieces(
    spark: SparkSession,
    read_piece: Callable[[int, int], DataFrame],
    publish: Callable[[DataFrame], None],
    first_id: int,
    last_id: int,
    ids_per_piece: int,
    log_dir: str,
    topic: str,
    work_dir: str,
) -> int:
    """Publish the rows with ids from ``first_id`` to ``last_id``; returns the pieces read now.

    ``read_piece(low, high)`` reads the rows with ``low <= id < high`` as they are at that moment,
    and ``publish`` writes rows to the topic. Finished pieces are noted in ``work_dir``: a run that
    was interrupted goes on with the next one. A piece published just before an interruption is
    read and published again, as it is then.
    """
    pieces = range(first_id, last_id + 1, ids_per_piece)
    done = V.latest_complete(spark, f"{work_dir}/finished") or 0
    for number, low in list(enumerate(pieces, start=1))[done:]:
        before = topic_ends(spark, log_dir, topic)
        rows = read_piece(low, min(low + ids_per_piece, last_id + 1))
        # Written at once: what is read later would belong to another moment.
        read = f"{work_dir}/read-{number}"
        rows.write.mode("overwrite").parquet(read)
        changed = keys_published_since(spark, log_dir, topic, before)
        publish(spark.read.schema(rows.schema).parquet(read).join(changed, "id", "left_anti"))
        V.publish(spark.range(1), f"{work_dir}/finished", number)
    return len(pieces) - done
