"""Find changes that are missing from a change stream.

Every change carries the row as it was before. If that isn't what the preceding change of the
same row left, at least one change between the two never arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import envelope as E
from tributary.functions import json as J
from tributary.operators import ordered
from tributary.operators.decode import accepted, add_change_fields, decode_envelopes

ROW = ["source_db", "source_table", "id"]
# Place of a change in the source's log, in the order in which changes happened.
LOG_PLACE = ["commit_ms", "file", "pos", "row"]
RECORD = ["topic", "partition", "offset"]
NO_ROW = ""
MINUTE_MS = 60_000


def image_digest(image: Column) -> Column:
    """A digest of a row image that is equal for equal rows; '' when there is no row.

    Numbers count by value, and a member that is null counts as absent.
    """
    present = F.map_filter(J.members(image), lambda _, member: ~J.is_missing(member))
    return F.coalesce(F.md5(J.canonical_json(present)), F.lit(NO_ROW))


def logged_changes(records: DataFrame) -> DataFrame:
    """Each logged change once: its row, log place, record, operation, and digests of the row
    ``_before`` and after it (``_left``).

    Records without a numeric row id or a full log place are left out. Of several records of
    one change the first by topic, partition and offset stands for it.
    """
    decoded = add_change_fields(accepted(decode_envelopes(records)))
    source = J.as_object(F.col("_env.source"), ["db", "table", "file", "ts_ms", "pos", "row"])
    env = F.col("_env")
    placed = decoded.select("*", source.alias("_log")).select(
        J.string_member(F.col("_log.db")).alias("source_db"),
        J.string_member(F.col("_log.table")).alias("source_table"),
        J.number_as_long(F.col("_image_id")).alias("id"),
        J.integer_member(F.col("_log.ts_ms")).alias("commit_ms"),
        J.string_member(F.col("_log.file")).alias("file"),
        J.integer_member(F.col("_log.pos")).alias("pos"),
        J.integer_member(F.col("_log.row")).alias("row"),
        *RECORD,
        "op",
        image_digest(F.when(E.op_code(env["op"]) == "r", env["after"]).otherwise(env["before"])).alias("_before"),
        image_digest(F.when(E.op_code(env["op"]) != "d", env["after"])).alias("_left"),
    )
    change = [*ROW, *LOG_PLACE]
    first = F.min(F.struct(*RECORD, "op", "_before", "_left")).alias("_first")
    return placed.dropna(subset=change).groupBy(*change).agg(first).select(*change, "_first.*")


def lost_changes(records: DataFrame) -> DataFrame:
    """Changes whose row before isn't what the preceding change of the row left.

    The lost changes happened between ``lost_after_ms`` (null if no change precedes) and
    ``lost_before_ms``. A row's first change follows no row, unless a snapshot read it. The
    order per row is taken in buckets of a minute, so a row that changes all the time is
    spread over many tasks.
    """
    changes = logged_changes(records).withColumn("_state", F.struct("_left", "commit_ms"))
    stepped = ordered.previous_value(
        changes,
        ROW,
        [F.col(c) for c in LOG_PLACE],
        F.floor(F.col("commit_ms") / MINUTE_MS),
        value="_state",
        last_in_bucket=F.max_by("_state", F.struct(*LOG_PLACE)),
        name="_previous",
    )
    first = F.col("_previous").isNull()
    unexpected = F.col("_before") != F.coalesce("_previous._left", F.lit(NO_ROW))
    return stepped.filter(unexpected & ~(first & (F.col("op") == "r"))).select(
        *ROW,
        "op",
        *RECORD,
        F.col("_previous.commit_ms").alias("lost_after_ms"),
        F.col("commit_ms").alias("lost_before_ms"),
    )
