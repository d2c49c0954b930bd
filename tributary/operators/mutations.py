"""Set-based table changes: insert, update and delete, each with its events.

The source database applies these one row at a time. Here each is one
Spark plan over the whole table that returns the new table version and the
change events it implies, so the events can be encoded and published like
captured ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators import ordered
from tributary.operators.capture import change_events, row_image

# Width of the id blocks used to number inserted rows in parallel.
ID_BLOCK = 1 << 16


@dataclass(frozen=True)
class Mutation:
    """A table version and the events that lead to it from the previous one."""

    table: DataFrame
    events: DataFrame


def insert_rows(
    table: DataFrame,
    rows: DataFrame,
    order_by: str,
    next_id: int,
    now: dt.datetime,
    topic: str,
    ts_ms: int,
) -> Mutation:
    """Append ``rows`` with auto-increment ids and default timestamps.

    Ids are ``next_id``, ``next_id + 1``, … in ``order_by`` order. Ids are
    never reused after a delete, so the caller passes ``next_id`` rather
    than deriving it from the current maximum. Numbering ranks rows within
    blocks of ``order_by`` and adds the sizes of earlier blocks, so no
    single task sees every row. Each inserted row gives a create event.
    """
    stamped = rows.withColumn("_one", F.lit(1))
    numbered = ordered.sequence_numbers(
        stamped, ["_one"], [F.col(order_by)], F.floor(F.col(order_by) / ID_BLOCK), "_seq"
    ).drop("_one")
    ts = F.lit(now).cast("timestamp")
    columns = [c for c in table.columns]
    inserted = numbered.select(
        *[
            (F.lit(next_id) + F.col("_seq") - 1).cast("long").alias("id")
            if c == "id"
            else ts.alias(c)
            if c in ("created_at", "updated_at")
            else F.col(c)
            for c in columns
        ]
    )
    events = change_events(inserted, "c", None, row_image(inserted), F.col("id"), topic, ts_ms)
    return Mutation(table.unionByName(inserted), events)


def update_rows(
    table: DataFrame,
    assignments: dict[str, tuple[Column, Column]],
    now: dt.datetime,
    topic: str,
    ts_ms: int,
    touched_column: str = "updated_at",
) -> Mutation:
    """Apply ``{column: (condition, new_value)}`` to every row.

    A row that any assignment changes also gets ``touched_column = now``;
    an assignment that leaves the value as it was changes nothing and
    emits no event. The table and its events are one narrow pass each, without a shuffle.
    """
    new_values = {c: F.when(cond, value).otherwise(F.col(c)) for c, (cond, value) in assignments.items()}
    changed = F.lit(False)
    for c, expr in new_values.items():
        changed = changed | ~expr.eqNullSafe(F.col(c))
    new_row = [
        new_values[c].alias(c)
        if c in new_values
        else F.when(changed, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c)
        if c == touched_column
        else F.col(c)
        for c in table.columns
    ]
    pairs = table.filter(changed).select(F.struct(*table.columns).alias("old"), F.struct(*new_row).alias("new"))
    images = row_image(table, "old"), row_image(table, "new")
    return Mutation(table.select(*new_row), change_events(pairs, "u", *images, F.col("old.id"), topic, ts_ms))


@dataclass(frozen=True)
class Deletion:
    table: DataFrame
    events: DataFrame
    deleted: DataFrame


def delete_rows(table: DataFrame, keys: Column, guard: Column, topic: str, ts_ms: int) -> Deletion:
    """Delete rows matching ``keys`` that also pass ``guard``.

    Returns the survivors, one delete event per deleted row, and the
    deleted rows themselves; ``deleted.count()`` is the reported row count.
    """
    hit = keys & guard
    survivors = table.filter(~hit)
    deleted = table.filter(hit)
    events = change_events(deleted, "d", row_image(table), None, F.col("id"), topic, ts_ms)
    return Deletion(survivors, events, deleted)


def check_constraints(table: DataFrame, table_name: str, rules: "ConstraintRules") -> DataFrame:
    """Rows that break the table's rules: (table_name, id, rule), one row per
    broken rule. Every row of a duplicate group is listed. The rules on single
    rows are tested in one pass; a unique column takes a pass and a shuffle.

    Lengths count characters, not bytes. Uniqueness may use a collation
    (for example case-, accent- and trailing-blank-insensitive), in which
    case values equal under it count as duplicates. Duplicate detection is
    a hash aggregate on the (collated) value followed by a semi join back
    to the table, so it never gathers a group in one task.
    """
    broken = {f"{c}_not_null": F.col(c).isNull() for c in rules.not_null}
    broken |= {f"{c}_length": F.char_length(c) > limit for c, limit in rules.max_length.items()}
    broken |= {f"{c}_range": (F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high)) for c, (low, high) in rules.ranges.items()}
    names = F.array(*[F.when(test, F.lit(rule)) for rule, test in broken.items()]).cast("array<string>")
    out = table.select("id", F.explode(F.array_compact(names)).alias("rule"))
    for c, collation in rules.unique.items():
        value = F.col(c) if collation is None else F.collate(F.col(c), collation)
        keyed = table.filter(F.col(c).isNotNull()).select("id", value.alias("_value"))
        dupes = keyed.groupBy("_value").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_value")
        out = out.unionByName(keyed.join(dupes, "_value", "left_semi").select("id", F.lit(f"{c}_unique").alias("rule")))
    return out.select(F.lit(table_name).alias("table_name"), "id", "rule").distinct()


@dataclass(frozen=True)
class ConstraintRules:
    """A table's declared rules: not-null columns, maximum character
    lengths, allowed ranges and unique columns (with an optional collation)."""

    not_null: tuple[str, ...] = ()
    max_length: dict | None = None
    ranges: dict | None = None
    unique: dict | None = None

    def __post_init__(self):
        for name in ("max_length", "ranges", "unique"):
            if getattr(self, name) is None:
                object.__setattr__(self, name, {})
