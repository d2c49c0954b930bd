"""Column expressions that turn a parsed change envelope into change-row fields.

The envelope is ``{"before":…, "after":…, "source":{…}, "op":…, "ts_ms":…}``.
Each function takes Variant columns produced by
:func:`tributary.operators.decode.decode_envelopes` and returns one field
of the change row. Together they are the whole per-record transform; they
compose into a single narrow projection with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions import json as J

ENVELOPE_FIELDS = ["before", "after", "source", "op", "ts_ms"]
SOURCE_FIELDS = ["db", "table", "ts_ms"]

# Rejection reasons, in the order they are tested.
REJECT_REASONS = [
    "null",
    "empty",
    "invalid_json",
    "not_object",
    "bad_op",
    "bad_ts_ms",
    "bad_source",
]


def reject_reason(value: Column, v: Column, env: Column, source: Column) -> Column:
    """Why a record cannot be decoded, or NULL when it is accepted.

    ``value`` is the record text, ``v`` its parsed Variant, ``env`` the
    envelope members (NULL unless the value is an object) and ``source``
    the source members (NULL unless ``source`` is an object). A value that
    is JSON null is accepted; every member is then absent. Unknown members
    and any content of ``before`` and ``after`` are allowed.
    """
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value == "", F.lit("empty"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(env.isNull() & ~F.is_variant_null(v), F.lit("not_object"))
        .when(env.isNull(), F.lit(None))
        .when(~J.is_string_or_missing(env["op"]), F.lit("bad_op"))
        .when(~J.is_integer_or_missing(env["ts_ms"]), F.lit("bad_ts_ms"))
        .when(~J.is_missing(env["source"]) & source.isNull(), F.lit("bad_source"))
    )


def image_side(after_obj: Column, before_obj: Column) -> Column:
    """'after' when the after image is an object (an empty one counts),
    else 'before' when that is an object, else 'none'.

    The operation code is not consulted: a delete that carries an after
    object uses it.
    """
    return (
        F.when(after_obj.isNotNull(), F.lit("after"))
        .when(before_obj.isNotNull(), F.lit("before"))
        .otherwise(F.lit("none"))
    )


def choose(side: Column, after: Column, before: Column) -> Column:
    """Pick the after or before variant of a value by ``side``."""
    return F.when(side == "after", after).when(side == "before", before)


def row_key(image_id: Column) -> Column:
    """The row key: the image's ``id`` when it is a JSON number, truncated
    toward zero; 0 for strings, booleans, null, absence or no image."""
    return F.coalesce(J.number_as_long(image_id), F.lit(0).cast("bigint"))


def row_json(image: Column) -> Column:
    """Canonical JSON text of the row image, '' when there is none."""
    return F.coalesce(J.canonical_json(image), F.lit(""))


def op_code(op: Column) -> Column:
    """The operation code as given, '' when null or absent. Codes are not
    validated: 'U' or 't' pass through."""
    return F.coalesce(J.string_member(op), F.lit(""))


def delete_flag(op_text: Column) -> Column:
    """1 exactly when the operation code is 'd'."""
    return F.when(op_text == "d", F.lit(1)).otherwise(F.lit(0))


def version_stamp(ts_ms: Column) -> Column:
    """Version time: the integer ``ts_ms`` when positive, else 0."""
    value = J.integer_member(ts_ms)
    return F.when(value > 0, value).otherwise(F.lit(0).cast("bigint"))


def source_text(member: Column) -> Column:
    """A source member when it is a JSON string, kept exactly; else ''."""
    return F.coalesce(J.string_member(member), F.lit(""))


def ingestion_time(clock: Column | None = None) -> Column:
    """Insert time truncated to whole seconds; the write time by default."""
    return F.date_trunc("second", clock if clock is not None else F.current_timestamp())
