"""Repair change events that were encoded in a known wrong way.

Three faults have only one reading: an event that is wrapped together with its schema, a
capture time written as text, and a row id written as text. Nothing else is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import envelope as E
from tributary.functions import json as J
from tributary.operators.decode import once_per_row


def digits_as_number(v: Column) -> Column:
    """The number that a JSON string of ASCII digits spells, if 64 bits hold it; else NULL."""
    text = J.string_member(v)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def unwrapped(v: Column) -> Column:
    """The ``payload`` of an object that has no ``before`` and no ``after`` of its own.

    Any other value, and a payload that isn't an object, stays as it is.
    """
    names = F.map_keys(J.members(v))
    payload = J.as_object(v, ["payload"])["payload"]
    bare = ~F.array_contains(names, "before") & ~F.array_contains(names, "after")
    return F.when(bare & J.members(payload).isNotNull(), payload).otherwise(v)


def _numbered(v: Column) -> Column:
    number = digits_as_number(v)
    return F.when(number.isNotNull(), number.cast("variant")).otherwise(v)


def _with_numeric_id(image: Column) -> Column:
    """A row image whose ``id``, if it is text of digits, is the number instead."""
    number = digits_as_number(J.as_object(image, ["id"])["id"])
    renewed = F.transform_values(J.members(image), lambda name, v: F.when(name == "id", number.cast("variant")).otherwise(v))
    return F.when(number.isNotNull(), F.to_variant_object(renewed)).otherwise(image)


def repair_envelopes(decoded: DataFrame) -> DataFrame:
    """Decoded records with these faults mended, judged anew.

    Takes and returns the columns of :func:`tributary.operators.decode.decode_envelopes`; the
    record's own text stays. Only the image that gives the row is changed.
    """
    others = [c for c in decoded.columns if c not in ("_v", "_env", "_src", "reject_reason")]
    opened = once_per_row(decoded.select(*others, F.col("_v").alias("_wrapped")), unwrapped(F.col("_wrapped")), "_v")
    read = once_per_row(opened.drop("_wrapped"), J.as_object(F.col("_v"), E.ENVELOPE_FIELDS), "_read")
    before, after = F.col("_read.before"), F.col("_read.after")
    from_after = J.members(after).isNotNull()
    mended = F.struct(
        F.when(from_after, before).otherwise(_with_numeric_id(before)).alias("before"),
        _with_numeric_id(after).alias("after"),
        F.col("_read.source").alias("source"),
        F.col("_read.op").alias("op"),
        _numbered(F.col("_read.ts_ms")).alias("ts_ms"),
    )
    env = once_per_row(read, F.when(F.col("_read").isNotNull(), mended), "_env").drop("_read")
    sourced = env.withColumn("_src", J.as_object(F.col("_env.source"), E.SOURCE_FIELDS))
    reason = E.reject_reason(F.col("value"), F.col("_v"), F.col("_env"), F.col("_src"))
    return once_per_row(sourced, reason, "reject_reason")
