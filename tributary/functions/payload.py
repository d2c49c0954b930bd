"""Read the JSON payload of change rows back as typed source columns.

The payload (``data``) is schema-on-read: rows written before a source
column existed simply lack that member. Each member is read only when its
JSON type fits the target type; absent or mistyped members give NULL.
Plain ``from_json`` can't do that, because it turns a number into text for a
string column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import json as J


def typed_member(member: Column, data_type: T.DataType) -> Column:
    """One payload member (a Variant) as ``data_type``, NULL if mistyped.

    Timestamps are ISO-8601 UTC strings; decimals and integers come from
    JSON numbers.
    """
    t = J.json_type(member)
    numeric = t.isin(*J.INTEGER_TYPES, *J.FRACTION_TYPES) | t.startswith("DECIMAL")
    if isinstance(data_type, T.StringType):
        return J.string_member(member)
    if isinstance(data_type, T.TimestampType):
        return J.string_member(member).try_cast("timestamp")
    if isinstance(data_type, (T.DecimalType, T.DoubleType, T.FloatType)):
        return F.when(numeric, F.try_variant_get(member, "$", data_type.simpleString()))
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(t.isin(*J.INTEGER_TYPES), F.try_variant_get(member, "$", data_type.simpleString()))
    if isinstance(data_type, T.BooleanType):
        return F.when(t == "BOOLEAN", F.variant_get(member, "$", "boolean"))
    raise TypeError(f"no typed read for {data_type.simpleString()}")


def typed_columns(payload: Column, schema: T.StructType, skip: tuple[str, ...] = ("id",)) -> list[Column]:
    """Typed columns for every field of ``schema`` from a parsed payload.

    ``payload`` is the struct of Variants returned by
    :func:`tributary.functions.json.as_object` over the schema's fields.
    """
    return [
        typed_member(payload[f.name], f.dataType).alias(f.name)
        for f in schema.fields
        if f.name not in skip
    ]


def concat_text(*parts: Column) -> Column:
    """Concatenate text as SQL ``CONCAT`` does: any NULL part gives NULL.

    Unlike ``concat_ws``, NULL parts are not skipped. Pass literals as
    ``F.lit(...)``.
    """
    return F.concat(*parts)


def round_half_away(value: Column, scale: int, precision: int = 8) -> Column:
    """Round to ``scale`` decimals, half away from zero, stored as
    ``decimal(precision, scale)``. Spark's ``round`` on decimals is exact
    and rounds half away from zero."""
    return F.round(value, scale).cast(T.DecimalType(precision, scale))
