"""Type-guarded JSON helpers over Spark's Variant type.

Change events are schemaless JSON, so every member must be checked for its
JSON type before it is used: a key of ``"7"`` (a string) is not the number
7, and an ``after`` of ``null`` or ``"text"`` is not a row image. Spark's
``try_variant_get`` coerces between types, so each helper here first tests
the Variant's own type and only then extracts.

All helpers are built-in expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant type names that a JSON integer literal parses to.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Variant type names of JSON numbers that are not integer literals.
FRACTION_TYPES = ("DOUBLE", "FLOAT")

# Characters that canonical JSON writes as Unicode escapes, in the form
# used by encoders that make JSON safe to embed in HTML.
HTML_ESCAPES = [("&", "\\u0026"), ("<", "\\u003c"), (">", "\\u003e")]


def parse(value: Column | str) -> Column:
    """Parse JSON text to a Variant; SQL NULL when the text is not valid JSON.

    A JSON ``null`` gives a non-NULL Variant holding null.
    """
    return F.try_parse_json(value)


def keep_last_of_repeated(spark: SparkSession) -> None:
    """Let the session's JSON parser accept objects that repeat a member; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def sealed_text(value: Column) -> Column:
    """JSON text put into an array in front of its own hash.

    Spark's parser stops after the first JSON value and ignores what follows. In the
    array, any text after the value makes it invalid or moves the hash.
    """
    return F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))


def unsealed(value: Column, sealed: Column) -> Column:
    """The Variant of ``value`` from its parsed :func:`sealed_text`; SQL NULL
    unless the whole text is one JSON value."""
    in_place = F.try_variant_get(sealed, "$[1]", "long") == F.xxhash64(value)
    return F.when(in_place & F.variant_get(sealed, "$[2]", "variant").isNull(), F.variant_get(sealed, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """The JSON type of a Variant: 'OBJECT<...>', 'ARRAY<...>', 'STRING',
    'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN' or 'VOID' (JSON null)."""
    return F.schema_of_variant(v)


def is_missing(v: Column) -> Column:
    """True when a member is absent or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_object(v: Column, fields: list[str]) -> Column:
    """The named members of a JSON object as a struct of Variants.

    NULL unless ``v`` is a JSON object, so it doubles as the object test.
    An empty object gives a struct of NULL members, which is not NULL.
    """
    members = ",".join(f"`{name}`:variant" for name in fields)
    return F.try_variant_get(v, "$", f"struct<{members}>")


def string_member(v: Column) -> Column:
    """The text of a JSON string, NULL for any other JSON type."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def integer_member(v: Column) -> Column:
    """The value of a JSON integer literal within 64 bits, else NULL.

    ``1.0`` and ``1e3`` are not integer literals.
    """
    return F.when(json_type(v).isin(*INTEGER_TYPES), F.variant_get(v, "$", "long"))


def is_integer_or_missing(v: Column) -> Column:
    return is_missing(v) | json_type(v).isin(*INTEGER_TYPES)


def is_string_or_missing(v: Column) -> Column:
    return is_missing(v) | (json_type(v) == "STRING")


def number_as_long(v: Column) -> Column:
    """A JSON number truncated toward zero to a 64-bit integer.

    ``7.9`` gives 7 and ``12.0`` gives 12. Strings, booleans, null and
    numbers outside the 64-bit range give NULL.
    """
    t = json_type(v)
    numeric = t.isin(*INTEGER_TYPES, *FRACTION_TYPES) | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "long"))


# JSON text in pieces: a string, a number, or what stands between them.
_PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++'
# How Spark prints numbers that are stored as doubles, where that isn't their plain form.
_DOUBLE = r"^-?[0-9][0-9.]*(\.0|E-?[0-9]+)$"
_SOME_DOUBLE = r"[0-9](\.0[,}\]]|\.0$|E-?[0-9])"


def _plain_number(text: Column) -> Column:
    """A printed double as decimals print: ``100.0`` gives 100 and ``1.0E-7`` gives 0.0000001.

    Numbers that no decimal holds keep their exponent.
    """
    number = text.try_cast("double")

    def exact(precision: str) -> Column:
        value = text.try_cast(precision)
        return F.when(value.cast("double") == number, value.cast("string"))

    plain = F.coalesce(exact("decimal(38,0)"), exact("decimal(38,37)"), exact("decimal(38,18)"))
    return F.coalesce(F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain), text)


def canonical_json(v: Column) -> Column:
    """Compact JSON text of a Variant with object keys sorted at every depth.

    Nulls are kept, and equal numbers give equal text at every depth, whether they were written
    as 100, 1e2 or 100.0. ``&``, ``<`` and ``>`` are written as Unicode escapes; they can only
    occur inside JSON strings, so replacing them in the text is exact.
    """
    text = F.to_json(v)
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    plain = F.array_join(F.transform(pieces, lambda p: F.when(p.rlike(_DOUBLE), _plain_number(p)).otherwise(p)), "")
    # Only numbers with an exponent are doubles, so few texts are taken to pieces.
    text = F.when(text.rlike(_SOME_DOUBLE), plain).otherwise(text)
    for char, escape in HTML_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def string_field(json_text: Column | str, field: str) -> Column:
    """A top-level string member of JSON text, '' when absent, null or not a string."""
    v = parse(json_text)
    return F.coalesce(string_member(F.variant_get(v, f"$.{field}", "variant")), F.lit(""))


def members(v: Column) -> Column:
    """The top-level members of a JSON object as ``map<string, variant>``;
    NULL unless ``v`` is an object. Nested values stay Variants."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_number(v: Column) -> Column:
    """True when a Variant holds a JSON number of any kind."""
    t = json_type(v)
    return t.isin(*INTEGER_TYPES, *FRACTION_TYPES) | t.startswith("DECIMAL")


def same_value(a: Column, b: Column) -> Column:
    """JSON equality of two members, never NULL.

    Absent and JSON null are equal. Numbers compare by value, so ``2.50``,
    ``2.5`` and ``25e-1`` are equal: exactly as decimals when both fit
    ``decimal(38,18)``, else as doubles. Other values compare by their
    canonical text, which sorts object keys.
    """
    a_missing, b_missing = is_missing(a), is_missing(b)
    exact = F.try_variant_get(a, "$", "decimal(38,18)") == F.try_variant_get(b, "$", "decimal(38,18)")
    approx = F.try_variant_get(a, "$", "double") == F.try_variant_get(b, "$", "double")
    numbers = is_number(a) & is_number(b)
    return (
        F.when(a_missing | b_missing, a_missing & b_missing)
        .when(numbers, F.coalesce(exact, approx, F.lit(False)))
        .otherwise(F.coalesce(F.to_json(a) == F.to_json(b), F.lit(False)))
    )
