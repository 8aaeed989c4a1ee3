"""Strict JSON-object parsing with Spark's VARIANT type.

Spark's JSON readers accept a value followed by arbitrary trailing text, so a
line is parsed inside a two-element array ``[line, <end marker>]``: the parse
succeeds with exactly two elements, the marker last, only when the line holds
exactly one complete JSON value.  Field readers then check the JSON type of
each field before converting it, so a quoted number never becomes a number
and a number never becomes a string by accident.

Parsing is staged in separate projections (parse once, then pick each field
and its JSON type once, then convert), so the optimizer keeps one parse per
row instead of inlining it into every field expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A string that real payloads never contain, used to detect trailing text.
_END_MARKER = "\\u0001shelfrank-end"
_END_VALUE = "\u0001shelfrank-end"

# Strict JSON, with strings and numbers as long as a row can hold.  Nesting ends
# where a task's stack of the default size would overflow (seen at 1,500 levels).
_STRICT = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "1200",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# One leading byte-order mark is removed from a landed line.
_BOM = "﻿"


def strip_line(line: Column) -> Column:
    """Remove one leading byte-order mark and surrounding ASCII white space."""
    no_bom = F.when(F.startswith(line, F.lit(_BOM)), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    return F.regexp_replace(no_bom, r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$", "")


def with_object(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: the VARIANT of ``text`` when it is exactly one JSON object, else null.

    A key may repeat within an object; its last value counts.  Spark rejects
    such objects by default, so the session's setting is changed here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = df.withColumn("_wrapped", F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')), "variant", _STRICT))
    w = F.col("_wrapped")
    first = F.variant_get(w, "$[0]", "variant")
    ok = (
        F.try_variant_get(w, "$[1]", "string").eqNullSafe(F.lit(_END_VALUE))
        & F.try_variant_get(w, "$[2]", "variant").isNull()
        & F.startswith(F.ltrim(text), F.lit("{"))
    )
    return wrapped.withColumn(out, F.when(ok, first)).drop("_wrapped")


def kind_of(v: Column) -> Column:
    """The type of a JSON scalar, NESTED for objects and arrays, null for none.

    Describing a nested value would go through all its levels, which a task's
    stack may not stand.
    """
    nested = F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False)) | F.coalesce(
        F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False)
    )
    return F.when(nested, F.lit("NESTED")).otherwise(F.schema_of_variant(v))


def with_fields(df: DataFrame, obj: str, names: list[str], prefix: str = "_f_") -> DataFrame:
    """Add ``<prefix><name>`` (the field's VARIANT) and ``<prefix><name>_kind`` (its JSON type)."""
    picked = df.select("*", *[F.try_variant_get(F.col(obj), f"$.{n}", "variant").alias(f"{prefix}{n}") for n in names])
    return picked.select("*", *[kind_of(F.col(f"{prefix}{n}")).alias(f"{prefix}{n}_kind") for n in names])


def is_number_kind(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | F.startswith(kind, F.lit("DECIMAL"))


def as_string(v: Column, kind: Column) -> Column:
    """The value of a JSON string, null for any other type."""
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))


def as_number(v: Column, kind: Column) -> Column:
    """A JSON number as DOUBLE; null for strings, booleans, null and absence."""
    return F.when(is_number_kind(kind), F.try_variant_get(v, "$", "double"))


def as_integer(v: Column, kind: Column) -> Column:
    """A JSON integer that fits 64 bits; null for anything else."""
    return F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def is_true(v: Column, kind: Column) -> Column:
    """True only for the JSON literal ``true``; absent and null count as false."""
    return F.coalesce(F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean")), F.lit(False))


def scalar_text(v: Column, kind: Column, raw_json: Column, path: str) -> Column:
    """Text of a JSON string or number: a string as is, a bare integer in decimal.

    Other numbers are read from ``raw_json`` as text, so that ``12.0`` stays
    ``12.0``; like everywhere, the last value of a repeated key counts.
    """
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind == "BIGINT", F.try_variant_get(v, "$", "string"))
        .when(is_number_kind(kind), F.from_json(raw_json, f"{path} string", _STRICT)[path])
    )


def digits_id(v: Column, kind: Column, max_digits: int = 19) -> Column:
    """An integer id given as a JSON integer (fitting 64 bits) or a string of ASCII digits."""
    text = F.try_variant_get(v, "$", "string")
    from_string = F.when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))
    return F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint")).when(kind == "STRING", from_string)


def element_id(e: Column) -> Column:
    """``digits_id`` of an array element's ``id`` field (inside a higher-order function)."""
    v = F.try_variant_get(e, "$.id", "variant")
    return digits_id(v, kind_of(v))


def element_number(e: Column, name: str) -> Column:
    v = F.try_variant_get(e, f"$.{name}", "variant")
    return as_number(v, kind_of(v))
