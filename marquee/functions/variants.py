"""Expressions over ``variant`` values parsed from ragged JSON records.

A scraped record is held as ``map<string, variant>``: the map keeps absent keys
apart from keys holding JSON ``null`` (a present key with a variant null), and
the variant keeps a string apart from a list of strings. These helpers read
such values without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = "string"
ARRAY = "array"
OBJECT = "object"
BOOLEAN = "boolean"
NUMBER = "number"
NULL = "null"


def kind(v: Column) -> Column:
    """JSON kind of a variant: string, array, object, boolean, number or null.

    ``null`` means JSON null; an absent value (SQL NULL) gives SQL NULL.
    """
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit(NULL))
        .when(schema == "STRING", F.lit(STRING))
        .when(schema.startswith("ARRAY"), F.lit(ARRAY))
        .when(schema.startswith("OBJECT"), F.lit(OBJECT))
        .when(schema == "BOOLEAN", F.lit(BOOLEAN))
        .otherwise(F.lit(NUMBER))
    )


def has_value(v: Column) -> Column:
    """True when the value is present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def compact_json(v: Column) -> Column:
    """Compact JSON text of a variant (no spaces, non-ASCII kept as is).

    JSON null gives the text ``null``; an absent value gives SQL NULL. The text
    is written anew from the value: object keys come sorted, and numbers in
    their shortest form (``1.50`` as ``1.5``).
    """
    return F.to_json(v)


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def text_or_json(v: Column) -> Column:
    """A string's own text, any other value's compact JSON text."""
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        _is_string(v), F.variant_get(v, "$", "string")
    ).otherwise(F.to_json(v))


def _elements(v: Column) -> Column:
    """Elements of a list value as text; strings as themselves, others as JSON."""
    return F.transform(F.try_variant_get(v, "$", "array<variant>"), text_or_json)


def string_array(v: Column) -> Column:
    """Widen a string-or-list value to ``array<string>``.

    A string becomes a one-element array, a list keeps its elements in order
    (non-strings as compact JSON text). JSON null or absent gives NULL; any
    other scalar becomes a one-element array of its JSON text.
    """
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("array<string>"))
        .when(schema == "STRING", F.array(F.variant_get(v, "$", "string")))
        .when(schema.startswith("ARRAY"), _elements(v))
        .otherwise(F.array(F.to_json(v)))
    )


def flatten_text(v: Column, sep: str = "") -> Column:
    """One text per value: a string itself, a list's elements joined by ``sep``.

    Non-string elements and non-list scalars appear as compact JSON text.
    JSON null or absent gives NULL.
    """
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(schema == "STRING", F.variant_get(v, "$", "string"))
        .when(schema.startswith("ARRAY"), F.array_join(_elements(v), sep))
        .otherwise(F.to_json(v))
    )


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(_is_string(v), F.variant_get(v, "$", "string"))
