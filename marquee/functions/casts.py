"""Lenient and strict casts of text columns.

Lenient casts turn anything that is not a numeral of the target type into NULL
and never fail. Strict casts fail the job with a readable error: they pair a
validity test (:func:`is_integer_text`, :func:`is_number_text`,
:func:`is_date_text`) with ``raise_error``, so the check runs inside the
generated code and needs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def is_integer_text(text: Column) -> Column:
    """An optionally signed integer numeral with optional surrounding space."""
    return text.rlike(INTEGER_TEXT)


def is_number_text(text: Column) -> Column:
    """A decimal or exponent numeral such as ``12``, ``-3.5`` or ``1e-06``."""
    return text.rlike(NUMBER_TEXT)


def to_long_lenient(text: Column) -> Column:
    """Integer text to ``long``; anything else (or overflow) gives NULL."""
    return F.when(is_integer_text(text), _trimmed(text).try_cast("long"))


def to_double_lenient(text: Column) -> Column:
    """Numeric text to ``double``; anything else gives NULL (no NaN or inf)."""
    number = _trimmed(text).try_cast("double")
    return F.when(is_number_text(text) & (F.abs(number) < F.lit(float("inf"))), number)


def to_boolean_exact(text: Column, true_text: str = "True") -> Column:
    """True exactly when the text equals ``true_text``; NULL is false."""
    return text.eqNullSafe(F.lit(true_text))


def to_date_lenient(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text to ``date``; unreadable or impossible dates give NULL."""
    return F.try_to_date(text, fmt)


def is_date_text(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A valid date in ``fmt``."""
    return to_date_lenient(text, fmt).isNotNull()


def fail(message: str, column: Column) -> Column:
    """An expression that fails the job, naming the offending value."""
    return F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(column.cast("string"), F.lit("NULL"))))


def to_long_strict(text: Column, name: str, allow_null: bool = True) -> Column:
    """Integer text to ``long``; a non-integer value, or one too large, fails the job.

    With ``allow_null=False`` a NULL fails too, as an integer cast of a
    missing value does.
    """
    ok = to_long_lenient(text).isNotNull()
    if allow_null:
        ok = text.isNull() | ok
    return F.when(ok, to_long_lenient(text)).otherwise(fail(f"{name} is not an integer", text))


def to_double_strict(text: Column, name: str) -> Column:
    """Numeric text to ``double``; a non-NULL non-number fails the job."""
    ok = text.isNull() | to_double_lenient(text).isNotNull()
    return F.when(ok, to_double_lenient(text)).otherwise(fail(f"{name} is not a number", text))


def to_date_strict(text: Column, name: str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text to ``date``; a non-NULL value that is not a valid date fails."""
    ok = text.isNull() | is_date_text(text, fmt)
    return F.when(ok, to_date_lenient(text, fmt)).otherwise(fail(f"{name} is not a {fmt} date", text))


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """Unix seconds to the UTC wall-clock time as ``timestamp_ntz``.

    Pure arithmetic on a zone-less timestamp, so the session time zone does
    not matter.
    """
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
