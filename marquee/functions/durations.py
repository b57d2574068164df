"""Free-text running times to minutes.

The leftmost, case-sensitive match of ``(\\d+)\\s*ho?u?r?s?\\s*(\\d*)|(\\d+)\\s*m``
gives hours (group 1), minutes (group 2) and plain minutes (group 3). A group
that is missing or empty counts 0; the result is group 3 when it is not 0, else
60 x hours + minutes. Text with no match gives 0; absent text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source job's running-time pattern, as written there.
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
_DURATION_JAVA = "(?U)" + DURATION

# Patterns that measure how many texts look like plain minutes.
STRICT_MINUTES = r"^\d*\s*minutes$"
LOOSE_MINUTES = r"^\d*\s*m"


def duration_groups(text: Column) -> tuple[Column, Column, Column]:
    """Hours, minutes and plain minutes as text; NULL when they took no part."""
    return tuple(
        F.nullif(F.regexp_extract(text, _DURATION_JAVA, i), F.lit("")) for i in (1, 2, 3)
    )


def parse_minutes(text: Column) -> Column:
    """Minutes as a double; 0 for unreadable text, NULL for absent text."""
    hours, minutes, plain = (F.coalesce(g.try_cast("double"), F.lit(0.0)) for g in duration_groups(text))
    value = F.when(plain != 0, plain).otherwise(hours * 60 + minutes)
    return F.when(text.isNotNull(), value)


def looks_strict_minutes(text: Column) -> Column:
    """Whole text is optional digits, optional space and ``minutes`` (any case)."""
    return text.rlike("(?idU)" + STRICT_MINUTES)


def looks_loose_minutes(text: Column) -> Column:
    """Text starts with optional digits, optional space and ``m`` (any case)."""
    return text.rlike("(?idU)" + LOOSE_MINUTES)
