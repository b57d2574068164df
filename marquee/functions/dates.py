"""Free-text release dates to ``date``, in four forms.

The leftmost, case-sensitive match of one alternation decides, and at one
position the earlier form wins:

1. ``<Month> dd, yyyy`` with a day from 10 to 39 -> that date
2. ``yyyy?mm?dd`` with any separator, month ``[01]d``, day ``[123]d`` -> that date
3. ``<Month> yyyy`` -> first of the month
4. ``yyyy`` -> 1 January

Impossible dates (``February 30, 1990``, month 13) and text with no match give
NULL. The whole alternation is evaluated once per group with
``regexp_extract``, so all groups come from the same leftmost match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, in calendar order.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_MONTH = "(" + "|".join(MONTHS) + ")"
# Groups: 1-3 form 1 (month, day, year); 4-6 form 2 (year, month, day);
# 7-8 form 3 (month, year); 9 form 4 (year).
DATE_PATTERN = (
    "(?dU)"
    + _MONTH + r"\s([123]\d),\s(\d{4})"
    + r"|(\d{4}).([01]\d).([123]\d)"
    + "|" + _MONTH + r"\s(\d{4})"
    + r"|(\d{4})"
)


def _month_number(name: Column) -> Column:
    months = F.expr("array(" + ", ".join(f"'{m}'" for m in MONTHS) + ")")
    return F.array_position(months, name)


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_release_date(text: Column) -> Column:
    """Date from flattened release-date text, or NULL."""
    g = {i: F.nullif(F.regexp_extract(text, DATE_PATTERN, i), F.lit("")) for i in range(1, 10)}
    one = F.lit("01")
    return (
        F.when(g[1].isNotNull(), _ymd(g[3], _month_number(g[1]), g[2]))
        .when(g[4].isNotNull(), _ymd(g[4], g[5], g[6]))
        .when(g[7].isNotNull(), _ymd(g[8], _month_number(g[7]), one))
        .when(g[9].isNotNull(), _ymd(g[9], one, one))
    )
