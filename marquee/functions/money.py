"""Free-text money amounts to numbers, with native regular expressions only.

The value rules follow the source job's parser, quirks included:

1. Collapse a dollar range to its upper end, greedily: the span from the first
   ``$`` to the last dash not followed by a lowercase letter becomes ``$``.
2. For budgets only, delete citation markers such as ``[3]``.
3. Take the leftmost match, ignoring case, of the word form (``$21.4 million``)
   or the grouped form (``$12,345,678``); at one position the word form wins.
4. Word form: the number times 10^6 or 10^9, scaled exactly in decimal.
   Grouped form: digits with commas and spaces dropped and dots kept, so a
   second dot makes it unreadable (NULL). Anything else is NULL.

Patterns run on the JVM's regex engine. ``(?U)`` makes ``\\s`` and ``\\d``
Unicode-aware, as in Python's ``re`` on text, so a no-break space counts as a
space; ``(?d)`` makes ``.`` stop only at ``\\n``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source parser's patterns, as written there.
RANGE = r"\$.*[-—–](?![a-z])"
CITATION = r"\[\d+\]s*"
WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"

_RANGE_JAVA = "(?dU)" + RANGE
_CITATION_JAVA = "(?U)" + CITATION
# One alternation with capture groups: 1 = word match, 2 = its number,
# 3 = its unit letter, 4 = grouped match.
_EXTRACT_JAVA = (
    r"(?iU)(\$\s*(\d+\.?\d*)\s*([mb])illi?on)|(\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion))"
)


def collapse_ranges(text: Column) -> Column:
    """Replace each greedy ``$ ... -`` range span with a single ``$``."""
    return F.regexp_replace(text, _RANGE_JAVA, r"\$")


def strip_citations(text: Column) -> Column:
    """Delete ``[digits]`` markers and any run of ``s`` right after them."""
    return F.regexp_replace(text, _CITATION_JAVA, "")


def matches_word(text: Column) -> Column:
    """The word form occurs somewhere in the text, ignoring case."""
    return text.rlike("(?iU)" + WORD)


def matches_grouped(text: Column) -> Column:
    """The grouped form occurs somewhere in the text, ignoring case."""
    return text.rlike("(?iU)" + GROUPED)


def parse_amount(text: Column) -> Column:
    """Dollars from prepared text (ranges collapsed, citations stripped).

    Returns a double; NULL when neither form matches or the number is unreadable.
    """
    empty = F.lit("")
    word, number, unit, grouped = (F.nullif(F.regexp_extract(text, _EXTRACT_JAVA, i), empty) for i in (1, 2, 3, 4))
    scale = F.when(F.lower(unit) == "m", F.lit(Decimal(10**6))).otherwise(F.lit(Decimal(10**9)))
    word_value = (number.try_cast("decimal(30,9)") * scale).cast("double")
    grouped_value = F.regexp_replace(grouped, r"(?U)[\$\s,]", "").try_cast("double")
    return F.when(word.isNotNull(), word_value).otherwise(grouped_value)


def box_office_text(text: Column) -> Column:
    """Box office text ready for :func:`parse_amount`."""
    return collapse_ranges(text)


def budget_text(text: Column) -> Column:
    """Budget text ready for :func:`parse_amount`: ranges, then citations."""
    return strip_citations(collapse_ranges(text))


def parse_box_office(text: Column) -> Column:
    """Box office dollars from flattened text."""
    return parse_amount(box_office_text(text))


def parse_budget(text: Column) -> Column:
    """Budget dollars from flattened text."""
    return parse_amount(budget_text(text))
