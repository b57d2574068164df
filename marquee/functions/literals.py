"""Values inside literals of dictionaries such as ``[{'id': 18, 'name': 'Drama'}]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_NUMBER = r"[-+]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][-+]?+\d++)?+"
_VALUE = rf"(?:{_TEXT}|{_NUMBER}|None|True|False)"
_ENTRY = rf"{_TEXT}\s*+:\s*+{_VALUE}"
_DICT = rf"\{{\s*+(?:{_ENTRY}\s*+(?:,\s*+{_ENTRY}\s*+)*+,?+)?+\s*+\}}"
_LIST = rf"(?s)^\s*+\[\s*+(?:{_DICT}\s*+(?:,\s*+{_DICT}\s*+)*+,?+)?+\s*+\]\s*+$"
_SINGLE = rf"(?s)^\s*+{_DICT}\s*+$"
#: Escapes with one fixed character each; a backslash before a line break joins the lines.
_ESCAPES = {"\\\\": "\\", "\\'": "'", '\\"': '"', "\\n": "\n", "\\t": "\t", "\\r": "\r", "\\\n": ""}


def unescaped(text: Column) -> Column:
    """The characters that a quoted text's content stands for; unknown escapes stay as written."""
    parts = F.regexp_extract_all(text, F.lit(r"(?s)(\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\.|[^\\]++)"), F.lit(1))

    def character(part: Column) -> Column:
        value = F.when(part.rlike(r"^\\[xu][0-9a-fA-F]"), F.decode(F.unhex(F.lpad(F.substring(part, 3, 4), 4, "0")), "UTF-16BE"))
        for written, meant in _ESCAPES.items():
            value = value.when(part == written, F.lit(meant))
        return value.otherwise(part)

    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(parts, character), "")).otherwise(text)


def _content(quoted: Column) -> Column:
    return unescaped(F.substring(quoted, F.lit(2), F.char_length(quoted) - 2))


def _entries(literal: Column) -> Column:
    entry = F.lit(rf"(?s)({_TEXT})\s*+:\s*+({_VALUE})")
    return F.arrays_zip(F.regexp_extract_all(literal, entry, F.lit(1)).alias("k"), F.regexp_extract_all(literal, entry, F.lit(2)).alias("v"))


def texts_of_key(literal: Column, key: str) -> Column:
    """The distinct texts under ``key`` in a list of dictionaries; none if the literal is no such list."""
    named = F.filter(_entries(literal), lambda e: (_content(e["k"]) == key) & e["v"].rlike("^['\"]"))
    found = F.transform(named, lambda e: _content(e["v"]))
    return F.when(literal.rlike(_LIST), F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def dictionaries(literal: Column, single: bool = False) -> Column:
    """Each dictionary of a list as a ``map<string, string>``; none if the literal is no such list.

    With ``single`` the literal is one dictionary without brackets. Quoted texts
    give their content, numbers stay as written and ``None`` is null. Of a
    repeated key the last value counts.
    """
    def value(written: Column) -> Column:
        return F.when(written.rlike("^['\"]"), _content(written)).when(written != "None", written)

    def as_map(one: Column) -> Column:
        pairs = F.transform(_entries(one), lambda e: F.struct(_content(e["k"]).alias("key"), value(e["v"]).alias("value")))
        last = F.filter(pairs, lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda q: q["key"] == p["key"]))
        return F.map_from_entries(last)

    found = F.transform(F.regexp_extract_all(literal, F.lit(rf"(?s)({_DICT})"), F.lit(1)), as_map)
    return F.when(literal.rlike(_SINGLE if single else _LIST), found).otherwise(F.array().cast("array<map<string,string>>"))
