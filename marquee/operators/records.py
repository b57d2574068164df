"""Operators on ragged records held as a ``rec map<string, variant>`` column.

Keys are matched exactly (case, spaces and Unicode matter). All operators are
per-record map expressions, so they run in one narrow stage with no shuffle;
only :func:`widen_records` and :func:`key_census` aggregate, and they
aggregate partially before shuffling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import variants


def _has(rec: Column, key: str) -> Column:
    return F.map_contains_key(rec, F.lit(key))


def key_presence(
    rec: Column,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Predicate over key presence; a key holding JSON null counts as present."""
    cond = F.lit(True)
    if any_of:
        anyc = _has(rec, any_of[0])
        for k in any_of[1:]:
            anyc = anyc | _has(rec, k)
        cond = cond & anyc
    for k in all_of:
        cond = cond & _has(rec, k)
    for k in none_of:
        cond = cond & ~_has(rec, k)
    return F.coalesce(cond, F.lit(False))


def filter_key_presence(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    rec: str = "rec",
) -> DataFrame:
    """Keep records having any of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    return records.filter(key_presence(F.col(rec), any_of, all_of, none_of))


def _in(keys: Sequence[str]):
    arr = F.array(*[F.lit(k) for k in keys])
    return lambda k, v: F.array_contains(arr, k)


def fold_keys_to_map(records: DataFrame, keys: Sequence[str], target: str, rec: str = "rec") -> DataFrame:
    """Move ``keys`` out of the record into ``target map<string, array<string>>``.

    Each present key maps to its value widened to an array of strings (JSON
    null gives a NULL value). A record with none of the keys gets NULL, never
    an empty map.
    """
    inside = _in(keys)
    folded = F.transform_values(F.map_filter(F.col(rec), inside), lambda k, v: variants.string_array(v))
    rest = F.map_filter(F.col(rec), lambda k, v: ~inside(k, v))
    return records.withColumn(target, F.when(F.size(folded) > 0, folded)).withColumn(rec, rest)


def _winner(rec: Column, ranked: Sequence[str]) -> Column:
    """The highest-ranked present key, or NULL when none is present."""
    return F.coalesce(*[F.when(_has(rec, k), F.lit(k)) for k in ranked])


def merge_key_aliases(records: DataFrame, rules: Mapping[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """Merge synonym keys into their targets.

    ``rules`` maps each target to its keys ranked highest first (the target's
    own key normally last). The target takes the value of its highest-ranked
    present key, a JSON null included, and the other keys disappear.
    """
    m = F.col(rec)
    all_keys = sorted({k for ranked in rules.values() for k in ranked} | set(rules))
    untouched = F.map_filter(m, lambda k, v: ~_in(all_keys)(k, v))
    entries = []
    for target, ranked in rules.items():
        win = _winner(m, ranked)
        entries.append(
            F.struct(F.lit(target).alias("key"), F.element_at(m, win).alias("value"), win.isNotNull().alias("present"))
        )
    present = F.filter(F.array(*entries), lambda e: e["present"])
    merged = F.map_from_entries(F.transform(present, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))))
    return records.withColumn(rec, F.map_concat(untouched, merged))


def alias_winners(
    records: DataFrame, rules: Mapping[str, Sequence[str]], order_col: str, rec: str = "rec"
) -> DataFrame:
    """Per record and target with a present key: the winning key and its value.

    Columns: ``order_col, target, source_key, value`` (compact JSON text, the
    text ``null`` for JSON null).
    """
    m = F.col(rec)
    entries = []
    for target, ranked in rules.items():
        win = _winner(m, ranked)
        entries.append(
            F.struct(
                F.lit(target).alias("target"),
                win.alias("source_key"),
                variants.compact_json(F.element_at(m, win)).alias("value"),
            )
        )
    rows = records.select(F.col(order_col), F.explode(F.array(*entries)).alias("e"))
    return rows.filter(F.col("e.source_key").isNotNull()).select(order_col, "e.target", "e.source_key", "e.value")


def extract_key(records: DataFrame, source_key: str, pattern: str, out: str, rec: str = "rec") -> DataFrame:
    """Add ``out``: the leftmost match of ``pattern`` in a string value, else NULL."""
    text = variants.string_value(F.element_at(F.col(rec), F.lit(source_key)))
    return records.withColumn(out, F.regexp_substr(text, F.lit(pattern)))


def value_of(key: str, rec: str = "rec") -> Column:
    """The variant under ``key`` (SQL NULL when absent)."""
    return F.element_at(F.col(rec), F.lit(key))


def key_census(records: DataFrame, rec: str = "rec") -> DataFrame:
    """Per distinct key: records having it, split by value kind.

    Columns: ``key, records, nulls, strings, lists, others``.
    """
    pairs = records.select(F.explode(F.col(rec)).alias("key", "v")).select(
        "key", variants.kind(F.col("v")).alias("kind")
    )
    return pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == variants.NULL).alias("nulls"),
        F.count_if(F.col("kind") == variants.STRING).alias("strings"),
        F.count_if(F.col("kind") == variants.ARRAY).alias("lists"),
        F.count_if(~F.col("kind").isin(variants.NULL, variants.STRING, variants.ARRAY)).alias("others"),
    )


def key_fill_counts(records: DataFrame, rec: str = "rec") -> DataFrame:
    """Per key: records where it is present and not JSON null (``key, non_null``)."""
    pairs = records.select(F.explode(F.col(rec)).alias("key", "v"))
    return pairs.filter(variants.has_value(F.col("v"))).groupBy("key").agg(F.count(F.lit(1)).alias("non_null"))


def _unique_names(keys: list[str]) -> list[str]:
    """Column names for keys; keys that clash ignoring case get a ``#n`` suffix."""
    seen: dict[str, int] = {}
    names = []
    for k in keys:
        low = k.lower()
        n = seen.get(low, 0)
        seen[low] = n + 1
        names.append(k if n == 0 else f"{k}#{n + 1}")
    return names


def widen_records(records: DataFrame, order_col: str, rec: str = "rec") -> DataFrame:
    """One column per distinct key, in order of first appearance.

    Each column holds the value's compact JSON text, so ``"x"`` and ``["x"]``
    stay apart; an absent key is NULL and JSON null is the text ``null``. The
    key list is schema-sized and is the only thing collected to the driver.
    Keys that clash ignoring case get a ``#n`` suffix so the table can be
    stored.
    """
    firsts = (
        records.select(F.col(order_col), F.posexplode(F.col(rec)).alias("pos", "key", "v"))
        .groupBy("key")
        .agg(F.min(F.struct(order_col, "pos")).alias("first"))
        .orderBy("first")
    )
    keys = [r["key"] for r in firsts.select("key").collect()]
    names = _unique_names(keys)
    cols = [variants.compact_json(F.element_at(F.col(rec), F.lit(k))).alias(n) for k, n in zip(keys, names)]
    return records.select(F.col(order_col), *cols)
