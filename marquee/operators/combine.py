"""Joins, grouped counts and pivots.

Joins are plain equi-joins: Spark's planner and adaptive execution choose
broadcast or sort-merge from runtime sizes, and split skewed partitions, so no
side is broadcast on a guess. Counting is always a partial (map-side)
aggregate followed by one shuffle on the group key, so a hot key is reduced in
every task before it moves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.grouping import discard, stored
from marquee.operators.columns import prefix_columns
from marquee.operators.pair_counts import PAIRS, counted_pairs, dealt_entries

#: Pairs and members, about, that one task counts, and parts of all members that go to their tasks in one turn.
PAIRS_PER_CELL, ENTRIES_PER_CELL, PARTS_PER_TURN = 100_000_000, 20_000_000, 4


def join_inner_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
) -> DataFrame:
    """Inner equi-join; non-key columns present on both sides get suffixes.

    NULL keys never match unless ``null_safe``. A key repeated on either side
    gives one row per combination. Key columns appear once.
    """
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsuf, rsuf = suffixes
    lft = left.withColumnsRenamed({c: c + lsuf for c in clash})
    rgt = right.withColumnsRenamed({c: c + rsuf for c in clash})
    if null_safe:
        rk = {k: f"__rk_{k}" for k in on}
        rgt = rgt.withColumnsRenamed(rk)
        cond = [lft[k].eqNullSafe(rgt[rk[k]]) for k in on]
        return lft.join(rgt, cond, "inner").drop(*rk.values())
    return lft.join(rgt, list(on), "inner")


def join_left_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi-join to a keyed table; the right key column is not emitted."""
    return left.join(right, left[left_key] == right[right_key], "left").drop(right[right_key])


def group_count(df: DataFrame, keys: Sequence[str], counted: str, out: str = "count") -> DataFrame:
    """Non-NULL ``counted`` values per key combination; rows with a NULL key are dropped.

    A combination whose rows all hold NULL ``counted`` still appears, with 0.
    """
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.count(F.col(counted)).alias(out))


def value_label(prefix: str, value) -> str:
    """Column name for a pivot value: ``rating_`` and 0.5 give ``rating_0_5``."""
    return prefix + str(value).replace(".", "_").replace("-", "m")


def pivot_counts(
    long_df: DataFrame, index: str, column: str, value: str, values: Sequence, prefix: str
) -> DataFrame:
    """Long ``(index, column, value)`` rows to one column per listed ``values``.

    A combination absent from the input gives NULL, not 0. Planned as one
    conditional aggregate per value (one shuffle), not as Spark's two-step pivot.
    """
    cells = [F.max(F.when(F.col(column) == F.lit(v), F.col(value))).alias(value_label("", v)) for v in values]
    return prefix_columns(long_df.groupBy(index).agg(*cells), prefix, keep=[index])


def count_wide(
    df: DataFrame, index: str | Sequence[str], column: str, values: Sequence, counted: str, prefix: str
) -> DataFrame:
    """Per ``index`` (one column or several): for each listed value, the non-NULL ``counted`` among its rows.

    Equivalent to :func:`group_count` then :func:`pivot_counts`, in one
    aggregate: a value with no rows is NULL, one whose rows all hold NULL
    ``counted`` is 0. Rows with a NULL index column or NULL ``column`` are ignored.
    """
    keys = [index] if isinstance(index, str) else list(index)
    cond = F.col(column).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    kept = df.filter(cond)
    cells = []
    for v in values:
        # The sum of no rows is NULL, so each cell takes one number in every task's table of groups.
        cells.append(F.sum(F.when(F.col(column) == F.lit(v), F.col(counted).isNotNull().cast("int"))).alias(value_label(prefix, v)))
    return kept.groupBy(*keys).agg(*cells)




def shared_members(
    sets: DataFrame, group: str, member: str, block: int = 8_000_000, least: int = 1, nearest: int | None = None
) -> DataFrame:
    """How many groups hold both of two members: ``first, second, shared, first_size, second_size`` with ``first < second``.

    ``sets`` has each ``(group, member)`` once; both are whole numbers. Pairs
    with fewer than ``least`` common groups are left out. With ``nearest``, so are
    most pairs that are not among that many ranks of either member by the share
    of common groups; those that are all stay. The sizes are the numbers of
    groups that hold each member.

    There are far more pairs than members, so pairs are counted where they are
    made: see :mod:`marquee.operators.pair_counts`. Very many members go to
    their tasks in several turns, so that only some of their copies are on disk
    at a time. A task spells out about ``block`` pairs at once.
    """
    spark = sets.sparkSession
    sizes = sets.groupBy(F.col(member).alias("member")).agg(F.count("*").alias("size"))
    entries = stored(sets.select(F.col(group).cast("long").alias("group"), F.col(member).alias("member")).join(sizes, "member"), "members")
    n = F.col("n").cast("double")
    met, total = entries.groupBy("group").agg(F.count("*").alias("n")).agg(F.sum(n * n), F.sum(n)).first()
    cores = spark.sparkContext.defaultParallelism
    parts = math.ceil(max(math.sqrt((met or 0) / PAIRS_PER_CELL), 2 * (total or 0) / ENTRIES_PER_CELL, math.sqrt(4 * cores)))
    turns = math.ceil(parts / PARTS_PER_TURN)
    part = F.pmod(F.xxhash64("member"), F.lit(parts)).cast("int").alias("part")
    found = []
    for turn in range(turns):
        dealt = entries.select("group", F.col("member").cast("long").alias("member"), "size", part).mapInArrow(
            dealt_entries(parts, turn, turns), "cell int, part int, entries binary")
        found.append(stored(dealt.repartitionById(parts * parts, "cell").mapInArrow(counted_pairs(parts, least, nearest, block), PAIRS), "pairs"))
    discard(entries)
    return reduce(DataFrame.unionByName, found)


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two states of a table: ``key, change, rows_before, rows_after``.

    Rows are compared over all columns, NULL equal to NULL, in any order and
    with their repeats. ``change`` is ``added``, ``removed`` or ``changed``.
    """
    def counted(rows: DataFrame, old: int) -> DataFrame:
        return rows.select(*after.columns, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new"))

    rows = counted(before, 1).unionByName(counted(after, 0)).groupBy(*after.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    keys = rows.groupBy(key).agg(
        F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"), F.max(F.col("_old") != F.col("_new")).alias("_differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select(key, change.alias("change"), "rows_before", "rows_after")
