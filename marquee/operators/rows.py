"""Row filters, deduplication and positional slices.

Comparisons here are two-valued on purpose: a NULL on either side makes a
"differs" or "outside" test true and a "keep" test false, so no row is lost to
SQL's unknown. Each filter is a narrow predicate that Catalyst can push toward
the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_flag(df: DataFrame, flag: str, value: str, drop: bool = True) -> DataFrame:
    """Keep rows whose ``flag`` equals ``value`` exactly, then drop the flag."""
    out = df.filter(F.col(flag).eqNullSafe(F.lit(value)))
    return out.drop(flag) if drop else out


def out_of_domain(col: Column, allowed: Sequence) -> Column:
    """True when the value is not one of ``allowed``; NULL counts as outside."""
    return ~F.coalesce(col.isin(*allowed), F.lit(False))


def filter_out_of_domain(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Rows whose ``column`` is outside ``allowed``, NULL included."""
    return df.filter(out_of_domain(F.col(column), allowed))


def missing(col: Column, empty_is_missing: bool = True) -> Column:
    """NULL, or for text also the empty string."""
    return (col.isNull() | (col == "")) if empty_is_missing else col.isNull()


def filter_missing(df: DataFrame, column: str, empty_is_missing: bool = True) -> DataFrame:
    """Rows whose ``column`` is NULL (or empty text)."""
    return df.filter(F.coalesce(missing(F.col(column), empty_is_missing), F.lit(True)))


def differs(a: Column, b: Column) -> Column:
    """True unless both sides are non-NULL and equal."""
    return ~F.coalesce(a == b, F.lit(False))


def filter_mismatch(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` and ``b`` differ; a NULL on either side differs."""
    return df.filter(differs(F.col(a), F.col(b)))


def filter_range(df: DataFrame, cond: Column) -> DataFrame:
    """Rows meeting ``cond``; rows where it is unknown are left out."""
    return df.filter(F.coalesce(cond, F.lit(False)))


def drop_outliers(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows meeting ``cond``; rows where it is unknown stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows that have a value in ``column``."""
    return df.filter(F.col(column).isNotNull())


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key; NULL keys form one group.

    Planned as a ranked window limited to one row per key, which Spark
    evaluates partially before the shuffle, so each task sends at most one row
    per key and a hot key (a NULL key included) does not pile up in one task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def head_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a top-k, not a sort)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def tail_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``order_col`` order."""
    return df.orderBy(F.col(order_col).desc()).limit(n)


def slice_rows(df: DataFrame, order_col: str, start: int, n: int) -> DataFrame:
    """Rows at positions ``start`` to ``start + n - 1`` in ``order_col`` order."""
    return df.orderBy(F.col(order_col).asc()).offset(start).limit(n)
