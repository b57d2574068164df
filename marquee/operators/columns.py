"""Column selection, renaming, sparse-column pruning and filling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and order columns by exact name."""
    return df.select(*[_c(c) for c in columns])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns by exact name."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping; other columns keep their names."""
    return df.withColumnsRenamed(dict(mapping))


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name except ``keep``."""
    return df.toDF(*[c if c in keep else prefix + c for c in df.columns])


def kept_by_fill(non_null: Column, rows: Column, max_null_share: float = 0.9) -> Column:
    """True when fewer than ``max_null_share`` of ``rows`` are missing.

    ``rows - non_null < max_null_share * rows``; exactly the share is dropped
    and an empty table keeps nothing. Computed in exact decimal.
    """
    share = F.lit(str(max_null_share)).cast("decimal(10,6)")
    return (rows > 0) & ((rows - non_null).cast("decimal(38,6)") < share * rows.cast("decimal(38,6)"))


def fill_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, non_null`` and the table's ``rows``.

    One aggregate over the table computes every count.
    """
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(_c(c)).alias(f"__n{i}") for i, c in enumerate(names)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("non_null")) for i, c in enumerate(names)])
    )
    return agg.select(F.col("__rows").alias("rows"), stacked.alias("s")).select("s.column_name", "s.non_null", "rows")


def prune_sparse_columns(df: DataFrame, max_null_share: float = 0.9) -> DataFrame:
    """Keep the columns with fewer than ``max_null_share`` NULLs.

    The decision depends on the data, so one aggregate row (a count per
    column) is collected to the driver; the data itself never is.
    """
    counts = fill_counts(df).filter(kept_by_fill(F.col("non_null"), F.col("rows"), max_null_share))
    keep = {r["column_name"] for r in counts.select("column_name").collect()}
    return df.select(*[_c(c) for c in df.columns if c in keep])


def fill_zero_from(df: DataFrame, target: str, backup: str, drop_backup: bool = True) -> DataFrame:
    """Where ``target`` is 0 take ``backup``; NULL stays NULL; drop ``backup``."""
    out = df.withColumn(target, F.when(_c(target) == 0, _c(backup)).otherwise(_c(target)))
    return out.drop(backup) if drop_backup else out


def fill_nulls(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace NULL with ``value`` in ``columns``."""
    return df.withColumns({c: F.coalesce(_c(c), F.lit(value).cast(df.schema[c].dataType)) for c in columns})
