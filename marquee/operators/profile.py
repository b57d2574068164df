"""Profiling operators: counts, frequencies, coverage, summaries and bins.

Each returns a small DataFrame computed by one distributed aggregate (partial
aggregation in every task, then one shuffle of the partial results), never by
a driver-side loop over columns or rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: ``column_name, nulls, non_nulls``."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(_c(c)).alias(f"__n{i}") for i, c in enumerate(names)])
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("__rows") - F.col(f"__n{i}")).alias("nulls"),
                F.col(f"__n{i}").alias("non_nulls"),
            )
            for i, c in enumerate(names)
        ]
    )
    return agg.select(F.explode(entries).alias("e")).select("e.column_name", "e.nulls", "e.non_nulls")


def value_counts(df: DataFrame, column: str, dropna: bool = False, out: str = "count") -> DataFrame:
    """Frequency table, most frequent first, ties by value ascending, NULL last."""
    src = df.filter(_c(column).isNotNull()) if dropna else df
    counts = src.groupBy(_c(column)).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.col(out).desc(), _c(column).asc_nulls_last())


def _comparable(df: DataFrame, name: str) -> Column:
    """A column usable with min/max: maps and structs as JSON text."""
    dt = df.schema[name].dataType
    if isinstance(dt, (MapType, StructType)) or (
        isinstance(dt, ArrayType) and isinstance(dt.elementType, (MapType, StructType))
    ):
        return F.to_json(_c(name))
    return _c(name)


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly one distinct value, NULL counting as a value.

    A column qualifies when all rows are NULL, or none is and min equals max
    (arrays compare element by element). An empty table lists nothing.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(names):
        v = _comparable(df, c)
        aggs += [F.count(v).alias(f"__n{i}"), F.min(v).alias(f"__lo{i}"), F.max(v).alias(f"__hi{i}")]
    row = df.agg(*aggs)
    flags = []
    for i, c in enumerate(names):
        n, lo, hi, rows = F.col(f"__n{i}"), F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col("__rows")
        single = (rows > 0) & ((n == 0) | ((n == rows) & (lo == hi)))
        flags.append(F.struct(F.lit(c).alias("column_name"), F.coalesce(single, F.lit(False)).alias("single")))
    return row.select(F.explode(F.array(*flags)).alias("f")).filter("f.single").select("f.column_name")


def pattern_coverage(df: DataFrame, text: Column, patterns: Mapping[str, str]) -> DataFrame:
    """Texts matching each pattern (found anywhere), plus ``both``/``neither``/``all``.

    ``both`` counts texts matching every pattern and ``neither`` texts
    matching none. Columns: ``pattern, texts``.
    """
    hits = {name: text.rlike(p) for name, p in patterns.items()}
    every = F.lit(True)
    none = F.lit(True)
    for h in hits.values():
        every = every & h
        none = none & ~h
    aggs = [F.count_if(h).alias(n) for n, h in hits.items()]
    aggs += [F.count_if(every).alias("both"), F.count_if(none).alias("neither"), F.count(F.lit(1)).alias("all")]
    names = list(hits) + ["both", "neither", "all"]
    row = df.filter(text.isNotNull()).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(n).alias("pattern"), F.col(f"`{n}`").cast("long").alias("texts")) for n in names])
    return row.select(F.explode(entries).alias("e")).select("e.pattern", "e.texts")


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of a column.

    Quartiles interpolate linearly at rank ``p * (count - 1)``. NULLs are
    ignored; with no values the count is 0 and the rest NULL.

    The exact quartiles keep one count per distinct value (merged partially
    in every task), so memory follows the number of distinct values, not
    rows: small for ratings' ten half-star values. A continuous column at
    scale should use ``percentile_approx`` instead.
    """
    x = _c(column).cast("double")
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    row = df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        q.alias("q"),
        F.max(x).alias("max"),
    )
    return row.select(
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
        "max",
    )


def histogram(spark: SparkSession, df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the column's min and max, empty bins included.

    Bin ``i`` covers ``[lo + (i-1)w, lo + iw)`` with ``w = (hi - lo) / bins``;
    the last bin also holds ``hi``. If ``lo == hi`` everything is in bin 1.
    The bounds come from one aggregate whose single row is collected; the
    per-bin counts are a partial aggregate. With no values there are no rows.
    """
    x = _c(column).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long")
    lo, hi = F.lit(float(bounds["lo"])), F.lit(float(bounds["hi"]))
    width = (hi - lo) / F.lit(float(bins))

    def lower(b: Column) -> Column:
        return lo + (b - 1) * width

    raw = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.floor((F.col("x") - lo) / width) + 1, F.lit(1)), F.lit(bins))
    )
    binned = vals.select(F.col("x"), raw.cast("int").alias("b"))
    fixed = binned.select(
        F.when(width == 0, F.col("b"))
        .when((F.col("b") > 1) & (F.col("x") < lower(F.col("b"))), F.col("b") - 1)
        .when((F.col("b") < bins) & (F.col("x") >= lower(F.col("b") + 1)), F.col("b") + 1)
        .otherwise(F.col("b"))
        .alias("bin")
    )
    counts = fixed.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left").select(
        "bin",
        lower(F.col("bin")).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def binned_pairs(df: DataFrame, x: Column, y: Column, width: float, names: tuple[str, str], out: str) -> DataFrame:
    """Two-way binned count: ``floor(v / width) * width`` on each axis."""
    bx = (F.floor(x / width) * width).cast("double").alias(names[0])
    by = (F.floor(y / width) * width).cast("double").alias(names[1])
    return df.select(bx, by).groupBy(*names).agg(F.count(F.lit(1)).alias(out))


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with its row count: ``stage, rows``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
