"""CSV readers: dirty text CSV and large typed CSV.

``read_csv_text`` reads a header CSV whose quoted fields may hold commas,
doubled quotes and line breaks, as all-string columns; corrupt rows come
through as text so later steps can quarantine them. ``multiLine`` parsing
makes each file one task, so the input should arrive as many files.

``read_csv_typed`` reads a clean numeric CSV with a declared schema: no
inference pass, and files split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Texts that data-frame readers commonly take for a missing value.
MISSING_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str] | None = None, missing_markers: Sequence[str] = ()
) -> DataFrame:
    """All-string columns from a dirty header CSV; empty fields become NULL.

    So do fields whose whole text is one of ``missing_markers``.

    With ``columns`` the header must hold exactly those names, and they come
    back in that order.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .csv(path)
    )
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"CSV header lacks columns: {missing}")
        df = df.select(*columns)
    absent = ["", *missing_markers]
    return df.select(*[F.when(~F.col(c).isin(absent), F.col(c)).alias(c) for c in df.columns])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A header CSV read with a declared schema; empty fields become NULL."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
