"""Jobs over the film metadata extract.

Each job takes ``(spark, tables_dir)``; the folder holds
``movies_metadata.parquet`` with the CSV's 24 columns, every field as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import casts
from marquee.operators import profile, rows
from marquee.plans import films, rules
from marquee.plans.inputs import FilmInputs
from marquee.sources.csv import MISSING_MARKERS, read_csv_text


def _sound(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col(rules.ADULT_FLAG).eqNullSafe(F.lit(rules.KEEP_ADULT)))


def filter_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose adult flag is exactly ``False``, without the flag."""
    raw = FilmInputs(spark, tables_dir).raw_metadata
    return rows.filter_flag(raw, rules.ADULT_FLAG, rules.KEEP_ADULT)


def filter_out_of_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: rows whose adult flag is neither ``True`` nor ``False``."""
    raw = FilmInputs(spark, tables_dir).raw_metadata
    return rows.filter_out_of_domain(raw, rules.ADULT_FLAG, rules.ADULT_DOMAIN)


def cast_numeric_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric text fields of every row as numbers; unreadable text is NULL."""
    raw = FilmInputs(spark, tables_dir).raw_metadata
    c = F.col
    return raw.select(
        "imdb_id",
        casts.to_long_lenient(c("id")).alias("id"),
        casts.to_long_lenient(c("budget")).alias("budget"),
        casts.to_long_lenient(c("vote_count")).alias("vote_count"),
        casts.to_double_lenient(c("revenue")).alias("revenue"),
        casts.to_double_lenient(c("runtime")).alias("runtime"),
        casts.to_double_lenient(c("popularity")).alias("popularity"),
        casts.to_double_lenient(c("vote_average")).alias("vote_average"),
    )


def cast_numeric_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed id, budget, popularity and release date of the sound rows.

    Fails the job when a sound row does not parse.
    """
    kept = _sound(FilmInputs(spark, tables_dir).raw_metadata)
    checked = kept.filter(films.metadata_checks(kept))
    c = F.col
    return checked.select(
        "imdb_id",
        casts.to_long_strict(c("id"), "id").alias("id"),
        casts.to_long_strict(c("budget"), "budget", allow_null=False).alias("budget"),
        casts.to_double_strict(c("popularity"), "popularity").alias("popularity"),
        casts.to_date_strict(c("release_date"), "release_date").alias("release_date"),
    )


def cast_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The video flag as a boolean: true only for the exact text ``True``."""
    raw = FilmInputs(spark, tables_dir).raw_metadata
    return raw.select("imdb_id", casts.to_boolean_exact(F.col("video")).alias("video"))


def cast_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release dates of the sound rows, strictly; a malformed date fails the job."""
    kept = _sound(FilmInputs(spark, tables_dir).raw_metadata)
    rd = F.col("release_date")
    checked = kept.filter(
        F.when(rd.isNotNull() & ~casts.is_date_text(rd), casts.fail("release_date is not a yyyy-MM-dd date", rd))
        .otherwise(F.lit(True))
    )
    return checked.select("imdb_id", casts.to_date_strict(rd, "release_date").alias("release_date"))


def clean_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sound metadata rows with typed columns; a strict cast failure fails the job."""
    return FilmInputs(spark, tables_dir).clean_metadata


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and non-null counts for every metadata column."""
    return profile.null_profile(FilmInputs(spark, tables_dir).raw_metadata)


def metadata_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film ids held by more than one cleaned metadata row.

    ``rows`` counts the rows per id and ``distinct_rows`` the different rows
    among them (all columns compared, NULL equal to NULL). Ids are counted
    alone first, so that only the few rows with a repeated id are compared.
    """
    clean = FilmInputs(spark, tables_dir).clean_metadata.filter(F.col("id").isNotNull())
    repeated = clean.groupBy("id").count().filter("count > 1").select("id")
    clean = clean.join(repeated, "id", "left_semi")
    per_row = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("id").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id


def scan_csv_dirty(spark: SparkSession, path: str) -> DataFrame:
    """Read metadata CSV files as all-text columns in file order."""
    return read_csv_text(spark, path, rules.METADATA_COLUMNS)


def scan_csv_null_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read metadata CSV files as text, with the usual markers for missing values as NULL."""
    return read_csv_text(spark, path, rules.METADATA_COLUMNS, MISSING_MARKERS)


# Reference SQL (DuckDB dialect) over a view ``movies_metadata`` of the input.

SOUND_METADATA_SQL = """
SELECT * EXCLUDE (adult) FROM movies_metadata WHERE adult = 'False'
"""

QUARANTINED_METADATA_SQL = """
SELECT * FROM movies_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

VIDEO_FLAG_SQL = """
SELECT imdb_id, coalesce(video = 'True', false) AS video FROM movies_metadata
"""

_INT = r"'^\s*[+-]?\d+\s*$'"
_NUM = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _lenient(col: str, kind: str) -> str:
    pattern = _INT if kind == "BIGINT" else _NUM
    return f"CASE WHEN regexp_matches({col}, {pattern}) THEN try_cast(trim({col}) AS {kind}) END AS {col}"


LENIENT_NUMBERS_SQL = (
    "SELECT imdb_id, "
    + ", ".join(
        [_lenient(c, "BIGINT") for c in ("id", "budget", "vote_count")]
        + [_lenient(c, "DOUBLE") for c in ("revenue", "runtime", "popularity", "vote_average")]
    )
    + " FROM movies_metadata"
)

METADATA_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count({c})::BIGINT AS non_nulls FROM movies_metadata"
    for c in rules.METADATA_COLUMNS
)
