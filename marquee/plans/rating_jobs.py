"""Jobs over the user ratings log, alone or with the reconciled films.

Each job takes ``(spark, tables_dir)``; the folder holds ``ratings.parquet``
(``userId, movieId long, rating double, timestamp long`` Unix seconds) and,
for the film jobs, the wiki and metadata inputs.

Every per-film aggregate here is partial in each task before it shuffles on
``movieId``, so a film holding a large share of all ratings is pre-reduced
where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import columns as cols
from marquee.operators import combine, profile
from marquee.plans import films, rules
from marquee.plans.inputs import FilmInputs
from marquee.sources.csv import read_csv_typed
from marquee.functions import casts

# Rank accuracy of the approximate median: relative rank error 1 / accuracy.
MEDIAN_ACCURACY = 10000
# Log2 of the registers of the distinct-rater sketch.
RATERS_SKETCH = 14


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the number of ratings of each half-star value, one wide row."""
    return FilmInputs(spark, tables_dir).rating_counts


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raters per film and rating value, in long form."""
    ratings = FilmInputs(spark, tables_dir).ratings
    return combine.group_count(ratings, ["movieId", "rating"], "userId")


def pivot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long film-rating counts pivoted to one column per rating value."""
    long_counts = group_count(spark, tables_dir)
    return combine.pivot_counts(long_counts, "movieId", "rating", "count", rules.RATING_VALUES, rules.RATING_PREFIX)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each rating value, NULL included, most frequent first."""
    return profile.value_counts(FilmInputs(spark, tables_dir).ratings, "rating")


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of all rating values."""
    return profile.describe_numeric(FilmInputs(spark, tables_dir).ratings, "rating")


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of rating values, empty bins included."""
    return profile.histogram(spark, FilmInputs(spark, tables_dir).ratings, "rating", 10)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with their time as a UTC wall-clock timestamp."""
    return films.ratings_with_time(FilmInputs(spark, tables_dir).ratings)


def film_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: ratings, mean rating, distinct raters, first and last rating time."""
    rated = _rated(FilmInputs(spark, tables_dir).ratings)
    stats = rated.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("userId").alias("raters"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return stats.select(
        "movieId",
        "ratings",
        "mean_rating",
        "raters",
        casts.epoch_seconds_to_utc(F.col("first_ts")).alias("first_rated"),
        casts.epoch_seconds_to_utc(F.col("last_ts")).alias("last_rated"),
    )


def median_rating_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating per film (rank error 1/10000 of its ratings)."""
    rated = _rated(FilmInputs(spark, tables_dir).ratings)
    return rated.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"),
    )


def raters_per_film_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct raters per film, within 5% of the exact number.

    The sketch lists raters exactly while they are few, so small films are
    exact and send a few bytes each; large ones deviate by about 1%.
    """
    ratings = FilmInputs(spark, tables_dir).ratings
    rated = ratings.filter(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
    return rated.groupBy("movieId").agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", RATERS_SKETCH)).alias("raters"))


def rating_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and UTC calendar month, the number of ratings of each half-star value.

    Shows how a film's reception shifts over time. ``month`` is the first
    day of the month; rows without a time are left out. One partial
    aggregate on ``(movieId, month)``, then one shuffle.
    """
    ratings = FilmInputs(spark, tables_dir).ratings
    month = F.trunc(F.to_date(casts.epoch_seconds_to_utc(F.col("timestamp"))), "month")
    dated = ratings.withColumn("month", month)
    return combine.count_wide(
        dated, ["movieId", "month"], "rating", rules.RATING_VALUES, "userId", rules.RATING_PREFIX
    )


def movies_with_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reconciled film with its rating distribution (NULL where unrated)."""
    return FilmInputs(spark, tables_dir).movies_with_ratings


def unrated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled films with no counted rating."""
    inputs = FilmInputs(spark, tables_dir)
    counts = inputs.rating_counts.select("movieId")
    movies = inputs.movies
    return movies.join(counts, movies["kaggle_id"] == counts["movieId"], "left_anti").select(
        "imdb_id", "kaggle_id", "title"
    )


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with their rating counts, zeros in place of missing counts."""
    joined = FilmInputs(spark, tables_dir).movies_with_ratings
    counts = films.rating_columns()
    return cols.fill_nulls(joined, counts, 0).select("imdb_id", "kaggle_id", *counts)


def scan_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings CSV files with the declared ratings schema."""
    return read_csv_typed(spark, path, rules.RATINGS_SCHEMA)


# Reference SQL (DuckDB dialect) over a view ``ratings`` of the input.

RATINGS_TABLE_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings
"""

RATING_TIMES_SQL = """
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS timestamp FROM ratings
"""

RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*)::BIGINT AS count FROM ratings
GROUP BY rating ORDER BY count DESC, rating ASC NULLS LAST
"""

RATERS_PER_FILM_AND_VALUE_SQL = """
SELECT movieId, rating, count(userId)::BIGINT AS count FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
"""


def _cell(v: float) -> str:
    name = combine.value_label(rules.RATING_PREFIX, v)
    return (
        f"CASE WHEN count(*) FILTER (WHERE rating = {v}) > 0 "
        f"THEN count(userId) FILTER (WHERE rating = {v}) END::BIGINT AS {name}"
    )


RATING_DISTRIBUTION_SQL = (
    "SELECT movieId, "
    + ", ".join(_cell(v) for v in rules.RATING_VALUES)
    + " FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId"
)

MONTHLY_RATING_DISTRIBUTION_SQL = (
    "SELECT movieId, date_trunc('month', DATE '1970-01-01' + floor(timestamp / 86400)::INTEGER)::DATE AS month, "
    + ", ".join(_cell(v) for v in rules.RATING_VALUES)
    + " FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2"
)

RATING_SUMMARY_SQL = """
SELECT count(rating)::BIGINT AS count, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS median,
       quantile_cont(rating, 0.75) AS q75, max(rating) AS max
FROM ratings
"""

RATING_HISTOGRAM_SQL = """
WITH b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM ratings),
     w AS (SELECT lo, hi, (hi - lo) / 10.0 AS width FROM b WHERE lo IS NOT NULL),
     bins AS (SELECT (range + 1)::INTEGER AS bin FROM range(10)),
     rated AS (
       SELECT CASE WHEN w.width = 0 THEN 1
                   ELSE least(greatest(floor((r.rating - w.lo) / w.width) + 1, 1), 10) END::INTEGER AS bin
       FROM ratings r, w WHERE r.rating IS NOT NULL)
SELECT bins.bin, w.lo + (bins.bin - 1) * w.width AS lower, w.lo + bins.bin * w.width AS upper,
       (SELECT count(*) FROM rated WHERE rated.bin = bins.bin)::BIGINT AS count
FROM bins, w
"""

FILM_RATING_STATS_SQL = """
SELECT movieId, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating,
       count(DISTINCT userId)::BIGINT AS raters,
       make_timestamp(min(timestamp) * 1000000) AS first_rated,
       make_timestamp(max(timestamp) * 1000000) AS last_rated
FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
"""
