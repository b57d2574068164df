"""Reconciled films with their audience: charts by genre and the record of the people who made them.

Each job takes ``(spark, tables_dir)``; the folder holds the wiki records, the
metadata and the ratings. A film is a ``kaggle_id``, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.literals import texts_of_key
from marquee.plans.inputs import FilmInputs
from marquee.plans.rating_jobs import film_rating_stats

CHARTED = 10
ROLES = ["director", "writers", "producers", "starring", "composers", "cinematography", "editors"]
#: White space of any kind at the ends of a text.
ENDS = r"(?U)^\s+|\s+$"


def popular_films_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ranks of most rated films of every genre; films with equally many raters share a rank."""
    movies = FilmInputs(spark, tables_dir).movies
    films = movies.select("kaggle_id", "title", texts_of_key(F.col("genres"), "name").alias("genres")).groupBy("kaggle_id").agg(
        F.min("title").alias("title"), F.array_distinct(F.flatten(F.collect_set("genres"))).alias("genres"))
    stats = film_rating_stats(spark, tables_dir).where("raters > 0").select("movieId", "raters", "mean_rating")
    rated = films.join(stats, films["kaggle_id"] == stats["movieId"]).select(
        F.explode("genres").alias("genre"), "kaggle_id", "title", "raters", "mean_rating")
    place = F.rank().over(Window.partitionBy("genre").orderBy(F.desc("raters")))
    return rated.withColumn("rank", place).where(F.col("rank") <= CHARTED).select(
        "genre", "rank", "kaggle_id", "title", "raters", "mean_rating")


def people_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role and name: films, years, revenue and ratings.

    Facts are gathered per film first, and each film counts once for a person,
    so repeated rows and names change nothing.
    """
    movies = FilmInputs(spark, tables_dir).movies
    credits = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("names")) for r in ROLES])
    rows = movies.select("kaggle_id", F.year("release_date").alias("year"), "revenue", credits.alias("credits"))
    films = rows.groupBy("kaggle_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.max("revenue").alias("revenue"),
        F.flatten(F.collect_set("credits")).alias("credits"))
    stats = film_rating_stats(spark, tables_dir).select("movieId", "ratings", (F.col("ratings") * F.col("mean_rating")).alias("stars"))
    films = films.join(stats, films["kaggle_id"] == stats["movieId"], "left")
    names = F.array_distinct(F.flatten(F.transform("credits", lambda c: F.transform(
        F.coalesce(c["names"], F.array().cast("array<string>")), lambda n: F.struct(c["role"].alias("role"), F.regexp_replace(n, ENDS, "").alias("name"))))))
    people = films.select(F.explode(names).alias("person"), "first_year", "last_year", "revenue", "ratings", "stars").where("person.name <> ''")
    return people.groupBy("person.role", "person.name").agg(
        F.count("*").alias("films"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
        (F.sum("stars") / F.sum("ratings")).alias("mean_rating"))
