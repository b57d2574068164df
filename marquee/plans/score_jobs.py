"""Films compared by their ratings: weekly charts, and scores that allow for harsh viewers and few ratings.

Each job takes ``(spark, tables_dir)``; the folder holds ``ratings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.grouping import discard, stored
from marquee.plans.films import newest_ratings
from marquee.plans.inputs import FilmInputs
from marquee.sources.tables import checkpointed

CHARTED = 10
#: Weight of the squared offsets: how strongly films and viewers with few ratings are drawn to the mean.
PENALTY = 5.0


def weekly_film_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ranks of films with the most raters in each week from Monday, UTC, with their rank in the week before.

    Films with equally many raters share a rank. ``weeks_charted`` counts the
    weeks so far in which the film was in the chart.
    """
    ratings = FilmInputs(spark, tables_dir).ratings.dropna(subset=["userId", "rating"])
    # Day 0, 1970-01-01, was a Thursday: three days after a Monday.
    week = F.floor((F.floor(F.col("timestamp") / 86400) + 3) / 7).cast("int")
    raters = ratings.select(week.alias("no"), "movieId", "userId").distinct().groupBy("no", "movieId").agg(F.count("*").alias("raters"))
    ranked = raters.withColumn("rank", F.rank().over(Window.partitionBy("no").orderBy(F.desc("raters"))))
    film = Window.partitionBy("movieId").orderBy("no")
    history = ranked.select(
        "no", "rank", "movieId", "raters", F.when(F.lag("no").over(film) == F.col("no") - 1, F.lag("rank").over(film)).alias("previous_rank"),
        F.count_if(F.col("rank") <= CHARTED).over(film).cast("int").alias("weeks_charted"))
    monday = F.date_add(F.lit("1970-01-01").cast("date"), F.col("no") * 7 - 3)
    return history.where(F.col("rank") <= CHARTED).select(monday.alias("week"), "rank", "movieId", "raters", "previous_rank", "weeks_charted")


def fair_scores(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-5) -> DataFrame:
    """``movieId, ratings, score`` from ``userId, movieId, rating`` with one row per viewer and film.

    A rating is explained as the mean of all ratings plus an offset of its film
    and one of its viewer. The offsets minimise the squared errors plus
    ``penalty`` times the squared offsets; a film's score is the mean plus its
    offset, at most ``tolerance`` stars from the exact solution.

    For given film offsets the best viewer offsets are plain averages, which
    leaves linear equations for the films alone. Conjugate gradients solve them
    in a few dozen passes over the ratings. These are kept together by viewer,
    so a pass shuffles no more than sums per film; only sums over all films
    reach the driver.
    """
    spark = ratings.sparkSession
    rows = ratings.select("userId", "movieId", "rating")
    rows = checkpointed(rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), "userId").sortWithinPartitions("userId"))
    mean = rows.agg(F.avg("rating")).first()[0]

    def through_viewers(value: DataFrame) -> DataFrame:
        """Per film, the sum of what its viewers' best offsets would be for ``userId, movieId, value``."""
        viewer = Window.partitionBy("userId")
        offset = F.sum("value").over(viewer) / (F.count("*").over(viewer) + penalty)
        return value.select("movieId", offset.alias("offset")).groupBy("movieId").agg(F.sum("offset").alias("through"))

    above = rows.select("userId", "movieId", (F.col("rating") - F.lit(mean)).alias("value"))
    films = above.groupBy("movieId").agg(F.count("*").alias("ratings"), F.sum("value").alias("total"))
    # With one star for every film, the equations give each film this much: its bound below turns rests into errors.
    ones = through_viewers(rows.select("userId", "movieId", F.lit(1.0).alias("value"))).withColumnRenamed("through", "ones")
    weight = F.col("ratings") + penalty
    state = films.join(through_viewers(above), "movieId").join(ones, "movieId").select(
        "movieId", "ratings", (weight - F.col("ones")).alias("least"), F.lit(0.0).alias("offset"), (F.col("total") - F.col("through")).alias("rest"))
    state = stored(state.withColumn("step", F.col("rest") / weight), "film-offsets")
    # No film's error exceeds the largest rest in terms of what one star gives, since no film adds to another's rest.
    sums = F.sum(F.col("rest") ** 2 / weight), F.max(F.abs("rest") / F.col("least"))
    size, error = state.agg(*sums).first()
    while error is not None and error > tolerance:
        moved = through_viewers(rows.join(state.select("movieId", F.col("step").alias("value")), "movieId"))
        image = stored(state.join(moved, "movieId").withColumn("image", weight * F.col("step") - F.col("through")).drop("through"), "film-offsets")
        length = size / image.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        after = image.withColumn("offset", F.col("offset") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("image"))
        before = size
        size, error = after.agg(*sums).first()
        after = stored(after.withColumn("step", F.col("rest") / weight + size / before * F.col("step")).drop("image"), "film-offsets")
        discard(state, image)
        state = after
    return state.select("movieId", "ratings", (F.lit(mean) + F.col("offset")).alias("score"))


def fair_film_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A score for every rated film that harsh or lenient viewers and small numbers of ratings do not distort."""
    return fair_scores(newest_ratings(FilmInputs(spark, tables_dir).ratings))
