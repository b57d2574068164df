"""What new films will earn, learned from the budgets and revenues of earlier ones.

Revenue grows with the budget by a power law, so a straight line is fitted
between their logarithms. A film without a known budget gets the middle revenue
of the earlier films. Nothing that is known only after a release is used.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.inputs import FilmInputs
from marquee.sources.tables import checkpointed

#: Films released before this day are learned from; the others are forecast.
CUTOFF = "2010-01-01"


def films_with_revenue(movies: DataFrame) -> DataFrame:
    """``kaggle_id, release_date, revenue, budget``, one row per film; unknown amounts are NULL."""
    amounts = [F.max(F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c))).alias(c) for c in ("revenue", "budget")]
    return movies.groupBy("kaggle_id").agg(F.min("release_date").alias("release_date"), *amounts).where("release_date is not null")


def forecasts(films: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``kaggle_id, forecast, equal_forecast, revenue`` for each film released on or after ``cutoff``.

    ``equal_forecast`` is the middle revenue of the earlier films. Fails if no
    earlier film has a revenue to learn from.
    """
    day = F.lit(cutoff).cast("date")
    earn, spend = F.log("revenue"), F.log("budget")
    middle, slope, level = films.where((F.col("release_date") < day) & F.col("revenue").isNotNull()).agg(
        F.percentile_approx("revenue", 0.5), F.regr_slope(earn, spend), F.regr_intercept(earn, spend)).first()
    if middle is None:
        raise ValueError(f"no film released before {cutoff} has a revenue to learn from")
    by_budget = F.exp(F.lit(slope).cast("double") * spend + F.lit(level).cast("double"))
    sound = (by_budget > 0) & (by_budget < float("inf"))
    return films.where(F.col("release_date") >= day).select(
        "kaggle_id", F.when(sound, by_budget).otherwise(F.lit(float(middle))).alias("forecast"),
        F.lit(float(middle)).alias("equal_forecast"), "revenue")


def forecast_errors(found: DataFrame) -> DataFrame:
    """Mean distance of each forecast's logarithm from that of the revenue: ``films, error, equal_error``."""
    off = [F.avg(F.abs(F.log(c) - F.log("revenue"))).alias(name) for c, name in (("forecast", "error"), ("equal_forecast", "equal_error"))]
    return found.where("revenue is not null").agg(F.count("*").alias("films"), *off)


def forecast_revenue(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The revenue to expect of every film from ``cutoff`` on; logs the error on those whose revenue is known."""
    found = forecasts(checkpointed(films_with_revenue(FilmInputs(spark, tables_dir).movies)), cutoff)
    films, error, equal = forecast_errors(found).first()
    logging.getLogger(__name__).info("%d films: mean error %s, with one equal forecast %s", films, error, equal)
    return found.select("kaggle_id", "forecast")


def revenue_forecast_errors(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How far the forecasts are from known revenues, beside one equal forecast for all films."""
    return forecast_errors(forecasts(checkpointed(films_with_revenue(FilmInputs(spark, tables_dir).movies)), cutoff))
