"""Jobs over the joined wiki and metadata films.

Each job takes ``(spark, tables_dir)``; the folder holds ``wiki_movies`` and
``movies_metadata``. Pairs are cleaned wiki rows and cleaned metadata rows
with equal, non-NULL ``imdb_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile, rows
from marquee.plans import films
from marquee.plans.inputs import FilmInputs


def _date_columns() -> list[Column]:
    return [F.col("imdb_id"), F.col("id").alias("kaggle_id"), F.col("release_date_wiki"), F.col("release_date_kaggle")]


def join_inner_suffixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki and metadata films paired on the film id; shared fields suffixed."""
    pairs = FilmInputs(spark, tables_dir).pairs
    return pairs.select(
        "imdb_id",
        "rec_no",
        F.col("id").alias("kaggle_id"),
        "title_wiki",
        "title_kaggle",
        "budget_wiki",
        "budget_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
    )


def filter_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose wiki and metadata titles differ (a NULL differs)."""
    pairs = FilmInputs(spark, tables_dir).pairs
    return rows.filter_mismatch(pairs, "title_wiki", "title_kaggle").select("imdb_id", "title_wiki", "title_kaggle")


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with contradictory dates: wiki after 1996 while metadata before 1965."""
    pairs = FilmInputs(spark, tables_dir).pairs
    return rows.filter_range(pairs, films.contradictory_dates()).select(*_date_columns())


def drop_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs left after removing contradictory dates; undecidable pairs stay."""
    return FilmInputs(spark, tables_dir).kept_pairs.select(*_date_columns())


def fill_zero_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata runtime, budget and revenue, zeros filled from the wiki values."""
    filled = films.filled_pairs(FilmInputs(spark, tables_dir).kept_pairs)
    return filled.select(
        "imdb_id",
        F.col("id").alias("kaggle_id"),
        "runtime",
        F.col("budget_kaggle").alias("budget"),
        "revenue",
    )


def build_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciled 31-column movies table."""
    return FilmInputs(spark, tables_dir).movies


def filter_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled films whose metadata title is NULL or empty."""
    movies = FilmInputs(spark, tables_dir).movies
    return rows.filter_missing(movies, "title").select("imdb_id", "kaggle_id", "title")


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the movies table holding one value in every row."""
    return profile.constant_columns(FilmInputs(spark, tables_dir).movies)


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki against metadata running times, as a two-way count in 10-minute bins."""
    pairs = FilmInputs(spark, tables_dir).pairs
    x = F.coalesce(F.col("running_time"), F.lit(0.0))
    y = F.coalesce(F.col("runtime"), F.lit(0.0))
    return profile.binned_pairs(pairs, x, y, 10.0, ("wiki_bin", "kaggle_bin"), "pairs")


def _known(c: Column, zero_missing: bool) -> Column:
    return c.isNotNull() & (c != 0) if zero_missing else c.isNotNull()


# Fields both sources carry: (field, wiki column, metadata column, 0 means missing).
SHARED_FIELDS = [
    ("title", "title_wiki", "title_kaggle", False),
    ("release_date", "release_date_wiki", "release_date_kaggle", False),
    ("runtime", "running_time", "runtime", True),
    ("budget", "budget_wiki", "budget_kaggle", True),
    ("revenue", "box_office", "revenue", True),
]


def source_agreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared field, kept pairs where the sources agree, differ or only one has a value."""
    pairs = FilmInputs(spark, tables_dir).kept_pairs
    entries = []
    for field, w, m, zero_missing in SHARED_FIELDS:
        wc, mc = F.col(w), F.col(m)
        if zero_missing:
            wc, mc = wc.cast("double"), mc.cast("double")
        hw, hm = _known(wc, zero_missing), _known(mc, zero_missing)
        outcome = (
            F.when(hw & hm & (wc == mc), "agree")
            .when(hw & hm, "differ")
            .when(hw, "wiki_only")
            .when(hm, "kaggle_only")
            .otherwise("neither")
        )
        entries.append(F.struct(F.lit(field).alias("field"), outcome.alias("outcome")))
    per_pair = pairs.select(F.explode(F.array(*entries)).alias("e")).select("e.field", "e.outcome")
    return per_pair.groupBy("field", "outcome").agg(F.count(F.lit(1)).alias("pairs"))


# Release-date gap bands in days, as (label, smallest gap); a gap falls in the
# last band whose smallest gap it reaches.
LAG_BANDS = [("same day", 0), ("within a week", 1), ("within a month", 8), ("within a year", 31), ("over a year", 366)]


def release_date_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined pairs counted by how far apart the two sources put the release date.

    Sizes the disagreement the contradictory-date rule targets. Columns:
    ``band`` (position in :data:`LAG_BANDS`, or ``len(LAG_BANDS)`` when
    either date is missing), ``lag``, ``pairs``, ``metadata_later`` (pairs
    whose metadata date is the later one). Bands without pairs are left out.
    """
    pairs = FilmInputs(spark, tables_dir).pairs
    gap = F.abs(F.datediff(F.col("release_date_kaggle"), F.col("release_date_wiki")))
    band = F.when(gap.isNull(), F.lit(len(LAG_BANDS)))
    for i in reversed(range(len(LAG_BANDS))):
        band = band.when(gap >= LAG_BANDS[i][1], F.lit(i))
    names = F.array(*[F.lit(name) for name, _ in LAG_BANDS], F.lit("undecidable"))
    label = F.element_at(names, band + 1)
    later = F.col("release_date_kaggle") > F.col("release_date_wiki")
    banded = pairs.select(band.alias("band"), label.alias("lag"), later.alias("later"))
    return banded.groupBy("band", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.coalesce(F.col("later"), F.lit(False))).alias("metadata_later")
    )
