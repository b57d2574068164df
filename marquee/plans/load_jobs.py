"""Loading the reconciled films and the ratings log into tables.

The load writes two tables to a :class:`~marquee.sources.tables.TableStore`:

* ``movies`` - created new; the load fails if it already exists;
* ``ratings`` - every input row with its time converted, replacing earlier
  content, so a rerun leaves exactly one copy of each row.

Strict metadata checks run before anything is written. Each write is counted
as it happens and timed. The ``(spark, tables_dir)`` jobs write into a fresh
folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile
from marquee.operators.combine import changed_keys
from marquee.plans import films
from marquee.plans.inputs import FilmInputs
from marquee.sources.tables import LoadReport, TableStore, checkpointed, fresh_dir, reports_frame, write_table

MOVIES_TABLE = "movies"
RATINGS_TABLE = "ratings"


def load_catalogue(inputs: FilmInputs, store: TableStore) -> list[LoadReport]:
    """Validate, then create ``movies`` and replace ``ratings``; report each write."""
    # Force the strict casts over every kept metadata row before any write.
    inputs.clean_metadata.agg(F.count(F.lit(1))).collect()
    movies = write_table(inputs.movies, store, MOVIES_TABLE, "create")
    ratings = write_table(films.ratings_with_time(inputs.ratings), store, RATINGS_TABLE, "replace")
    return [movies, ratings]


def run_etl(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The whole load: three inputs in, ``movies`` and ``ratings`` written.

    Returns one row per written table: ``table_name, rows_loaded``.
    """
    store = store or TableStore(root=fresh_dir(spark, "catalogue"))
    return reports_frame(spark, load_catalogue(FilmInputs(spark, tables_dir), store), with_time=False)


def load_audit(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rows written and wall time per table of the load."""
    store = store or TableStore(root=fresh_dir(spark, "catalogue"))
    return reports_frame(spark, load_catalogue(FilmInputs(spark, tables_dir), store), with_time=True)


def load_movies(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create table ``movies`` from the reconciled films and read it back."""
    store = store or TableStore(root=fresh_dir(spark, "movies"))
    write_table(FilmInputs(spark, tables_dir).movies, store, MOVIES_TABLE, "create")
    return store.read(spark, MOVIES_TABLE)


def refresh_movies(inputs: FilmInputs, store: TableStore) -> DataFrame:
    """Bring table ``movies`` up to date with a delivery and list the films that changed.

    One row per ``kaggle_id`` whose rows differ: ``change`` is ``added``,
    ``removed`` or ``changed``, with its number of rows before and after. The
    same delivery once more finds no changes and leaves the table's files alone.
    """
    spark = inputs.spark
    new = TableStore(root=fresh_dir(spark, "refresh"))
    write_table(inputs.movies, new, MOVIES_TABLE, "create")
    changes = checkpointed(changed_keys(store.read(spark, MOVIES_TABLE), new.read(spark, MOVIES_TABLE), "kaggle_id"))
    if not changes.isEmpty():
        store.replace_whole(new.read(spark, MOVIES_TABLE), MOVIES_TABLE)
    return changes


def load_ratings_append(spark: SparkSession, tables_dir: str, store: TableStore | None = None, runs: int = 2) -> DataFrame:
    """Append all ratings ``runs`` times (creating the table first) and read it back."""
    store = store or TableStore(root=fresh_dir(spark, "ratings-append"))
    rows = films.ratings_with_time(FilmInputs(spark, tables_dir).ratings)
    for _ in range(runs):
        write_table(rows, store, RATINGS_TABLE, "append")
    return store.read(spark, RATINGS_TABLE)


def load_ratings_replace(spark: SparkSession, tables_dir: str, store: TableStore | None = None, runs: int = 2) -> DataFrame:
    """Replace the ratings table with all ratings ``runs`` times and read it back."""
    store = store or TableStore(root=fresh_dir(spark, "ratings-replace"))
    rows = films.ratings_with_time(FilmInputs(spark, tables_dir).ratings)
    for _ in range(runs):
        write_table(rows, store, RATINGS_TABLE, "replace")
    return store.read(spark, RATINGS_TABLE)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after each cleaning stage of the load."""
    inputs = FilmInputs(spark, tables_dir)
    # The joined pairs are built once; the later stages are conditions on them.
    rated = inputs.rating_counts.select("movieId")
    pairs = inputs.pairs.withColumn("kept", ~F.coalesce(films.contradictory_dates(), F.lit(False)))
    pairs = pairs.select("id", "kept").join(rated, F.col("id") == F.col("movieId"), "left")
    joined = pairs.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if("kept").alias("movies"),
        F.count_if(F.col("kept") & F.col("movieId").isNull()).alias("unrated_movies"),
    )
    joined = joined.unpivot([], ["joined", "movies", "unrated_movies"], "stage", "rows")
    return joined.unionByName(profile.stage_counts(
        [
            ("raw_wiki", inputs.raw_wiki),
            ("kept_wiki", inputs.film_records),
            ("deduped_wiki", inputs.clean_wiki),
            ("raw_metadata", inputs.raw_metadata),
            ("clean_metadata", inputs.clean_metadata),
            ("ratings", inputs.ratings),
        ]
    ))
