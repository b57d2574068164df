"""The catalogue's three inputs and the intermediate tables built from them.

``FilmInputs(spark, tables_dir)`` reads ``wiki_movies``, ``movies_metadata``
and ``ratings`` from ``<tables_dir>/<name>.parquet`` and exposes each cleaning
stage as a lazily built DataFrame, so every job composes the same plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import films
from marquee.sources.tables import read_input

WIKI = "wiki_movies"
METADATA = "movies_metadata"
RATINGS = "ratings"


class FilmInputs:
    """Lazily built stages of the film catalogue load over one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def raw_wiki(self) -> DataFrame:
        return read_input(self.spark, self.tables_dir, WIKI)

    @cached_property
    def parsed_wiki(self) -> DataFrame:
        """All records, parsed: ``rec_no, record, rec``."""
        return films.parse_wiki(self.raw_wiki)

    @cached_property
    def film_records(self) -> DataFrame:
        """Records that look like films, with ``imdb_id``."""
        return films.with_film_id(films.film_records(self.parsed_wiki))

    @cached_property
    def first_records(self) -> DataFrame:
        """The first film record per id, unshaped: ``rec_no, record, rec, imdb_id``."""
        return films.first_per_film(self.film_records)

    @cached_property
    def survivors(self) -> DataFrame:
        """Shaped first records: alternate titles folded, synonym keys merged."""
        return films.shape_records(self.first_records)

    @cached_property
    def clean_wiki(self) -> DataFrame:
        return films.typed_wiki(films.first_typed_fields(self.film_records))

    @cached_property
    def raw_metadata(self) -> DataFrame:
        return read_input(self.spark, self.tables_dir, METADATA)

    @cached_property
    def clean_metadata(self) -> DataFrame:
        return films.clean_metadata_rows(self.raw_metadata)

    @cached_property
    def pairs(self) -> DataFrame:
        """Joined wiki and metadata rows, before the date rule."""
        return films.film_pairs(self.clean_wiki, self.clean_metadata)

    @cached_property
    def kept_pairs(self) -> DataFrame:
        """Joined rows after the date rule."""
        return films.kept_pairs(self.pairs)

    @cached_property
    def movies(self) -> DataFrame:
        return films.shape_movies(films.filled_pairs(self.kept_pairs))

    @cached_property
    def ratings(self) -> DataFrame:
        return read_input(self.spark, self.tables_dir, RATINGS)

    @cached_property
    def rating_counts(self) -> DataFrame:
        return films.rating_distribution(self.ratings)

    @cached_property
    def movies_with_ratings(self) -> DataFrame:
        return films.attach_rating_counts(self.movies, self.rating_counts)
