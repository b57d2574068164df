"""What the load knows of each film beyond its one row: all its names, and the facts written as list texts.

Each job takes ``(spark, tables_dir)``; the folder holds the wiki records and
the metadata. A film is a ``kaggle_id``, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import dictionaries
from marquee.operators import records
from marquee.plans import rules
from marquee.plans.inputs import FilmInputs
from marquee.sources.tables import TableStore, fresh_dir, write_table

ATTRIBUTES_TABLE = "film_attributes"
#: Columns that hold a list of dictionaries; the collection is a single one.
LIST_COLUMNS = ["genres", "spoken_languages", "production_companies", "production_countries"]
COLLECTION = "belongs_to_collection"
#: Keys that hold the code of a genre, company or collection, of a language, and of a country.
CODE_KEYS = ["id", "iso_639_1", "iso_3166_1"]
#: White space of any kind at the ends of a text.
ENDS = r"(?U)^\s+|\s+$"


def film_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name of each film in any language, with the number of films that share it: ``kaggle_id, name, films``.

    Names come from both sources' titles and the wiki's alternate titles. They
    differ by case, accents and inner spaces, but not by white space at their ends.
    """
    inputs = FilmInputs(spark, tables_dir)
    movies = inputs.movies.select("imdb_id", "kaggle_id", F.array("title", "original_title").alias("names"))
    wiki = inputs.clean_wiki.where("imdb_id is not null").select("rec_no", "imdb_id", "title")
    folded = records.fold_keys_to_map(inputs.parsed_wiki, rules.ALT_TITLE_KEYS, "alt_titles").where("alt_titles is not null")
    others = folded.select("rec_no", F.flatten(F.filter(F.map_values("alt_titles"), lambda v: v.isNotNull())).alias("others"))
    wiki = wiki.join(others, "rec_no", "left").select(
        "imdb_id", F.concat(F.array("title"), F.coalesce("others", F.array().cast("array<string>"))).alias("names"))
    of_wiki = movies.select("imdb_id", "kaggle_id").distinct().join(wiki, "imdb_id")
    every = movies.select("kaggle_id", "names").unionByName(of_wiki.select("kaggle_id", "names"))
    names = every.select("kaggle_id", F.explode("names").alias("name")).select("kaggle_id", F.regexp_replace("name", ENDS, "").alias("name"))
    names = names.where("name <> ''").distinct()
    return names.join(names.groupBy("name").agg(F.count("*").alias("films")), "name").select("kaggle_id", "name", "films")


def film_attributes(movies: DataFrame) -> DataFrame:
    """``kaggle_id, attribute, code, name``: the genres, companies, countries, languages and collections of each film, once each.

    Texts that are no literal of the expected form give no rows.
    """
    def values_of(column: str) -> Column:
        return F.transform(dictionaries(F.col(column), single=column == COLLECTION), lambda d: F.struct(
            F.lit(column).alias("attribute"), F.coalesce(*[d[k] for k in CODE_KEYS]).alias("code"), d["name"].alias("name")))

    every = F.concat(*[values_of(c) for c in [*LIST_COLUMNS, COLLECTION]])
    found = movies.select("kaggle_id", F.explode(every).alias("found")).select("kaggle_id", "found.*")
    return found.where("code is not null or name is not null").distinct()


def load_film_attributes(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Fill table ``film_attributes`` anew and read it back; a second run leaves the same rows."""
    store = store or TableStore(root=fresh_dir(spark, "film-attributes"))
    write_table(film_attributes(FilmInputs(spark, tables_dir).movies), store, ATTRIBUTES_TABLE, "replace")
    return store.read(spark, ATTRIBUTES_TABLE)
