"""What the load loses: input rows that reach no row of the movies table, and films to win back.

Each job takes ``(spark, tables_dir)``; the folder holds the wiki records and the metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import variants
from marquee.operators import records as recops
from marquee.plans import films, rules
from marquee.plans.inputs import FilmInputs


def trace_lost_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wiki record and metadata row that is part of no film, with the first reason: ``source, row_id, reason``."""
    inputs = FilmInputs(spark, tables_dir)
    clean = inputs.clean_wiki.select("rec_no", "imdb_id", "release_date")
    after, before = F.lit(rules.WIKI_DATE_AFTER).cast("date"), F.lit(rules.KAGGLE_DATE_BEFORE).cast("date")

    # A wiki film is lost to the date rule only if all metadata rows of its id are.
    dated = inputs.clean_metadata.where("imdb_id is not null").groupBy(F.col("imdb_id").alias("meta_id")).agg(
        F.max(F.col("release_date").isNull() | (F.col("release_date") >= before)).alias("keeps"))
    is_film = recops.key_presence(F.col("rec"), rules.DIRECTOR_KEYS, rules.REQUIRED_KEYS, rules.EXCLUDED_KEYS)
    records = films.with_film_id(inputs.parsed_wiki).select("rec_no", "imdb_id", is_film.alias("is_film"))
    first = clean.select(F.col("rec_no").alias("first_no"), "release_date")
    wiki = records.join(first, records["rec_no"] == first["first_no"], "left").join(dated, F.col("imdb_id") == F.col("meta_id"), "left")
    reason = (
        F.when(~F.col("is_film"), "not_a_film")
        .when(F.col("imdb_id").isNull(), "no_id")
        .when(F.col("first_no").isNull(), "duplicate")
        .when(F.col("meta_id").isNull(), "no_match")
        .when((F.col("release_date") > after) & ~F.col("keeps"), "contradictory_dates")
    )
    lost_wiki = wiki.select(F.lit("wiki").alias("source"), F.col("rec_no").cast("string").alias("row_id"), reason.alias("reason"))

    # The strict checks decide the reason's value, so they run on every kept row.
    raw = inputs.raw_metadata
    adult = F.col(rules.ADULT_FLAG)
    early = F.when(adult.eqNullSafe(F.lit("True")), "adult").when(~adult.eqNullSafe(F.lit(rules.KEEP_ADULT)), "corrupt").when(
        films.metadata_checks(raw) & F.col("imdb_id").isNull(), "no_id")
    meta = raw.select("id", "imdb_id", F.to_date("release_date").alias("meta_date"), early.alias("early"))
    found = clean.where("imdb_id is not null").select(F.col("imdb_id").alias("wiki_id"), "release_date")
    meta = meta.join(found, meta["imdb_id"] == found["wiki_id"], "left")
    reason = F.coalesce("early", F.when(F.col("wiki_id").isNull(), "no_match").when(
        (F.col("release_date") > after) & (F.col("meta_date") < before), "contradictory_dates"))
    lost_meta = meta.select(F.lit("metadata").alias("source"), F.col("id").alias("row_id"), reason.alias("reason"))
    return lost_wiki.unionByName(lost_meta).where("reason is not null")


def title_key(title: Column) -> Column:
    """A title without regard to case, white space and a leading article; NULL if blank."""
    plain = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.nullif(F.regexp_replace(plain, "^(?:the|a|an) (?=.)", ""), F.lit(""))


def recover_unlinked_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that the id join misses, matched by title and year: ``rec_no, kaggle_id, sole``.

    ``sole`` marks matches whose two sides match nothing else.
    """
    inputs = FilmInputs(spark, tables_dir)
    linked = inputs.kept_pairs.select("imdb_id", F.col("id").alias("kaggle_id"))
    year = variants.text_or_json(recops.value_of("year"))
    records = inputs.film_records.select(
        "rec_no", "imdb_id", F.coalesce("imdb_id", F.sha2("record", 256)).alias("film"),
        title_key(variants.string_value(recops.value_of("title"))).alias("key"),
        F.when(year.rlike(r"^\d+(\.0+)?$"), year.cast("double").cast("int")).alias("year"))
    # Records of one film id, or with identical text where there is none, count once: the first in source order.
    first = records.groupBy("film").agg(F.min(F.struct("rec_no", "imdb_id", "key", "year")).alias("r")).select("r.*")
    wiki = first.join(linked.select("imdb_id").distinct(), "imdb_id", "left_anti").dropna(subset=["key", "year"])
    meta = inputs.clean_metadata.select(F.col("id").alias("kaggle_id"), title_key(F.col("title")).alias("key"), F.year("release_date").alias("year"))
    meta = meta.join(linked.select("kaggle_id").distinct(), "kaggle_id", "left_anti").dropna().distinct()
    pairs = wiki.join(meta, ["key", "year"]).select("rec_no", "kaggle_id").distinct()
    alone = [F.count("*").over(Window.partitionBy(c)) == 1 for c in ("rec_no", "kaggle_id")]
    return pairs.select("rec_no", "kaggle_id", (alone[0] & alone[1]).alias("sole"))
