"""Jobs over the scraped wiki film records.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the folder
holds ``wiki_movies.parquet`` (``rec_no long, record string``: one JSON object
per row, ``rec_no`` giving source order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import dates, durations, money, variants
from marquee.operators import columns as cols
from marquee.operators import profile
from marquee.operators import records as recops
from marquee.operators import rows
from marquee.plans import films, rules
from marquee.plans.inputs import FilmInputs
from marquee.sources import records as recsrc


def _present(key: str) -> Column:
    return variants.has_value(recops.value_of(key))


def _flat(key: str, sep: str = "") -> Column:
    return variants.flatten_text(recops.value_of(key), sep)


def filter_key_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that look like films: a director key, a link, no episode count."""
    return FilmInputs(spark, tables_dir).film_records.select("rec_no", "record")


def fold_keys_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's alternate-title keys gathered into ``alt_titles``."""
    parsed = FilmInputs(spark, tables_dir).parsed_wiki
    folded = recops.fold_keys_to_map(parsed, rules.ALT_TITLE_KEYS, "alt_titles")
    return folded.filter(F.col("alt_titles").isNotNull()).select("rec_no", "alt_titles")


def merge_key_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record and target field, the synonym key that wins and its value."""
    parsed = FilmInputs(spark, tables_dir).parsed_wiki
    return recops.alias_winners(parsed, rules.KEY_ALIASES, "rec_no")


def extract_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film id of every record, from its link text."""
    parsed = FilmInputs(spark, tables_dir).parsed_wiki
    return films.with_film_id(parsed).select("rec_no", "imdb_id")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first film record per id in source order."""
    return FilmInputs(spark, tables_dir).first_records.select("rec_no", "imdb_id", "record")


def prune_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the shaped, deduplicated films filled often enough to keep.

    One row per kept field with its non-null count; ``alt_titles`` and
    ``imdb_id`` count as fields.
    """
    survivors = FilmInputs(spark, tables_dir).survivors
    # Every record gives one entry per filled field and one without a name, which counts the records.
    entry = lambda name, derived: F.struct(name.cast("string").alias("column_name"), F.lit(derived).alias("derived"))
    filled = F.map_keys(F.map_filter("rec", lambda k, v: variants.has_value(v)))
    derived = [F.when(F.col(c).isNotNull(), entry(F.lit(c), True)) for c in ("alt_titles", "imdb_id")]
    entries = F.concat(
        F.array(entry(F.lit(None), True)), F.array_compact(F.array(*derived)), F.transform(filled, lambda k: entry(k, False)))
    counts = survivors.select(F.explode(entries).alias("e")).groupBy("e.column_name", "e.derived").agg(F.count(F.lit(1)).alias("non_null"))
    # One row per field is left here, so a single window over them is small.
    n = F.max(F.when(F.col("column_name").isNull(), F.col("non_null"))).over(Window.partitionBy())
    kept = counts.withColumn("n", n).filter(cols.kept_by_fill(F.col("non_null"), F.col("n"), rules.MAX_NULL_SHARE))
    return kept.filter(F.col("column_name").isNotNull()).select("column_name", "non_null")


FLATTENED_FIELDS = [
    (rules.BOX_OFFICE_KEY, ""),
    (rules.BUDGET_KEY, ""),
    (rules.RELEASE_DATE_KEY, ""),
    (rules.RUNNING_TIME_KEY, " "),
]


def flatten_list_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money, date and duration values as single texts, lists joined."""
    kept = FilmInputs(spark, tables_dir).film_records
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("field"), _present(k).alias("present"), _flat(k, sep).alias("text"))
            for k, sep in FLATTENED_FIELDS
        ]
    )
    exploded = kept.select("rec_no", F.explode(entries).alias("e"))
    return exploded.filter("e.present").select("rec_no", "e.field", "e.text")


def filter_non_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box office values that are neither a string nor JSON null."""
    kept = FilmInputs(spark, tables_dir).film_records
    v = recops.value_of(rules.BOX_OFFICE_KEY)
    k = variants.kind(v)
    return kept.filter(v.isNotNull() & ~k.isin(variants.STRING, variants.NULL)).select(
        "rec_no", variants.compact_json(v).alias("value")
    )


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census of the keys of all raw records, by kind of value."""
    return recops.key_census(FilmInputs(spark, tables_dir).parsed_wiki)


def widen_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw records as one wide table with a column per distinct key."""
    return recops.widen_records(FilmInputs(spark, tables_dir).parsed_wiki, "rec_no")


def scan_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files as ``(ord, key, kind, value)`` rows in source order."""
    return recsrc.key_values(recsrc.read_json_arrays(spark, path), "ord")


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as ``(ord, key, kind, value)`` rows in source order."""
    return recsrc.key_values(recsrc.read_json_lines(spark, path), "ord")


def normalize_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box office and budget of each film record in dollars."""
    kept = FilmInputs(spark, tables_dir).film_records
    return kept.select(
        "rec_no",
        money.parse_box_office(_flat(rules.BOX_OFFICE_KEY)).alias("box_office"),
        money.parse_budget(_flat(rules.BUDGET_KEY)).alias("budget"),
    )


def collapse_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box office texts with dollar ranges reduced to their upper end."""
    kept = FilmInputs(spark, tables_dir).film_records
    return kept.filter(_present(rules.BOX_OFFICE_KEY)).select(
        "rec_no", money.collapse_ranges(_flat(rules.BOX_OFFICE_KEY)).alias("text")
    )


def strip_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget texts with ranges collapsed and citation markers removed."""
    kept = FilmInputs(spark, tables_dir).film_records
    return kept.filter(_present(rules.BUDGET_KEY)).select(
        "rec_no", money.budget_text(_flat(rules.BUDGET_KEY)).alias("text")
    )


def filter_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget texts that neither dollar form matches."""
    kept = FilmInputs(spark, tables_dir).film_records
    text = money.collapse_ranges(_flat(rules.BUDGET_KEY))
    with_text = kept.filter(_present(rules.BUDGET_KEY)).select("rec_no", text.alias("text"))
    t = F.col("text")
    return with_text.filter(~money.matches_word(t) & ~money.matches_grouped(t))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release dates of film records as dates."""
    kept = FilmInputs(spark, tables_dir).film_records
    return kept.filter(_present(rules.RELEASE_DATE_KEY)).select(
        "rec_no", dates.parse_release_date(_flat(rules.RELEASE_DATE_KEY)).alias("release_date")
    )


def normalize_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running times of film records in minutes."""
    kept = FilmInputs(spark, tables_dir).film_records
    return kept.filter(_present(rules.RUNNING_TIME_KEY)).select(
        "rec_no", durations.parse_minutes(_flat(rules.RUNNING_TIME_KEY, " ")).alias("running_time")
    )


def extract_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time text split into hours, minutes and plain minutes."""
    kept = FilmInputs(spark, tables_dir).film_records
    hours, minutes, plain = durations.duration_groups(_flat(rules.RUNNING_TIME_KEY, " "))
    return kept.filter(_present(rules.RUNNING_TIME_KEY)).select(
        "rec_no", hours.alias("hours"), minutes.alias("minutes"), plain.alias("plain_minutes")
    )


def pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many box office texts of the first film records each dollar form covers."""
    first = FilmInputs(spark, tables_dir).first_records
    texts = first.filter(_present(rules.BOX_OFFICE_KEY)).select(_flat(rules.BOX_OFFICE_KEY).alias("text"))
    return profile.pattern_coverage(
        texts, F.col("text"), {"word": "(?iU)" + money.WORD, "grouped": "(?iU)" + money.GROUPED}
    )


def running_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many running-time texts look like plain minutes, strictly and loosely."""
    first = FilmInputs(spark, tables_dir).first_records
    texts = first.filter(_present(rules.RUNNING_TIME_KEY)).select(_flat(rules.RUNNING_TIME_KEY, " ").alias("text"))
    t = F.col("text")
    row = texts.agg(
        F.count_if(durations.looks_strict_minutes(t)).alias("strict"),
        F.count_if(durations.looks_loose_minutes(t)).alias("loose"),
        F.count(F.lit(1)).alias("all"),
    )
    entries = F.array(*[F.struct(F.lit(n).alias("pattern"), F.col(f"`{n}`").alias("texts")) for n in ("strict", "loose", "all")])
    return row.select(F.explode(entries).alias("e")).select("e.pattern", "e.texts")


def money_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per money field: present values, values parsed and values left NULL."""
    kept = FilmInputs(spark, tables_dir).film_records
    parsers = {"box_office": money.parse_box_office, "budget": money.parse_budget}
    aggs = []
    for name, key in rules.MONEY_FIELDS:
        aggs.append(F.count_if(_present(key)).alias(f"{name}_present"))
        aggs.append(F.count(parsers[name](_flat(key))).alias(f"{name}_parsed"))
    row = kept.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(f"{name}_present").alias("present"),
                F.col(f"{name}_parsed").alias("parsed"),
            )
            for name, _ in rules.MONEY_FIELDS
        ]
    )
    out = row.select(F.explode(entries).alias("e")).select("e.field", "e.present", "e.parsed")
    return out.withColumn("unparsed", F.col("present") - F.col("parsed"))


def wiki_duplicates_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film records dropped as later duplicates of an id, with the record kept instead.

    Records without an id form one group, which may hold a large share of
    all records, so it never moves through a shuffle: its first record is one
    collected row, and every other such record is compared with it in place.
    Records with an id get their id's first record from one partial
    aggregate joined back on the id.
    """
    kept = FilmInputs(spark, tables_dir).film_records.select("rec_no", "imdb_id", "record")
    out = ["rec_no", "imdb_id", "kept_rec_no", "exact_copy"]

    with_id = kept.filter(F.col("imdb_id").isNotNull())
    firsts = with_id.groupBy("imdb_id").agg(
        F.min("rec_no").alias("kept_rec_no"), F.min_by("record", "rec_no").alias("kept_record")
    )
    by_id = (
        with_id.join(firsts, "imdb_id", "inner")
        .filter(F.col("rec_no") != F.col("kept_rec_no"))
        .withColumn("exact_copy", F.col("record") == F.col("kept_record"))
        .select(*out)
    )

    no_id = kept.filter(F.col("imdb_id").isNull())
    first = no_id.agg(F.min("rec_no").alias("r"), F.min_by("record", "rec_no").alias("t")).first()
    if first is None or first["r"] is None:
        return by_id
    without_id = no_id.filter(F.col("rec_no") != F.lit(first["r"])).select(
        "rec_no",
        "imdb_id",
        F.lit(first["r"]).cast("long").alias("kept_rec_no"),
        (F.col("record") == F.lit(first["t"])).alias("exact_copy"),
    )
    return by_id.unionByName(without_id)


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five cleaned films in source order."""
    clean = FilmInputs(spark, tables_dir).clean_wiki
    return rows.head_rows(clean, "rec_no", 5).select("rec_no", "imdb_id", "title", "url")


def slice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five raw records in source order."""
    raw = FilmInputs(spark, tables_dir).raw_wiki
    return rows.tail_rows(raw, "rec_no", 5).select("rec_no", "record")


def value_counts_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of whole Language values among the first film records."""
    first = FilmInputs(spark, tables_dir).first_records
    v = recops.value_of("Language")
    values = first.select(F.when(variants.has_value(v), variants.compact_json(v)).alias("value"))
    return profile.value_counts(values, "value")


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present box office values of the first film records, as JSON text."""
    first = FilmInputs(spark, tables_dir).first_records
    v = recops.value_of(rules.BOX_OFFICE_KEY)
    return rows.filter_not_null(
        first.select("rec_no", F.when(variants.has_value(v), variants.compact_json(v)).alias("value")), "value"
    )


def clean_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per film id with parsed money, release date and running time."""
    return FilmInputs(spark, tables_dir).clean_wiki


# Reference SQL (DuckDB dialect) over a view ``wiki_movies`` of the input.

def _has_key(key: str) -> str:
    return f"list_contains(json_keys(record), '{key}')"


FILM_RECORDS_SQL = (
    "SELECT rec_no, record FROM wiki_movies WHERE ("
    + " OR ".join(_has_key(k) for k in rules.DIRECTOR_KEYS)
    + ") AND "
    + " AND ".join(_has_key(k) for k in rules.REQUIRED_KEYS)
    + " AND "
    + " AND ".join(f"NOT {_has_key(k)}" for k in rules.EXCLUDED_KEYS)
)

FILM_IDS_SQL = r"""
SELECT rec_no,
       CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR'
            THEN nullif(regexp_extract(record ->> '$.imdb_link', 'tt\d{7}'), '') END AS imdb_id
FROM wiki_movies
"""

FIRST_FILM_RECORDS_SQL = f"""
WITH films AS ({FILM_RECORDS_SQL}),
ids AS (
  SELECT rec_no, record,
         CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR'
              THEN nullif(regexp_extract(record ->> '$.imdb_link', 'tt\\d{{7}}'), '') END AS imdb_id
  FROM films)
SELECT rec_no, imdb_id, record FROM ids
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY rec_no) = 1
"""

LAST_RECORDS_SQL = """
SELECT rec_no, record FROM wiki_movies ORDER BY rec_no DESC LIMIT 5
"""

KEY_CENSUS_SQL = """
WITH pairs AS (
  SELECT json_type(record, '$."' || replace(k, '"', '\\"') || '"') AS t
       , k AS key
  FROM wiki_movies, unnest(json_keys(record)) AS u(k))
SELECT key, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE t = 'NULL')::BIGINT AS nulls,
       count(*) FILTER (WHERE t = 'VARCHAR')::BIGINT AS strings,
       count(*) FILTER (WHERE t = 'ARRAY')::BIGINT AS lists,
       count(*) FILTER (WHERE t NOT IN ('NULL', 'VARCHAR', 'ARRAY'))::BIGINT AS others
FROM pairs GROUP BY key
"""
