"""The film catalogue load, composed from the generic operators.

Every step is a ``DataFrame -> DataFrame`` function:

* wiki records: parse -> film filter -> fold alternate titles -> merge
  synonym keys -> film id -> keep first per id -> drop sparse fields -> parse
  money, dates and durations (:func:`clean_wiki_records`);
* metadata: keep sound rows -> typed columns with strict checks
  (:func:`clean_metadata_rows`);
* reconcile: join on the film id, drop contradictory dates, fill zeros from
  the wiki side, shape 31 columns (:func:`reconcile_movies`);
* ratings: one wide row of counts per film (:func:`rating_distribution`) and
  the films with their distribution (:func:`attach_rating_counts`).

Only the id deduplication, the join and the rating counts shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import casts, dates, durations, money, variants
from marquee.operators import columns as cols
from marquee.operators import combine, records, rows
from marquee.plans import rules
from marquee.sources.records import parse_records
from marquee.sources.tables import checkpointed


def parse_wiki(raw: DataFrame) -> DataFrame:
    """``(rec_no, record)`` rows to ``(rec_no, record, rec)``."""
    return parse_records(raw, "record", "rec_no")


def film_records(parsed: DataFrame) -> DataFrame:
    """Records with a director key and a link, and no episode count."""
    return records.filter_key_presence(
        parsed, any_of=rules.DIRECTOR_KEYS, all_of=rules.REQUIRED_KEYS, none_of=rules.EXCLUDED_KEYS
    )


def with_film_id(recs: DataFrame) -> DataFrame:
    """Add ``imdb_id`` from the record's link."""
    return records.extract_key(recs, "imdb_link", rules.IMDB_ID_PATTERN, "imdb_id")


def shape_records(recs: DataFrame) -> DataFrame:
    """Fold alternate titles into ``alt_titles`` and merge synonym keys."""
    folded = records.fold_keys_to_map(recs, rules.ALT_TITLE_KEYS, "alt_titles")
    return records.merge_key_aliases(folded, rules.KEY_ALIASES)


def first_per_film(recs: DataFrame) -> DataFrame:
    """The first record per film id in source order (NULL ids are one group)."""
    return rows.dedup_keep_first(recs, ["imdb_id"], "rec_no")


def surviving_films(raw: DataFrame) -> DataFrame:
    """Shaped, deduplicated film records: ``rec_no, record, rec, imdb_id, alt_titles``.

    Folding and merging never touch the link the id comes from, so records
    are deduplicated first and only the survivors are reshaped. This also
    keeps predicates that Spark derives on ``imdb_id`` (such as the join's
    not-null filter) cheap when they are pushed down to the scan.
    """
    return shape_records(first_per_film(with_film_id(film_records(parse_wiki(raw)))))


def typed_keys() -> list[str]:
    """The merged record keys that become typed columns."""
    fields = [k for _, k in rules.WIKI_TEXT_FIELDS + rules.WIKI_LIST_FIELDS]
    return fields + [rules.BOX_OFFICE_KEY, rules.BUDGET_KEY, rules.RELEASE_DATE_KEY, rules.RUNNING_TIME_KEY]


def typed_fields_only(recs: DataFrame) -> DataFrame:
    """``rec_no, imdb_id, rec`` with only the keys, synonyms included, that the typed columns read.

    Taken before the deduplication, so its shuffle carries a tenth of the keys
    and none of the original text.
    """
    wanted = sorted({k for target in typed_keys() for k in [target, *rules.KEY_ALIASES.get(target, [])]})
    keys = F.array(*[F.lit(k) for k in wanted])
    return recs.select("rec_no", "imdb_id", F.map_filter("rec", lambda k, v: F.array_contains(keys, k)).alias("rec"))


def first_typed_fields(recs: DataFrame) -> DataFrame:
    """The first record per film id with merged synonym keys, holding only what the typed columns read."""
    return records.merge_key_aliases(first_per_film(typed_fields_only(recs)), rules.KEY_ALIASES)


def _kept_flags(survivors: DataFrame, keys: list[str]) -> dict[str, Column]:
    """Per key: is it filled in enough survivors to keep?

    The decision shapes the output, so one aggregate over the survivors
    computes every flag and its single row is collected; the flags then enter
    the plan as literals.
    """
    n = F.count(F.lit(1))
    fields = [
        cols.kept_by_fill(F.count_if(variants.has_value(records.value_of(k))), n, rules.MAX_NULL_SHARE).alias(f"f{i}")
        for i, k in enumerate(keys)
    ]
    fields.append(cols.kept_by_fill(F.count("imdb_id"), n, rules.MAX_NULL_SHARE).alias("f_id"))
    row = survivors.agg(*fields).collect()[0]
    flags = {k: F.lit(bool(row[f"f{i}"])) for i, k in enumerate(keys)}
    flags["imdb_id"] = F.lit(bool(row["f_id"]))
    return flags


def typed_wiki(survivors: DataFrame) -> DataFrame:
    """Survivors to typed columns; sparse fields become all NULL.

    The survivors feed two passes - the fill flags and the typed columns - so
    they are checkpointed to the session's shared checkpoint folder first:
    the records are parsed and shuffled once, and a lost executor does not
    re-run the deduplication.
    """
    survivors = checkpointed(survivors)
    kept = _kept_flags(survivors, typed_keys())

    def field(key: str) -> Column:
        return records.value_of(key)

    def gated(key: str, expr: Column) -> Column:
        return F.when(kept[key], expr)

    # The parsers reference their text in several CASE branches, where Spark
    # does not share a common subexpression; flattening the texts in their own
    # projection first makes each one computed once per record.
    texts = {
        "box_office": variants.flatten_text(field(rules.BOX_OFFICE_KEY), ""),
        "budget": variants.flatten_text(field(rules.BUDGET_KEY), ""),
        "release_date": variants.flatten_text(field(rules.RELEASE_DATE_KEY), ""),
        "running_time": variants.flatten_text(field(rules.RUNNING_TIME_KEY), " "),
    }
    flat = survivors.select("rec_no", "imdb_id", "rec", *[e.alias(f"_{n}_text") for n, e in texts.items()])

    def text(name: str) -> Column:
        return F.col(f"_{name}_text")

    out = [F.col("rec_no"), F.when(kept["imdb_id"], F.col("imdb_id")).alias("imdb_id")]
    out += [gated(k, variants.string_value(field(k))).alias(name) for name, k in rules.WIKI_TEXT_FIELDS]
    out += [
        gated(rules.BOX_OFFICE_KEY, money.parse_box_office(text("box_office"))).alias("box_office"),
        gated(rules.BUDGET_KEY, money.parse_budget(text("budget"))).alias("budget"),
        gated(rules.RELEASE_DATE_KEY, dates.parse_release_date(text("release_date"))).alias("release_date"),
        gated(rules.RUNNING_TIME_KEY, durations.parse_minutes(text("running_time"))).alias("running_time"),
    ]
    out += [gated(k, variants.string_array(field(k))).alias(name) for name, k in rules.WIKI_LIST_FIELDS]
    return flat.select(*out)


def clean_wiki_records(raw: DataFrame) -> DataFrame:
    """Raw ``(rec_no, record)`` rows to one typed row per film id."""
    return typed_wiki(first_typed_fields(with_film_id(film_records(parse_wiki(raw)))))


def metadata_checks(raw: DataFrame) -> Column:
    """True on rows the strict casts accept; fails the job on a kept row they reject.

    Guarded by the adult flag itself, so rejected (corrupt) rows never fail,
    whatever order Spark evaluates predicates in.
    """
    kept = F.col(rules.ADULT_FLAG).eqNullSafe(F.lit(rules.KEEP_ADULT))
    budget_ok = casts.to_long_lenient(F.col("budget")).isNotNull()
    id_ok = F.col("id").isNull() | casts.to_long_lenient(F.col("id")).isNotNull()
    pop_ok = F.col("popularity").isNull() | casts.to_double_lenient(F.col("popularity")).isNotNull()
    date_ok = F.col("release_date").isNull() | casts.is_date_text(F.col("release_date"))
    checks = [
        (budget_ok, "budget is not an integer", "budget"),
        (id_ok, "id is not an integer", "id"),
        (pop_ok, "popularity is not a number", "popularity"),
        (date_ok, "release_date is not a yyyy-MM-dd date", "release_date"),
    ]
    result = F.lit(True)
    for ok, message, name in reversed(checks):
        result = F.when(kept & ~F.coalesce(ok, F.lit(False)), casts.fail(message, F.col(name))).otherwise(result)
    return result


def typed_metadata_columns() -> list[Column]:
    """Typed metadata columns in file order, for rows that passed :func:`metadata_checks`."""
    typed = {
        "budget": casts.to_long_lenient(F.col("budget")),
        "id": casts.to_long_lenient(F.col("id")),
        "popularity": casts.to_double_lenient(F.col("popularity")),
        "release_date": casts.to_date_lenient(F.col("release_date")),
        "revenue": casts.to_double_lenient(F.col("revenue")),
        "runtime": casts.to_double_lenient(F.col("runtime")),
        "vote_average": casts.to_double_lenient(F.col("vote_average")),
        "vote_count": casts.to_long_lenient(F.col("vote_count")),
        "video": casts.to_boolean_exact(F.col("video")),
    }
    return [typed.get(c, F.col(c)).alias(c) for c in rules.METADATA_COLUMNS]


def clean_metadata_rows(raw: DataFrame) -> DataFrame:
    """Keep rows whose adult flag is exactly ``False`` and type the columns.

    A kept row whose budget, id, popularity or release date does not parse
    fails the job. The check is a filter, so it runs even when a later step
    reads only a few columns.
    """
    kept = raw.filter(F.col(rules.ADULT_FLAG).eqNullSafe(F.lit(rules.KEEP_ADULT)))
    checked = kept.filter(metadata_checks(kept))
    return cols.drop_columns(checked.select(*typed_metadata_columns()), [rules.ADULT_FLAG])


def film_pairs(wiki: DataFrame, meta: DataFrame) -> DataFrame:
    """Cleaned wiki and metadata rows paired on equal, non-NULL ``imdb_id``.

    Shared fields get ``_wiki`` / ``_kaggle`` suffixes; a repeated id on
    either side multiplies rows.
    """
    return combine.join_inner_suffixed(wiki, meta, ["imdb_id"], ("_wiki", "_kaggle"))


def contradictory_dates() -> Column:
    """Wiki date after the first bound while the metadata date is before the second."""
    return (F.col("release_date_wiki") > F.lit(rules.WIKI_DATE_AFTER).cast("date")) & (
        F.col("release_date_kaggle") < F.lit(rules.KAGGLE_DATE_BEFORE).cast("date")
    )


def kept_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs without contradictory dates; a NULL date keeps the pair."""
    return rows.drop_outliers(pairs, contradictory_dates())


def filled_pairs(pairs: DataFrame) -> DataFrame:
    """Zero metadata runtime, budget and revenue filled from the wiki values."""
    out = pairs.withColumn("budget_kaggle", F.col("budget_kaggle").cast("double"))
    for target, backup in rules.ZERO_FILLS:
        out = cols.fill_zero_from(out, target, backup, drop_backup=False)
    return out


def shape_movies(pairs: DataFrame) -> DataFrame:
    """The 31 output columns, in order and under their output names."""
    picked = cols.select_columns(pairs, [src for _, src in rules.MOVIES_COLUMNS])
    return cols.rename_columns(picked, {src: name for name, src in rules.MOVIES_COLUMNS})


def reconcile_movies(wiki: DataFrame, meta: DataFrame) -> DataFrame:
    """Cleaned wiki films and metadata to the reconciled 31-column movies table."""
    return shape_movies(filled_pairs(kept_pairs(film_pairs(wiki, meta))))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per film, the count of rated rows with a user for each half-star value.

    One partial aggregate and one shuffle on ``movieId``; a film holding a
    large share of all rows is pre-counted in every task.
    """
    return combine.count_wide(ratings, "movieId", "rating", rules.RATING_VALUES, "userId", rules.RATING_PREFIX)


def rating_columns() -> list[str]:
    return [combine.value_label(rules.RATING_PREFIX, v) for v in rules.RATING_VALUES]


def attach_rating_counts(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """Every film with its rating counts; films without ratings keep NULL counts."""
    return combine.join_left_lookup(movies, counts, "kaggle_id", "movieId")


def ratings_with_time(ratings: DataFrame) -> DataFrame:
    """Ratings with ``timestamp`` as the UTC wall-clock ``timestamp_ntz``."""
    return ratings.withColumn("timestamp", casts.epoch_seconds_to_utc(F.col("timestamp")))


def usable_rating() -> Column:
    """True on ratings that name a viewer and one of the half-star values; never NULL."""
    return F.col("userId").isNotNull() & F.coalesce(F.col("rating").isin(rules.RATING_VALUES), F.lit(False))


def newest_ratings(ratings: DataFrame) -> DataFrame:
    """Each viewer's latest usable rating of each film: ``userId, movieId, rating, timestamp``.

    Of different ratings at one time the highest counts, so neither repeated
    rows nor their order change anything.
    """
    # Time and half stars in one number keep the newest by a plain maximum, which Spark takes before the shuffle.
    stamp = F.col("timestamp") * 16 + (F.col("rating") * 2).cast("long")
    newest = ratings.where(usable_rating()).groupBy("userId", "movieId").agg(F.max(stamp).alias("stamp"))
    half_stars = F.col("stamp").bitwiseAND(F.lit(15))
    return newest.select("userId", "movieId", (half_stars / 2).alias("rating"), F.shiftright("stamp", 4).alias("timestamp"))
