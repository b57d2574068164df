"""The Spark catalogue jobs against the plain-Python model, on whole test tables."""

from __future__ import annotations

import os

import pytest

import brute
from marquee.plans import load_jobs, metadata_jobs, movie_jobs, rating_jobs, wiki_jobs

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(tables):
    recs = brute.load_records(os.path.join(tables, "wiki_movies.parquet"))
    wiki = brute.clean_wiki(recs)
    meta = brute.clean_metadata(os.path.join(tables, "movies_metadata.parquet"))
    return {
        "recs": recs,
        "wiki": wiki,
        "meta": meta,
        "movies": brute.build_movies(wiki, meta),
        "counts": brute.rating_counts(os.path.join(tables, "ratings.parquet")),
    }


def test_clean_wiki_matches_model(spark, tables, model):
    df = wiki_jobs.clean_wiki(spark, tables)
    assert df.columns == brute.WIKI_COLUMNS
    got = brute.bag(tuple(r) for r in df.collect())
    assert got == brute.bag(model["wiki"])


def test_clean_wiki_has_one_row_per_id(spark, tables):
    df = wiki_jobs.clean_wiki(spark, tables)
    ids = [r["imdb_id"] for r in df.select("imdb_id").collect()]
    assert len(ids) == len(set(ids))


def test_clean_metadata_matches_model(spark, tables, model):
    df = metadata_jobs.clean_metadata(spark, tables)
    cols = [c for c in brute.META_COLUMNS if c != "adult"]
    assert df.columns == cols
    got = brute.bag(tuple(r) for r in df.collect())
    assert got == brute.bag([tuple(m[c] for c in cols) for m in model["meta"]])


def test_build_movies_matches_model(spark, tables, model):
    df = movie_jobs.build_movies(spark, tables)
    assert len(df.columns) == 31
    assert brute.bag(tuple(r) for r in df.collect()) == brute.bag(model["movies"])


def test_rating_counts_matches_model(spark, tables, model):
    df = rating_jobs.rating_counts(spark, tables)
    got = {r["movieId"]: list(r)[1:] for r in df.collect()}
    assert got == model["counts"]


def test_pivot_counts_equals_rating_counts(spark, tables):
    a = rating_jobs.pivot_counts(spark, tables)
    b = rating_jobs.rating_counts(spark, tables)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_movies_with_ratings_keeps_every_film(spark, tables, model):
    df = rating_jobs.movies_with_ratings(spark, tables)
    rows = df.collect()
    assert len(rows) == len(model["movies"])
    for r in rows:
        expected = model["counts"].get(r["kaggle_id"], [None] * 10)
        assert list(r)[31:] == expected


def test_row_counts_are_consistent(spark, tables, model):
    got = {r["stage"]: r["rows"] for r in load_jobs.row_counts(spark, tables).collect()}
    assert got["raw_wiki"] == len(model["recs"])
    assert got["kept_wiki"] == sum(1 for r in model["recs"] if brute.is_film(r[2]))
    assert got["deduped_wiki"] == len(model["wiki"])
    assert got["clean_metadata"] == len(model["meta"])
    assert got["movies"] == len(model["movies"])
    rated = set(model["counts"])
    assert got["unrated_movies"] == sum(1 for m in model["movies"] if m[1] not in rated)


def test_money_dates_durations_match_model_per_record(spark, tables, model):
    kept = {r[0]: r[2] for r in model["recs"] if brute.is_film(r[2])}
    money = {r["rec_no"]: (r["box_office"], r["budget"]) for r in wiki_jobs.normalize_money(spark, tables).collect()}
    for rec_no, rec in kept.items():
        bo = brute.parse_money(brute.flatten(rec.get("Box office", brute.ABSENT), ""), False)
        bu = brute.parse_money(brute.flatten(rec.get("Budget", brute.ABSENT), ""), True)
        assert brute.norm(money[rec_no][0]) == brute.norm(bo), rec.get("Box office")
        assert brute.norm(money[rec_no][1]) == brute.norm(bu), rec.get("Budget")
    dates = {r["rec_no"]: r["release_date"] for r in wiki_jobs.normalize_dates(spark, tables).collect()}
    for rec_no, d in dates.items():
        assert d == brute.parse_date(brute.flatten(kept[rec_no]["Release date"], ""))
    mins = {r["rec_no"]: r["running_time"] for r in wiki_jobs.normalize_duration(spark, tables).collect()}
    for rec_no, m in mins.items():
        assert m == brute.parse_minutes(brute.flatten(kept[rec_no]["Running time"], " "))


def test_dedup_keep_first_is_idempotent_and_partition_independent(spark, tables):
    from marquee.operators import rows
    from marquee.plans import films
    from marquee.sources.tables import read_input

    raw = read_input(spark, tables, "wiki_movies")
    base = films.with_film_id(films.film_records(films.parse_wiki(raw)))
    once = rows.dedup_keep_first(base, ["imdb_id"], "rec_no").select("rec_no")
    shuffled = rows.dedup_keep_first(base.repartition(7), ["imdb_id"], "rec_no").select("rec_no")
    twice = rows.dedup_keep_first(rows.dedup_keep_first(base, ["imdb_id"], "rec_no"), ["imdb_id"], "rec_no")
    a = sorted(r[0] for r in once.collect())
    assert a == sorted(r[0] for r in shuffled.collect())
    assert a == sorted(r[0] for r in twice.select("rec_no").collect())
