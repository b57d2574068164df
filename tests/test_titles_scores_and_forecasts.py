"""Names and attributes of films, weekly charts, fair scores, current ratings and revenue forecasts against plain Python."""

from __future__ import annotations

import ast
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from math import log

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from marquee.functions.literals import dictionaries
from marquee.plans import detail_jobs, films, revenue, score_jobs
from marquee.plans.inputs import FilmInputs
from marquee.sources.tables import TableStore, checkpointed
from marquee.streaming import ratings as streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(tables):
    records = brute.load_records(os.path.join(tables, "wiki_movies.parquet"))
    wiki = brute.clean_wiki(records)
    return records, wiki, brute.build_movies(wiki, brute.clean_metadata(os.path.join(tables, "movies_metadata.parquet")))


@pytest.fixture(scope="module")
def log_rows(tables):
    return pd.read_parquet(os.path.join(tables, "ratings.parquet"))


def _rows(df):
    return brute.bag(tuple(r) for r in df.collect())


def test_titles(spark, tables, model):
    records, wiki, movies = model
    texts = {no: brute.shape(rec).get("alt_titles") or {} for no, _, rec in records}
    titles = {r.rec_no: r.title for r in FilmInputs(spark, tables).clean_wiki.select("rec_no", "title").collect()}
    of_wiki = defaultdict(set)
    for w in wiki:
        of_wiki[w[1]] |= {titles[w[0]], *[t for v in texts[w[0]].values() for t in brute.as_list(v) or []]}
    names = {(r[1], n.strip()) for r in movies for n in {r[2], r[3], *of_wiki[r[0]]} if n and n.strip()}
    films_of = Counter(n for _, n in names)
    assert len(names) > len(movies) and _rows(detail_jobs.film_titles(spark, tables)) == brute.bag((k, n, films_of[n]) for k, n in names)


def test_attributes(spark, tables, model, scratch):
    columns = {5: "belongs_to_collection", 15: "genres", 18: "spoken_languages", 20: "production_companies", 21: "production_countries"}
    want = set()
    for r in model[2]:
        for at, column in columns.items():
            try:
                found = ast.literal_eval((r[at] or "None").strip())
            except (ValueError, SyntaxError):
                continue
            for d in [found] if at == 5 and isinstance(found, dict) else found if at != 5 and isinstance(found, list) else []:
                code = next((d[k] for k in ("id", "iso_639_1", "iso_3166_1") if d.get(k) is not None), None)
                if code is not None or d.get("name") is not None:
                    want.add((r[1], column, None if code is None else str(code), d.get("name")))
    store = TableStore(root=scratch)
    for _ in range(2):
        assert want and _rows(detail_jobs.load_film_attributes(spark, tables, store)) == brute.bag(want)
    assert _rows(store.read(spark, "film_attributes")) == brute.bag(want)


def test_dictionaries_in_literals(spark):
    """Made-up literals; those that are cut off or hold other things are no literals as a whole."""
    texts = ["[{'id': 1, 'name': \"It's\"}, {'id': None, 'id': 2.5}]", "{'id': 1}", "[{'id': 1}", "[{'id': one}]", "[]", None, " [ {'a':'{\\'id\\': 3}'} ] "]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: (r.many, r.one) for r in frame.select("i", dictionaries(F.col("t")).alias("many"), dictionaries(F.col("t"), True).alias("one")).collect()}
    assert got == {0: ([{"id": "1", "name": "It's"}, {"id": "2.5"}], []), 1: ([], [{"id": "1"}]), 6: ([{"a": "{'id': 3}"}], [])} | {i: ([], []) for i in range(2, 6)}


def test_weekly_chart(spark, tables, log_rows):
    raters = defaultdict(set)
    for r in log_rows.dropna(subset=["userId", "rating"]).itertuples():
        day = datetime.fromtimestamp(r.timestamp, timezone.utc).date()
        raters[day - timedelta(days=day.weekday()), r.movieId].add(r.userId)
    weeks = defaultdict(dict)
    for (week, film), own in raters.items():
        weeks[week][film] = len(own)
    ranks = {w: {f: 1 + sum(x > n for x in own.values()) for f, n in own.items()} for w, own in weeks.items()}
    charted, want = Counter(), []
    for week in sorted(ranks):
        for film, rank in ranks[week].items():
            if rank <= 10:
                charted[film] += 1
                want.append((week, rank, film, weeks[week][film], ranks.get(week - timedelta(days=7), {}).get(film), charted[film]))
    assert _rows(score_jobs.weekly_film_chart(spark, tables)) == brute.bag(want)


def _newest(rows):
    usable = rows[rows["userId"].notna() & rows["rating"].isin([x / 2 for x in range(1, 11)])]
    return usable.sort_values(["timestamp", "rating"]).drop_duplicates(["userId", "movieId"], keep="last")


def test_fair_scores_solve_the_least_squares_problem(spark, log_rows):
    """The same problem as one dense matrix, over a few hundred films."""
    rows = _newest(log_rows)
    rows = rows[rows["movieId"].isin(sorted(rows["movieId"].unique())[:300]) & (rows["userId"] % 3 == 0)]
    film, viewer = pd.factorize(rows["movieId"]), pd.factorize(rows["userId"])
    wide = np.zeros((len(rows), len(film[1]) + len(viewer[1])))
    wide[np.arange(len(rows)), film[0]] = wide[np.arange(len(rows)), len(film[1]) + viewer[0]] = 1
    mean = rows["rating"].mean()
    exact = mean + np.linalg.solve(wide.T @ wide + 5 * np.eye(wide.shape[1]), wide.T @ (rows["rating"].to_numpy() - mean))[: len(film[1])]
    given = spark.createDataFrame(rows[["userId", "movieId", "rating"]].astype({"userId": "int64"}))
    got = score_jobs.fair_scores(given).toPandas().set_index("movieId").loc[film[1]]
    assert got["ratings"].tolist() == np.bincount(film[0]).tolist()
    assert np.abs(got["score"].to_numpy() / exact - 1).max() < 1e-4


def test_fair_scores_of_equal_and_of_no_ratings(spark):
    same = spark.createDataFrame([(1, 1, 4.0), (2, 1, 4.0), (2, 2, 4.0)], "userId long, movieId long, rating double")
    assert sorted(map(tuple, score_jobs.fair_scores(same).collect())) == [(1, 2, 4.0), (2, 1, 4.0)]
    assert score_jobs.fair_scores(same.limit(0)).isEmpty()


def test_current_ratings_after_late_repeated_and_unusable_rows(spark, tables, log_rows, scratch):
    source, store = os.path.join(scratch, "in"), TableStore(root=os.path.join(scratch, "out"))
    given = FilmInputs(spark, tables).ratings
    newest = _newest(log_rows)
    want = brute.bag((int(r.userId), r.movieId, r.rating, brute.utc(r.timestamp)) for r in newest.itertuples())
    # Newer halves come first, and the second run sends a part of the first again.
    for part in (given.where("timestamp % 2 = 1 and rating in (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) and userId is not null"), given):
        part.repartition(3).write.mode("append").parquet(source)
        got = streams.update_current_ratings(spark, source, store, os.path.join(scratch, "checkpoint"))
    assert _rows(got) == want
    rejected = given.where(~films.usable_rating())
    assert _rows(store.read(spark, "ratings_rejected")) == _rows(rejected)


def test_forecasts(spark, tables, model):
    dated = {r[1]: min(x[11] for x in model[2] if x[1] == r[1] and x[11]) for r in model[2] if r[11]}
    got = {r.kaggle_id: r.forecast for r in revenue.forecast_revenue(spark, tables).collect()}
    assert set(got) == {k for k, d in dated.items() if d >= date(2010, 1, 1)}
    assert all(0 < x < float("inf") for x in got.values())


def test_forecasts_beat_one_equal_forecast_and_ignore_later_revenue(spark, data_root):
    frame = checkpointed(revenue.films_with_revenue(FilmInputs(spark, os.path.join(data_root, "sf0.1")).movies))
    found = revenue.forecasts(frame)
    n, error, equal = revenue.forecast_errors(found).first()
    rows = found.where("revenue > 0").collect()
    assert n == len(rows) >= 100 and error <= 0.9 * equal
    assert error == pytest.approx(np.mean([abs(log(r.forecast) - log(r.revenue)) for r in rows]))
    changed = frame.withColumn("revenue", F.when(F.col("release_date") < "2010-01-01", F.col("revenue")))
    assert _rows(revenue.forecasts(changed).select("kaggle_id", "forecast")) == _rows(found.select("kaggle_id", "forecast"))


def test_more_films_do_not_take_more_passes(spark, monkeypatch):
    passes = []
    whole = score_jobs.stored
    monkeypatch.setattr(score_jobs, "stored", lambda df, label: passes.append(label) or whole(df, label))
    one = spark.range(40).selectExpr("id % 8 as userId", "id * id % 11 as movieId", "(id * 7 % 10 + 1) / 2 as rating").dropDuplicates(["userId", "movieId"])
    copies = one.crossJoin(spark.range(60).toDF("k")).selectExpr("userId + 100 * k as userId", "movieId + 100 * k as movieId", "rating")
    score_jobs.fair_scores(one)
    n = len(passes)
    score_jobs.fair_scores(copies)
    assert len(passes) == 2 * n
