"""Jobs that use the loaded catalogue, against the plain-Python model on whole tables."""

from __future__ import annotations

import ast
import json
import os
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from marquee.functions.literals import texts_of_key
from marquee.operators.combine import shared_members
from marquee.plans import audience_jobs, gap_jobs, load_jobs, wiki_jobs
from marquee.plans.inputs import FilmInputs
from marquee.sources.tables import TableStore

ROLES = {"producers": 23, "director": 24, "starring": 25, "cinematography": 26, "editors": 27, "writers": 28, "composers": 29}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def m(tables):
    records = brute.load_records(os.path.join(tables, "wiki_movies.parquet"))
    wiki, meta = brute.clean_wiki(records), brute.clean_metadata(os.path.join(tables, "movies_metadata.parquet"))
    rated = pd.read_parquet(os.path.join(tables, "ratings.parquet")).dropna(subset=["rating"])
    return {"records": records, "wiki": wiki, "meta": meta, "movies": brute.build_movies(wiki, meta), "rated": rated}


def _rows(df):
    return brute.bag(tuple(r) for r in df.collect())


def test_genre_charts(spark, tables, m):
    films, titles = defaultdict(set), defaultdict(list)
    for r in m["movies"]:
        films[r[1]] |= {g["name"] for g in ast.literal_eval(r[15] or "[]")}
        titles[r[1]] += [r[2]] if r[2] is not None else []
    raters = m["rated"].groupby("movieId")["userId"].nunique().to_dict()
    mean = m["rated"].groupby("movieId")["rating"].mean().to_dict()
    by_genre = defaultdict(list)
    for film, genres in films.items():
        for g in genres:
            if raters.get(film):
                by_genre[g].append((raters[film], film))
    want = []
    for g, own in by_genre.items():
        for n, film in own:
            if (rank := 1 + sum(x > n for x, _ in own)) <= 10:
                want.append((g, rank, film, min(titles[film], default=None), n, mean[film]))
    assert want and _rows(audience_jobs.popular_films_by_genre(spark, tables)) == brute.bag(want)


def test_people(spark, tables, m):
    credited, years, revenue = defaultdict(set), defaultdict(list), defaultdict(list)
    for r in m["movies"]:
        years[r[1]] += [r[11].year] if r[11] else []
        revenue[r[1]] += [r[10]] if r[10] is not None else []
        for role, at in ROLES.items():
            for name in r[at] or []:
                if name and name.strip():
                    credited[role, name.strip()].add(r[1])
    count, total = (m["rated"].groupby("movieId")["rating"].agg(x).to_dict() for x in ("count", "sum"))
    want = []
    for (role, name), own in credited.items():
        y, money = [x for f in own for x in years[f]], [max(revenue[f]) for f in own if revenue[f]]
        n = sum(count.get(f, 0) for f in own)
        want.append((role, name, len(own), min(y, default=None), max(y, default=None), sum(money) if money else None, n,
                     sum(total.get(f, 0) for f in own) / n if n else None))
    assert want and _rows(audience_jobs.people_track_record(spark, tables)) == brute.bag(want)


def test_names_in_literals(spark):
    """Made-up literals with mixed quotes, escapes and texts that look like entries."""
    written = [
        [{"id": 1, "name": "It's"}, {"name": 'a"b\'c\\\n\té', "id": None}, {"x": "'name': 'No'", "name": "It"}, {"name": "It"}], [], [{"name": ""}]]
    broken = [None, "", "[{'name': 'A'}", "{'name': 'A'}", "x [{'name': 'A'}]", "[{'name': 5}]", "[{'name': 'A' 'B'}]"]
    rows = [(i, repr(x)) for i, x in enumerate(written)] + [(i, x) for i, x in enumerate(broken, len(written))]
    rows.append((99, r"[{'name': '\x41é'}]"))
    got = dict(spark.createDataFrame(rows, "i int, t string").select("i", texts_of_key(F.col("t"), "name")).collect())
    assert got == {0: list(dict.fromkeys(e["name"] for e in written[0])), 1: [], 2: [""], 99: ["Aé"]} | {i: [] for i in range(3, 10)}


def test_lost_films(spark, tables, m):
    reached = {(r[0], r[1]) for r in m["movies"]}
    wiki = {w[0]: w for w in m["wiki"]}
    meta_ids, want = {x["imdb_id"] for x in m["meta"]}, []
    for no, _text, rec in m["records"]:
        film = brute.film_id(rec) if brute.is_film(rec) else None
        reason = ("not_a_film" if not brute.is_film(rec) else "no_id" if film is None else "duplicate" if no not in wiki
                  else "no_match" if film not in meta_ids else None if film in {i for i, _ in reached} else "contradictory_dates")
        want += [("wiki", str(no), reason)] if reason else []
    dates = {w[1]: w[7] for w in m["wiki"] if w[1]}
    rows = pd.read_parquet(os.path.join(tables, "movies_metadata.parquet")).astype(object)
    for r in rows.where(rows.notnull(), None).to_dict("records"):
        film, day = r["imdb_id"], brute.to_date(r["release_date"])
        apart = film in dates and dates[film] and day and dates[film] > date(1996, 1, 1) and day < date(1965, 1, 1)
        reason = ("adult" if r["adult"] == "True" else "corrupt" if r["adult"] != "False" else "no_id" if film is None
                  else "no_match" if film not in dates else "contradictory_dates" if apart else None)
        want += [("metadata", r["id"], reason)] if reason else []
    assert len({w[2] for w in want}) > 4 and _rows(gap_jobs.trace_lost_films(spark, tables)) == brute.bag(want)


def _title(text):
    words = text.lower().split() if isinstance(text, str) else []
    return " ".join(words[1:] if len(words) > 1 and words[0] in ("the", "a", "an") else words) or None


def test_recovered_films(spark, tables, m):
    linked_wiki, linked_meta = {r[0] for r in m["movies"]}, {r[1] for r in m["movies"]}
    seen, wiki = set(), defaultdict(list)
    for no, text, rec in sorted(m["records"], key=lambda r: r[0]):
        film = brute.film_id(rec)
        if not brute.is_film(rec) or (film or text) in seen:
            continue
        seen.add(film or text)
        year = str(rec.get("year"))
        if film not in linked_wiki and _title(rec.get("title")) and re.fullmatch(r"\d+", year):
            wiki[_title(rec["title"]), int(year)].append(no)
    pairs = {(no, x["id"]) for x in m["meta"] if x["id"] not in linked_meta and x["release_date"]
             for no in wiki.get((_title(x["title"]), x["release_date"].year), [])}
    n = Counter(("w", a) for a, _ in pairs) + Counter(("m", b) for _, b in pairs)
    want = [(a, b, n["w", a] == n["m", b] == 1) for a, b in pairs]
    assert _rows(gap_jobs.recover_unlinked_films(spark, tables)) == brute.bag(want)


def test_title_keys(spark):
    titles = ["The  Film ", "the film", "A", "The", "  an\tEgg", "Theatre", "", " ", None, "É"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in titles], "t string").select(gap_jobs.title_key(F.col("t"))).collect()]
    assert got == ["film", "film", "a", "the", "egg", "theatre", None, None, None, "é"]


def test_large_groups_lose_no_pair(spark):
    sets = spark.range(60).selectExpr("id % 2 as g", "id div 2 as v")
    got = {(r.first, r.second): r.shared for r in shared_members(sets, "g", "v", block=7).collect()}
    assert got == {p: 2 for p in combinations(range(30), 2)}


def test_pairs_are_cut_to_the_nearest_where_they_are_counted(spark):
    rows = [(g, v) for v in range(12) for g in range(v + 1)]  # member v is in the groups 0 to v
    sets = spark.createDataFrame(rows, "g long, v long")
    got = {(r.first, r.second): (r.shared, r.first_size, r.second_size) for r in shared_members(sets, "g", "v", least=3, nearest=1).collect()}
    assert all(p == (a + 1, a + 1, b + 1) and a >= 2 for (a, b), p in got.items())
    assert {(a, a + 1) for a in range(2, 11)} <= set(got) < set(combinations(range(2, 12), 2))


def _write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text.encode())


def test_json_lines_keep_their_positions_over_parts(spark, scratch):
    """Made-up records in files that are read in parts of a few hundred bytes."""
    lines = [json.dumps({"n": i, "text": "x" * (i * 7 % 90)} if i % 5 else {}) for i in range(400)]
    _write(scratch, {"a.json": "\n\n".join(lines[:150]), "b.json": "\r\n".join(lines[150:300]) + "\r\n \t\r\n", "c.json": "\n".join(lines[300:]) + "\n",
                     "d.json": '{"n": 1,\r "n": 400, "N": null}'})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        got = wiki_jobs.scan_json_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.ord, r.value) for r in got if r.key == "n") == [(i, str(i)) for i in range(401) if i % 5 or i == 400]
    assert [(r.ord, r.kind) for r in got if r.key == "N"] == [(400, "null")] and len(got) == 2 * 320 + 2


@pytest.mark.parametrize("line", ['{"a": 1', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "[1]", "null", "7", "{'a': 1}"])
def test_a_line_that_is_no_object_fails_and_names_its_file(spark, scratch, line):
    _write(scratch, {"good.json": '{"a": 1}\n', "broken.json": f'{{"a": 1}}\n{line}\n'})
    with pytest.raises(Exception, match="broken.json"):
        wiki_jobs.scan_json_lines(spark, scratch).collect()


def test_refresh_reports_and_applies_changes_once(spark, sf01, scratch):
    older, inputs, store = FilmInputs(spark, sf01), FilmInputs(spark, sf01), TableStore(root=scratch)
    older.raw_wiki = inputs.raw_wiki.where("rec_no % 10 <> 7")
    before = older.movies.unionByName(older.movies.limit(1))  # one film has a row too many
    store.write(before, "movies", "create")
    old = Counter(r.kaggle_id for r in store.read(spark, "movies").collect())
    changes = {r.kaggle_id: (r.change, r.rows_before, r.rows_after) for r in load_jobs.refresh_movies(inputs, store).collect()}
    now = store.read(spark, "movies").collect()
    assert _rows(store.read(spark, "movies")) == _rows(inputs.movies)
    new = Counter(r.kaggle_id for r in now)
    assert {k for k in old | new if old[k] != new[k]} <= set(changes) and {c[0] for c in changes.values()} >= {"added", "changed"}
    assert all((a, b) == (old[k], new[k]) for k, (_, a, b) in changes.items())
    files = sorted(os.listdir(os.path.join(scratch, "movies")))
    assert load_jobs.refresh_movies(inputs, store).isEmpty() and sorted(os.listdir(os.path.join(scratch, "movies"))) == files


def test_a_failed_replacement_leaves_the_table(spark, scratch):
    store = TableStore(root=scratch)
    store.write(spark.range(3), "t", "create")
    with pytest.raises(Exception, match="broken row"):
        store.replace_whole(spark.range(2).select(F.raise_error(F.lit("broken row")).alias("id")), "t")
    assert store.read(spark, "t").count() == 3
    store.replace_whole(store.read(spark, "t").where("id > 0"), "t")
    assert store.read(spark, "t").count() == 2
