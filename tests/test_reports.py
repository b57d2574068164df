"""Record, pair and rating reports against the plain-Python model, on whole tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

import brute
from marquee.plans import metadata_jobs, movie_jobs, rating_jobs, wiki_jobs

KEY_ALIASES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
    "Release date": ["Released Date", "Released", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": [
        "Productioncompany ", "Productioncompany", "Productioncompanies ", "Productioncompanies",
        "Production company(s)",
    ],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def m(tables):
    recs = brute.load_records(os.path.join(tables, "wiki_movies.parquet"))
    kept = [r for r in recs if brute.is_film(r[2])]
    surv = brute.survivors(recs)
    wiki = brute.clean_wiki(recs)
    meta = brute.clean_metadata(os.path.join(tables, "movies_metadata.parquet"))
    wd = [dict(zip(brute.WIKI_COLUMNS, w)) for w in wiki]
    pairs = [(w, x) for w in wd if w["imdb_id"] is not None for x in meta if x["imdb_id"] == w["imdb_id"]]
    return {"recs": recs, "kept": kept, "surv": surv, "meta": meta, "pairs": pairs,
            "movies": brute.build_movies(wiki, meta),
            "counts": brute.rating_counts(os.path.join(tables, "ratings.parquet")),
            "ratings": pd.read_parquet(os.path.join(tables, "ratings.parquet"))}


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def contradictory(w, x):
    a, b = w["release_date"], x["release_date"]
    return a is not None and b is not None and a > pd.Timestamp("1996-01-01").date() and b < pd.Timestamp("1965-01-01").date()


def test_fold_and_merge(spark, tables, m):
    want = []
    for rec_no, _t, rec in m["recs"]:
        alt = {k: brute.as_list(rec[k]) for k in brute.ALT_KEYS if k in rec}
        if alt:
            want.append((rec_no, alt))
    assert brute.bag(rows_of(wiki_jobs.fold_keys_to_map(spark, tables))) == brute.bag(want)
    merged = []
    for rec_no, _t, rec in m["recs"]:
        for target, ranked in KEY_ALIASES.items():
            win = next((k for k in ranked if k in rec), None)
            if win is not None:
                merged.append((rec_no, target, win, brute.compact(rec[win])))
    assert brute.bag(rows_of(wiki_jobs.merge_key_aliases(spark, tables))) == brute.bag(merged)


def test_prune_sparse_columns(spark, tables, m):
    shaped = [s[4] for s in m["surv"]]
    n = len(shaped)
    filled = Counter(k for s in shaped for k, v in s.items() if v is not None)
    filled["imdb_id"] = sum(1 for s in m["surv"] if s[3] is not None)
    want = [(k, c) for k, c in filled.items() if n - c < 0.9 * n]
    assert brute.bag(rows_of(wiki_jobs.prune_sparse_columns(spark, tables))) == brute.bag(want)


def test_flatten_and_text_jobs(spark, tables, m):
    fields = [("Box office", ""), ("Budget", ""), ("Release date", ""), ("Running time", " ")]
    want = [(r, f, brute.flatten(rec[f], sep)) for r, _t, rec in m["kept"] for f, sep in fields if rec.get(f) is not None]
    assert brute.bag(rows_of(wiki_jobs.flatten_list_values(spark, tables))) == brute.bag(want)
    bo = [(r, brute.collapse(brute.flatten(rec["Box office"], ""))) for r, _t, rec in m["kept"] if rec.get("Box office") is not None]
    assert brute.bag(rows_of(wiki_jobs.collapse_ranges(spark, tables))) == brute.bag(bo)
    bu = [(r, brute.collapse(brute.flatten(rec["Budget"], ""))) for r, _t, rec in m["kept"] if rec.get("Budget") is not None]
    stripped = [(r, re.sub(r"\[\d+\]s*", "", t)) for r, t in bu]
    assert brute.bag(rows_of(wiki_jobs.strip_citations(spark, tables))) == brute.bag(stripped)
    unmatched = [(r, t) for r, t in bu
                 if not re.search(brute.WORD, t, re.I) and not re.search(brute.GROUPED, t, re.I)]
    assert brute.bag(rows_of(wiki_jobs.filter_unmatched(spark, tables))) == brute.bag(unmatched)
    non_string = [(r, brute.compact(rec["Box office"])) for r, _t, rec in m["kept"]
                  if "Box office" in rec and rec["Box office"] is not None and not isinstance(rec["Box office"], str)]
    assert brute.bag(rows_of(wiki_jobs.filter_non_string(spark, tables))) == brute.bag(non_string)


def test_duration_groups(spark, tables, m):
    want = []
    for r, _t, rec in m["kept"]:
        if rec.get("Running time") is None:
            continue
        g = brute.DURATION_RE.search(brute.flatten(rec["Running time"], " "))
        parts = tuple((x or None) for x in g.groups()) if g else (None, None, None)
        want.append((r, *parts))
    assert brute.bag(rows_of(wiki_jobs.extract_groups(spark, tables))) == brute.bag(want)


def test_coverage_and_audits(spark, tables, m):
    first = [s[2] for s in m["surv"]]
    texts = [brute.flatten(r["Box office"], "") for r in first if r.get("Box office") is not None]
    word = [bool(re.search(brute.WORD, t, re.I)) for t in texts]
    grouped = [bool(re.search(brute.GROUPED, t, re.I)) for t in texts]
    want = {"word": sum(word), "grouped": sum(grouped), "both": sum(a and b for a, b in zip(word, grouped)),
            "neither": sum(not a and not b for a, b in zip(word, grouped)), "all": len(texts)}
    assert dict(rows_of(wiki_jobs.pattern_coverage(spark, tables))) == want
    rt = [brute.flatten(r["Running time"], " ") for r in first if r.get("Running time") is not None]
    want = {"strict": sum(1 for t in rt if re.search(r"^\d*\s*minutes$", t, re.I)),
            "loose": sum(1 for t in rt if re.search(r"^\d*\s*m", t, re.I)), "all": len(rt)}
    assert dict(rows_of(wiki_jobs.running_time_coverage(spark, tables))) == want
    audit = {r[0]: r[1:] for r in rows_of(wiki_jobs.money_parse_audit(spark, tables))}
    for field, key, budget in (("box_office", "Box office", False), ("budget", "Budget", True)):
        present = [rec[key] for _r, _t, rec in m["kept"] if rec.get(key) is not None]
        parsed = sum(1 for v in present if brute.parse_money(brute.flatten(v, ""), budget) is not None)
        assert audit[field] == (len(present), parsed, len(present) - parsed)


def test_duplicates_and_nested_counts(spark, tables, m):
    first = {}
    for r, t, rec in sorted(m["kept"]):
        first.setdefault(brute.film_id(rec), (r, t))
    want = [(r, brute.film_id(rec), first[brute.film_id(rec)][0], t == first[brute.film_id(rec)][1])
            for r, t, rec in m["kept"] if first[brute.film_id(rec)][0] != r]
    assert brute.bag(rows_of(wiki_jobs.wiki_duplicates_dropped(spark, tables))) == brute.bag(want)
    langs = Counter(brute.compact(s[2]["Language"]) if s[2].get("Language") is not None else None for s in m["surv"])
    assert brute.bag(rows_of(wiki_jobs.value_counts_nested(spark, tables))) == brute.bag(langs.items())
    present = [(s[0], brute.compact(s[2]["Box office"])) for s in m["surv"] if s[2].get("Box office") is not None]
    assert brute.bag(rows_of(wiki_jobs.filter_not_null(spark, tables))) == brute.bag(present)
    head = sorted(brute.clean_wiki(m["recs"]))[:5]
    assert rows_of(wiki_jobs.head_rows(spark, tables)) == [(h[0], h[1], h[4], h[2]) for h in head]


def test_pair_jobs(spark, tables, m):
    pairs = m["pairs"]
    joined = [(w["imdb_id"], w["rec_no"], x["id"], w["title"], x["title"], w["budget"], x["budget"],
               w["release_date"], x["release_date"]) for w, x in pairs]
    assert brute.bag(rows_of(movie_jobs.join_inner_suffixed(spark, tables))) == brute.bag(joined)
    mismatch = [(w["imdb_id"], w["title"], x["title"]) for w, x in pairs
                if w["title"] is None or x["title"] is None or w["title"] != x["title"]]
    assert brute.bag(rows_of(movie_jobs.filter_mismatch(spark, tables))) == brute.bag(mismatch)
    dates = [(w["imdb_id"], x["id"], w["release_date"], x["release_date"]) for w, x in pairs]
    bad = [d for (w, x), d in zip(pairs, dates) if contradictory(w, x)]
    good = [d for (w, x), d in zip(pairs, dates) if not contradictory(w, x)]
    assert brute.bag(rows_of(movie_jobs.filter_range(spark, tables))) == brute.bag(bad)
    assert brute.bag(rows_of(movie_jobs.drop_outliers(spark, tables))) == brute.bag(good)
    bins = Counter((math.floor((w["running_time"] or 0) / 10) * 10.0, math.floor((x["runtime"] or 0) / 10) * 10.0)
                   for w, x in pairs)
    assert brute.bag(rows_of(movie_jobs.compare_sources(spark, tables))) == brute.bag((a, b, c) for (a, b), c in bins.items())


def test_fill_and_agreement(spark, tables, m):
    kept = [(w, x) for w, x in m["pairs"] if not contradictory(w, x)]

    def fill(mv, wv):
        return wv if mv == 0 else mv

    filled = [(w["imdb_id"], x["id"], fill(x["runtime"], w["running_time"]),
               fill(float(x["budget"]), w["budget"]), fill(x["revenue"], w["box_office"])) for w, x in kept]
    assert brute.bag(rows_of(movie_jobs.fill_zero_from(spark, tables))) == brute.bag(filled)
    outcomes = Counter()
    for w, x in kept:
        for field, a, b, zero in (("title", w["title"], x["title"], False),
                                  ("release_date", w["release_date"], x["release_date"], False),
                                  ("runtime", w["running_time"], x["runtime"], True),
                                  ("budget", w["budget"], x["budget"], True),
                                  ("revenue", w["box_office"], x["revenue"], True)):
            ha = a is not None and not (zero and a == 0)
            hb = b is not None and not (zero and b == 0)
            o = ("agree" if a == b else "differ") if ha and hb else "wiki_only" if ha else "kaggle_only" if hb else "neither"
            outcomes[(field, o)] += 1
    got = rows_of(movie_jobs.source_agreement_report(spark, tables))
    assert brute.bag(got) == brute.bag((f, o, c) for (f, o), c in outcomes.items())


def test_movie_reports(spark, tables, m):
    movies = m["movies"]
    missing = [(r[0], r[1], r[2]) for r in movies if r[2] is None or r[2] == ""]
    assert brute.bag(rows_of(movie_jobs.filter_missing(spark, tables))) == brute.bag(missing)
    cols = movie_jobs.build_movies(spark, tables).columns
    constant = [c for i, c in enumerate(cols) if movies and len({brute.norm(r[i]) for r in movies}) == 1]
    assert sorted(r[0] for r in rows_of(movie_jobs.constant_columns(spark, tables))) == sorted(constant)
    rated = set(m["counts"])
    unrated = [(r[0], r[1], r[2]) for r in movies if r[1] not in rated]
    assert brute.bag(rows_of(rating_jobs.unrated_films(spark, tables))) == brute.bag(unrated)
    filled = [(r[0], r[1], *[c or 0 for c in m["counts"].get(r[1], [None] * 10)]) for r in movies]
    assert brute.bag(rows_of(rating_jobs.fill_nulls(spark, tables))) == brute.bag(filled)


def test_metadata_duplicate_ids(spark, tables, m):
    cols = [c for c in brute.META_COLUMNS if c != "adult"]
    by_id = {}
    for x in m["meta"]:
        if x["id"] is not None:
            by_id.setdefault(x["id"], []).append(tuple(brute.norm(x[c]) for c in cols))
    want = [(i, len(v), len(set(v))) for i, v in by_id.items() if len(v) > 1]
    assert brute.bag(rows_of(metadata_jobs.metadata_duplicate_ids(spark, tables))) == brute.bag(want)


def test_approximate_rating_jobs_within_bounds(spark, tables, m):
    r = m["ratings"]
    rated = r[r["movieId"].notna() & r["rating"].notna()]
    groups = {int(k): sorted(g["rating"].tolist()) for k, g in rated.groupby("movieId")}
    got = {row[0]: row[1:] for row in rows_of(rating_jobs.median_rating_approx(spark, tables))}
    assert set(got) == set(groups)
    for movie, values in groups.items():
        n, median = len(values), got[movie][1]
        assert got[movie][0] == n
        slack = max(1, 0.01 * n)
        ranks = [i for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(i - n / 2) for i in range(ranks[0], ranks[-1] + 1)) <= slack + 1
    users = r[r["movieId"].notna() & r["userId"].notna()]
    exact = users.groupby("movieId")["userId"].nunique().to_dict()
    approx = dict(rows_of(rating_jobs.raters_per_film_approx(spark, tables)))
    assert set(approx) == {int(k) for k in exact}
    for movie, n in exact.items():
        assert abs(approx[int(movie)] - n) <= 0.05 * n


def test_release_date_lag(spark, tables, m):
    bands = movie_jobs.LAG_BANDS
    want = Counter()
    for w, x in m["pairs"]:
        a, b = w["release_date"], x["release_date"]
        if a is None or b is None:
            key = (len(bands), "undecidable")
        else:
            gap = abs((b - a).days)
            i = max(j for j, (_, low) in enumerate(bands) if gap >= low)
            key = (i, bands[i][0])
        n, later = want.get(key, (0, 0))
        want[key] = (n + 1, later + (a is not None and b is not None and b > a))
    got = rows_of(movie_jobs.release_date_lag(spark, tables))
    assert brute.bag(got) == brute.bag((k[0], k[1], n, later) for k, (n, later) in want.items())
