"""Queries whose result plain SQL can state, compared with their DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

import brute
from marquee.plans import metadata_jobs, rating_jobs, wiki_jobs

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (metadata_jobs.filter_flag, metadata_jobs.SOUND_METADATA_SQL, False),
    (metadata_jobs.filter_out_of_domain, metadata_jobs.QUARANTINED_METADATA_SQL, False),
    (metadata_jobs.cast_boolean, metadata_jobs.VIDEO_FLAG_SQL, False),
    (metadata_jobs.cast_numeric_lenient, metadata_jobs.LENIENT_NUMBERS_SQL, False),
    (metadata_jobs.null_profile, metadata_jobs.METADATA_NULL_PROFILE_SQL, False),
    (rating_jobs.epoch_to_timestamp, rating_jobs.RATING_TIMES_SQL, False),
    (rating_jobs.value_counts, rating_jobs.RATING_VALUE_COUNTS_SQL, True),
    (rating_jobs.group_count, rating_jobs.RATERS_PER_FILM_AND_VALUE_SQL, False),
    (rating_jobs.rating_counts, rating_jobs.RATING_DISTRIBUTION_SQL, False),
    (rating_jobs.pivot_counts, rating_jobs.RATING_DISTRIBUTION_SQL, False),
    (rating_jobs.rating_counts_by_month, rating_jobs.MONTHLY_RATING_DISTRIBUTION_SQL, False),
    (rating_jobs.describe_numeric, rating_jobs.RATING_SUMMARY_SQL, False),
    (rating_jobs.histogram, rating_jobs.RATING_HISTOGRAM_SQL, False),
    (rating_jobs.film_rating_stats, rating_jobs.FILM_RATING_STATS_SQL, False),
    (wiki_jobs.filter_key_presence, wiki_jobs.FILM_RECORDS_SQL, False),
    (wiki_jobs.extract_id, wiki_jobs.FILM_IDS_SQL, False),
    (wiki_jobs.dedup_keep_first, wiki_jobs.FIRST_FILM_RECORDS_SQL, False),
    (wiki_jobs.slice_rows, wiki_jobs.LAST_RECORDS_SQL, True),
    (wiki_jobs.schema_profile, wiki_jobs.KEY_CENSUS_SQL, False),
]

TABLES = ["wiki_movies", "movies_metadata", "ratings"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    yield con
    con.close()


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, duck, folder, job, sql, ordered):
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(_plain(v) for v in r) for r in cur.fetchall()]
    assert df.columns == names
    if ordered:
        assert [tuple(brute.norm(x) for x in r) for r in got] == [tuple(brute.norm(x) for x in r) for r in want]
    else:
        assert brute.bag(got) == brute.bag(want)
