"""Readers, table sinks, the load job and the streaming jobs, on inputs the tests write."""

from __future__ import annotations

import json
import os
import time

import pytest

from marquee.plans import films, load_jobs, movie_jobs, rating_jobs, rules, wiki_jobs
from marquee.sources.csv import read_csv_text, read_csv_typed
from marquee.sources.tables import TableStore, read_input, write_table
from marquee.streaming import ratings as streams


def test_json_arrays_keep_order_across_files(spark, scratch):
    # Made-up records: two files, read in name order.
    first = [{"a": "x", "B": ["y"]}, {}, {"c": None, "d": 1}]
    second = [{"a": "é"}]
    for name, recs in (("p0.json", first), ("p1.json", second)):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            json.dump(recs, fh, ensure_ascii=False)
    out = wiki_jobs.scan_json_records(spark, scratch).orderBy("ord", "key").collect()
    assert [tuple(r) for r in out] == [
        (0, "B", "array", '["y"]'),
        (0, "a", "string", "x"),
        (2, "c", "null", "null"),
        (2, "d", "number", "1"),
        (3, "a", "string", "é"),
    ]


def test_dirty_csv_keeps_quotes_commas_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "meta.csv")
    # Made-up metadata lines, one with a quoted line break and doubled quotes.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("adult,title,overview\n")
        fh.write('False,"A, B","He said ""hi""\nthen left"\n')
        fh.write("False,,plain\n")
        fh.write('"Some prose, shifted",x,\n')
    got = [tuple(r) for r in read_csv_text(spark, path, ["adult", "title", "overview"]).collect()]
    assert got == [
        ("False", "A, B", 'He said "hi"\nthen left'),
        ("False", None, "plain"),
        ("Some prose, shifted", "x", None),
    ]


def test_typed_csv(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,10,4.0,822873600\n,10,,5\n")
    got = [tuple(r) for r in read_csv_typed(spark, path, rules.RATINGS_SCHEMA).collect()]
    assert got == [(1, 10, 4.0, 822873600), (None, 10, None, 5)]


def test_sink_modes(spark, scratch):
    store = TableStore(root=scratch)
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k long, v string")
    assert write_table(df, store, "t", "create").rows_loaded == 3
    with pytest.raises(Exception):
        write_table(df.limit(1), store, "t", "create")
    assert store.read(spark, "t").count() == 3
    write_table(df, store, "t", "append")
    assert store.read(spark, "t").count() == 6
    report = write_table(df, store, "t", "replace")
    assert report.rows_loaded == 3 and report.elapsed_seconds > 0
    assert store.read(spark, "t").count() == 3


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_load_jobs_on_test_tables(spark, sf001, scratch):
    out = {r["table_name"]: r["rows_loaded"] for r in load_jobs.run_etl(spark, sf001, TableStore(root=scratch)).collect()}
    ratings = films.ratings_with_time(read_input(spark, sf001, "ratings"))
    films_built = movie_jobs.build_movies(spark, sf001)
    store = TableStore(root=scratch)
    assert out == {"ratings": ratings.count(), "movies": films_built.count()}
    assert same_rows(store.read(spark, "ratings"), ratings) and same_rows(store.read(spark, "movies"), films_built)
    assert same_rows(load_jobs.load_movies(spark, sf001), films_built)
    assert store.read(spark, "ratings").schema["timestamp"].dataType.simpleString() == "timestamp_ntz"
    with pytest.raises(Exception):
        load_jobs.run_etl(spark, sf001, store)
    assert same_rows(load_jobs.load_ratings_append(spark, sf001), ratings.unionByName(ratings))
    assert same_rows(load_jobs.load_ratings_replace(spark, sf001), ratings)
    audit = load_jobs.load_audit(spark, sf001).collect()
    assert {r["table_name"]: r["rows_loaded"] for r in audit} == out and all(r["elapsed_seconds"] > 0 for r in audit)


def _write_inputs(spark, folder, budget):
    # Made-up one-film inputs; ``budget`` is the metadata budget text.
    rec = {"url": "u", "title": "T", "imdb_link": "x/tt0000001/", "Directed by": "D"}
    spark.createDataFrame([(0, json.dumps(rec))], "rec_no long, record string").write.parquet(
        os.path.join(folder, "wiki_movies.parquet")
    )
    meta = {c: None for c in rules.METADATA_COLUMNS}
    meta.update(adult="False", budget=budget, id="1", imdb_id="tt0000001", title="T", video="False")
    schema = ", ".join(f"{c} string" for c in rules.METADATA_COLUMNS)
    spark.createDataFrame([tuple(meta[c] for c in rules.METADATA_COLUMNS)], schema).write.parquet(
        os.path.join(folder, "movies_metadata.parquet")
    )
    spark.createDataFrame([(1, 1, 4.0, 0)], rules.RATINGS_SCHEMA).write.parquet(os.path.join(folder, "ratings.parquet"))


def test_strict_cast_failure_stops_the_load_before_writing(spark, scratch):
    inputs, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write_inputs(spark, inputs, "a lot")
    with pytest.raises(Exception, match="budget"):
        load_jobs.run_etl(spark, inputs, TableStore(root=target))
    assert not os.path.exists(os.path.join(target, "movies")) and not os.path.exists(os.path.join(target, "ratings"))


def test_sound_inputs_load(spark, scratch):
    inputs = os.path.join(scratch, "in")
    _write_inputs(spark, inputs, "1000")
    got = {r[0]: r[1] for r in load_jobs.run_etl(spark, inputs, TableStore(root=os.path.join(scratch, "out"))).collect()}
    assert got == {"movies": 1, "ratings": 1}


def _split_ratings(spark, sf001, folder, parts=6):
    ratings = read_input(spark, sf001, "ratings")
    ratings.repartition(parts).write.parquet(folder)
    return ratings


def test_incremental_load_resumes_without_loss_or_doubles(spark, sf001, scratch):
    src, target, ck = (os.path.join(scratch, p) for p in ("src", "target", "ck"))
    ratings = _split_ratings(spark, sf001, src)
    query = streams.start_incremental_load(spark, src, target, ck, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    query.stop()
    partial = spark.read.parquet(target).count()
    assert 0 < partial < ratings.count()
    streams.incremental_load(spark, src, target, ck, max_files_per_trigger=2)
    loaded = spark.read.parquet(target)
    expected = films.ratings_with_time(ratings)
    assert loaded.count() == ratings.count()
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_streaming_counts_equal_batch_counts_after_restart(spark, sf001, scratch):
    src, target, ck = (os.path.join(scratch, p) for p in ("src", "counts", "ck"))
    _split_ratings(spark, sf001, src)
    query = streams.start_rating_counts(spark, src, target, ck, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    query.stop()
    got = streams.stream_rating_counts(spark, src, target, ck, max_files_per_trigger=2)
    batch = rating_jobs.rating_counts(spark, sf001)
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_small_files_form_one_batch(spark, sf001, scratch):
    src, target, ck = (os.path.join(scratch, p) for p in ("src", "counts", "ck"))
    _split_ratings(spark, sf001, src)
    streams.stream_rating_counts(spark, src, target, ck)
    assert [x for x in os.listdir(target) if x.startswith("batch=")] == ["batch=0"]


def test_registered_streaming_jobs_read_the_table(spark, sf001):
    assert streams.load_ratings_incremental(spark, sf001).count() == read_input(spark, sf001, "ratings").count()
    got = streams.rating_counts_streaming(spark, sf001)
    batch = rating_jobs.rating_counts(spark, sf001)
    assert got.exceptAll(batch.select(*got.columns)).count() == 0 and got.count() == batch.count()
