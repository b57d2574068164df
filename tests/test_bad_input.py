"""Bad input fails the job with its place named, or is read as documented; it never vanishes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.functions import casts
from marquee.plans import films, metadata_jobs, rating_jobs, rules
from marquee.sources.csv import MISSING_MARKERS, read_csv_text
from marquee.sources.records import parse_records, read_json_arrays
from marquee.sources.tables import fresh_dir, read_input
from marquee.streaming import ratings as streams


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_malformed_array_file_fails_and_is_named(spark, scratch):
    folder = _write(scratch + "/arrays", "bad.json", '[{"a":1},{"a":2},{"a":}]')
    with pytest.raises(Exception, match="bad.json"):
        read_json_arrays(spark, folder).collect()


@pytest.mark.parametrize("text", ['{"a":}', "[1]", '{"a": "line\nbreak"}'])
def test_malformed_record_fails_and_is_named(spark, text):
    df = spark.createDataFrame([(1, '{"a": 1}'), (77, text)], "rec_no long, record string")
    with pytest.raises(Exception, match="rec_no 77"):
        parse_records(df).collect()


def test_repeated_key_keeps_its_last_value(spark):
    df = spark.createDataFrame([(1, '{"t":"x","u":"1","t":"y"}')], "rec_no long, record string")
    rec = parse_records(df).select(F.transform_values("rec", lambda k, v: F.to_json(v)).alias("r")).first()["r"]
    assert rec == {"t": '"y"', "u": '"1"'}


def test_record_text_fields_are_strings_or_null(spark):
    record = '{"url":null,"title":["x"],"imdb_link":"z/tt0000001/","Directed by":"D"}'
    row = films.clean_wiki_records(spark.createDataFrame([(1, record)], "rec_no long, record string")).first()
    assert (row.url, row.title, row.imdb_link, row.imdb_id) == (None, None, "z/tt0000001/", "tt0000001")


def test_numbers_out_of_range(spark):
    df = spark.createDataFrame([("1e999", " 7 ", "99999999999999999999")], "a string, b string, c string")
    assert df.select(casts.to_double_lenient(F.col("a")), casts.to_long_lenient(F.col("b")), casts.to_long_lenient(F.col("c"))).first()[:] == (None, 7, None)
    with pytest.raises(Exception, match="c is not an integer"):
        df.select(casts.to_long_strict(F.col("c"), "c")).collect()


def _metadata(spark, folder, **changes):
    """A metadata table of two made-up rows, one kept and one corrupt, with fields of one of them changed."""
    row = dict.fromkeys(rules.METADATA_COLUMNS) | {"adult": "False", "budget": "1", "id": "1", "popularity": "1.0", "release_date": "2001-01-01"}
    bad = row | {"adult": "prose", "budget": "/x.jpg", "release_date": "never"}
    rows = [row | changes.get("kept", {}), bad]
    schema = ", ".join(f"`{c}` string" for c in rules.METADATA_COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in rules.METADATA_COLUMNS) for r in rows], schema).write.parquet(f"{folder}/movies_metadata.parquet")
    return folder


@pytest.mark.parametrize("job", [metadata_jobs.cast_numeric_strict, metadata_jobs.cast_date, metadata_jobs.clean_metadata])
def test_strict_jobs_ignore_bad_dropped_rows_and_fail_on_kept_ones(spark, scratch, job):
    assert job(spark, _metadata(spark, scratch + "/good")).count() == 1
    change = {"release_date": "2001-02-30"} if job is metadata_jobs.cast_date else {"budget": "99999999999999999999"}
    with pytest.raises(Exception, match="is not a"):
        job(spark, _metadata(spark, scratch + "/bad", kept=change)).collect()


def test_missing_markers(spark, scratch):
    folder = _write(scratch + "/csv", "a.csv", 'x,y\nNA,"n/a"\nna, NA\nNone,a NA\n,null\n')
    rows = [tuple(r) for r in read_csv_text(spark, folder, ["x", "y"], MISSING_MARKERS).collect()]
    assert rows == [(None, None), ("na", " NA"), ("None", "a NA"), (None, None)]
    assert read_csv_text(spark, folder).first()[:] == ("NA", "n/a")


def test_distinct_raters_stay_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = read_input(spark, folder, "ratings").where("movieId is not null and userId is not null").groupBy("movieId").agg(F.countDistinct("userId").alias("n"))
    both = rating_jobs.raters_per_film_approx(spark, folder).join(exact, "movieId", "full")
    assert both.where("n is null or raters is null or abs(raters - n) > 0.05 * n").count() == 0


def test_csv_load_counts_its_rows_over_many_batches_and_takes_new_files_only(spark):
    work = fresh_dir(spark, "csv-load")
    source, target, checkpoint = work + "/in", work + "/out", work + "/progress"
    for k in range(105):
        _write(source, f"{k}.csv", f"userId,movieId,rating,timestamp\n{k},1,4.0,0\n{k},,,0\n")
    assert streams.incremental_load(spark, source, target, checkpoint, fmt="csv") == 210
    _write(source, "new.csv", "userId,movieId,rating,timestamp\n7,1,4.0,0\n")
    assert streams.incremental_load(spark, source, target, checkpoint, fmt="csv") == 1
    assert spark.read.parquet(target).count() == 211
    _write(source, "short.csv", "userId,movieId,rating,timestamp\n7,1,4.0\n")
    with pytest.raises(Exception):
        streams.incremental_load(spark, source, target, checkpoint, fmt="csv")
