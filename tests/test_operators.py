"""Generic operators on small hand-built inputs with NULLs, repeats and clashes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import columns as cols
from marquee.operators import combine, profile, rows
from marquee.operators import records as recops
from marquee.plans import rules
from marquee.sources.records import parse_records


def records(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "rec_no long, record string")
    return parse_records(df)


def test_key_presence_counts_json_null_and_matches_exactly(spark):
    # Made-up infobox records.
    recs = records(spark, [
        '{"Director": null, "imdb_link": "x"}',
        '{"Directed by": "A", "imdb_link": "x", "No. of episodes": null}',
        '{"director": "A", "imdb_link": "x"}',
        '{"Directed by ": "A", "imdb_link": "x"}',
        '{"Directed by": "A"}',
        '{"Directed by": "A", "imdb_link": null}',
    ])
    kept = recops.filter_key_presence(recs, rules.DIRECTOR_KEYS, rules.REQUIRED_KEYS, rules.EXCLUDED_KEYS)
    assert sorted(r[0] for r in kept.select("rec_no").collect()) == [0, 5]


def test_fold_gives_null_without_keys(spark):
    recs = records(spark, ['{"French": "Le", "Hangul": ["a", "b"], "x": 1}', '{"x": 1}', '{"Polish": null}'])
    out = recops.fold_keys_to_map(recs, rules.ALT_TITLE_KEYS, "alt_titles").orderBy("rec_no").collect()
    assert out[0]["alt_titles"] == {"French": ["Le"], "Hangul": ["a", "b"]}
    assert out[1]["alt_titles"] is None
    assert out[2]["alt_titles"] == {"Polish": None}
    assert "French" not in out[0]["rec"]


def test_merge_precedence_and_present_null(spark):
    recs = records(spark, [
        '{"Screenplay by": "A", "Story by": "B", "Writer(s)": "C"}',
        '{"Written by": null, "Story by": "B"}',
        '{"Writer(s)": "C"}',
        '{"Producer": "P", "Produced by": "Q"}',
        '{"Productioncompany ": "S", "Productioncompanies": "T"}',
    ])
    merged = recops.merge_key_aliases(recs, rules.KEY_ALIASES)
    got = merged.select(
        "rec_no",
        F.to_json(F.col("rec")["Writer(s)"]).alias("w"),
        F.to_json(F.col("rec")["Producer(s)"]).alias("p"),
        F.to_json(F.col("rec")["Production company(s)"]).alias("c"),
        F.map_contains_key("rec", F.lit("Story by")).alias("story_left"),
    ).orderBy("rec_no").collect()
    assert [r["w"] for r in got] == ['"B"', "null", '"C"', None, None]
    assert got[3]["p"] == '"P"' and got[4]["c"] == '"S"'
    assert not any(r["story_left"] for r in got)
    winners = recops.alias_winners(recs, rules.KEY_ALIASES, "rec_no").filter("target = 'Writer(s)'").orderBy("rec_no")
    assert [(r.source_key, r.value) for r in winners.collect()] == [("Story by", '"B"'), ("Written by", "null"), ("Writer(s)", '"C"')]


def test_film_id_cuts_long_ids(spark):
    recs = records(spark, [
        '{"imdb_link": "https://e.example.org/title/tt12345678/"}',
        '{"imdb_link": "TT1234567"}',
        '{"imdb_link": ["tt1234567"]}',
        '{"imdb_link": null}',
        "{}",
    ])
    out = recops.extract_key(recs, "imdb_link", rules.IMDB_ID_PATTERN, "imdb_id").orderBy("rec_no")
    assert [r[0] for r in out.select("imdb_id").collect()] == ["tt1234567", None, None, None, None]


def test_dedup_keeps_lowest_order_and_one_null_key(spark):
    df = spark.createDataFrame(
        [(5, "a"), (2, "a"), (9, None), (3, None), (7, "b"), (7 + 100, "b")], "rec_no long, k string"
    ).repartition(3)
    out = rows.dedup_keep_first(df, ["k"], "rec_no")
    assert sorted(r[0] for r in out.select("rec_no").collect()) == [2, 3, 7]


def test_sparse_threshold(spark):
    data = [(i, "x" if i == 0 else None, "y" if i < 2 else None) for i in range(10)]
    df = spark.createDataFrame(data, "id long, nine_null string, eight_null string")
    assert cols.prune_sparse_columns(df).columns == ["id", "eight_null"]
    empty = spark.createDataFrame([], "id long")
    assert cols.prune_sparse_columns(empty).columns == []


def test_fill_zero_from(spark):
    df = spark.createDataFrame([(0.0, 7.0), (0.0, None), (None, 7.0), (5.0, 7.0)], "m double, w double")
    assert [r[0] for r in cols.fill_zero_from(df, "m", "w").collect()] == [7.0, None, None, 5.0]


def test_two_valued_filters(spark):
    df = spark.createDataFrame([("True",), ("False",), (None,), ("false",), ("False ",)], "adult string")
    assert sorted(r[0] or "" for r in rows.filter_out_of_domain(df, "adult", ["True", "False"]).collect()) == [
        "", "False ", "false"
    ]
    assert rows.filter_flag(df, "adult", "False").count() == 1
    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "a"), (None, None)], "x string, y string")
    assert rows.filter_mismatch(pairs, "x", "y").count() == 3
    d = spark.createDataFrame(
        [(dt.date(2006, 12, 8), dt.date(1953, 8, 28)), (dt.date(1996, 1, 1), dt.date(1953, 8, 28)), (None, dt.date(1953, 8, 28))],
        "w date, m date",
    )
    cond = (F.col("w") > F.lit("1996-01-01").cast("date")) & (F.col("m") < F.lit("1965-01-01").cast("date"))
    assert rows.drop_outliers(d, cond).count() == 2
    assert rows.filter_range(d, cond).count() == 1
    t = spark.createDataFrame([("",), (" ",), (None,), ("a",)], "t string")
    assert rows.filter_missing(t, "t").count() == 2


def test_join_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([("k1", "a"), (None, "b"), ("k2", "c")], "id string, title string")
    right = spark.createDataFrame([("k1", "A"), ("k1", "A2"), (None, "B")], "id string, title string")
    out = combine.join_inner_suffixed(left, right, ["id"], ("_wiki", "_kaggle"))
    assert sorted(out.columns) == ["id", "title_kaggle", "title_wiki"]
    assert out.count() == 2
    assert combine.join_inner_suffixed(left, right, ["id"], ("_l", "_r"), null_safe=True).count() == 3


def test_wide_counts_null_versus_zero(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0), (2, 10, 4.0), (None, 10, 3.0), (3, 11, 5.0), (3, 11, 5.0), (1, None, 4.0), (1, 12, None)],
        "userId long, movieId long, rating double",
    )
    wide = combine.count_wide(ratings, "movieId", "rating", rules.RATING_VALUES, "userId", "rating_")
    got = {r["movieId"]: r for r in wide.collect()}
    assert set(got) == {10, 11}
    assert got[10]["rating_4_0"] == 2 and got[10]["rating_3_0"] == 0 and got[10]["rating_5_0"] is None
    assert got[11]["rating_5_0"] == 2
    long_counts = combine.group_count(ratings, ["movieId", "rating"], "userId")
    pivot = combine.pivot_counts(long_counts, "movieId", "rating", "count", rules.RATING_VALUES, "rating_")
    assert pivot.exceptAll(wide).count() == 0 and wide.exceptAll(pivot).count() == 0


def test_constant_columns(spark):
    df = spark.createDataFrame(
        [(1, None, "a", ["x"], None), (2, None, "a", ["x"], 3), (3, None, "a", ["x", "y"], None)],
        "id long, n string, c string, arr array<string>, mixed long",
    )
    assert sorted(r[0] for r in profile.constant_columns(df).collect()) == ["c", "n"]
    assert profile.constant_columns(df.limit(0)).count() == 0


def test_describe_and_histogram(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, None]], "x double")
    d = profile.describe_numeric(df, "x").collect()[0]
    assert (d["count"], d["mean"], d["min"], d["q25"], d["median"], d["q75"], d["max"]) == (4, 2.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert abs(d["stddev"] - 1.2909944487) < 1e-9
    one = profile.describe_numeric(spark.createDataFrame([(1.0,)], "x double"), "x").collect()[0]
    assert one["stddev"] is None
    h = profile.histogram(spark, df, "x", 10).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 0, 0, 1, 0, 0, 1, 0, 0, 1]
    same = profile.histogram(spark, spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 10).orderBy("bin").collect()
    assert [r["count"] for r in same] == [2] + [0] * 9
    assert profile.histogram(spark, df.filter("x is null"), "x", 10).count() == 0


def test_value_counts_orders_null_last(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (2.0,), (None,), (3.0,)], "r double")
    got = [tuple(r) for r in profile.value_counts(df, "r").collect()]
    assert got == [(2.0, 2), (None, 2), (1.0, 1), (3.0, 1)]


def test_key_census_and_widen(spark):
    recs = records(spark, ['{"a": "x", "B": [1], "c": null}', '{"a": ["x"], "b": 2}', "{}"])
    census = {r["key"]: tuple(r)[1:] for r in recops.key_census(recs).collect()}
    assert census == {"a": (2, 0, 1, 1, 0), "B": (1, 0, 0, 1, 0), "c": (1, 1, 0, 0, 0), "b": (1, 0, 0, 0, 1)}
    wide = recops.widen_records(recs, "rec_no")
    assert wide.columns == ["rec_no", "a", "B", "c", "b#2"]
    got = wide.orderBy("rec_no").collect()
    assert got[0]["a"] == '"x"' and got[1]["a"] == '["x"]' and got[2]["a"] is None and got[0]["c"] == "null"


def test_column_selection_renaming_and_prefixing(spark):
    df = spark.createDataFrame([(1, "a", None, 2.5), (1, "a", None, 2.5)], "id long, `Title x` string, `a.b` string, v double")
    picked = cols.select_columns(df, ["v", "a.b", "Title x"])
    assert picked.columns == ["v", "a.b", "Title x"] and picked.count() == 2
    assert cols.drop_columns(df, ["a.b", "missing"]).columns == ["id", "Title x", "v"]
    renamed = cols.rename_columns(df, {"Title x": "title", "v": "value"})
    assert renamed.columns == ["id", "title", "a.b", "value"]
    assert [tuple(r) for r in renamed.collect()] == [(1, "a", None, 2.5)] * 2
    prefixed = cols.prefix_columns(df, "rating_", keep=["id"])
    assert prefixed.columns == ["id", "rating_Title x", "rating_a.b", "rating_v"]


def test_wide_counts_keep_one_number_per_cell(spark):
    ratings = spark.createDataFrame([(1, 1, 0.5)], "userId long, movieId long, rating double")
    wide = combine.count_wide(ratings, "movieId", "rating", rules.RATING_VALUES, "userId", "rating_")
    plan = wide._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_") == len(rules.RATING_VALUES)
