"""Value rules on small hand-built inputs, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import casts, dates, durations, money, variants


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"t {kind}")


MONEY = [
    ("$21.4 million", 21400000.0, 21400000.0),
    ("$1.234 billion", 1234000000.0, 1234000000.0),
    ("$ 4 MILLON", 4000000.0, 4000000.0),
    ("$8.2 million", 8200000.0, 8200000.0),
    ("$12,345,678", 12345678.0, 12345678.0),
    ("$10–12 million", 12000000.0, 12000000.0),
    ("$10-$12 million", 12000000.0, 12000000.0),
    ("$20 million (re-release)", 20000000.0, 20000000.0),
    ("$5 million (1999–2000)", None, None),
    ("A$3 million", 3000000.0, 3000000.0),
    ("$7[2] million", None, 7000000.0),
    ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None),
    ("$1,234 million", None, None),
    ("$1,234,567 million", 1234.0, 1234.0),
    ("$500", None, None),
    ("£3 million", None, None),
    ("N/A", None, None),
    (None, None, None),
    ("$ 4 million", 4000000.0, 4000000.0),  # no-break spaces count as spaces
    ("$5 million\n$1 - 2", 5000000.0, 5000000.0),  # a range does not reach across lines
]


def test_money_rules(spark):
    df = one_column(spark, [m[0] for m in MONEY])
    got = df.select(money.parse_box_office(F.col("t")), money.parse_budget(F.col("t"))).collect()
    for (text, bo, bu), row in zip(MONEY, got):
        assert (row[0], row[1]) == (bo, bu), text


def test_money_word_form_is_exact_decimal(spark):
    df = one_column(spark, ["$8.2 million", "$0.1 billion", "$3.3 million"])
    got = [r[0] for r in df.select(money.parse_box_office(F.col("t"))).collect()]
    assert got == [8200000.0, 100000000.0, 3300000.0]


def test_collapse_and_citations(spark):
    cases = [
        ("$10–12 million", "$12 million"),
        ("$5 million (1999–2000)", "$2000)"),
        ("$20 million (re-release)", "$20 million (re-release)"),
        ("no dollar - here", "no dollar - here"),
    ]
    df = one_column(spark, [c[0] for c in cases])
    got = [r[0] for r in df.select(money.collapse_ranges(F.col("t"))).collect()]
    assert got == [c[1] for c in cases]
    cites = one_column(spark, ["$7[2] million", "$7[12]ss million", "$7[a] million", "$7[ 3 ] million", "$7[n 1]"])
    got = [r[0] for r in cites.select(money.strip_citations(F.col("t"))).collect()]
    assert got == ["$7 million", "$7 million", "$7[a] million", "$7[ 3 ] million", "$7[n 1]"]


DATES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("July 1990", dt.date(1990, 7, 1)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("1990", dt.date(1990, 1, 1)),
    ("July 4, 1996", dt.date(1996, 1, 1)),
    ("1996-07-04", dt.date(1996, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("1989 (festival) July 11, 1990", dt.date(1989, 1, 1)),
    ("July 11, 1990(1990-07-11)", dt.date(1990, 7, 11)),
    ("February 30, 1990", None),
    ("1990-13-11", None),
    ("TBA", None),
    (None, None),
]


def test_date_rules(spark):
    df = one_column(spark, [d[0] for d in DATES])
    got = [r[0] for r in df.select(dates.parse_release_date(F.col("t"))).collect()]
    assert got == [d[1] for d in DATES]


DURATIONS = [
    ("102 minutes", 102.0, (None, None, "102")),
    ("102 min", 102.0, (None, None, "102")),
    ("1 hour 42 minutes", 102.0, ("1", "42", None)),
    ("1h 42m", 102.0, ("1", "42", None)),
    ("2 hours", 120.0, ("2", None, None)),
    ("1 hour, 42 minutes", 60.0, ("1", None, None)),
    ("1.5 hours", 300.0, ("5", None, None)),
    ("90-95 minutes", 95.0, (None, None, "95")),
    ("90 minutes 120 minutes", 90.0, (None, None, "90")),
    ("102 Minutes", 0.0, (None, None, None)),
    ("unknown", 0.0, (None, None, None)),
    (None, None, (None, None, None)),
]


def test_duration_rules(spark):
    df = one_column(spark, [d[0] for d in DURATIONS])
    groups = durations.duration_groups(F.col("t"))
    got = df.select(durations.parse_minutes(F.col("t")), *groups).collect()
    for (text, minutes, parts), row in zip(DURATIONS, got):
        assert row[0] == minutes, text
        assert tuple(row[1:]) == parts, text


def test_lenient_casts(spark):
    df = one_column(spark, [" 12 ", "1.5", "1e-06", "NaN", "inf", "abc", None, "-3", "99999999999999999999", "1.0d"])
    got = df.select(casts.to_long_lenient(F.col("t")), casts.to_double_lenient(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [
        (12, 12.0), (None, 1.5), (None, 1e-06), (None, None), (None, None), (None, None),
        (None, None), (-3, -3.0), (None, 1e20), (None, None),
    ]


def test_boolean_is_exact(spark):
    df = one_column(spark, ["True", "true", "True ", "yes", None, "False"])
    got = [r[0] for r in df.select(casts.to_boolean_exact(F.col("t"))).collect()]
    assert got == [True, False, False, False, False, False]


def test_strict_cast_fails_the_job(spark):
    df = one_column(spark, ["12", "twelve"])
    with pytest.raises(Exception, match="not an integer"):
        df.select(casts.to_long_strict(F.col("t"), "budget")).collect()
    ok = one_column(spark, ["1990-01-31", None])
    assert [r[0] for r in ok.select(casts.to_date_strict(F.col("t"), "d")).collect()] == [dt.date(1990, 1, 31), None]
    with pytest.raises(Exception, match="date"):
        one_column(spark, ["1990-02-30"]).select(casts.to_date_strict(F.col("t"), "d")).collect()


def test_epoch_seconds_ignore_session_zone(spark):
    df = spark.createDataFrame([(822873600,), (None,)], "s long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(casts.epoch_seconds_to_utc(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(1996, 1, 29, 0, 0, 0), None]


def test_variant_kinds_and_widening(spark):
    # Made-up record mixing every value kind.
    rec = '{"s":"x","l":["é",1,null],"n":null,"i":12,"b":true,"o":{"k":1}}'
    df = spark.createDataFrame([(rec,)], "r string").select(F.from_json("r", "map<string,variant>").alias("m"))
    keys = ["s", "l", "n", "i", "b", "o", "absent"]
    m = F.col("m")
    row = df.select(
        *[variants.kind(m[k]).alias(f"k_{k}") for k in keys],
        *[variants.string_array(m[k]).alias(f"a_{k}") for k in keys],
        *[variants.flatten_text(m[k], "|").alias(f"t_{k}") for k in keys],
    ).collect()[0]
    assert [row[f"k_{k}"] for k in keys] == ["string", "array", "null", "number", "boolean", "object", None]
    assert row["a_s"] == ["x"] and row["a_l"] == ["é", "1", "null"] and row["a_n"] is None and row["a_absent"] is None
    assert row["t_l"] == "é|1|null" and row["t_o"] == '{"k":1}' and row["t_n"] is None
