"""Ragged JSON records as ``map<string, variant>``.

A record keeps every key exactly as written (case, spaces, Unicode), keeps a
key holding JSON ``null`` apart from an absent key, and keeps a string apart
from a list. Two inputs are supported:

* a table with one JSON object text per row and an ordering column
  (:func:`parse_records`) - the scalable layout, one record per row;
* files that each hold one JSON array of objects (:func:`read_json_arrays`).
  Such a file is read by one task, so large dumps should be split into many
  files or converted to one-object-per-line form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import variants
from marquee.sources.tables import checkpointed

RECORD_TYPE = "map<string,variant>"


def _one_value_per_key(rec: Column) -> Column:
    """A parsed object with each key once; a key written twice keeps its last value."""
    keys = F.map_keys(rec)
    names = F.array_distinct(keys)
    last = F.transform(names, lambda k: F.element_at(F.map_values(rec), (F.size(rec) - F.array_position(F.reverse(keys), k) + 1).cast("int")))
    return F.when(F.size(names) < F.size(rec), F.map_from_arrays(names, last)).otherwise(rec)


def _parsed_object(text: Column, where: Column) -> Column:
    """One-element array of the object in ``text``; text that holds none fails the job and names ``where``."""
    bad = F.raise_error(F.concat(F.lit("not a JSON object: "), where.cast("string"))).cast(RECORD_TYPE)
    return F.transform(
        F.array(F.from_json(text, RECORD_TYPE)),
        lambda rec: F.when(rec.isNull() & text.isNotNull(), bad).otherwise(_one_value_per_key(rec)),
    )


def _only_object(line: Column, where: Column) -> Column:
    """One-element array of the object that a line holds and nothing else; any other line fails the job and names ``where``.

    The line is read as the content of an array: the parser passes over what
    follows a complete value, but not within an array.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<{RECORD_TYPE}>", strict)
    bad = F.raise_error(F.concat(F.lit("a line is not a JSON object in "), where)).cast(f"array<{RECORD_TYPE}>")
    return F.transform(F.array(found), lambda a: F.when((F.size(a) == 1) & a[0].isNotNull(), a).otherwise(bad)[0])


def parse_records(df: DataFrame, text_col: str = "record", order_col: str = "rec_no") -> DataFrame:
    """``(order_col, text_col)`` rows to ``(order_col, text_col, rec)``.

    ``rec`` is the parsed object; the original text is kept for callers that
    must return records unchanged. Text that is no JSON object fails the job,
    naming its ``order_col``; a key repeated in one object keeps its last value.

    The parse is the output of a one-element ``explode`` (one row in, one row
    out, a NULL parse included). The optimizer would push a filter on a
    projected ``rec`` below the projection and substitute the whole parse into
    every key test, parsing each record several times; a filter on a
    generator's output stays above it, so each record is parsed once.
    """
    parsed = F.explode(_parsed_object(F.col(text_col), F.concat(F.lit(f"{order_col} "), F.col(order_col)))).alias("rec")
    return df.select(F.col(order_col), F.col(text_col), parsed)


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files holding JSON arrays of objects into ``(ord, rec)`` rows.

    ``ord`` is a record's position over all files taken in file-name order,
    counting from 0, so positional order survives any later shuffle. A file
    that is no well-formed array of objects fails the job and is named.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )
    bad = F.raise_error(F.concat(F.lit("not a JSON array of objects: "), F.col("file")))
    whole = F.transform(
        F.array(F.from_json("value", "array<" + RECORD_TYPE + ">")),
        lambda a: F.when(a.isNull() | F.exists(a, lambda r: r.isNull()), bad.cast("array<" + RECORD_TYPE + ">")).otherwise(
            F.transform(a, _one_value_per_key)),
    )
    elems = files.select("file", F.explode(whole).alias("recs")).select("file", F.posexplode("recs").alias("pos", "rec"))
    # One row per file: its element count, without parsing, and the count of all files before it.
    sizes = files.select("file", F.json_array_length("value").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return elems.join(offsets, "file").select(
        (F.col("offset") + F.col("pos")).cast("long").alias("ord"), "rec"
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files with one JSON object per line into ``(ord, rec)`` rows.

    ``ord`` is a record's position over all files taken in file-name order,
    counting from 0; blank lines don't count. Only a line feed ends a line, with
    or without a carriage return before it. Large files are read in parts, and
    the counts of the parts before it give a part's first position. A line
    that is no JSON object fails the job and its file is named.

    The lines are checkpointed with their place in the part they were read in,
    so both passes see the same parts.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    lines = checkpointed(lines.where(~F.col("value").rlike(r"^[ \t\r]*$")).withColumn("at", F.monotonically_increasing_id()))
    parts = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    placed = lines.join(parts, ["file", "block"]).select((F.col("at") + F.col("shift")).alias("ord"), F.explode(_only_object(F.col("value"), F.col("file"))).alias("rec"))
    return placed.select("ord", _one_value_per_key(F.col("rec")).alias("rec"))


def key_values(records: DataFrame, order_col: str) -> DataFrame:
    """One row per (record, key): ``order_col, key, kind, value``.

    ``kind`` is string, array, number, boolean, object or null (JSON null);
    ``value`` is the string itself for strings, else compact JSON text.
    Absent keys give no row; a record with no keys gives no rows.
    """
    pairs = records.select(order_col, F.explode("rec").alias("key", "v"))
    return pairs.select(
        F.col(order_col),
        "key",
        variants.kind(F.col("v")).alias("kind"),
        variants.text_or_json(F.col("v")).alias("value"),
    )
