"""Similar items in groups: candidate groups from shared bucket keys, and connected components.

Candidates are never spelled out as pairs. Items that share a bucket key meet
in the group of the bucket's smallest id, its hub; a task then compares the
members of a group and gives back only the links that join separate parts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import fresh_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps, and tasks repeated after an executor is lost, read the files
    instead of computing the rows again. The shuffle files that the rows were
    made from are of no more use then, so Spark removes them at once.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, label), spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_in = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes the files of tables that :func:`stored` wrote and nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.stored_in)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def hub_members(buckets: DataFrame) -> DataFrame:
    """``(hub, id)``: each item with the hub of every bucket it shares with another item.

    ``buckets`` has ``key`` and ``id``. All items of a bucket are members of its
    hub's group, the hub itself included, so no candidate pair is lost.
    """
    hubs = buckets.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    shared = hubs.where("hub < last").select("key", "hub")
    return buckets.join(shared, "key").select("hub", "id").distinct()


class Parts:
    """Union-find over the members of one group."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def join(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent


def links_in_groups(members: DataFrame, sizes: DataFrame, items: DataFrame, compare, max_bytes: int = 24 << 20) -> DataFrame:
    """Links ``(a, b)`` that connect all similar items that are members of one group.

    ``sizes`` has ``id`` and its ``size`` in bytes, ``items`` has ``id`` and what ``compare`` reads.
    ``compare(rows, asking)`` gets the members' columns as arrays by name and the
    positions of those to hold against all others, and returns linked position
    pairs. A task takes many small groups at once, about ``max_bytes`` of them.

    A group of at most ``max_bytes`` is compared by one task. A larger one is
    dealt out into blocks that each also hold the hub: first every block is
    compared by itself, then only the items still apart from the hub's part are
    compared with the other blocks. Copies of one text thus cost a comparison
    each, however many there are.
    """
    sized = members.join(sizes, "id")
    totals = sized.groupBy("hub").agg(F.sum("size").alias("total"))
    blocks = F.ceil(F.col("total") / F.lit(max_bytes)).cast("long")
    members = stored(sized.join(totals, "hub").select("hub", "id", blocks.alias("blocks")), "members")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = members.select("hub", "id", own.alias("block"))
    hubs = members.where("id = hub and blocks > 1").select(
        "hub", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    placed = placed.unionByName(hubs).distinct()

    within = _compared(compare, ["hub", "block"])
    schema = "a long, b long"
    batches = 1 + (members.join(sizes, "id").agg(F.sum("size")).first()[0] or 0) // max_bytes
    batches = max(batches, members.sparkSession.sparkContext.defaultParallelism)  # few bytes can still take long to compare
    batch = F.pmod(F.xxhash64("hub", "block"), F.lit(batches))
    first = stored(placed.join(items, "id").groupBy(batch).applyInPandas(within, schema), "links")
    split = members.where("blocks > 1")
    if split.isEmpty():
        discard(members)
        return first

    parts = components(first)
    found = split.join(parts, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    hub_part = found.where("id = hub").select("hub", F.col("part").alias("hub_part"))
    found = found.join(hub_part, "hub").withColumn("own", own)
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    apart = found.where("part <> hub_part").select(
        "hub", "id", "part", F.explode(every).alias("block"), F.col("own").alias("asker"), F.lit(True).alias("asks"))
    askers = apart.select("hub", "asker").distinct()
    asked = found.select("hub", "id", "part", F.col("own").alias("block"), F.lit(False).alias("asks")).join(askers, "hub")

    columns = ["hub", "id", "part", "block", "asker", "asks"]
    cells = apart.select(columns).unionByName(asked.select(columns))
    second = cells.join(items, "id").groupBy("hub", "block", "asker").applyInPandas(_compared(compare, ["hub"]), schema)
    second = stored(second, "links")
    discard(members)
    return first.unionByName(second)


def _compared(compare, group: list[str]):
    """Runs ``compare`` on each group in a frame; without a column ``asks`` all members ask."""

    def run(rows):
        import pandas as pd

        asks = "asks" in rows
        rows = rows.sort_values([*group, *["asks"] * asks, "id"], ascending=[True] * len(group) + [False] * asks + [True])
        if asks:
            rows = rows.drop_duplicates([*group, "id"])
        keys = [rows[c].to_numpy() for c in group]
        columns = {c: rows[c].to_numpy() for c in rows.columns}
        new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        borders = [0, *(np.flatnonzero(new) + 1).tolist(), len(rows)]
        found = []
        for i, j in zip(borders, borders[1:]):
            if j - i > 1:
                own = {c: x[i:j] for c, x in columns.items()}
                asking = np.flatnonzero(own["asks"]) if asks else np.arange(j - i)
                found += [(own["id"][a], own["id"][b]) for a, b in compare(own, asking)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked id: the smallest id it is connected with.

    Alternating large-star and small-star steps: each step points an id's
    neighbours at the smallest of them, so long chains shrink fast and only
    ``(id, smallest)`` rows ever move. It ends when a round changes nothing.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges, old = stored(small.select("e.*").where("u <> v").distinct(), "edges"), edges
        discard(old)
