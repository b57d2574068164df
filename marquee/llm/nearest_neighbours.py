"""Approximate nearest neighbours: a navigable small-world graph per shard, merged results.

Vectors are dealt into shards by their id. Each shard becomes a hierarchical
navigable small-world graph, kept as one row of flat arrays. Queries come in
blocks; every shard answers every block, and the nearest of all shards' answers
are each query's result. Equal vectors are one node of the graph, so a vector
that fills a large part of the table costs no more than any other.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.grouping import stored

LINKS = 16
BREADTH = 64
SEARCH_BREADTH = 128
SHARD_ROWS = 4096
BLOCK_QUERIES = 1024
SHARDS = "dim int, vectors binary, owners array<array<long>>, layers array<binary>, entry int"


class SmallWorld:
    """A navigable small-world graph over the rows of ``vectors``.

    ``layers[l][i]`` holds the neighbours of node ``i`` in layer ``l``, filled
    up with -1. Every node is in layer 0, a sixteenth of them in the next, and
    so on.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, entry: int = 0):
        self.vectors, self.entry = vectors, entry
        self.layers = layers if layers is not None else []
        if layers is None:
            self._build()

    def _far(self, q: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        d = self.vectors[nodes] - q
        return np.einsum("ij,ij->i", d, d)

    def _build(self) -> None:
        n = len(self.vectors)
        draws = np.random.default_rng(3).random(n)
        heights = np.minimum((-np.log(np.maximum(draws, 1e-12)) / math.log(LINKS)).astype(int), 6)
        self.layers = [np.full((n, 2 * LINKS if level == 0 else LINKS), -1, dtype=np.int32) for level in range(int(heights.max(initial=0)) + 1)]
        top = int(heights[0]) if n else 0
        for i in range(1, n):
            q, height = self.vectors[i], int(heights[i])
            start = [(float(self._far(q, np.array([self.entry]))[0]), self.entry)]
            for level in range(top, -1, -1):
                if level > height:
                    start = self._near(q, start, 1, level)
                    continue
                start = self._near(q, start, BREADTH, level)
                chosen = self._spread(np.array([x for _, x in start]), np.array([d for d, _ in start]), LINKS)
                self.layers[level][i, : len(chosen)] = chosen
                for j in chosen.tolist():
                    self._link(level, j, i)
            if height > top:
                top, self.entry = height, i

    def _link(self, level: int, node: int, new: int) -> None:
        row = self.layers[level][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        known = np.append(row, new)
        far = self._far(self.vectors[node], known)
        order = np.argsort(far, kind="stable")
        kept = self._spread(known[order], far[order], 3 * len(row) // 4)
        row[:] = -1
        row[: len(kept)] = kept

    def _spread(self, nodes: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
        """Of nodes in order of distance, those nearer to the centre than to any chosen before; then the nearest others."""
        if len(nodes) <= most // 2:
            return nodes
        own = self.vectors[nodes]
        squares = np.einsum("ij,ij->i", own, own)
        between = squares[:, None] + squares[None, :] - 2 * own @ own.T
        closest = np.full(len(nodes), np.inf)
        chosen = []
        for k in range(len(nodes)):
            if far[k] < closest[k]:
                chosen.append(k)
                if len(chosen) == most:
                    break
                np.minimum(closest, between[k], out=closest)
        rest = [k for k in range(len(nodes)) if k not in set(chosen)]
        return nodes[chosen + rest[: max(0, most // 2 - len(chosen))]]

    def _near(self, q: np.ndarray, start: list[tuple[float, int]], breadth: int, level: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes met on a best-first walk, nearest first."""
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[[x for _, x in start]] = True
        todo, best = list(start), [(-d, x) for d, x in start]
        heapq.heapify(todo)
        heapq.heapify(best)
        links = self.layers[level]
        while todo:
            d, x = heapq.heappop(todo)
            if len(best) >= breadth and d > -best[0][0]:
                break
            next_nodes = links[x]
            next_nodes = next_nodes[next_nodes >= 0]
            next_nodes = next_nodes[~seen[next_nodes]]
            if not len(next_nodes):
                continue
            seen[next_nodes] = True
            far = self._far(q, next_nodes)
            if len(best) >= breadth:
                closer = far < -best[0][0]
                next_nodes, far = next_nodes[closer], far[closer]
            for d, x in zip(far.tolist(), next_nodes.tolist()):
                if len(best) < breadth:
                    heapq.heappush(best, (-d, x))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, x))
                else:
                    continue
                heapq.heappush(todo, (d, x))
        return sorted((-d, x) for d, x in best)

    def search(self, q: np.ndarray, breadth: int = SEARCH_BREADTH) -> np.ndarray:
        """About ``breadth`` nodes near ``q``."""
        if not len(self.vectors):
            return np.zeros(0, dtype=np.int64)
        start = [(float(self._far(q, np.array([self.entry]))[0]), self.entry)]
        for level in range(len(self.layers) - 1, 0, -1):
            start = self._near(q, start, 1, level)
        return np.array([x for _, x in self._near(q, start, breadth, 0)])


def distances(vectors: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision; each row's result depends on that row alone."""
    return np.sqrt(np.square(vectors - q).sum(axis=1))


def _shard_row(k: int):
    def run(rows):
        import pandas as pd

        vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        nodes, owner = np.unique(vectors[order], axis=0, return_inverse=True)
        owners: list[list[int]] = [[] for _ in nodes]
        for i, x in zip(owner.ravel().tolist(), ids[order].tolist()):
            if len(owners[i]) <= k:  # one more than asked for, as a query leaves itself out
                owners[i].append(x)
        mixed = np.random.default_rng(5).permutation(len(nodes))
        graph = SmallWorld(nodes[mixed])
        return pd.DataFrame({
            "dim": [nodes.shape[1]], "vectors": [graph.vectors.tobytes()], "owners": [[owners[i] for i in mixed]],
            "layers": [[x.tobytes() for x in graph.layers]], "entry": [graph.entry]})

    return run


def _answers(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes = np.frombuffer(row["vectors"], dtype=np.float64).reshape(-1, row["dim"])
                layers = [np.frombuffer(x, dtype=np.int32).reshape(len(nodes), -1) for x in row["layers"]]
                graph, owners, out = SmallWorld(nodes, layers, row["entry"]), row["owners"], []
                for q in row["queries"]:
                    vector = np.array(q["vector"], dtype=np.float64)
                    near = graph.search(vector, max(SEARCH_BREADTH, 2 * k))
                    far = distances(nodes[near], vector)
                    found = sorted((d, x) for d, i in zip(far.tolist(), near.tolist()) for x in owners[i] if x != q["vec_id"])
                    out += [(q["vec_id"], x, d) for d, x in found[:k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()), pa.array([r[2] for r in out], pa.float64())],
                    names=["query_id", "vec_id", "score"])

    return run


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of rows with an id and a vector that is finite, complete and not zero."""
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fine & F.exists(vector, lambda x: x != 0))
    return rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query's own id is never its neighbour. With fewer than
    ``k`` candidates all are returned. Only vectors of equal length are
    compared. Null and zero vectors and those with null or non-finite components
    take no part. Repeated rows are found once. Other columns are not read.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col)
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    graphs = stored(rows.groupBy(F.size("vector"), shard).applyInPandas(_shard_row(k), SHARDS), "graphs")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")
    asked = asked.groupBy(F.size("vector").alias("dim"), block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    pairs = graphs.join(asked, "dim").drop("block").repartition(F.xxhash64("vectors", F.size("queries")))
    found = pairs.mapInArrow(_answers(k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
