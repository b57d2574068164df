"""Near-duplicate documents: banded MinHash candidates with sequential Bayesian verification.

Every text becomes its set of distinct word shingles. Documents with one set
are one class from the start. Classes whose MinHash signatures agree in a whole
band are candidates. A candidate pair is compared in batches of signature
values and given up as soon as the posterior probability that its similarity
reaches the threshold falls below the chosen miss probability. What survives is
decided on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.grouping import Parts, components, hub_members, links_in_groups, stored
from marquee.llm.text import encoded, lower_ascii, mixed, slices, word_hashes

ROWS = 5
BATCH = 16
SIGNATURES = "id long, n_shingles long, set_sum long, set_mix long, size long, signature binary"


def band_count(percent: int, miss: float) -> int:
    """Bands of :data:`ROWS` values so that a pair at the threshold shares none with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** ROWS))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text of fewer than ``width`` words, but not none, has its whole word
    sequence as its one shingle.
    """
    hashes, at = word_hashes([lower_ascii(t) for t in texts])
    weights = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(hashes) - width + 1)
    windows = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        windows += hashes[k : k + n] * weights[k]
    windows = mixed(windows)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if 0 < b - a < width:
            whole = np.sum(hashes[a:b] * weights[: b - a], dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([whole])))
        else:
            out.append(np.unique(windows[a : max(a, b - width + 1)]))
    return out


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(7).integers(0, 1 << 32, (2, n, 1), dtype=np.uint32)
    return draws[0] | np.uint32(1), draws[1]


def signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each permutation over a non-empty shingle set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(values), 2048):
        np.minimum(best, (factors * values[i : i + 2048] + offsets).min(axis=1), out=best)
    return best


def least_matches(percent: int, miss: float, most: int) -> np.ndarray:
    """By number of compared values: the fewest agreements that leave a pair in play.

    Under a uniform prior, ``m`` agreements in ``n`` values make the posterior
    of the similarity a Beta(m + 1, n - m + 1); below the result its mass at or
    above the threshold is smaller than ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    high, up, down = grid >= percent / 100, np.log(grid), np.log1p(-grid)
    least = np.zeros(most + 1, dtype=np.int64)
    m = 0
    for n in range(1, most + 1):
        while True:
            log = m * up + (n - m) * down
            mass = np.exp(log - log.max())
            if m >= n or mass[high].sum() >= miss * mass.sum():
                break
            m += 1
        least[n] = m
    return least


def _signatures(width: int, values: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, offsets = _permutations(values)
        for batch in batches:
            texts = encoded(batch)
            ids = batch.column("id")
            for i, j in slices(texts):
                sets = shingle_sets(texts[i:j], width)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(i, j - i),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([len(t) + 4 * values for t in texts[i:j]], pa.int64()),
                    pa.array([signature(s, factors, offsets).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], names=["id", "n_shingles", "set_sum", "set_mix", "size", "signature"])

    return run


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        if not len(ids):
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32).reshape(len(ids), -1, ROWS)
        keys = np.broadcast_to(np.arange(1, values.shape[1] + 1, dtype=np.uint64), values.shape[:2]).copy()
        for k in range(ROWS):
            keys = mixed(keys ^ values[:, :, k])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids, keys.shape[1]))], names=["key", "id"])


def _comparison(width: int, percent: int, miss: float, values: int):
    least = least_matches(percent, miss, values)

    def compare(rows, asking):
        ids = rows["id"]
        values_of = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint32).reshape(len(ids), -1)
        texts = [t.encode("utf-8", "surrogatepass") for t in rows["text"]]
        sets = [s for i, j in slices(texts) for s in shingle_sets(texts[i:j], width)]
        parts, done, links = Parts(len(ids)), np.zeros(len(ids), dtype=bool), []
        for i in asking[np.argsort(ids[asking], kind="stable")].tolist():
            done[i] = True
            roots = parts.roots()
            left = np.flatnonzero(~done & (roots != roots[i]))
            same = np.zeros(len(left), dtype=np.int64)
            for k in range(0, values_of.shape[1], BATCH):
                same += (values_of[left, k : k + BATCH] == values_of[i, k : k + BATCH]).sum(axis=1)
                alive = same >= least[min(k + BATCH, values_of.shape[1])]
                left, same = left[alive], same[alive]
                if not len(left):
                    break
            for j in left[np.argsort(-same, kind="stable")].tolist():
                small, large = sorted((len(sets[i]), len(sets[j])))
                if 100 * small < percent * large or parts.root(i) == parts.root(j):
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (small + large - shared):
                    parts.join(i, j)
                    links.append((i, j))
        return links

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    width: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * shared >= percent * union`` holds for
    their sets of ``width``-word shingles (words between white space, A-Z in
    lower case). ``component_id`` is the smallest id that a document reaches
    over links, itself included, and ``kept`` marks the document with that id.

    A null or empty text has no shingles and is linked with nothing. Rows with
    one id count as one document with all their texts. A row without an id is
    kept and has no component. An empty table gives no rows; other columns are
    not read, so their names cannot clash.
    """
    bands = band_count(percent, miss)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(width, bands * ROWS), SIGNATURES), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    one_set = ["n_shingles", "set_sum", "set_mix"]
    classes = usable.groupBy(*one_set).agg(F.min("id").alias("first"))
    members = signed.select("id", *one_set).join(classes, one_set, "left")
    firsts = usable.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")

    buckets = firsts.select("id", "signature").mapInArrow(_band_keys, "key long, id long")
    groups = stored(hub_members(buckets), "groups")
    wanted = firsts.join(groups.select("id").distinct(), "id", "left_semi")
    items = wanted.select("id", "signature").join(texts, "id")
    links = links_in_groups(groups, wanted.select("id", "size"), items, _comparison(width, percent, miss, bands * ROWS))
    parts = components(links).select(F.col("id").alias("first"), "component")
    component = F.coalesce("component", "first", "id")
    return members.join(parts, "first", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
