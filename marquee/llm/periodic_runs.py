"""Periodic runs: stretches of words that repeat with one period, found by seed and extend.

Words ``period`` apart are equal all along a run. Seen as a diagonal that
compares the text with itself shifted by a lag, a run of that period is one
unbroken match, and its length has a guaranteed minimum for every range of
lags. Word groups (k-grams) of just that length are indexed, each pair of equal
groups with a lag in range is a seed, and a seed is extended both ways along its
diagonal. A table of how far each lag is covered skips the seeds that lie
inside a match already extended. Lags double from range to range, and so do the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import encoded, slices, word_hashes

#: Fewest words of a run; it must also hold its period twice.
SHORTEST = 12
RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
COLUMNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per distinct pair of values."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def group_numbers(words: np.ndarray, size: int) -> np.ndarray:
    """For every start, a number that only equal groups of ``size`` words share."""
    if size == 1:
        return np.unique(words, return_inverse=True)[1]
    half = group_numbers(words, -(-size // 2))
    last = len(words) - size + 1
    return _numbered(half[:last], half[size // 2 : size // 2 + last])


def seeds(groups: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lags of pairs of equal groups, with lags from ``least`` to below ``2 * size``.

    Where a group recurs within half its length, the text between is periodic,
    and the recurrences form a chain. Two pairs of chain members on one diagonal
    belong to one match, so it is enough to pair each chain's head with
    the other chains, and with its own next member: few pairs, however
    often a group occurs.
    """
    order = np.argsort(groups, kind="stable")
    same = groups[order[1:]] == groups[order[:-1]]
    chained = np.concatenate([[False], same & (np.diff(order) <= size // 2)])
    # Positions of different groups lie further apart than any lag.
    place = np.concatenate([[0], np.cumsum(~same)]) * (len(groups) + 2 * size) + order
    heads, chain = place[~chained], np.cumsum(~chained) - 1
    second = np.flatnonzero(chained & ~np.concatenate([[True], chained[:-1]]))
    starts, lags = [order[second - 1]], [order[second] - order[second - 1]]
    for towards, asking in ((1, np.arange(len(order))), (-1, np.flatnonzero(chained))):
        other = chain[asking]
        while len(asking):
            other = other + towards
            inside = (other >= 0) & (other < len(heads))
            asking, other = asking[inside], other[inside]
            lag = (heads[other] - place[asking]) * towards
            near = lag < 2 * size
            asking, other, lag = asking[near], other[near], lag[near]
            starts.append(order[asking] if towards > 0 else order[asking] - lag)
            lags.append(lag)
    starts, lags = np.concatenate(starts), np.concatenate(lags)
    return starts[lags >= least], lags[lags >= least]


def match_end(words: np.ndarray, start: int, lag: int) -> int:
    """The first position from ``start`` on whose word differs from the one ``lag`` later."""
    step = 64
    while start + lag < len(words):
        later = words[start + lag : start + lag + step]
        apart = np.flatnonzero(later != words[start : start + len(later)])
        if len(apart):
            return start + int(apart[0])
        start, step = start + len(later), 2 * step
    return start


def runs_of(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` by start and period.

    A run has at least ``shortest`` words and twice its smallest period, and no
    neighbouring word extends it.
    """
    n, size, least = len(words), -(-shortest // 2), 1
    if n < shortest:
        return []
    found: dict[tuple[int, int], int] = {}
    groups = group_numbers(words, size)
    while 2 * least <= n and groups.max() + 1 < len(groups):
        starts, lags = seeds(groups, size, least)
        # A match that begins at its seed and lacks its last needed word is too short.
        needed = starts + np.maximum(lags, shortest - lags) - 1
        begins = (starts == 0) | (words[starts - 1] != words[starts + lags - 1])
        short = (needed + lags >= n) | (words[np.minimum(needed, n - 1)] != words[np.minimum(needed + lags, n - 1)])
        starts, lags = starts[~(begins & short)], lags[~(begins & short)]
        order = np.argsort(starts, kind="stable")
        covered: dict[int, int] = {}
        for start, lag in zip(starts[order].tolist(), lags[order].tolist()):
            if start < covered.get(lag, 0):
                continue
            end = covered[lag] = match_end(words, start, lag)
            first = n - lag - match_end(words[::-1], n - start - lag, lag)
            length = end - first + lag
            if length >= max(shortest, 2 * lag):
                found[first, length] = min(lag, found.get((first, length), lag))
        if 2 * size >= len(groups):
            break
        groups, size, least = _numbered(groups[:-size], groups[size:]), 2 * size, 2 * size
    return sorted((start, length, period) for (start, length), period in found.items())


def _found(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = encoded(batch), batch.column("doc_id")
            for i, j in slices(texts):
                hashes, at = word_hashes(texts[i:j])
                runs, left = [], []
                for k, text in enumerate(texts[i:j]):
                    own, words = runs_of(hashes[at[k] : at[k + 1]], shortest), text.split()
                    if own:
                        stays = np.ones(len(words), dtype=bool)
                        for start, length, period in own:
                            stays[start + period : start + length] = False
                        words = [words[w] for w in np.flatnonzero(stays).tolist()]
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    left.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(i, j - i), pa.array(np.diff(at), pa.int64()), pa.array(runs, RUNS), pa.array(left, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per document ``doc_id, n_words, runs, collapsed``.

    Words are what white space separates, numbered from 0. ``runs`` lists every
    run with ``start``, ``length`` and smallest ``period``, by start and period.
    ``collapsed`` is the text with each run cut down to its first period,
    words joined by single spaces.

    Null and empty texts have no words, no runs and an empty collapsed text.
    Repeated rows give a row each; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_found(shortest), COLUMNS)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period. ``exponent_milli`` is its length in thousandths of its period.
    Documents without runs have nulls there.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest).withColumn("lines", F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
