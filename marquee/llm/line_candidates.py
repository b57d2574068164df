"""Candidates for similar lines, found without moving any text.

Edits leave runs of letters between them as they are, so each distinct line is
keyed by a few of its runs: those with the smallest hashes, which a similar line
picks too if it has them. Lines with a common key are candidates, unless the
places of the run, their lengths or their letters show that they are too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.grouping import discard, stored
from marquee.llm.text import mixed, slices

#: Lengths in bytes at which lines pass to the next level; lines are only keyed together with those of their level.
LEVELS = 22 * 2 ** np.arange(40)
#: Length of a run in bytes on the first levels; the last holds for all further ones. Shorter lines have shorter runs between edits.
RUNS = (4, 7, 10, 12, 16)
#: Chance that a line as far apart as is allowed, with edits anywhere, has none of a line's keyed runs.
MISS = 0.005
#: Bytes of text handled at once; with so few the arrays stay in the processor's cache.
SLICE = 1 << 18
#: Bytes that a line takes in a group besides its text.
LINE_COST = 64
#: Keys that one task looks through for shared ones.
BUCKET_KEYS = 1_000_000
#: Keys that a task packs in one go.
DEALT_KEYS = 1 << 19
#: Lines with one key, or of one group, up to which they are held against each other before their texts are.
LARGE_GROUP = 20_000
#: Fewest and most bins for a line's pairs of letters.
BINS = (64, 1024)
_PAIR_BINS = (mixed(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(BINS[1])).astype(np.int64)
#: A key's last 32 bits, its line, and how much of the line is before and after the run.
KEY = np.dtype([("key", "<u4"), ("id", "<i8"), ("sides", "u1", 2)])


def lowest_runs(lines: list[bytes], run: int, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` smallest hashes of each line's runs of ``run`` bytes, with the line's number and the run's place in it.

    A run that a line has more than once has the place -1.
    """
    data = b"".join(lines) + bytes(16)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = np.array([len(x) for x in lines])
    size, ends, n = len(data) - 16, np.cumsum(lengths), lengths - run + 1
    hashes = (eight[:size] & np.uint64((1 << 8 * min(run, 8)) - 1)) * np.uint64(0x9E3779B97F4A7C15)
    if run > 8:
        hashes = hashes + eight[run - 8 : size + run - 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    # About twice as many as wanted lie below the limit, so only these need sorting.
    limits = np.full(len(lines), 2**64 - 1, dtype=np.uint64)
    limits[n > 2 * wanted] = (2 * wanted / n[n > 2 * wanted] * 2.0**64).astype(np.uint64)
    at = np.flatnonzero(hashes <= np.repeat(limits, lengths))
    owner = np.searchsorted(ends, at, "right")
    inside = at + run <= ends[owner]
    owner, at = owner[inside], at[inside]
    place, hashes = at - (ends - lengths)[owner], hashes[at]
    order = np.lexsort((hashes, owner))
    owner, hashes, place = owner[order], hashes[order], place[order]
    new = np.ones(len(owner) + 1, dtype=bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    place[~new[1:]] = -1  # the last of its copies comes next, or this is one of them
    new = new[:-1]
    owner, hashes, place = owner[new], hashes[new], place[new]
    counts = np.bincount(owner, minlength=len(lines))
    low = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) < wanted
    return hashes[low], owner[low], place[low]


def keyed_runs(run: int, similarity: float) -> int:
    """How many of its runs of ``run`` bytes a line is keyed by."""
    return int(np.ceil(np.log(MISS) / np.log1p(-min(similarity, 0.99) ** run)))


def run_keys(lines: list[bytes], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of plain lines, the number of the line that each key belongs to, and how much of it is before and after the run.

    A line also gets keys of each higher level that a similar line can be long
    enough for. Before and after are in 254ths of the level's greatest length;
    255 marks a run that the line has more than once.
    """
    lengths = np.array([len(x) for x in lines], dtype=np.int64)
    lowest = np.searchsorted(LEVELS, lengths, "right")
    highest = np.searchsorted(LEVELS, lengths / similarity + 1e-6, "right")
    keys, owners, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty((0, 2), np.uint8)]
    for k, run in enumerate(RUNS):
        last = len(LEVELS) if k == len(RUNS) - 1 else k
        own = np.flatnonzero((lowest <= last) & (highest >= k) & (lengths >= run))
        if not len(own):
            continue
        hashes, owner, place = lowest_runs([lines[i] for i in own.tolist()], run, keyed_runs(run, similarity))
        owner = own[owner]
        level = np.maximum(lowest[owner], k)
        while len(owner):
            keys.append(mixed(hashes + level.astype(np.uint64)))
            owners.append(owner)
            sides = np.stack([place, lengths[owner] - place], axis=1) * 254 // LEVELS[level][:, None]
            places.append(np.where(place[:, None] < 0, 255, sides).astype(np.uint8))
            more = level < np.minimum(highest[owner], last)
            hashes, owner, place, level = hashes[more], owner[more], place[more], level[more] + 1
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(places)


def letter_counts(lines: list[bytes]) -> list[np.ndarray]:
    """Per line, counts of its pairs of neighbouring bytes modulo 16, two to a byte.

    A longer line has more bins, a power of two, so that its counts stay telling.
    """
    lengths = np.array([len(x) for x in lines], dtype=np.int64)
    bins = np.clip(1 << np.ceil(np.log2(np.maximum(lengths, 1) / 4)).astype(np.int64).clip(0), *BINS)
    ends = np.cumsum(bins)
    codes = np.frombuffer(b"".join(lines) + b"\0", dtype=np.uint8)
    place = _PAIR_BINS[codes[:-1].astype(np.uint16) << np.uint16(8) | codes[1:]] & np.repeat(bins - 1, lengths)
    place += np.repeat(ends - bins, lengths)
    inside = np.ones(len(place), dtype=bool)
    inside[np.cumsum(lengths)[lengths > 0] - 1] = False  # a line's last byte has none after it
    counts = (np.bincount(place[inside], minlength=bins.sum()) & 15).astype(np.uint8)
    return np.split(counts[::2] | counts[1::2] << 4, ends[:-1] // 2)


def _dealt_keys(buckets: int, similarity: float):
    """The keys of a task's lines by bucket, packed into arrays: ``bucket, part, number, keys``."""

    def deal(number: int, rows: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
        row, bucket = np.concatenate(rows), ((np.concatenate(hashes) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        row, bucket = row[order], bucket[order]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        packed = [row[i:j].tobytes() for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(row)])]
        return pa.RecordBatch.from_arrays([
            pa.array(bucket[starts], pa.int32()), pa.array([TaskContext.get().partitionId()] * len(starts), pa.int64()),
            pa.array([number] * len(starts), pa.int64()), pa.array(packed, pa.binary()),
        ], names=["bucket", "part", "number", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, hashes, waiting, number = [], [], 0, 0
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("id").to_numpy(zero_copy_only=False)
            for i, j in slices(texts, SLICE):
                keys, owners, sides = run_keys(texts[i:j], similarity)
                new = np.empty(len(keys), KEY)
                new["key"], new["id"], new["sides"] = keys.astype(np.uint32), ids[i:j][owners], sides
                hashes.append(keys)
                rows.append(new)
                waiting += len(new)
                if waiting >= DEALT_KEYS:
                    yield deal(number, rows, hashes)
                    rows, hashes, waiting, number = [], [], 0, number + 1
        if waiting:
            yield deal(number, rows, hashes)

    return run


def near_by_place(keys: np.ndarray, sides: np.ndarray, similarity: float) -> np.ndarray:
    """For rows in order of key: whether the run's places let another line with the key be similar.

    What one line has more than the other before the run, and after it, takes an edit for each byte.
    """
    near, left, step = np.zeros(len(keys), dtype=bool), np.arange(len(keys) - 1), 1
    sides = sides.astype(np.int16)
    while len(left):
        left = left[keys[left] == keys[left + step]]
        a = left[~(near[left] & near[left + step])]
        b = a + step
        apart = np.maximum(np.abs(sides[a] - sides[b]) - 1, 0).sum(axis=1)
        most = (1 - similarity) * (np.maximum(sides[a].sum(axis=1), sides[b].sum(axis=1)) + 2) + 1e-6
        close = (apart <= most) | (sides[a, 0] == 255) | (sides[b, 0] == 255)
        near[a[close]] = near[b[close]] = True
        step += 1
        left = left[left + step < len(keys)]
    return near


def _members(hubs: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hubs), pa.array(ids)], names=["hub", "id"])


def _met_lines(similarity: float):
    """``(hub, id)`` for the lines of a bucket that share a key; the smallest id with a key is its hub.

    A key of very many lines is not held: once it is known as such, its further lines pass through.
    """

    def met(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows[np.lexsort((rows["id"], rows["key"]))]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows["key"][1:] != rows["key"][:-1]) | (rows["id"][1:] != rows["id"][:-1])
        rows = rows[new]
        rows = rows[near_by_place(rows["key"], rows["sides"], similarity)]
        if not len(rows):
            return _members(np.empty(0, np.int64), np.empty(0, np.int64))
        starts = np.flatnonzero(np.diff(rows["key"].astype(np.int64), prepend=-1))
        hubs = np.repeat(np.minimum.reduceat(rows["id"], starts), np.diff(np.append(starts, len(rows))))
        order = np.lexsort((rows["id"], hubs))
        hubs, ids = hubs[order], rows["id"][order]
        new = np.ones(len(hubs), dtype=bool)
        new[1:] = (hubs[1:] != hubs[:-1]) | (ids[1:] != ids[:-1])
        return _members(hubs[new], ids[new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, common, hub_of = np.empty(0, KEY), [], np.empty(0, np.uint32), np.empty(0, np.int64)
        for packed in (p.as_py() for batch in batches for p in batch.column("keys")):
            rows = np.frombuffer(packed, KEY)
            if len(common):
                at = np.minimum(np.searchsorted(common, rows["key"]), len(common) - 1)
                passing = common[at] == rows["key"]
                yield _members(hub_of[at[passing]], rows["id"][passing])
                rows = rows[~passing]
            waiting.append(rows)
            if sum(map(len, waiting)) < max(BUCKET_KEYS, len(held)):
                continue
            held, waiting = np.concatenate([held, *waiting]), []
            keys, which, counts = np.unique(held["key"], return_inverse=True, return_counts=True)
            large = counts > LARGE_GROUP
            if large.any():
                least = np.full(len(keys), np.iinfo(np.int64).max)
                np.minimum.at(least, which, held["id"])
                passing = large[which]
                yield _members(least[which[passing]], held["id"][passing])
                common, hub_of = np.append(common, keys[large]), np.append(hub_of, least[large])
                order = np.argsort(common)
                common, hub_of, held = common[order], hub_of[order], held[~passing]
        yield met(np.concatenate([held, *waiting]))

    return run


def near_by_letters(hubs: np.ndarray, lengths: np.ndarray, letters: list[bytes], similarity: float) -> np.ndarray:
    """For rows in order of hub and length: whether lengths and letters let another row of the hub be similar.

    One edit changes two pairs of letters, which moves their counts by four at most, so no similar line is ruled out.
    """
    packed = np.frombuffer(b"".join(letters), dtype=np.uint8)
    flat = np.stack([packed & 15, packed >> 4], axis=1).ravel()
    bins = 2 * np.array([len(x) for x in letters], dtype=np.int64)
    starts = np.cumsum(bins) - bins

    def counts(rows: np.ndarray, n: int) -> np.ndarray:
        at = starts[rows][:, None] + np.arange(n)
        out, more = flat[at], bins[rows] > n
        out[more] += flat[at[more] + n]  # twice as many bins: the upper half belongs to the lower
        return out

    near, left, step = np.zeros(len(hubs), dtype=bool), np.arange(len(hubs) - 1), 1
    while len(left):
        other = left + step
        left = left[(hubs[left] == hubs[other]) & (lengths[left] >= similarity * lengths[other] - 1e-6)]
        open_ = left[~(near[left] & near[left + step])]
        for n in np.unique(bins[open_]).tolist():
            own = open_[bins[open_] == n]
            for i in range(0, len(own), 1 << 14):
                a = own[i : i + (1 << 14)]
                b = a + step
                apart = (counts(a, n) - counts(b, n)) & 15
                close = np.minimum(apart, 16 - apart).sum(axis=1) <= 4 * (1 - similarity) * lengths[b] + 1e-6
                near[a[close]] = near[b[close]] = True
        step += 1
        left = left[left + step < len(hubs)]
    return near


def _partners(similarity: float):
    def chosen(rows: pa.Table) -> pa.RecordBatch:
        hubs, ids = (rows.column(c).to_numpy() for c in ("hub", "id"))
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (hubs[1:] != hubs[:-1]) | (ids[1:] != ids[:-1])
        hubs, ids, rows = hubs[new], ids[new], rows.filter(pa.array(new))
        near = near_by_letters(hubs, rows.column("size").to_numpy() - LINE_COST, rows.column("letters").to_pylist(), similarity)
        hubs, ids = hubs[near], ids[near]
        if not len(ids):
            return _members(hubs, ids)
        # Lines that share several keys met in several groups; named for the smallest line left, these become one.
        starts = np.flatnonzero(np.r_[True, hubs[1:] != hubs[:-1]])
        return _members(np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids)))), ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, large = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if not len(rows):
                continue
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            hubs = rows.column("hub").to_numpy()
            last = int(np.flatnonzero(hubs != hubs[-1])[-1]) + 1 if hubs[0] != hubs[-1] else 0
            if large is not None:  # the rest of a group that was too large to be held
                more = int(np.argmax(hubs != large)) if hubs[-1] != large else len(hubs)
                yield from rows.slice(0, more).select(["hub", "id"]).combine_chunks().to_batches()
                rows, last = rows.slice(more), max(0, last - more)
                large = large if not len(rows) else None
            if last:
                yield chosen(rows.slice(0, last))
            waiting = rows.slice(last)
            if len(waiting) > LARGE_GROUP:
                large = waiting.column("hub")[0].as_py()
                yield from waiting.select(["hub", "id"]).combine_chunks().to_batches()
                waiting = None
        if waiting is not None and len(waiting):
            yield chosen(waiting)

    return run


def with_partners(members: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The members ``(hub, id)`` of groups that lengths and letters allow to be similar to another, with the smallest of them as hub.

    Most groups meet by a common phrase alone, and this shows it without their
    texts being moved. Groups beyond :data:`LARGE_GROUP` stay whole.
    """
    rows = members.join(items.select("id", "size", "letters"), "id").select("hub", "id", "size", "letters")
    return rows.repartition("hub").sortWithinPartitions("hub", "size", "id").mapInArrow(_partners(similarity), "hub long, id long")


def line_groups(lines: DataFrame, similarity: float) -> DataFrame:
    """``(hub, id)``: groups in which every two similar lines with a common key meet, each named for a member, its hub.

    ``lines`` has ``id, text, size, letters`` and must be a stored table: a task
    that is repeated then meets its rows in the same order. A line may come more
    than once. The result is stored too. Keys are only ever on disk while they travel, once, packed into arrays
    by bucket, and only shared ones become rows. Within a bucket 32 bits tell
    keys apart; two that agree in them only make a group larger.
    """
    total = lines.count() * keyed_runs(RUNS[-1], similarity)
    buckets = max(lines.sparkSession.sparkContext.defaultParallelism, -(-total // BUCKET_KEYS))
    dealt = lines.select("id", "text").mapInArrow(_dealt_keys(buckets, similarity), "bucket int, part long, number long, keys binary")
    placed = dealt.repartitionById(buckets, "bucket").sortWithinPartitions("part", "number")
    members = stored(placed.select("keys").mapInArrow(_met_lines(similarity), "hub long, id long").distinct(), "line-members")
    groups = stored(with_partners(members, lines, similarity).distinct(), "line-groups")
    discard(members)
    return groups
