"""Packing documents into fixed-length training sequences by cutting-stock column generation.

A document's tokens are cut into full sequences and a rest. Where whole rests
would leave more than a fiftieth of the sequences empty, they are cut again, at
a half, a quarter and so on of a sequence, as often as it takes. The counts of rests
by length are the demand of a cutting-stock problem: a linear program picks how
often each pattern of lengths fills a sequence, and a knapsack dynamic program
prices new patterns. Patterns are rounded down to whole sequences, what is left
is packed first-fit, and the numbered rests of each length are dealt out to the
patterns. Only the length histogram and the plan pass through the driver; both
are bounded by the sequence length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.grouping import discard, stored
from marquee.llm.text import Memo
from marquee.llm.token_counts import PIECES, byte_symbols, tokenizer_file, word_parts

#: Rests are planned in lengths rounded up to this many tokens.
GRAIN = 4
#: Share of the sequences' room that may be padding before rests are cut again.
PADDING = 0.02
PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


_NOT_LATIN = re.compile(r"[^\x00-\u024f]")


def is_plain(text: str, run: int = 500) -> bool:
    """True for Latin text without very long words or gaps: each aligned stretch of ``run`` characters has a gap in it."""
    if not text.isascii() and _NOT_LATIN.search(text):
        return False
    return all(len(text[i : i + run].split(None, 1)) == 2 for i in range(0, len(text) - run + 1, run))


def fast_encoder(tokenizer_json: str):
    """A faster encoder with the same ids for plain Latin text, or None if the tokenizer has none.

    It merges the pair whose merged token has the lowest id. That is the pair of
    the lowest rank if ids rise with the ranks.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    model, steps = spec["model"], spec.get("pre_tokenizer") or {}
    usual = model["type"] == "BPE" and steps.get("type") == "ByteLevel" and steps.get("use_regex", True)
    if not usual or steps.get("add_prefix_space") or spec.get("normalizer") or model.get("ignore_merges") or model.get("dropout"):
        return None
    symbols, ids = byte_symbols(), model["vocab"]
    tokens = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if any(ids[a] >= ids[b] for a, b in zip(tokens, tokens[1:])) or not ids.keys() >= set(symbols):
        return None
    values = {s: b for b, s in enumerate(symbols)}
    ranks = {bytes(values[c] for c in t): ids[t] for t in [*symbols, *tokens]}
    return tiktoken.Encoding("plain", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class TokenIds:
    """Token ids of texts as little-endian 32-bit bytes; words of unusual texts are remembered."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.fast = fast_encoder(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = Memo(self._ids, 100_000)
        self.later = Memo(lambda part: self._ids(" " + part), 600_000)

    def _ids(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if any(a in text for a in self.added):
            return self._ids(text)
        if self.fast and is_plain(text):
            return np.array(self.fast(text), dtype="<u4").tobytes()
        first, *later = word_parts(text)
        out = self.first[first] + b"".join(map(self.later.__getitem__, later))
        self.first.trim()
        self.later.trim()
        return out


_encoders: dict[str, TokenIds] = {}


def rest_parts(rest: int, length: int, halvings: int) -> list[int]:
    """Lengths that a rest of ``rest`` tokens is cut into: at most one half, one quarter and so on of a sequence, then what is left."""
    parts = []
    for k in range(1, halvings + 1):
        part = (length // GRAIN >> k) * GRAIN
        if part < rest < length:
            parts.append(part)
            rest -= part
    return [*parts, rest]


def _cut(tokenizer, length: int, end_id: int, halvings: int = 0):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = tokenizer.value
        if spec not in _encoders:
            _encoders.clear()
            _encoders[spec] = TokenIds(spec)
        encoder, end = _encoders[spec], np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(encoder.ids(text or "") + end)
                total = len(ids) // 4
                at = 0
                for n in [length] * (total // length) + (rest_parts(total % length, length, halvings) if total % length else []):
                    rows.append((doc, at, n, zlib.crc32(ids[4 * at : 4 * (at + n)]), total))
                    at += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, Counter]:
    """The most valuable multiset of sizes that fits ``room``: an unbounded knapsack."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fit = int(np.searchsorted(sizes, r, side="right"))
        value[r] = value[r - 1]
        if fit:
            with_each = value[r - sizes[:fit]] + prices[:fit]
            k = int(np.argmax(with_each))
            if with_each[k] > value[r] + 1e-12:
                value[r], choice[r] = with_each[k], k
    pattern, r = Counter(), room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            pattern[int(choice[r])] += 1
            r -= int(sizes[choice[r]])
    return float(value[room]), pattern


def _enter(inverse: np.ndarray, uses: np.ndarray, column: np.ndarray, out: int | None = None) -> int:
    """One simplex step, in place: a pattern enters the basis for the one that runs out first, or for ``out``."""
    column = np.einsum("ij,j->i", inverse, column)
    if out is None:
        out = int(np.argmin(np.where(column > 1e-9, uses / np.where(column > 1e-9, column, 1), np.inf)))
    inverse[out] /= column[out]
    step = uses[out] / column[out]
    column[out] = 0
    inverse -= np.outer(column, inverse[out])
    np.maximum(uses - step * column, 0, out=uses)
    uses[out] = step
    return out


def first_patterns(sizes: np.ndarray, wanted: np.ndarray, room: int) -> tuple[list[Counter], list[int]]:
    """One pattern per size, which together cover the demand: a starting basis. Also the size each one uses up.

    Each pattern holds the largest size left, filled up with others as tightly as
    possible, and is used until one of its sizes runs out. Later patterns lack
    that size, so the patterns are independent.
    """
    left, open_sizes, out, used_up = wanted.astype(float), np.ones(len(sizes), dtype=bool), [], []
    while open_sizes.any():
        own = np.flatnonzero(open_sizes)
        largest = int(own[-1])
        worth = sizes[own] * (1 + 0.01 * sizes[own] / room)
        _, fill = best_pattern(worth, sizes[own], room - int(sizes[largest]))
        pattern = Counter({int(own[i]): k for i, k in fill.items()}) + Counter([largest])
        ends = min(pattern, key=lambda i: (left[i] / pattern[i], i))
        uses = left[ends] / pattern[ends]
        for i, k in pattern.items():
            left[i] = max(0.0, left[i] - k * uses)
        open_sizes[ends] = False
        out.append(pattern)
        used_up.append(ends)
    return out, used_up


def plan_patterns(demand: dict[int, int], room: int, gap: float = 1e-3) -> list[tuple[Counter, int]]:
    """Patterns of sizes with how often each is used, covering ``demand`` exactly.

    Column generation over the linear relaxation. It ends when the number of
    sequences is within the share ``gap`` of the total size, or of the bound
    that the best new pattern's price gives.
    """
    sizes = np.array(sorted(demand), dtype=np.int64)
    wanted = np.array([demand[int(s)] for s in sizes], dtype=float)
    patterns, ends = first_patterns(sizes, wanted, room)
    basis = np.zeros((len(sizes), len(sizes)))
    for k, pattern in enumerate(patterns):
        basis[list(pattern), k] = list(pattern.values())
    inverse = np.eye(len(sizes))
    uses, bound = wanted.copy(), float((sizes * wanted).sum()) / room
    # The start patterns enter one by one, each in place of the size that runs out with it.
    for k in range(len(sizes)):
        _enter(inverse, uses, basis[:, k], ends[k])
    patterns = [patterns[ends.index(i)] for i in range(len(sizes))]
    while uses.sum() > bound * (1 + gap):
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, room)
        bound = max(bound, uses.sum() / value)
        if value <= 1 + gap:
            break
        column = np.zeros(len(sizes))
        column[list(pattern)] = list(pattern.values())
        patterns[_enter(inverse, uses, column)] = pattern
    rest = Counter({int(s): demand[int(s)] for s in sizes})
    plan: list[tuple[Counter, int]] = []
    for pattern, n in zip(patterns, uses):
        pattern = Counter({int(sizes[i]): k for i, k in pattern.items()})
        n = min([int(n + 1e-6), *(rest[s] // k for s, k in pattern.items())])
        if n > 0:
            plan.append((pattern, n))
            rest.subtract({s: k * n for s, k in pattern.items()})
    bins: list[list] = []  # rounding leaves less than a sequence or so for each pattern
    for size in sorted(rest.elements(), reverse=True):
        fitting = next((b for b in bins if b[0] >= size), None)
        if fitting is None:
            bins.append(fitting := [room, Counter()])
        fitting[0] -= size
        fitting[1][size] += 1
    return plan + [(b[1], 1) for b in bins]


def plan_with_cuts(demand: dict[int, int], length: int) -> tuple[list[tuple[Counter, int]], dict[int, int], int]:
    """The plan for rests cut no more often than little padding takes, its demand, and how often they are halved."""
    room, best = length // GRAIN, None
    least = sum(s * n for s, n in demand.items()) / room
    for halvings in range(room.bit_length()):
        cut = Counter()
        for s, n in demand.items():
            for part in rest_parts(s * GRAIN, length, halvings):
                cut[part // GRAIN] += n
        plan = plan_patterns(cut, room)
        used = sum(n for _, n in plan)
        if best is None or used < best[0]:
            best = used, plan, cut, halvings
        if used <= max(np.ceil(least), least / (1 - PADDING)):
            break
    return best[1:]


def packed(docs: DataFrame, tokenizer: str | None = None, *, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``length`` tokens.

    A document is its token ids and ``end_id``. The result has ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset``: the piece begins after
    ``start`` ids of its document and lies at ``offset`` in its sequence, without
    gaps. ``ids_crc32`` is the checksum of its ids as little-endian 32-bit
    numbers.

    A null or empty text is one piece with ``end_id`` alone. Repeated rows are
    packed each. An empty table gives no pieces. Other columns are not read.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_file(tokenizer))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(texts.mapInArrow(_cut(spec, length, end_id), PIECE_COLUMNS), "pieces")
    size = F.ceil(F.col("length") / GRAIN).cast("long")
    demand = {r["size"]: r["count"] for r in pieces.groupBy(size.alias("size")).count().collect()}
    patterns, demand, halvings = plan_with_cuts(demand, length)
    if halvings:
        discard(pieces)
        pieces = stored(texts.mapInArrow(_cut(spec, length, end_id, halvings), PIECE_COLUMNS), "pieces")
    pieces = pieces.withColumn("size", size)

    plan, taken, sequence = [], Counter(), 0
    for pattern, n in patterns:
        for s, k in pattern.items():
            plan.append((s, taken[s], taken[s] + k * n, k, sequence))
            taken[s] += k * n
        sequence += n
    plan = spark.createDataFrame(plan, "size long, first long, past long, each long, sequence long")

    # Pieces of a size are numbered in buckets, so that a common size is not one task's work.
    buckets = 1 + max(demand.values(), default=0) // 20_000
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    counts = pieces.groupBy("size", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("size").orderBy("bucket")) - F.col("count")
    counts = counts.select("size", "bucket", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("doc_id", "start", "ids_crc32", "doc_tokens"))
    ranked = pieces.withColumn("own", own).join(counts, ["size", "bucket"]).withColumn("rank", F.col("before") + F.col("own") - 1)
    placed = ranked.join(F.broadcast(plan), "size").where("rank >= first and rank < past").withColumn(
        "sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(order) - F.col("length")).alias("offset"))
