"""Packing whole documents into as few training sequences as possible, by exchanges between unfilled ones.

Only documents longer than a sequence are cut. Pieces are dealt out to groups
of bounded size. Within a group each piece first goes where it fits best.
Then the emptiest sequences give pieces away: a piece moves into the room of a
fuller sequence, or changes places with a smaller piece or two smaller ones there.
Every exchange raises the sum of squared fills, so fuller sequences fill up and
the emptiest run empty. What the groups leave badly filled is packed once more together.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.grouping import stored
from marquee.llm.text import Memo
from marquee.llm.token_counts import byte_symbols, tokenizer_file

#: Pieces that are packed together.
GROUP_PIECES = 20_000
#: Larger pieces in its sequence that a piece is exchanged together with.
PARTNERS = 6
#: Exchanges in a row that may empty no sequence before the search ends.
PATIENCE = 300
#: Sequences filled less than this are packed again across groups.
WELL_FILLED = 0.95
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: How the tokenizers read here split lower-case text.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Other characters, and marks of special tokens, are left to the tokenizer itself.
UNUSUAL = regex.compile(r"[^\t\n\r\x20-\x7e\xa0-įı-ɏ]|<\|")


class WordIds:
    """Token ids of texts, as little-endian 32-bit bytes, for a tokenizer that ignores case and drops white space.

    What stands between white space is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or not spec["model"].get("end_of_word_suffix") or spec.get("post_processor"):
            raise ValueError("only lower-casing tokenizers with word ends are read")
        self.encode = Tokenizer.from_str(tokenizer_json).encode
        self.fast = self._fast_encoder(spec["model"])
        self.memo = Memo(self._ids, 1_000_000)

    def _fast_encoder(self, model: dict):
        """Encodes lower-case words, each ended by a zero byte, which stands for the mark of a word's end.

        It merges the pair whose merged token has the lowest id, so ids must rise with the merge ranks.
        """
        import tiktoken

        merged, vocab = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]], model["vocab"]
        if any(vocab[a] >= vocab[b] for a, b in zip(merged, merged[1:])):
            return None
        values, mark = {s: b for b, s in enumerate(byte_symbols())}, model["end_of_word_suffix"]
        ranks = {bytes(values[c] for c in t.removesuffix(mark)) + b"\0" * t.endswith(mark): i for t, i in vocab.items()}
        return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _ids(self, part: str) -> bytes:
        usual = self.fast and len(part) < 200 and not UNUSUAL.search(part) and part == part.lower()
        ids = self.fast("\0".join([*WORDS.findall(part), ""])) if usual else self.encode(part, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        parts = regex.split(r"[ \t\n\r]+", text) if UNUSUAL.search(text) else text.lower().split()
        out = b"".join(map(self.memo.__getitem__, parts))
        self.memo.trim()
        return out


_encoders: dict[str, WordIds] = {}


def _cut(tokenizer, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = tokenizer.value
        if spec not in _encoders:
            _encoders.clear()
            _encoders[spec] = WordIds(spec)
        encoder, end = _encoders[spec], np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(encoder.ids(text or "") + end)
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(sizes: np.ndarray, room: int) -> np.ndarray:
    """A bin for each size: the largest first, each into the fullest bin that has room for it."""
    home, with_free, free_sizes, n = np.empty(len(sizes), dtype=np.int64), [[] for _ in range(room + 1)], 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            own = with_free[free].pop()
            if not with_free[free]:
                free_sizes ^= 1 << free
        else:
            free, own, n = room, n, n + 1
        home[i], free = own, free - size
        if free:
            with_free[free].append(own)
            free_sizes |= 1 << free
    return home


class Exchanges:
    """Bins that give pieces to fuller bins; every exchange raises the sum of squared fills."""

    def __init__(self, sizes: np.ndarray, home: np.ndarray, room: int):
        self.sizes, self.home, self.room = sizes, home, room
        self.fill = np.bincount(home, sizes).astype(np.int64)
        self.first, self.second = self._neighbours(np.arange(len(sizes)))

    def _neighbours(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of pieces in one bin: each with the next few larger ones."""
        order = pieces[np.lexsort((self.sizes[pieces], self.home[pieces]))]
        home, pairs = self.home[order], [(order[:0], order[:0])]
        for step in range(1, 1 + PARTNERS):
            at = np.flatnonzero(home[step:] == home[:-step])
            pairs.append((order[at], order[at + step]))
        return tuple(np.concatenate(x) for x in zip(*pairs))

    def _best(self, own: int, size: int, bins: np.ndarray, back: np.ndarray | int) -> int | None:
        """Which of ``bins`` gains most if it takes ``size`` and gives ``back``; bins below 0 don't count."""
        gain, fill = size - back, self.fill[bins]
        good = (gain > 0) & (fill + gain <= self.room) & (fill + gain > self.fill[own]) & (fill > 0) & (bins != own) & (bins >= 0)
        raised = np.where(good, gain * (fill - self.fill[own] + gain), 0)
        best = int(np.argmax(raised)) if len(raised) else 0
        return best if len(raised) and raised[best] else None

    def _offers(self, own: int, pieces: list[int]):
        """Exchanges of a piece for none, one or two others: ``(piece, bin, pieces given back)``."""
        for piece in pieces:
            if (k := self._best(own, int(self.sizes[piece]), np.arange(len(self.fill)), 0)) is not None:
                yield piece, k, []
        for piece in pieces:
            if (k := self._best(own, int(self.sizes[piece]), self.home, self.sizes)) is not None:
                yield piece, self.home[k], [k]
        # Pairs that an exchange has parted stay listed, but no longer share a bin.
        together = np.where(self.home[self.first] == self.home[self.second], self.home[self.first], -1)
        both = self.sizes[self.first] + self.sizes[self.second]
        for piece in pieces:
            if (k := self._best(own, int(self.sizes[piece]), together, both)) is not None:
                yield piece, together[k], [self.first[k], self.second[k]]

    def give(self, own: int, pieces: np.ndarray) -> bool:
        """One exchange that empties bin ``own`` further, if there is any."""
        offer = next(self._offers(own, pieces[np.argsort(-self.sizes[pieces], kind="stable")].tolist()), None)
        if offer is None:
            return False
        piece, to, back = offer
        gain = int(self.sizes[piece] - self.sizes[back].sum()) if back else int(self.sizes[piece])
        self.home[piece], self.home[back] = to, own
        self.fill[to] += gain
        self.fill[own] -= gain
        new = self._neighbours(np.flatnonzero((self.home == to) | (self.home == own)))
        self.first, self.second = np.concatenate([self.first, new[0]]), np.concatenate([self.second, new[1]])
        return True

    def run(self, patience: int) -> np.ndarray:
        """Bins by piece, once as few are left as the sizes need, or ``patience`` steps in a row emptied none."""
        fewest, stuck, steps, left = -(-int(self.fill.sum()) // self.room), set(), 0, np.count_nonzero(self.fill)
        while left > fewest and steps < patience:
            tries = np.flatnonzero((self.fill > 0) & (self.fill < self.room))
            for own in tries[np.argsort(self.fill[tries], kind="stable")].tolist():
                pieces = np.flatnonzero(self.home == own)
                held = tuple(sorted(self.sizes[pieces].tolist()))
                if held in stuck:  # bins that hold the same sizes have the same exchanges
                    continue
                steps += 1
                if steps > patience or self.give(own, pieces):
                    break
                stuck.add(held)
            else:
                break
            stuck.clear()
            if (now := np.count_nonzero(self.fill)) < left:
                left, steps = now, 0
                self.first, self.second = self._neighbours(np.arange(len(self.sizes)))
        return self.home


def bins_of(sizes: np.ndarray, room: int, patience: int = PATIENCE) -> np.ndarray:
    """A bin number for every size, with as few bins as the exchanges reach."""
    return Exchanges(sizes, best_fit(sizes, room), room).run(patience) if len(sizes) else np.empty(0, np.int64)


def _packed_groups(pieces: DataFrame, length: int, turn: int) -> DataFrame:
    """``row, sequence_id, offset, fill`` for pieces with ``row`` and ``length``, packed in groups of bounded size."""
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(key, rows):
        rows = rows.sort_values(["length", "row"], ascending=False, ignore_index=True)
        rows["bin"] = bins_of(rows["length"].to_numpy(), length)
        by_bin = rows.groupby("bin")["length"]
        rows["offset"], rows["fill"] = by_bin.cumsum() - rows["length"], by_bin.transform("sum")
        rows["sequence_id"] = 2 * (int(key[0]) * 2 * GROUP_PIECES * 1000 + rows["bin"]) + turn
        return rows[["row", "sequence_id", "offset", "fill"]]

    group = F.pmod(F.xxhash64("row"), F.lit(groups))
    return pieces.select("row", "length").groupBy(group).applyInPandas(pack, "row long, sequence_id long, offset long, fill long")


def packed_whole(docs: DataFrame, tokenizer: str | None = None, *, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document in one sequence of at most ``length`` tokens, if it fits: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and ``end_id``. Longer ones are cut into pieces
    of ``length``, of which the last may be shorter; ``start`` is the number of
    ids before a piece. ``offset`` is its place in the sequence, without gaps.
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.

    A null or empty text is ``end_id`` alone. Repeated rows are packed each. An
    empty table gives no pieces. Other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, "word_bpe_49k.json"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(_cut(spec, length, end_id), PIECES).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(pieces, "whole-pieces")
    full = pieces.where(F.col("length") == length).select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed = stored(_packed_groups(pieces.where(F.col("length") < length), length, 0), "packed")
    badly = F.col("fill") < WELL_FILLED * length
    again = _packed_groups(pieces.join(placed.where(badly), "row", "left_semi"), length, 1)
    places = full.unionByName(placed.where(~badly).drop("fill")).unionByName(again.drop("fill"))
    return pieces.join(places, "row").drop("row")
