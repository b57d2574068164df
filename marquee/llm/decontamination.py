"""Benchmark decontamination: an FM-index over every shard of training text.

Each task indexes its shards of documents and searches all test phrases in
them at once: backward search with wavelet-matrix ranks narrows each phrase to
a range of suffixes, and sampled suffix positions turn the range into places in
the documents. Overlapping places are merged into spans to remove.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import encoded, slices

#: ASCII letters in lower case, every other ASCII character but a digit as a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
SHARD_BYTES = 8 << 20
SAMPLE_EVERY = 8


def phrase_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_FOLD).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling over what is still tied."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    heads = np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    rank[n] = -1
    places = np.arange(n)
    step = 1
    while True:
        tied = ~(heads & np.concatenate([heads[1:], [True]]))
        places, left = places[tied], order[tied]
        if not len(left):
            break
        key = rank[left] * (n + 2) + rank[np.minimum(left + step, n)] + 1
        by = np.argsort(key, kind="stable")
        key, left = key[by], left[by]
        heads = np.concatenate([[True], key[1:] != key[:-1]])
        rank[left] = np.maximum.accumulate(np.where(heads, places, 0))
        order = left
        step *= 2
    out = np.empty(n, dtype=np.int64)
    out[rank[:n]] = np.arange(n)
    return out


class FmIndex:
    """Full-text index of a symbol sequence; symbol 0 never occurs in a phrase."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        suffixes = suffix_array(symbols)
        self.n = len(symbols)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        last = symbols[suffixes - 1]
        # The text's end follows its last symbol; that row stands in front of all suffixes.
        self.end_row = int(np.flatnonzero(suffixes == 0)[0]) + 1
        last = np.concatenate([[symbols[-1]], last]).astype(np.int32)
        last[self.end_row] = 0
        self.sampled = np.concatenate([[-1], np.where(suffixes % SAMPLE_EVERY == 0, suffixes, -1)]).astype(np.int32)
        self.last, self.levels = last, []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = ((last >> bit) & 1).astype(bool)
            zeros = np.zeros(len(last) + 1, dtype=np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            last = np.concatenate([last[~ones], last[ones]])

    def ranks(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column before its row."""
        low = np.zeros_like(rows)
        for bit, zeros in self.levels:
            one, total = (symbols >> bit) & 1 == 1, zeros[-1]
            low = np.where(one, total + low - zeros[low], zeros[low])
            rows = np.where(one, total + rows - zeros[rows], zeros[rows])
        return rows - low

    def back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # The end marker is stored as a gap; it is not one of the text's gaps.
        marker = (symbols == 0) & (rows > self.end_row)
        return 1 + self.starts[symbols] + self.ranks(symbols, rows) - marker

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence; ``phrases`` has a row of symbols for each."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.n + 1)
        for column in phrases.T[::-1]:
            low, high = self.back(column[which], low), self.back(column[which], high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        counts = high - low
        rows = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        found, steps, todo = np.empty(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        while len(todo):
            known = self.sampled[rows] >= 0
            found[todo[known]] = self.sampled[rows[known]] + steps
            rows, todo = rows[~known], todo[~known]
            rows, steps = self.back(self.last[rows].astype(np.int64), rows), steps + 1
        return found


class Phrases:
    """The windows of a block of test items, as rows of word numbers by length."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in phrase_words(text.encode("utf-8", "surrogatepass"))]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                windows[tuple(words[i : i + width])].add(item)
        self.by_length: list[tuple[int, np.ndarray, list[set]]] = []
        for length in sorted({len(w) for w in windows}):
            own = [w for w in windows if len(w) == length]
            self.by_length.append((length, np.array(own, dtype=np.int64), [windows[w] for w in own]))

    def spans(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Per text of one shard: its number of words, merged spans of hit words, and the items found."""
        lists = [phrase_words(t) for t in texts]
        sizes = np.array([len(w) for w in lists])
        starts = np.cumsum(sizes + 1) - sizes - 1  # one gap after each text
        symbols = np.zeros(int(sizes.sum()) + len(lists) + 1, dtype=np.int64)
        get = self.numbers.get
        for start, words in zip(starts.tolist(), lists):
            symbols[start : start + len(words)] = [get(w, 0) for w in words]
        # Words in no test item all read as a gap, and a run of gaps as one: no phrase spans it.
        kept = np.flatnonzero((symbols != 0) | (np.concatenate([[1], symbols[:-1]]) != 0))
        hits, items = [[] for _ in texts], [set() for _ in texts]
        if self.by_length and len(kept) > 1:
            index = FmIndex(symbols[kept], len(self.numbers) + 1)
            for length, phrases, owners in self.by_length:
                which, at = index.find(phrases)
                at = kept[at]
                doc = np.searchsorted(starts, at, side="right") - 1
                for w, d, p in zip(which.tolist(), doc.tolist(), (at - starts[doc]).tolist()):
                    hits[d].append((p, p + length))
                    items[d] |= owners[w]
        return [(int(n), merged(h), i) for n, h, i in zip(sizes, hits, items)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


SPANS = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _search(phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = encoded(batch), batch.column("doc_id")
            for i, j in slices(texts, SHARD_BYTES):
                found = phrases.value.spans(texts[i:j])
                yield pa.RecordBatch.from_arrays([
                    ids.slice(i, j - i),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in s] for _, s, _ in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(x for x in items if x is not None) for _, _, items in found], pa.list_(pa.string())),
                ], names=["doc_id", "n_words", "spans", "items"])

    return run


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, *, width: int = 10, shortest: int = 1,
                    block_bytes: int = 32 << 20) -> DataFrame:
    """Where test items occur in documents: ``doc_id, n_words, spans, items``, a row per document.

    An item's windows are its runs of ``width`` consecutive words; an item of
    fewer is one window, if it has at least ``shortest`` words. ``spans`` are
    merged word ranges covered by occurrences of windows, ``items`` the ids of
    the items they belong to.

    Null and empty texts have no words; an item without an id hits words but is
    not listed; repeated items count once. With an empty benchmark no span is
    found. The benchmark is sent to the tasks in blocks of ``block_bytes`` of
    text. If it is larger than one block, the documents are read once per block
    and each document's spans are merged; documents then need distinct ids.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        phrases = Phrases([(r.item, r.text) for r in block if len(phrase_words(r.text.encode("utf-8", "surrogatepass"))) >= shortest], width)
        part = texts.mapInArrow(_search(spark.sparkContext.broadcast(phrases)), SPANS)
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found
    joined = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.array().cast("array<struct<start:long,end:long>>"),
        lambda out, s: F.when(
            (F.size(out) > 0) & (s["start"] <= F.element_at(out, -1)["end"]),
            F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
                F.element_at(out, -1)["start"].alias("start"), F.greatest(s["end"], F.element_at(out, -1)["end"]).alias("end"))))
        ).otherwise(F.concat(out, F.array(s))))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), joined.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit by test items, number and digest of those items.

    ``items_sha256`` is the hash of the sorted item ids joined by commas;
    ``contaminated`` marks documents with any hit word.
    """
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return benchmark_spans(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
