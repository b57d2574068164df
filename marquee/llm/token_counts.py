"""Token counts by heap-ordered byte-pair merging, without producing token ids.

A piece of text starts as a linked list of byte symbols. A heap gives the
adjacent pair with the lowest merge rank, leftmost first; merging it offers the
two new neighbouring pairs. The count is the number of symbols minus the number
of merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import Memo

#: How byte-level vocabularies split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between other characters: pieces never reach across its left side.
WORD_STARTS = re.compile(r"(?<=\S) (?=\S)")
TWO_SPACES = re.compile(r"\s\s")


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file: ``path``, or ``name`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    table = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [table[b] for b in range(256)]


def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Tokens left when ``symbols`` are merged by rank as far as possible."""
    n = len(symbols)
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get((a, b))) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j < 0 or symbols[j] != b:
            continue  # one side has been merged meanwhile
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        k = after[i] = after[j]
        if k >= 0:
            before[k] = i
            if (r := ranks.get((a + b, symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, a + b, symbols[k]))
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], a + b))) is not None:
            heapq.heappush(heap, (r, h, symbols[h], a + b))
    return left


def word_parts(text: str) -> list[str]:
    """``text`` cut in front of its words: the first part, then each further part without its leading space."""
    return WORD_STARTS.split(text) if TWO_SPACES.search(text) else text.split(" ")


class TokenCounter:
    """Counts tokens of texts for one byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        steps = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without prefix space or normaliser are counted")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.pieces = Memo(self._piece, 500_000)
        self.first = Memo(self._part, 100_000)
        self.later = Memo(lambda part: self._part(" " + part), 500_000)

    def _piece(self, piece: str) -> int:
        return merged_count([self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")], self.ranks)

    def _part(self, part: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(part)))

    def count(self, text: str) -> int:
        texts = self.added.split(text) if self.added else [text]
        total = len(texts) - 1
        for t in texts:
            first, *later = word_parts(t)
            total += self.first[first] + sum(map(self.later.__getitem__, later))
        for memo in (self.pieces, self.first, self.later):
            memo.trim()
        return total


_counters: dict[str, TokenCounter] = {}


def _count(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = tokenizer.value
        if spec not in _counters:  # a worker goes on to further tasks with what it has counted
            _counters.clear()
            _counters[spec] = TokenCounter(spec)
        counter = _counters[spec]
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(map(counter.count, texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens, over_limit`` for the whole text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. Strings of its
    added tokens count as one token each; none is added to a text. A null or
    empty text has no bytes and no tokens. Repeated rows are counted each, and
    other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count(spec), "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
