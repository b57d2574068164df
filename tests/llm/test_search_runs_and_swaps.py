"""Periodic runs, lexical search and whole-document packing against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from marquee.llm import lexical_search, swap_packing
from marquee.llm.lexical_search import ranked_documents
from marquee.llm.periodic_runs import periodic_runs, run_report, runs_of
from marquee.llm.swap_packing import best_fit, bins_of, packed_whole
from marquee.llm.token_counts import tokenizer_file

SCHEMA = "doc_id long, text string, score string, runs string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)


def _runs(words: list, shortest: int = 12) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(shortest, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for k in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3, 20])), k=rng.randint(0, 120))
        if len(words) > 4:
            start, period = rng.randrange(len(words) - 1), rng.randint(1, len(words) // 2)
            for i in range(start + period, rng.randint(start, len(words))):
                words[i] = words[i - period]
        shortest = 12 if k % 2 else rng.randint(2, 20)
        assert runs_of(np.array(words, dtype=np.uint64), shortest) == _runs(words, shortest)


def test_runs_are_reported_and_collapsed(spark):
    texts = [None, "", " \n", "a b c", "x  y\n" * 6 + "z", "same " * 100_000, "w" * 50_000]
    got = {r.doc_id: r for r in periodic_runs(_docs(spark, texts)).collect()}
    assert [got[i].collapsed for i in range(7)] == ["", "", "", "a b c", "x y z", "same", texts[6]]
    assert [tuple(r) for r in got[4].runs] == [(0, 12, 2)] and [tuple(r) for r in got[5].runs] == [(0, 100_000, 1)]
    report = {r.doc_id: r for r in run_report(_docs(spark, texts)).collect()}
    assert tuple(report[4])[1:6] == (1, 0, 12, 2, 6000) and tuple(report[0])[1:6] == (0, None, None, None, None)
    assert periodic_runs(_docs(spark, [])).count() == 0


def _ranking(docs: list, queries: list, wanted: int = 20) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding, out = Counter(t for _, c in counts for t in c), []
    for item, text in queries:
        scores = []
        for i, c in counts:
            norm = 75 + 25 * c.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                        for t in terms(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:wanted], 1)]
    return sorted(out, key=str)


def test_rankings_equal_brute_force(spark, monkeypatch):
    """Several small trees per task, copies with equal scores, and queries in one or more blocks."""
    monkeypatch.setattr(lexical_search, "TREE_TERMS", 3000)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(300)], k=rng.randint(1, 90))) for _ in range(500)]
    texts += [texts[3]] * 150 + [None, "", "...", "É w1_W2", "w5 " * 20_000]
    docs = [*enumerate(texts), (None, "w7 w8")]
    table = spark.createDataFrame([(i, t, "clash", None) for i, t in docs], SCHEMA)
    queries = [("a", texts[3]), ("b", "w299 w298 W299"), ("c", None), ("d", "unknown"), ("e", "w0 É"), ("a", "w5 w6 w7")]
    items = spark.createDataFrame(queries, "item_id string, text string")
    for block_bytes in (2 << 20, 60):
        got = ranked_documents(table, items, block_bytes=block_bytes).collect()
        assert sorted((tuple(r) for r in got), key=str) == _ranking(docs, queries)
    assert ranked_documents(_docs(spark, []), items).count() == ranked_documents(table, items.limit(0)).count() == 0


def test_exchanges_empty_bins_that_best_fit_leaves():
    rng = np.random.default_rng(1)
    a, b = rng.integers(500, 800, 400), rng.integers(500, 800, 400)
    sizes = np.concatenate([a, b, 2048 - a - b])  # 400 bins can be filled to the brim
    before, after = len(np.unique(best_fit(sizes, 2048))), bins_of(sizes, 2048)
    assert np.bincount(after, sizes).max() <= 2048
    assert 400 <= len(np.unique(after)) <= 400 + (before - 400) // 2


def test_pieces_hold_every_id_once(spark, monkeypatch):
    monkeypatch.setattr(swap_packing, "GROUP_PIECES", 20)
    texts = [None, "", " ", "It's ½ É!\n漢字 Σ", "a<|endoftext|>b", "x" * 3000, "one two " * 2500, *["some words here " * k for k in range(1, 120)]]
    tokenizer = Tokenizer.from_str(tokenizer_file(name="word_bpe_49k.json"))
    pieces = packed_whole(_docs(spark, texts)).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        expected = [(k, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
        assert [(p.piece, p.start, p.length, p.ids_crc32) for p in own] == expected
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048 and len(sequences) <= 1 + -(-sum(sequences.values()) // 2048)
    assert packed_whole(_docs(spark, [])).count() == 0
