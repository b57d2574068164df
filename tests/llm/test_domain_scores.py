"""Domain scores against a plain-Python bigram model on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from marquee.llm import domain_scores as scores


def _losses(docs: list[str], target: list[str]) -> list[list[float]]:
    """Per document its loss under the target model and the background model."""
    pairs = [Counter(p for t in texts for p in zip(["", *t.split()], t.split())) for texts in (target, docs)]
    words = [Counter(w for t in texts for w in t.split()) for texts in (target, docs)]
    known = [w for w, n in words[1].items() if n >= scores.LEAST]
    counted = [p for p, n in pairs[1].items() if n >= scores.LEAST]
    out = []
    for n_pairs, n_words in zip(pairs, words):
        total = n_words.total() + len(known) + 1
        chance = {w: (n_words[w] + 1) / total for w in known}
        rare = (n_words.total() - sum(n_words[w] for w in known) + 1) / total
        after = Counter()
        for (a, _), n in n_pairs.items():
            after[a] += n
        own = {p: scores.MIX * n_pairs[p] / after[p[0]] for p in counted if n_pairs[p]}
        used = defaultdict(lambda: [0.0, 0.0])
        for (a, b), x in own.items():
            used[a][0] += x
            used[a][1] += chance[b]
        left = {a: (1 - x) / (1 - y) for a, (x, y) in used.items()}
        out.append([-sum(math.log(own.get((a, b)) or chance.get(b, rare) * left.get(a, 1)) for a, b in zip(["", *t.split()], t.split())) / len(t.split())
                    for t in docs])
    return list(map(list, zip(*out)))


@pytest.mark.parametrize("commonest", [1 << 19, 7])
def test_losses_equal_a_plain_model(spark, monkeypatch, commonest):
    """With all weights in every task, and with most of them joined."""
    monkeypatch.setattr(scores, "COMMONEST", commonest)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, " ")], "doc_id long, text string")
    got = {r.doc_id: r for r in scores.domain_scores(docs, docs.where("doc_id < 50")).collect()}
    for i, (target, background) in enumerate(_losses(texts, texts[:50])):
        assert got[i].target_loss == pytest.approx(target) and got[i].background_loss == pytest.approx(background)
    assert got[900].loss_difference is None and got[901].n_tokens == 0 and len(got) == 152
    assert scores.domain_scores(docs.limit(0), docs.limit(0)).count() == 0
