"""Shortcuts that must not change results: whole-text encoding and the quick test for far-apart lines."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marquee.llm.line_duplicates import edit_distance, may_be_near
from marquee.llm.packing import TokenIds, is_plain
from marquee.llm.token_counts import tokenizer_file


@pytest.fixture(scope="module")
def encoder():
    return TokenIds(tokenizer_file())


def test_ids_equal_the_tokenizers(encoder):
    draw = random.Random(1)
    signs = "aaabthe  \t\n\r\x0b\x1c\x85 'sS012.,!<|>é日ß"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    # Made-up extremes: long gaps, one long word, another script, an added token inside a text.
    texts += ["", " " * 5000 + "x", "a" * 5000, "ab " * 400 + "\n" * 2000, "日本 " * 900, "a <|endoftext|> b"]
    for text in texts:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), dtype="<u4").tolist() == want, repr(text[:40])


def test_long_runs_and_other_scripts_are_not_plain():
    assert is_plain("") and is_plain("déjà vu " * 500)
    assert not is_plain("x" * 1000) and not is_plain("a b " * 200 + " " * 1000) and not is_plain("日本")


def test_quick_test_keeps_every_near_line():
    draw = random.Random(2)
    for _ in range(500):
        line = "".join(draw.choice("abcde ") for _ in range(draw.randint(0, 60)))
        other = list(line)
        for _ in range(draw.randint(0, 6)):
            at = draw.randint(0, len(other))
            other[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "a"])
        a, b = line.encode(), "".join(other).encode()
        assert may_be_near(a, b, edit_distance(a, b))
