"""Near-duplicate documents and repeated lines, against brute force on small made-up texts."""

from __future__ import annotations

import random

from marquee.llm import grouping
from marquee.llm.line_candidates import LINE_COST, letter_counts, line_groups
from marquee.llm.line_duplicates import edit_distance, plain_line, repeated_lines, within, without_repeated_lines
from marquee.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def _texts() -> list[tuple]:
    """Made-up texts: copies, copies with a few words changed, odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=60)
        for _ in range(rng.randint(1, 8)):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                own[rng.randrange(60)] = rng.choice(words)
            rows.append(" ".join(own))
    rows += ["", None, " \n ", "one", "One", "two words", "long " * 30_000]
    return [(i, t, "clash") for i, t in enumerate(rows)]


def _expected(rows: list[tuple], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t, _ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                shared = len(sets[i] & sets[j])
                if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and found[i] != found[j]:
                    found[i] = found[j] = min(found[i], found[j])
                    changed = True
    return found


def test_components_equal_brute_force(spark):
    rows = _texts()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == _expected(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_too_large_for_one_task_lose_no_link(spark, monkeypatch):
    whole = grouping.links_in_groups
    monkeypatch.setattr("marquee.llm.near_duplicates.links_in_groups", lambda *a: whole(*a, max_bytes=2_500))
    rows = _texts()[:-1]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == _expected(rows, 3, 85)


def test_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.id: r.component for r in grouping.components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_lines_go_and_the_first_stays(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank"
    rows = [(1, f"first\n{line}\nends here"), (2, f"{line.upper()}!\nother words"), (3, f"{line}\n{line}"), (4, None), (5, ""), (None, line), (6, "short line\nshort line")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in got} == {
        1: (rows[0][1], 0), 2: ("other words", 1), 3: ("", 2), 4: (None, 0), 5: ("", 0), None: (line, 0), 6: (rows[6][1], 0)}


def test_columns_of_any_name_pass_through(spark):
    line = "one two three four five six"
    rows = [(1, line, 7, "a", "b", "c"), (2, line, 8, "d", "e", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_dropped int, drop_lines string, id string, `__id` string")
    got = without_repeated_lines(docs, count="gone").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(*rows[0], 0), (2, "", *rows[1][2:], 1)]


def test_repeated_lines_in_scripts_without_spaces_go(spark):
    chinese, thai = "今天的天气非常好我们一起去公园散步吧", "วันนี้อากาศดีมากเราไปเดินเล่นกัน"
    rows = [(1, f"{chinese}\n{thai}\n你好"), (2, f"你好\n{thai}\n{chinese}")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "你好"}


def test_similar_lines_are_found_as_by_brute_force(spark):
    """Made-up lines with letters and words changed on purpose."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(500)]
    lines = []
    for n in [5, 7, 10, 10, 15, 20, 40] * 12:
        line = rng.choices(words, k=n)
        lines.append(" ".join(line))
        letters = list(lines[-1])
        for _ in range(rng.randint(1, max(1, len(letters) // 11))):
            letters[rng.randrange(len(letters))] = rng.choice("abcdefghijklmnopqrstuvwxyz")
        line[rng.randrange(n)] = rng.choice(words)
        lines += ["".join(letters), " ".join(line)]
    lines = [x for x in lines if len(x.split()) >= 5]
    plain, first = [plain_line(x.encode()) for x in lines], list(range(len(lines)))
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            if edit_distance(a, b, most := 0.1 * max(len(a), len(b))) <= most:
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = [new if x == old else x for x in first]
    expected = {i for i, x in enumerate(first) if x != i}
    got = {r.doc_id for r in repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert len(expected) > 100 and got <= expected and len(got) >= 0.97 * len(expected), (len(got), len(expected))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).count() == 0 and without_repeated_lines(none).count() == 0


def test_edit_distance():
    assert edit_distance(b"kitten", b"sitting") == 3 and edit_distance(b"", b"abc") == 3
    assert edit_distance(b"x" * 50, b"y" * 50, 5) == float("inf")


def test_alignment_and_exact_distance_agree():
    rng = random.Random(11)
    for _ in range(2_000):
        a = bytes(rng.choices(b"abc", k=rng.randint(0, 40)))
        b = bytearray(a)
        for _ in range(rng.randint(0, 8)):
            k = rng.randint(0, len(b))
            b[k : k + rng.randint(0, 2)] = rng.choices(b"abc", k=rng.randint(0, 2))
        exact = edit_distance(a, bytes(b))
        assert all(within(a, bytes(b), most) == (exact <= most) for most in (0, 1.5, 3, 6, 50))


def test_lines_with_a_very_common_phrase_still_meet(spark, monkeypatch):
    """Made-up lines that all share a phrase, in groups too large to be held against each other."""
    monkeypatch.setattr("marquee.llm.line_candidates.LARGE_GROUP", 20)
    monkeypatch.setattr("marquee.llm.line_candidates.BUCKET_KEYS", 100)
    monkeypatch.setattr("marquee.llm.line_candidates.DEALT_KEYS", 50)
    rng = random.Random(5)
    lines = [f"subscribe to our newsletter {' '.join(''.join(rng.choices('abcdefghij', k=6)) for _ in range(4))}" for _ in range(120)]
    rows = [(i, x) for i, x in enumerate(lines)] + [(1_000 + i, x[:-1] + "z") for i, x in enumerate(lines)]
    got = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id for r in got} == {1_000 + i for i in range(120)}


def test_line_groups_need_no_stored_keys(spark):
    lines = [b"a line about the weather in the north of the country", b"a line about the weather in the south of the country", b"quite another text, with other words"]
    rows = [(i, bytearray(t), len(t) + LINE_COST, bytearray(letter_counts([t])[0].tobytes())) for i, t in enumerate(lines)]
    items = grouping.stored(spark.createDataFrame(rows, "id long, text binary, size long, letters binary"), "lines")
    assert sorted(map(tuple, line_groups(items, 0.9).collect())) == [(0, 0), (0, 1)]


def test_groups_hold_few_lines_that_only_share_syllables(spark):
    """Made-up lines of the same few syllables, so that many have runs of letters in common by chance."""
    rng = random.Random(9)
    syllables = ["tion", "the", "er", "ing", "an", "en", "st", "ou", "wh", "ha", "re", "ea", "ed", "ly", "in", "on"]
    lines = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(40)).encode() for _ in range(3_000)]
    lines += [x[:-1] + b"z" for x in lines[:50]]
    rows = [(i, bytearray(t), len(t) + LINE_COST, bytearray(letter_counts([t])[0].tobytes())) for i, t in enumerate(lines)]
    items = grouping.stored(spark.createDataFrame(rows, "id long, text binary, size long, letters binary"), "lines")
    got = {r.id for r in line_groups(items, 0.9).collect()}
    assert {*range(50), *range(3_000, 3_050)} <= got and len(got) < 200, len(got)
