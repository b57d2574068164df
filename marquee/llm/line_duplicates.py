"""Fuzzy line deduplication: common runs of letters find similar lines, edit similarity decides.

Lines are compared as their words in lower case, digits as zeros and ASCII
punctuation left out. Lines with common runs of letters are candidates, and
candidates whose edit similarity is high enough are linked. Of each connected
group the first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.domain_scores import key_filter, passing
from marquee.llm.grouping import Parts, components, discard, links_in_groups, stored
from marquee.llm.line_candidates import LINE_COST, SLICE, letter_counts, line_groups
from marquee.llm.text import encoded, mixed, slices, word_hashes

_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 48 if 48 <= c <= 57 else 32 for c in range(256))
MIN_WORDS = 5
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words; two of their characters count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
LINES = "doc_id long, line long, id long, text binary, size long, letters binary"
#: Lines that a task remembers, so as to give the text of a repeated one only once.
REMEMBERED = 500_000
#: Bytes in a row by which two texts are taken to run on together after an edit.
ANCHOR = 6


def plain_line(line: bytes) -> bytes:
    """The words of a line in lower case with single spaces, digits as 0, without ASCII punctuation."""
    return b" ".join(line.translate(_PLAIN).split())


def _hashed_lines(min_words: int):
    """The lines of texts with a hash of their words; the first of equal lines that a task meets brings its plain text along."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            texts, ids = encoded(batch), batch.column("doc_id").to_numpy(zero_copy_only=False)
            for i, j in slices(texts, SLICE):
                lines = [t.translate(_PLAIN_LINES).split(b"\n") for t in texts[i:j]]
                sizes = np.array([len(x) for x in lines])
                every = [x for own in lines for x in own]
                words, at = word_hashes(every)
                number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                counts = np.diff(at)
                enough = counts >= min_words
                for k in np.flatnonzero(~enough & (counts > 0)).tolist():
                    if not every[k].isascii():
                        enough[k] = len(_UNSPACED.findall(every[k].decode("utf-8", "replace"))) >= 2 * min_words
                long = np.flatnonzero(enough)
                if not len(long):
                    continue
                inside = np.repeat(enough, counts)
                words, at = words[at[0] : at[-1]][inside], np.concatenate([[0], np.cumsum(counts[long])])
                order = mixed(np.arange(len(words), dtype=np.uint64) - np.repeat(at[:-1], counts[long]).astype(np.uint64)) | np.uint64(1)
                whole = mixed(np.add.reduceat(words * order, at[:-1]) + counts[long].astype(np.uint64))
                whole, new = whole.view(np.int64), []
                for k, x in enumerate(whole.tolist()):
                    if x not in met:
                        met.add(x)
                        new.append(k)
                if len(met) > REMEMBERED:
                    met.clear()
                plain = [b" ".join(every[k].split()) for k in long[new].tolist()]
                place = np.full(len(long), -1)
                place[new] = np.arange(len(new))
                place = pa.array(place, mask=place < 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids[i:j], sizes)[long], pa.int64()), pa.array(number[long], pa.int64()), pa.array(whole),
                    pa.array(plain, pa.binary()).take(place), pa.array([len(x) + LINE_COST for x in plain], pa.int64()).take(place),
                    pa.array([x.tobytes() for x in letter_counts(plain)] if plain else [], pa.binary()).take(place),
                ], names=["doc_id", "line", "id", "text", "size", "letters"])

    return run


_PLAIN_LINES = bytes(10 if c == 10 else _PLAIN[c] for c in range(256))


def _among(ids):
    """Rows whose id may be one of ``ids``, so that few other texts are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passing(ids.value, batch.column("id").to_numpy().view(np.uint64))))

    return run


def _common_start(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def edit_distance(a: bytes, b: bytes, most: float = float("inf")) -> float:
    """Levenshtein distance by bit-parallel columns, after cutting off what both begin and end with.

    Gives infinity as soon as the distance is sure to exceed ``most``.
    """
    k = _common_start(a, b)
    a, b = a[k:], b[k:]
    k = _common_start(a[::-1], b[::-1])
    a, b = a[: len(a) - k], b[: len(b) - k]
    if not a or not b:
        return len(a) + len(b)
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    more, less = full, 0
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        equal = places.get(c, 0)
        flat = (((equal & more) + more) ^ more) | equal | less
        up, down = less | (full & ~(flat | more)), more & flat
        distance += bool(up & top) - bool(down & top)
        if distance - left > most:
            return float("inf")
        up, down = (up << 1 | 1) & full, (down << 1) & full
        more, less = down | (full & ~(flat | up)), up & flat
    return distance


def aligned_edits(a: bytes, b: bytes, most: float) -> int:
    """Edits that turn ``a`` into ``b``, though perhaps not the fewest: after each difference both go on at the next common bytes.

    Stops once there are more than ``most``.
    """
    i = j = edits = 0
    while edits <= most:
        while a[i : i + 32] == b[j : j + 32] and i < len(a) and j < len(b):
            i, j = i + 32, j + 32
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        i, j = min(i, len(a)), min(j, len(b))
        best, skipped, to = int(most - edits) + 1, 0, None
        while skipped < best and i + skipped + ANCHOR <= len(a):
            at = b.find(a[i + skipped : i + skipped + ANCHOR], j, j + best - 1 + ANCHOR)
            if at >= 0:
                best, to = max(skipped, at - j), (i + skipped, at)
            skipped += 1
        if to is None:
            return edits + max(len(a) - i, len(b) - j)
        edits, (i, j) = edits + best, to
    return edits


def within(a: bytes, b: bytes, most: float) -> bool:
    """Whether at most ``most`` edits part the texts; the exact distance is only needed where an alignment does not show it."""
    return aligned_edits(a, b, most) <= most or may_be_near(a, b, most) and edit_distance(a, b, most) <= most


def letters(text: bytes) -> np.ndarray:
    """Counts of bytes in 32 bins."""
    return np.bincount(np.frombuffer(text, dtype=np.uint8) & 31, minlength=32).astype(np.int32)


def letter_triples(text: bytes) -> np.ndarray:
    """Counts of three neighbouring bytes in 1024 bins; 32767 stands for more."""
    codes = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    triples = ((codes[:-2] * 257 + codes[1:-1]) * 257 + codes[2:]) * np.uint32(2654435761) >> np.uint32(22)
    return np.minimum(np.bincount(triples, minlength=1024), 32767).astype(np.int16)


def may_be_near(a: bytes, b: bytes, most: float) -> bool:
    """False if counts of four neighbouring bytes show that more than ``most`` edits part the texts.

    One edit changes four runs of four bytes at most, so it moves their counts by eight.
    """
    counts = []
    for text in (a, b):
        codes = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
        runs = ((codes[:-3] * 31 + codes[1:-2]) * 31 + codes[2:-1]) * 31 + codes[3:]
        counts.append(np.bincount((runs * np.uint32(2654435761)) >> np.uint32(20), minlength=4096))
    return np.abs(counts[0] - counts[1]).sum() <= 8 * most


def _comparison(similarity: float):
    def compare(rows, asking):
        texts = rows["text"].tolist()
        lengths = np.array([len(t) for t in texts])
        shortest = similarity * lengths
        turn = np.full(len(texts), len(texts))  # two asking lines meet once, when the first of them asks
        turn[asking] = np.arange(len(asking))
        parts, links, counts, step = Parts(len(texts)), [], None, max(1, 500_000 // len(texts))
        for k in range(0, len(asking), step):
            own, roots = asking[k : k + step], parts.roots()
            near = (lengths >= shortest[own, None]) & (shortest <= lengths[own, None]) & (turn > turn[own, None])
            near &= roots != roots[own, None]
            first, second = np.nonzero(near)
            if not len(first):
                continue
            first = own[first]
            most = (1 - similarity) * np.maximum(lengths[first], lengths[second])
            counts = counts or [np.stack([count(t) for t in texts]) for count in (letters, letter_triples)]
            # One edit changes one letter and three triples of letters at most, so it moves their counts by two and six.
            for table, moved in zip(counts, (2, 6)):
                apart = np.concatenate([np.empty(0, np.int64), *[
                    np.abs(table[first[x : x + 4096]] - table[second[x : x + 4096]]).sum(axis=1) for x in range(0, len(first), 4096)]])
                close = apart <= moved * most
                first, second, most, apart = first[close], second[close], most[close], apart[close]
            order = np.argsort(apart, kind="stable")
            for i, j, limit in zip(first[order].tolist(), second[order].tolist(), most[order].tolist()):
                if parts.root(i) == parts.root(j):
                    continue
                if within(texts[i], texts[j], limit):
                    parts.join(i, j)
                    links.append((i, j))
        return links

    return compare


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        out = []
        for text, drop in zip(batch.column(at).to_pylist(), batch.column("drop_lines").to_pylist()):
            if drop:
                gone = set(drop)
                text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
            out.append(text)
        yield batch.set_column(at, "text", pa.array(out, batch.schema.field(at).type))


def repeated_lines(docs: DataFrame, *, similarity: float = 0.9, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, drop_lines``: the numbers, from 0, of the lines that repeat an earlier one.

    Earlier means a smaller ``(doc_id, line number)``. Lines of fewer than
    ``min_words`` words never count as repeats; in scripts without spaces two
    characters count as a word. Exact repeats are all found. Of
    similar lines a few in a hundred can be missed if their edits are as many as
    ``similarity`` allows and lie scattered; with fewer edits hardly any are.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stored(texts.mapInArrow(_hashed_lines(min_words), LINES), "lines")
    items = lines.where("text is not null").select("id", "text", "size", "letters")
    groups = line_groups(items, similarity)
    grouped = docs.sparkSession.sparkContext.broadcast(key_filter(groups.select(F.col("id").alias("key"))))
    items = items.select("id", "text", "size").mapInArrow(_among(grouped), "id long, text binary, size long")
    items = stored(items.dropDuplicates(["id"]), "line-texts")
    links = links_in_groups(groups, items.select("id", "size"), items.drop("size"), _comparison(similarity))
    discard(items, groups)

    classes = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    found = classes.join(components(links), "id", "left").where("n > 1 or component is not null")
    found = stored(found.select("id", "first", F.coalesce("component", "id").alias("component")), "line-classes")
    firsts = found.groupBy("component").agg(F.min("first").alias("keep"))
    groups_of = found.select("id", "component").join(firsts, "component").select("id", "keep")
    repeats = lines.select("doc_id", "line", "id").join(groups_of, "id").where(F.struct("doc_id", "line") != F.col("keep"))
    repeats = stored(repeats.groupBy("doc_id").agg(F.collect_set("line").alias("drop_lines")), "repeats")
    discard(lines, found)
    return repeats


def without_repeated_lines(docs: DataFrame, *, similarity: float = 0.9, min_words: int = MIN_WORDS, count: str = "n_dropped") -> DataFrame:
    """``docs`` with every line that repeats an earlier line of any document taken out of ``text``.

    Adds ``count``, the number of lines taken out. Of each group of lines
    connected by an edit similarity of at least ``similarity`` the first in
    order of ``(doc_id, line number)`` stays. Null texts, empty texts and rows
    without an id stay as they are. Rows with one id are numbered alike, so a
    repeated row keeps the same lines. All other columns are passed through,
    but for one already named as ``count`` says.
    """
    drops = repeated_lines(docs, similarity=similarity, min_words=min_words).toDF("id", "drop_lines")
    # The other columns travel as one, so none of their names can clash.
    others = [c for c in docs.columns if c not in ("text", count)]
    rows = docs.select("text", F.struct(*[docs[f"`{c}`"] for c in others]).alias("doc"))
    joined = rows.join(drops, F.col("doc.doc_id").cast("long") == F.col("id"), "left").select("doc", "text", "drop_lines")
    left = joined.mapInArrow(_without_lines, joined.schema)
    columns = [F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != count]
    return left.select(*columns, F.coalesce(F.size("drop_lines"), F.lit(0)).cast("long").alias(count))
