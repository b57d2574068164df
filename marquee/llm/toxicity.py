"""Toxicity scores of texts whose words may be disguised.

A disguised word is read as the output of a noisy channel that swaps letters
for similar signs, repeats letters and puts separators between them. Viterbi
decoding over the lattice of possible letters, under a character trigram
model, restores the likeliest word. Restored words are weighed by how much more
often labelled toxic texts hold them; inflected forms never seen are weighed by
their longest known beginning.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.domain_scores import key_filter, passing
from marquee.llm.grouping import discard, stored
from marquee.llm.text import Memo

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
SEPARATORS = " .-_*~'"
SWAP, DROP, KEEP_SIGN = math.log(0.2), math.log(0.3), math.log(0.02)
BEGINNINGS = range(3, 9)
LEAST_TEXTS = 3
#: Parts of the labelled texts; the texts of each are judged by what the others teach to fit the score curve.
PARTS = 3
COUNTS = [f"n_{k}" for k in range(PARTS)]
#: Different words or features that a task counts before it passes the counts on.
HELD_COUNTS = 300_000

_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*~'][^\W_]){3,}(?![^\W_])")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+€*.\-_~']+[^\W\d_]|^[0-9@$!|+€][^\W\d_]{2}|[^\W\d_]{2}[0-9@$]$|([^\W\d_])\1\1")
_OUTSIDE = " .,;:!?\"'()[]{}<>*&%#-_~|+="


class Letters:
    """Character trigram model of words, with lower orders mixed in."""

    def __init__(self, counts: dict[str, int]):
        self.counts, self.follows = counts, Counter()
        for gram, n in counts.items():
            self.follows[gram[:-1]] += n
        self.total = max(1, self.follows[""])
        self.chance = Memo(self._chance, 200_000)

    def _chance(self, gram: str) -> float:
        p = 1e-6
        for k in (2, 1, 0):
            own = gram[k:]
            if n := self.follows[own[:-1]]:
                p = 0.2 * p + 0.8 * self.counts.get(own, 0) / n
        return math.log(p)


def restored(word: str, letters: Letters) -> str:
    """The likeliest plain word behind ``word``: one pass over its lattice, keeping the best way to each pair of letters."""
    # A way's text is its last letter and a link to the text before it, so that long words take no longer per letter.
    ways: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    for at, c in enumerate(word):
        options = [(x, SWAP - math.log(len(LOOKALIKES[c]))) for x in LOOKALIKES.get(c, "")]
        options.append((c, 0.0 if c.isalpha() else KEEP_SIGN))
        drop = DROP if c in SEPARATORS or at and c == word[at - 1] else None
        after: dict[str, tuple[float, tuple]] = {}
        for state, (score, text) in ways.items():
            if drop is not None and score + drop > after.get(state, (-math.inf,))[0]:
                after[state] = (score + drop, text)
            for x, cost in options:
                total = score + cost + letters.chance[state + x]
                if total > after.get(state[1] + x, (-math.inf,))[0]:
                    after[state[1] + x] = (total, (text, x))
        ways = after
    text, out = max(((score + letters.chance[state + " "], text) for state, (score, text) in ways.items()), key=lambda w: w[0])[1], []
    while text:
        text, x = text
        out.append(x)
    return "".join(reversed(out))


class Reader:
    """Splits texts into plain words, restoring those that look disguised."""

    def __init__(self, letters: Letters | None):
        self.letters = letters
        self.plain = Memo(self._plain, 300_000)

    def _plain(self, word: str) -> str:
        word = word.lower()
        bare = word.strip(_OUTSIDE)
        if self.letters is not None and len(word) > 2 and _DISGUISED.search(kept := word.strip(" .,;:?\"'()[]{}<>&%#=") if not bare.isalpha() else bare):
            return restored(kept.strip("*!") if kept.strip("*!") else kept, self.letters)
        return bare

    def words(self, text: str) -> set[str]:
        out = set(map(self.plain.__getitem__, set(text.split())))
        if self.letters is not None:
            for m in _SPACED.finditer(text):
                out.add(restored(m[0].lower(), self.letters))
        self.plain.trim()
        out.discard("")
        return out


def features(word: str) -> list[str]:
    """The word, then its beginnings from long to short."""
    return [word, *(word[:n] + "-" for n in reversed(BEGINNINGS) if n < len(word))]


class ToxicityModel:
    """Weights of words and beginnings, and the logistic curve that turns their sum into a score."""

    def __init__(self, letters: Letters, weights: dict[str, float], curve: tuple[float, float, float]):
        self.reader, self.weights, self.curve = Reader(letters), weights, curve
        self.weight = Memo(self._weight, 300_000)

    def _weight(self, word: str) -> float:
        return next((self.weights[f] for f in features(word) if f in self.weights), 0.0)

    def signs(self, text: str) -> tuple[float, float]:
        """The largest weight of the text's distinct words, and the sum of the three largest."""
        top = sorted((w for w in map(self.weight.__getitem__, self.reader.words(text)) if w > 0), reverse=True)[:3]
        self.weight.trim()
        return (top[0], sum(top)) if top else (0.0, 0.0)

    def score(self, text: str | None) -> float:
        a, b = self.signs(text or "")
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.curve[0] + self.curve[1] * a + self.curve[2] * b))))


def logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, rounds: int = 30) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps, on rows that count ``n`` times each."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.05] * (x.shape[1] - 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip((x * w).sum(axis=1), -30, 30)))
        curvature = np.einsum("ni,n,nj->ij", x, n * (p * (1 - p) + 1e-9), x) + ridge
        w += np.linalg.solve(curvature, (x * (n * (y - p))[:, None]).sum(axis=0) - ridge @ w)
    return tuple(map(float, w))


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter = Counter()
    counts: Counter = Counter()
    reader = Reader(None)

    def spell() -> None:
        for word, n in words.items():
            padded = f"  {word} "
            for i in range(2, len(padded)):
                for k in (i - 2, i - 1, i):
                    counts[padded[k : i + 1]] += n
        words.clear()

    for batch in batches:
        for text in batch.column("text").to_pylist():
            words.update(w for w in reader.words(text) if w.isalpha())
        if len(words) > HELD_COUNTS:
            spell()
    spell()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["key", "n"])


def _labelled(ids):
    """Rows whose id may be labelled, so that few other texts are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passing(ids.value, batch.column("key").to_numpy().view(np.uint64))))

    return run


def _feature_counts(letters, known=None):
    """How many texts of each part hold a feature: ``key``, then :data:`COUNTS`; with ``known``, few features outside that filter."""

    def sought(word: str) -> list[str]:
        own = features(word)
        if known is None:
            return own
        keys = np.array([zlib.crc32(f.encode()) for f in own], dtype=np.uint64)
        return [f for f, k in zip(own, passing(known.value, keys).tolist()) if k]

    def passed_on(counts: list[Counter]) -> pa.RecordBatch:
        keys = list(set().union(*counts))
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *[pa.array([own[k] for k in keys], pa.int64()) for own in counts]], names=["key", *COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, of_word, counts = Reader(letters.value), Memo(sought, 300_000), [Counter() for _ in COUNTS]
        for batch in batches:
            for text, part in zip(*(batch.column(c).to_pylist() for c in ("text", "part"))):
                counts[part].update({f for w in reader.words(text) for f in of_word[w]})
                of_word.trim()
                if sum(map(len, counts)) > HELD_COUNTS:
                    yield passed_on(counts)
                    counts = [Counter() for _ in COUNTS]
        yield passed_on(counts)

    return run


def _signs(models):
    """The signs of each text under the model of its part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [models.value[k].signs(t) for t, k in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.float64()) for k in (0, 1)] + [batch.column("toxic")], names=["a", "b", "toxic"])

    return run


def _weights(counts: DataFrame, sizes: dict[tuple[int, int], int], parts: list[int]) -> dict[str, float]:
    """Weights of the features in ``counts``, from 0 up, learned from ``parts``; ``sizes`` has the texts by part and label.

    A weight is what the counts support at two standard errors. Of the features
    without weight only those stay that keep a word from being weighed by a
    shorter beginning.
    """
    n_clean, n_toxic = (sum(sizes.get((k, toxic), 0) for k in parts) for toxic in (0, 1))
    counts = counts.select("key", *[sum((F.col(f"{kind}_{k}") for k in parts), F.lit(0)).alias(kind) for kind in ("toxic", "clean")])
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    weighed = stored(counts.where(F.col("toxic") >= LEAST_TEXTS).select("key", F.greatest(F.lit(0.0), odds - 2 * error).alias("weight")), "weights")
    signs = weighed.where("weight > 0")
    shorter = F.filter(F.array(*[F.when(F.length("key") > n, F.concat(F.substring("key", 1, n), F.lit("-"))) for n in BEGINNINGS]), F.isnotnull)
    plain = weighed.where("weight = 0").select("key", "weight", F.explode(shorter).alias("beginning"))
    plain = plain.join(signs.select(F.col("key").alias("beginning")), "beginning", "left_semi").select("key", "weight").distinct()
    weights = {r["key"]: r["weight"] for r in signs.unionByName(plain).collect()}
    discard(weighed)
    return weights


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled texts.

    ``labels`` has ``doc_id, toxic``. All texts give the weights, and all give
    the logistic curve: for the curve, the signs of each text are weighed by what
    the other parts of the texts teach. Without toxic examples every score is
    close to 0.
    """
    send = docs.sparkSession.sparkContext.broadcast
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    key = F.xxhash64(F.col("doc_id").cast("long")).alias("key")
    texts = docs.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", key)
    texts = texts.mapInArrow(_labelled(send(key_filter(known.select(key)))), "doc_id long, text string, key long").drop("key").join(known, "doc_id")
    texts = stored(texts.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(PARTS)).cast("int")), "labelled")

    grams = texts.mapInArrow(_letter_counts, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    letters = Letters({r["key"]: r["n"] for r in grams.collect()})
    sizes = {(r["part"], r["toxic"]): r["count"] for r in texts.groupBy("part", "toxic").count().collect()}
    schema, held = ", ".join(["key string", *[f"{c} long" for c in COUNTS]]), [F.sum(c).alias(c) for c in COUNTS]
    # Only features of toxic texts can have a weight, so only these are counted in the others, which are far more.
    toxic, clean = (texts.where(F.col("toxic") == x).select("text", "part") for x in (1, 0))
    toxic = toxic.mapInArrow(_feature_counts(send(letters)), schema).groupBy("key").agg(*held)
    toxic = stored(toxic.where(sum((F.col(c) for c in COUNTS), F.lit(0)) >= LEAST_TEXTS), "toxic-features")
    known = send(key_filter(toxic.select(F.crc32(F.col("key").cast("binary")).alias("key"))))
    clean = clean.mapInArrow(_feature_counts(send(letters), known), schema).groupBy("key").agg(*[x.alias(f"clean_{k}") for k, x in enumerate(held)])
    counts = toxic.withColumnsRenamed({c: f"toxic_{k}" for k, c in enumerate(COUNTS)}).join(clean, "key", "left").na.fill(0)
    counts = stored(counts, "features")
    flat, every = (0.0, 0.0, 0.0), range(PARTS)
    model = ToxicityModel(letters, _weights(counts, sizes, list(every)), flat)
    others = [ToxicityModel(letters, _weights(counts, sizes, [k for k in every if k != part]), flat) for part in every]
    for other in others:
        other.reader = model.reader  # a disguised word is restored once for all
    # Texts with equal signs are one row with their number, so the curve is fitted to all of them.
    signs = texts.select("text", "toxic", "part").mapInArrow(_signs(send(others)), "a double, b double, toxic int")
    signs = signs.groupBy("a", "b", "toxic").count().orderBy("a", "b", "toxic").toPandas()
    x, y, n = signs[["a", "b"]].to_numpy(float), signs["toxic"].to_numpy(float), signs["count"].to_numpy(float)
    model.curve = logistic(x, y, n) if 0 < y.sum() < len(y) else (-6.0, 0.0, 0.0)
    discard(texts, toxic, counts)
    return model


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], names=[*batch.schema.names[:-1], "score"])

    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: ``doc_id, score``, from 0 to 1, higher for texts more likely toxic.

    Whole texts are read. Null and empty texts get the score of a text without
    any sign. Repeated rows are scored each; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scores(sent), "doc_id long, score double")
