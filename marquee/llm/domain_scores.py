"""Cross-entropy difference: how much more a text resembles a target than the whole corpus.

Two bigram models are counted, one on target texts, the other on every text. A
pair of words that the corpus holds often enough has a probability of its own;
any other pair falls back to its second word, and rare words share one entry.
The log probability of a text is thus a sum of weights of its words and pairs.
The weights are a table that grows with the corpus. The commonest of them go to
every task, so common words are never shuffled; only the rest is joined to the texts.

A document's score is its per-token loss under the target model minus that
under the background model; below 0 it is closer to the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.grouping import stored
from marquee.llm.text import encoded, lower_ascii, mixed, slices, word_hashes

#: Words and pairs that the corpus holds less often have no entry of their own.
LEAST = 5
#: Share of a word's successors that is left to the pairs counted; the rest goes to all other words.
MIX = 0.7
#: Entries whose weights go to every task, the commonest first.
COMMONEST = 1 << 19
#: Size of the filters that tell keys without an entry, in bits: the power of two. A full one lets more rows through, never fewer.
FILTER_BITS = 26
#: Pairs are counted in so many turns, so that only a part of them is on disk at a time.
TURNS = 3
#: Bytes of text whose words are counted at once.
SLICE = 1 << 20
MODELS = ("background", "target")
COUNTS = "key long, n long, n_before long"
PARTS = "row long, doc_id long, key long, n long, n_before long, n_tokens long, background_sum double, target_sum double"


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash for each word together with the one before it."""
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + mixed(words))


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of ``texts``: its text's number, the hash of the word before it (0 at the start), its own, and the pair's."""
    words, at = word_hashes([lower_ascii(t) for t in texts])
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[at[:-1][np.diff(at) > 0]] = 0
    return np.repeat(np.arange(len(texts)), np.diff(at)), before, words, pair_keys(before, words)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows by ``keys``, the last one first, and where each distinct row begins in it."""
    order = np.lexsort(keys)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, np.flatnonzero(new)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word, how often it occurs and how often another follows it; 0 is the start of a text."""
    for batch in batches:
        texts = encoded(batch)
        for i, j in slices(texts, SLICE):
            _, before, words, _ = word_pairs(texts[i:j])
            keys, which = np.unique(np.concatenate([words, before]), return_inverse=True)
            n, n_before = (np.bincount(w, minlength=len(keys)) for w in (which[: len(words)], which[len(words) :]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(n_before)], names=["key", "n", "n_before"])


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for every key of the column ``key``, in 64-bit words; different keys may share one."""
    low = f"key & {(1 << FILTER_BITS) - 1}L"
    bits = keys.selectExpr(f"shiftright({low}, 6) as place", "shiftleft(1L, int(key & 63)) as bit").groupBy("place").agg(F.bit_or("bit").alias("bits"))
    out, rows = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64), bits.toArrow()
    out[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def passing(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter."""
    place = (keys & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)
    return (bits[place] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pair_counts(known, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoded(batch)
            for i, j in slices(texts, SLICE):
                _, before, words, pairs = word_pairs(texts[i:j])
                # A pair is not more frequent than its words.
                often = (pairs % np.uint64(TURNS) == turn) & passing(known.value, words) & passing(known.value, before)
                _, at, n = np.unique(pairs[often], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (before[often][at], words[often][at], n)], names=["before", "word", "n"])

    return run


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with their hash, which need not be shuffled while they are counted."""
    for batch in batches:
        before, words = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
        yield batch.append_column("pair", pa.array(pair_keys(before, words).view(np.int64)))


def _parts(commonest, others):
    """A row for each text with what its commonest words and pairs add up to, and one for each other entry it may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights = commonest.value
        for batch in batches:
            texts = encoded(batch)
            for i, j in slices(texts, SLICE):
                owner, before, words, pairs = word_pairs(texts[i:j])
                own, sums = np.tile(owner, 3), {}
                sought = np.concatenate([words, pairs, before])
                follows = np.arange(len(sought)) >= 2 * len(owner)
                at = np.minimum(np.searchsorted(keys, sought), max(0, len(keys) - 1))
                found = keys[at] == sought if len(keys) else np.zeros(len(sought), dtype=bool)
                for m in MODELS:
                    value = np.where(follows[found], weights[f"{m}_left"][at[found]], weights[m][at[found]])
                    sums[m] = np.bincount(own[found], value, minlength=j - i)
                rest = np.flatnonzero(~found & passing(others.value, sought))
                order, first = _runs(sought[rest], own[rest])
                rest = rest[order]
                n = np.diff(np.append(first, len(rest)))
                n_before = np.add.reduceat(follows[rest].astype(np.int64), first) if len(first) else n
                rows, none, no_sum = batch.column("row").to_numpy()[i:j], np.zeros(j - i, dtype=np.int64), np.zeros(len(first))
                every = np.concatenate([own[rest[first]], np.arange(j - i)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[every]), batch.column("doc_id").slice(i, j - i).take(pa.array(every)),
                    pa.array(np.concatenate([sought[rest[first]], mixed(~rows.view(np.uint64))]).view(np.int64)),
                    pa.array(np.concatenate([n - n_before, none])), pa.array(np.concatenate([n_before, none])),
                    pa.array(np.concatenate([np.zeros(len(first), np.int64), np.bincount(owner, minlength=j - i)])),
                    *[pa.array(np.concatenate([no_sum, sums[m]])) for m in MODELS],
                ], names=["row", "doc_id", "key", "n", "n_before", "n_tokens", "background_sum", "target_sum"])

    return run


def _both(background: DataFrame, target: DataFrame, count, schema: str, by: list[str]) -> DataFrame:
    """Counts of ``background`` and ``target`` texts side by side; each number column gets the model's name in front."""
    sides = []
    for m, texts in zip(MODELS, (background, target)):
        rows = texts.select("text").mapInArrow(count, schema)
        numbers = [c for c in rows.columns if c not in by]
        sides.append(rows.select(*by, *[(F.col(c) if m == x else F.lit(0).cast("long")).alias(f"{x}_{c}") for x in MODELS for c in numbers]))
    rows = sides[0].unionByName(sides[1])
    return rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in by])


def _weights(docs: DataFrame, target: DataFrame, vocabulary: int | None) -> tuple[DataFrame, dict[str, float]]:
    """Weights of words and pairs under both models, and the log probability of a rare word."""
    every_word = stored(_both(docs, target, _word_counts, COUNTS, ["key"]), "words")
    sums = [F.coalesce(F.sum(f"{m}_n"), F.lit(0)).alias(m) for m in MODELS]
    words = every_word.where(F.col("background_n") >= LEAST)
    if vocabulary:
        words = words.orderBy(F.desc("background_n"), "key").limit(vocabulary - 1)
    every, known = every_word.agg(*sums).first(), words.agg(F.count("*").alias("words"), *sums).first()
    total = {m: every[m] + known.words + 1 for m in MODELS}
    rare = {m: float(np.log((every[m] - known[m] + 1) / total[m])) for m in MODELS}
    words = words.select(F.col("key").alias("word"), F.col("background_n").alias("often"), *[((F.col(f"{m}_n") + 1) / total[m]).alias(f"{m}_word") for m in MODELS])

    frequent = docs.sparkSession.sparkContext.broadcast(key_filter(every_word.where((F.col("background_n") >= LEAST) | (F.col("key") == 0))))
    pairs = None
    for turn in range(TURNS):
        part = _both(docs, target, _pair_counts(frequent, turn), "before long, word long, n long", ["before", "word"]).where(F.col("background_n") >= LEAST)
        part = stored(part.mapInArrow(_with_keys, "before long, word long, background_n long, target_n long, pair long"), "word-pairs")
        pairs = part if pairs is None else pairs.unionByName(part)
    after = every_word.select(F.col("key").alias("before"), *[F.col(f"{m}_n_before").alias(f"{m}_after") for m in MODELS])
    own = pairs.join(words.drop("often"), "word").join(after, "before")

    def seen(m: str, value: Column) -> Column:
        return F.when(F.col(f"{m}_n") > 0, value)

    own = own.select("pair", "before", F.col("background_n").alias("often"), *[x for m in MODELS for x in (
        seen(m, MIX * F.col(f"{m}_n") / F.col(f"{m}_after")).alias(m), seen(m, F.col(f"{m}_word")).alias(f"{m}_word"))])
    own = stored(own, "pair-chances")
    # What the pairs of a word leave over is shared by all other words in proportion to their frequency.
    left = own.groupBy("before").agg(*[
        F.log((1 - F.coalesce(F.sum(m), F.lit(0.0))) / (1 - F.coalesce(F.sum(f"{m}_word"), F.lit(0.0)))).alias(f"{m}_left") for m in MODELS])
    nothing = F.lit(0.0)
    of_pairs = own.join(left, "before").select(F.col("pair").alias("key"), "often", *[
        x for m in MODELS for x in (
            F.coalesce(F.log(m) - F.log(f"{m}_word") - F.col(f"{m}_left"), nothing).alias(m), nothing.alias(f"{m}_left"))])
    of_words = words.withColumnRenamed("word", "key").join(left.withColumnRenamed("before", "key"), "key", "full").select(
        "key", F.coalesce("often", F.lit(1 << 62)).alias("often"), *[
            x for m in MODELS for x in (
                F.coalesce(F.log(f"{m}_word") - rare[m], nothing).alias(m), F.coalesce(f"{m}_left", nothing).alias(f"{m}_left"))])
    return stored(of_pairs.unionByName(of_words), "weights"), rare


def domain_scores(docs: DataFrame, target: DataFrame, vocabulary: int | None = None) -> DataFrame:
    """Per document: ``doc_id, n_tokens, target_loss, background_loss, loss_difference``.

    ``target`` has the ``text`` of the target domain; the background is counted
    on all of ``docs``. Losses are in nats per word. With ``vocabulary`` only so
    many words, the most frequent, have entries of their own.

    A null or empty text has no tokens and null losses. Without target texts
    all words are equally likely under the target model. Repeated rows are
    counted and scored each; other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights, rare = _weights(texts, stored(target.select("text"), "target-texts"), vocabulary)
    top = weights.orderBy(F.desc("often"), "key").limit(COMMONEST).toArrow()
    if top.num_rows == COMMONEST:
        last = {c: top[c][-1].as_py() for c in ("often", "key")}
        others = weights.where((F.col("often") < last["often"]) | (F.col("often") == last["often"]) & (F.col("key") > last["key"]))
    else:
        others = weights.limit(0)
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    share = docs.sparkSession.sparkContext.broadcast
    commonest = share((keys[order], {c: top[c].to_numpy()[order] for m in MODELS for c in (m, f"{m}_left")}))

    parts = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_parts(commonest, share(key_filter(others))), PARTS)
    found = parts.join(others.drop("often"), "key", "left").groupBy("row", "doc_id").agg(F.sum("n_tokens").alias("n_tokens"), *[
        (F.sum(f"{m}_sum") + F.coalesce(F.sum(F.col("n") * F.col(m) + F.col("n_before") * F.col(f"{m}_left")), F.lit(0.0))).alias(m) for m in MODELS])
    loss = {m: F.when(F.col("n_tokens") > 0, -F.col(m) / F.col("n_tokens") - rare[m]) for m in MODELS}
    return found.select("doc_id", "n_tokens", loss["target"].alias("target_loss"), loss["background"].alias("background_loss")).withColumn(
        "loss_difference", F.col("target_loss") - F.col("background_loss"))
