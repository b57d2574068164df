"""Language identification by word frequencies, backing off to character n-grams.

Each word known from the training texts adds its log frequency in every
language. A word never seen adds that of its character n-grams, of the longest
length at which any is known.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import WordRows

LONGEST = 5
UNKNOWN = "und"
#: ASCII characters other than letters as spaces.
_WORDS = bytes(c if c >= 128 or 97 <= c <= 122 or 65 <= c <= 90 else 32 for c in range(256))


def letter_words(text: str) -> list[bytes]:
    """Lower-case words, cut at every ASCII character that is no letter."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_WORDS).split()


def sampled_rows(rows: DataFrame, group: str, most: int) -> DataFrame:
    """About ``most`` rows of each group at the most, chosen by a hash of ``doc_id``."""
    sizes = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000))
    share = F.lit(0)
    for value, n in sizes.items():
        share = F.when(F.col(group) == value, min(1_000_000, 1_000_000 * most // n)).otherwise(share)
    return rows.where(draw < share)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            counts[lang].update(letter_words(text))
    rows = [(lang, w, n) for lang, own in counts.items() for w, n in own.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.int64())],
        names=["lang", "word", "n"])


def ngrams(word: bytes, n: int) -> list[str]:
    padded = f" {word.decode('utf-8', 'replace')} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log frequencies of words and of character n-grams, by language."""

    def __init__(self, counts: list[tuple[str, bytes, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        number = {lang: i for i, lang in enumerate(self.languages)}
        words: dict[bytes, np.ndarray] = defaultdict(lambda: np.zeros(len(number)))
        for lang, word, n in counts:
            words[word][number[lang]] += n
        grams: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(number))) for _ in range(LONGEST + 1)]
        for word, row in words.items():
            for n in range(1, LONGEST + 1):
                for g in ngrams(word, n):
                    grams[n][g] += row
        self.words, self.matrix = self._logs({w: r for w, r in words.items() if r.sum() > 1})
        self.grams = [self._logs({g: r for g, r in own.items() if r.sum() > 1}) for own in grams]

    def _logs(self, table: dict) -> tuple[dict, np.ndarray]:
        counts = np.array(list(table.values())).reshape(-1, len(self.languages))
        return dict(zip(table, range(len(table)))), np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * (len(table) + 1)))

    def unseen(self, word: bytes) -> np.ndarray:
        """Evidence of a word that is not in the table: the mean over its longest known n-grams."""
        for n in range(LONGEST, 0, -1):
            table, logs = self.grams[n]
            known = [table[g] for g in ngrams(word, n) if g in table]
            if known:
                return logs[known].mean(axis=0)
        return np.zeros(len(self.languages))

    def evidence(self) -> WordRows:
        return WordRows(self.words, self.matrix, self.unseen)


def language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language in ``doc_id, text, lang``.

    The bound keeps the model small enough to send to every task.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = sampled_rows(known, "lang", per_language).mapInArrow(_word_counts, "lang string, word binary, n long")
    rows = counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()
    return LanguageModel([(r.lang, bytes(r.word), r.n) for r in rows])


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, rows = model.value.languages, model.value.evidence()
        for batch in batches:
            best, scores = [], []
            for text in batch.column("text").to_pylist():
                words = letter_words(text) if text and languages and any(map(str.isalpha, text)) else []
                if not words:
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                numbers = rows.rows(words)
                total = rows.matrix[numbers].sum(axis=0)
                k = int(np.argmax(total))
                best.append(languages[k])
                scores.append(float(1 / np.exp(total - total[k]).sum()))
                rows.trim()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return run


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id, lang_pred, score``, from the whole text alone.

    ``score`` is the language's posterior probability; of equally likely
    languages the first by name is given. A text that is null, empty or without
    a letter gets ``und`` and 0, and so does every text if the model has no
    language. Repeated rows are predicted each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_predict(sent), "doc_id long, lang_pred string, score double")
