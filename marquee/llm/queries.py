"""The operators applied to whole tables in a folder: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import contamination_report
from marquee.llm.domain_scores import domain_scores
from marquee.llm.language import language_model, predicted_languages
from marquee.llm.lexical_search import ranked_documents
from marquee.llm.line_duplicates import without_repeated_lines
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.nearest_neighbours import nearest_neighbours
from marquee.llm.packing import packed
from marquee.llm.page_text import page_texts
from marquee.llm.swap_packing import packed_whole
from marquee.llm.token_counts import token_counts
from marquee.llm.toxicity import toxicity_model, toxicity_scores
from marquee.sources.tables import read_input

TOXIC_FROM = 0.7


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(read_input(spark, tables_dir, "pages"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates(read_input(spark, tables_dir, "documents"), width=3, percent=85)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat another document's or its own."""
    return without_repeated_lines(read_input(spark, tables_dir, "documents")).select("doc_id", "text", "n_dropped")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds one training sequence."""
    return token_counts(read_input(spark, tables_dir, "documents"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_input(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many of its items."""
    return contamination_report(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds of labelled ones."""
    docs = read_input(spark, tables_dir, "documents")
    model = language_model(docs.where(fold(5) != 0))
    folds = docs.select("doc_id", "text")
    return predicted_languages(folds, model).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return packed(read_input(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels of two of three folds."""
    docs, labels = read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels")
    model = toxicity_model(docs, labels.where(fold(3) != 1))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def score_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to those labelled as good than to the whole corpus."""
    docs, labels = read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels")
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id")
    return domain_scores(docs, docs.join(good, "doc_id", "left_semi"))


def pack_whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 2048 tokens as exchanges reach, cut only if longer."""
    return packed_whole(read_input(spark, tables_dir, "documents"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
