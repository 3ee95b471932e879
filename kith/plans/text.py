"""Word-count queries over the ``book_lines`` corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import text
from kith.sources import sinks
from kith.sources.tables import read_table
from kith.session import scratch_path


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_lines")


def tokenize_space(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(_lines(spark, root), "space")


def tokenize_space_lf(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(_lines(spark, root), "space_lf")


def tokenize_ascii_ws(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(_lines(spark, root), "ascii_ws")


def tokenize_unicode_ws(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(_lines(spark, root), "unicode_ws")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(_lines(spark, root), "space")


def word_count_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count_by_dataset(_lines(spark, root), "space")


def word_count_all_modes(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count_all_modes(_lines(spark, root))


def tokenizer_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenizer_disagreements(_lines(spark, root))


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    return text.corpus_token_totals(_lines(spark, root))


def top_words_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return text.top_words_by_dataset(_lines(spark, root), "space")


def approx_distinct_words_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return text.approx_distinct_words_by_dataset(_lines(spark, root), "space")


def approx_top_words_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return text.approx_top_words_by_dataset(_lines(spark, root), "space")


def write_counts_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Write ``word<TAB>n`` lines per dataset to a fresh folder; returns ``(dataset, position, line)``."""
    counts = text.word_count_by_dataset(_lines(spark, root), "space")
    return sinks.write_word_counts(counts, scratch_path(spark, "counts-tsv"), "tsv")


def write_counts_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Write ``uniq -c`` style lines per dataset to a fresh folder; returns ``(dataset, position, line)``."""
    counts = text.word_count_by_dataset(_lines(spark, root), "space")
    return sinks.write_word_counts(counts, scratch_path(spark, "counts-aligned"), "aligned")


def characteristic_words_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The ten words of each book that set it apart from the others."""
    return text.characteristic_words(text.word_count_by_dataset(_lines(spark, root), "unicode_ws"))


def phrases_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The ten two-word phrases of each book whose words stand together far more often than by chance."""
    return text.phrases_by_dataset(_lines(spark, root))


def similar_books(spark: SparkSession, root: str) -> DataFrame:
    """For each book, the ten others whose wording is most alike."""
    return text.similar_datasets(text.word_count_by_dataset(_lines(spark, root), "unicode_ws"))
