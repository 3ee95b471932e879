"""Queries over downloaded book files (the ``book_files`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.sources import corpus
from kith.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_files")


def decode_text(spark: SparkSession, root: str) -> DataFrame:
    return corpus.decode_text(_files(spark, root))


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    return corpus.scan_text_lines(_files(spark, root))


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    return corpus.scan_corpus(_files(spark, root))


def book_file_checks(spark: SparkSession, root: str) -> DataFrame:
    return corpus.book_file_checks(_files(spark, root))


def superseded_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloads that are not their dataset's latest, with copies and size, for a clean-up job."""
    return corpus.superseded_downloads(_files(spark, root))


def book_download_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines added and removed by each repeated download of a book."""
    return corpus.download_changes(read_table(spark, root, "book_files"))
