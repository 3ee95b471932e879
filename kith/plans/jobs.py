"""Whole jobs: read inputs, run the operators and write their outputs to a given folder.

Each ``run_*`` function takes DataFrames and an output folder and returns what it wrote, read
back. Reruns replace earlier output instead of adding to it, and every write is a Spark job whose
output becomes visible only when it commits, so a restart after a stop repeats the job cleanly.
The functions named after the jobs run them on a folder of tables, writing to a fresh folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kith.operators import graph, network, runs, search, text
from kith.session import checkpoint_root, scratch_path, write_scratch
from kith.sources import adjacency, corpus, sinks
from kith.sources.tables import FRIEND_LISTS, read_table

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("dataset", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


# Friend recommendation from adjacency text.


def run_friend_recommendation(lines: DataFrame, output: str, k: int = graph.DEFAULT_K) -> DataFrame:
    """Validate adjacency lines, quarantine bad ones and write recommendation lines in user order.

    Writes ``output/quarantine`` (parquet: file, line_no, line, reason), ``output/friend_lists``
    (parquet, the well-formed lists, which also cuts the lineage before the pair work) and
    ``output/recommendations`` (text). Returns ``(position, user_id, line)``.
    """
    spark = lines.sparkSession
    parsed = adjacency.parse_adjacency(lines)
    parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(os.path.join(output, "quarantine"))
    lists_path = os.path.join(output, "friend_lists")
    parsed.where(F.col("reason").isNull()).select("user_id", "friends").write.mode("overwrite").parquet(
        lists_path
    )
    lists = graph.friend_lists(spark.read.schema(FRIEND_LISTS).parquet(lists_path))
    recs = graph.recommend_friends(lists, k)
    return sinks.write_recommendations(recs, os.path.join(output, "recommendations"))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined lines written by ``run_friend_recommendation``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(os.path.join(output, "quarantine"))


def friend_recommendation_job(spark: SparkSession, root: str) -> DataFrame:
    """The recommendation job over every adjacency file of ``root`` as one graph."""
    lines = read_table(spark, root, "adjacency_lines")
    return run_friend_recommendation(lines, scratch_path(spark, "friend-recommendation"))


# Release of the graph.


def run_graph_release(lists: DataFrame, output: str, numbers_output: str) -> DataFrame:
    """Write the symmetric graph as adjacency text in new random user numbers, so that it can be shared.

    ``output`` gets the text and holds no old id; ``numbers_output`` gets the table ``(user_id, public_id)``, which
    leads back to the old ids and must be kept apart. Both are replaced on a rerun, which draws new numbers.
    Returns ``(user_id, public_id, friends)``, friends as new numbers.
    """
    numbers, released = network.renumber_users(lists)
    released = write_scratch(released, "released")
    numbers.write.mode("overwrite").parquet(numbers_output)
    sinks.write_adjacency_lines(released.withColumnRenamed("public_id", "user_id"), output)
    return numbers.join(released, "public_id").select("user_id", "public_id", "friends")


def graph_release_job(spark: SparkSession, root: str) -> DataFrame:
    lists = graph.friend_lists(read_table(spark, root, "friend_lists"))
    return run_graph_release(lists, scratch_path(spark, "released-graph"), scratch_path(spark, "user-numbers"))


# Run-time report.


def run_engine_benchmark_report(run_log: DataFrame, output: str) -> DataFrame:
    """Write the per-dataset engine report to ``output`` (parquet, replaced on rerun)."""
    runs.engine_benchmark_report(run_log).write.mode("overwrite").parquet(output)
    return run_log.sparkSession.read.parquet(output)


def engine_benchmark_report_job(spark: SparkSession, root: str) -> DataFrame:
    return run_engine_benchmark_report(
        read_table(spark, root, "run_log"), scratch_path(spark, "engine-report")
    )


def run_engine_scaling(run_log: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Write how each engine's run time grows with the input, and where engines break even (replaced on rerun)."""
    runs.engine_scaling(run_log, text.dataset_sizes(lines)).write.mode("overwrite").parquet(output)
    return run_log.sparkSession.read.parquet(output)


def engine_scaling_job(spark: SparkSession, root: str) -> DataFrame:
    run_log, lines = (read_table(spark, root, name) for name in ("run_log", "book_lines"))
    return run_engine_scaling(run_log, lines, scratch_path(spark, "engine-scaling"))


# Word counts.


def write_counts_table(counts: DataFrame, output: str, replace_all: bool = False) -> DataFrame:
    """Write ``(dataset, word, n)`` as parquet partitioned by dataset and read it back.

    By default only the datasets present in ``counts`` are replaced, so a rerun over some datasets
    replaces their counts and keeps the others; ``replace_all`` replaces the whole table.
    """
    rows = counts.select("word", "n", "dataset").hint("rebalance", "dataset")
    writer = rows.write.mode("overwrite").partitionBy("dataset")
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(output)
    return read_counts_table(counts.sparkSession, output)


def read_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(output).where("word is not null").select("dataset", "word", "n")


def run_word_count(lines: DataFrame, output: str, mode: str = "space") -> DataFrame:
    """Count every dataset's tokens under ``mode`` in one job and write the counts table.

    Each dataset of ``lines`` also gets a row without a word, so that one that now has no tokens
    still replaces its earlier counts.
    """
    seen = lines.select("dataset", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("n")).distinct()
    return write_counts_table(text.word_count_by_dataset(lines, mode).unionByName(seen), output)


def run_word_count_lines(lines: DataFrame, output: str, mode: str, style: str) -> DataFrame:
    """Count tokens under ``mode`` and write count lines in ``style``, one folder per dataset.

    An existing output is replaced as a whole.
    """
    return sinks.write_word_counts(text.word_count_by_dataset(lines, mode), output, style, replace_all=True)


def spark_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Single-space word counts of every book, kept as a table partitioned by dataset."""
    return run_word_count(read_table(spark, root, "book_lines"), scratch_path(spark, "spark-wc"), "space")


def shipped_script_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Unicode white-space word counts of every book, as a table partitioned by dataset."""
    return run_word_count(
        read_table(spark, root, "book_lines"), scratch_path(spark, "shipped-wc"), "unicode_ws"
    )


def hadoop_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """ASCII white-space word counts written as ``word<TAB>n`` lines per dataset."""
    return run_word_count_lines(
        read_table(spark, root, "book_lines"), scratch_path(spark, "hadoop-wc"), "ascii_ws", "tsv"
    )


def shell_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Space and line-feed word counts written as ``uniq -c`` lines per dataset."""
    return run_word_count_lines(
        read_table(spark, root, "book_lines"), scratch_path(spark, "shell-wc"), "space_lf", "aligned"
    )


def book_search_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Index every word of every book, so that words and phrases are found without reading the corpus again."""
    return search.write_index(read_table(spark, root, "book_lines"), scratch_path(spark, "search-index"))


# Corpus ingestion: a lines table with one version per download, and a log of applied versions.

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("fetch", T.StringType()),
    ]
)

APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetch", T.StringType()),
    ]
)


def _fetch_key():
    """A partition value naming one download: its time in microseconds and a hash of its url."""
    return F.concat_ws(
        "-", F.unix_micros("fetched_at").cast("string"), F.sha2(F.col("url"), 256).substr(1, 16)
    )


def _applied(spark: SparkSession, output: str) -> DataFrame:
    try:
        return spark.read.schema(APPLIED_SCHEMA).parquet(os.path.join(output, "applied"))
    except AnalysisException:
        return spark.createDataFrame([], APPLIED_SCHEMA)


def current_fetches(spark: SparkSession, output: str) -> DataFrame:
    """Per dataset, the latest applied download ``(dataset, fetched_at, url, fetch)``.

    It is chosen by rank: Spark takes a comparison as a sign that a join with the result is selective,
    and then reads only the partitions of the lines table that hold these downloads.
    """
    newest = Window.partitionBy("dataset").orderBy(F.desc("fetched_at"), F.desc("url"), F.desc("fetch"))
    ranked = _applied(spark, output).withColumn("_rank", F.row_number().over(newest))
    return ranked.where("_rank = 1").select("dataset", "fetched_at", "url", "fetch")


def read_corpus_table(spark: SparkSession, output: str) -> DataFrame:
    """The current lines ``(dataset, line_no, line)`` of the ingested corpus at ``output``."""
    current = current_fetches(spark, output).select("dataset", "fetch")
    try:
        lines = spark.read.schema(LINES_SCHEMA).parquet(os.path.join(output, "lines"))
    except AnalysisException:
        lines = spark.createDataFrame([], LINES_SCHEMA)
    return lines.join(current, ["dataset", "fetch"], "left_semi").select("dataset", "line_no", "line")


def ingest_corpus(files: DataFrame, output: str) -> int:
    """Apply the downloads in ``files`` to the corpus table at ``output``; returns datasets replaced.

    Per dataset only the latest download counts, and only when it is newer than the one already
    applied. Its lines are written to their own ``(dataset, fetch)`` partition first; the download
    is then recorded in the ``applied`` log, which is what makes it current. A stop between the two
    leaves the earlier version current, and rerunning writes the same partition again. An empty
    download becomes current with no lines. Nothing is deleted: replaced versions stay on disk
    until a separate clean-up.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    latest = corpus.latest_fetch_keys(files)
    current = current_fetches(spark, output).select(
        "dataset", F.struct("fetched_at", "url").alias("_current")
    )
    newer = (
        latest.join(current, "dataset", "left")
        .where(F.col("_current").isNull() | (F.struct("fetched_at", "url") > F.col("_current")))
        .drop("_current")
        .withColumn("fetch", _fetch_key())
    )
    # Fix the choice before the applied log it was made against is extended.
    newer = newer.checkpoint()
    chosen = newer.count()
    if chosen == 0:
        return 0
    lines = corpus.scan_text_lines(corpus.with_contents(newer, files), keys=("dataset", "fetch"))
    (
        lines.select("line_no", "line", "dataset", "fetch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "fetch")
        .parquet(os.path.join(output, "lines"))
    )
    newer.select("dataset", "fetched_at", "url", "fetch").write.mode("append").parquet(
        os.path.join(output, "applied")
    )
    return chosen


def run_corpus_ingest(files: DataFrame, output: str) -> DataFrame:
    """Ingest ``files`` into the corpus table at ``output`` and return its current lines."""
    ingest_corpus(files, output)
    return read_corpus_table(files.sparkSession, output)


def corpus_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return run_corpus_ingest(read_table(spark, root, "book_files"), scratch_path(spark, "corpus"))


def run_file_word_count(files: DataFrame, output: str, mode: str = "space") -> DataFrame:
    """Word counts of the latest download of each book, written as a table partitioned by dataset.

    The whole table is replaced, so a dataset whose latest download is empty loses its counts.
    The scanned corpus holds each ``(dataset, line_no)`` once by construction, so the lines are
    counted without a shuffle to remove copies.
    """
    lines = corpus.scan_corpus(files)
    counts = text.word_count_by_dataset(lines, mode, dedupe=False)
    return write_counts_table(counts, output, replace_all=True)


def file_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return run_file_word_count(read_table(spark, root, "book_files"), scratch_path(spark, "file-wc"))
