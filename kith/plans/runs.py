"""Run-time queries over the ``run_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import runs, text
from kith.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def mean_run_time(spark: SparkSession, root: str) -> DataFrame:
    return runs.mean_run_time(_log(spark, root))


def run_time_by_iteration(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_time_by_iteration(_log(spark, root))


def compare_engines(spark: SparkSession, root: str) -> DataFrame:
    return runs.compare_engines(_log(spark, root), "hadoop", "linux")


def run_time_spread(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_time_spread(_log(spark, root))


def successful_run_time(spark: SparkSession, root: str) -> DataFrame:
    return runs.successful_run_time(_log(spark, root))


def failed_runs_report(spark: SparkSession, root: str) -> DataFrame:
    return runs.failed_runs_report(_log(spark, root))


def approx_median_run_time(spark: SparkSession, root: str) -> DataFrame:
    return runs.approx_median_run_time(_log(spark, root))


def headline_speedups(spark: SparkSession, root: str) -> DataFrame:
    return runs.headline_speedups(_log(spark, root))


def run_time_by_input_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean run time per dataset and engine beside the dataset's lines and single-space tokens."""
    totals = text.dataset_sizes(read_table(spark, root, "book_lines"))
    return runs.run_time_by_input_size(_log(spark, root), totals)


def engine_run_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs slower than three times their dataset and engine's median run time."""
    return runs.engine_run_outliers(_log(spark, root))


def disturbed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose host was busy with another run meanwhile, so that their times don't compare."""
    return runs.disturbed_runs(_log(spark, root))


def run_time_variance_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of the run-to-run variance comes from the host, the repetition or the time of day."""
    return runs.run_time_variance_sources(_log(spark, root))
