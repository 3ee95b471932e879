"""Command-line jobs over text files, for use with ``spark-submit`` or ``python -m kith.cli``.

``recommend`` reads adjacency text files (``user<TAB>f1,f2,...`` lines) as one graph, writes the
quarantine of malformed lines, the clean friend lists and the recommendation lines under
``--output``. ``wordcount`` reads book files and writes per-dataset word counts under
``--output``, as a table or as text lines in one of the engines' formats. ``compare`` reads logs of
timed runs and writes the report that sets the engines side by side per dataset. ``scaling`` fits the
engines' run times to the size of the books.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kith.functions.tokens import MODES
from kith.plans import jobs
from kith.sources import corpus
from kith.sources.tables import RUN_LOG


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = corpus.read_text_lines(spark, args.inputs).select(
        corpus.dataset_name().alias("file"), "line_no", "line"
    )
    jobs.run_friend_recommendation(lines, args.output, args.k)


def _wordcount(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = corpus.read_corpus(spark, args.inputs)
    if args.format == "table":
        jobs.run_word_count(lines, args.output, args.mode)
    else:
        jobs.run_word_count_lines(lines, args.output, args.mode, args.format)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    jobs.run_engine_benchmark_report(spark.read.schema(RUN_LOG).parquet(*args.inputs), args.output)


def _scaling(spark: SparkSession, args: argparse.Namespace) -> None:
    run_log = spark.read.schema(RUN_LOG).parquet(*args.inputs)
    jobs.run_engine_scaling(run_log, corpus.read_corpus(spark, args.books), args.output)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kith", description=__doc__.split("\n\n")[0])
    commands = p.add_subparsers(dest="command", required=True)
    rec = commands.add_parser("recommend", help="recommend friends from adjacency text files")
    rec.add_argument("inputs", nargs="+", help="adjacency text files or folders")
    rec.add_argument("--output", required=True, help="output folder, replaced on rerun")
    rec.add_argument("--k", type=int, default=10, help="recommendations per user")
    rec.set_defaults(run=_recommend)
    wc = commands.add_parser("wordcount", help="count words of book files per dataset")
    wc.add_argument("inputs", nargs="+", help="book files or folders; each file is one dataset")
    wc.add_argument("--output", required=True, help="output folder")
    wc.add_argument("--mode", choices=MODES, default="space", help="tokenizer")
    wc.add_argument(
        "--format", choices=("table", "tsv", "aligned"), default="table",
        help="parquet table partitioned by dataset, word<TAB>n lines, or uniq -c style lines",
    )
    wc.set_defaults(run=_wordcount)
    compare = commands.add_parser("compare", help="compare engines by their mean run times per dataset")
    compare.add_argument("inputs", nargs="+", help="run logs as parquet files or folders")
    compare.add_argument("--output", required=True, help="output folder (parquet), replaced on rerun")
    compare.set_defaults(run=_compare)
    scaling = commands.add_parser("scaling", help="fit engines' run times to input size and find where they break even")
    scaling.add_argument("inputs", nargs="+", help="run logs as parquet files or folders")
    scaling.add_argument("--books", nargs="+", required=True, help="the book files or folders that the runs counted")
    scaling.add_argument("--output", required=True, help="output folder (parquet), replaced on rerun")
    scaling.set_defaults(run=_scaling)
    return p


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"kith-{args.command}").getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main()
