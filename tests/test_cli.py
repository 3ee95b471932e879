"""The command-line jobs on small text files written by the test."""

from __future__ import annotations

import glob
import os

import pytest

from kith import cli
from kith.operators import runs
from kith.plans import jobs
from kith.sources.tables import RUN_LOG


def write(path: str, data: bytes) -> None:
    with open(path, "wb") as f:
        f.write(data)


def text_lines(folder: str) -> list[str]:
    lines = []
    for name in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(name, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


def test_recommend_command(spark, scratch_dir):
    graph_dir = os.path.join(scratch_dir, "graph")
    os.makedirs(graph_dir)
    write(os.path.join(graph_dir, "a.txt"), b"1\t2,3,4\n2\t1,3,5\r\n3\t1,2,5\n")
    write(os.path.join(graph_dir, "b.txt"), b"4\t1,6\n5\t2,3\n6\t4\n7\t\nbroken line\n")
    out = os.path.join(scratch_dir, "out")
    cli.main(["recommend", graph_dir, "--output", out])
    assert text_lines(os.path.join(out, "recommendations")) == ["1\t5,6", "2\t4", "3\t4", "4\t2,3", "5\t1", "6\t1"]
    bad = jobs.read_quarantine(spark, out).collect()
    assert [(r.file, r.line_no, r.reason) for r in bad] == [("b.txt", 5, "bad_user_id")]


def test_wordcount_command(spark, scratch_dir):
    books = os.path.join(scratch_dir, "books")
    os.makedirs(books)
    write(os.path.join(books, "x.txt"), b"b a\tb\nA a\n")
    out = os.path.join(scratch_dir, "wc")
    cli.main(["wordcount", books, "--output", out, "--mode", "ascii_ws", "--format", "tsv"])
    assert text_lines(os.path.join(out, "dataset=x.txt")) == ["A\t1", "a\t2", "b\t2"]
    table = os.path.join(scratch_dir, "table")
    cli.main(["wordcount", books, "--output", table])
    got = sorted(tuple(r) for r in jobs.read_counts_table(spark, table).collect())
    assert got == [("x.txt", "A", 1), ("x.txt", "a", 1), ("x.txt", "a\tb", 1), ("x.txt", "b", 1)]


def test_compare_command(spark, scratch_dir):
    # Made-up runs of two engines on one dataset.
    made = [(i, "a.txt", engine, i, "h", None, ms, 0, None, "") for i, (engine, ms) in enumerate([("spark", 300), ("hadoop", 900), ("spark", 500)])]
    log = spark.createDataFrame(made, RUN_LOG)
    path, out = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "report")
    log.write.parquet(path)
    cli.main(["compare", path, "--output", out])
    got = spark.read.parquet(out).collect()
    assert len(got) == 1 and got == runs.engine_benchmark_report(log).collect()


def test_scaling_command(spark, scratch_dir):
    """Made-up runs: hadoop takes 900 ms and 100 ms a token, spark 100 ms and 300 ms a token: even at 4 tokens."""
    sizes = {"a.txt": 2, "b.txt": 5, "c.txt": 9}
    books = os.path.join(scratch_dir, "books")
    os.makedirs(books)
    for name, size in sizes.items():
        write(os.path.join(books, name), b" ".join([b"x"] * size))
    times = [(d, "hadoop", 900 + 100 * n) for d, n in sizes.items()] + [(d, "spark", 100 + 300 * n) for d, n in sizes.items()]
    times += [("a.txt", "linux", 50), ("gone.txt", "other", 7)]
    made = [(i, d, engine, 1, "h", None, ms, 0, None, "") for i, (d, engine, ms) in enumerate(times)]
    log, out = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "report")
    spark.createDataFrame(made + made[:2], RUN_LOG).write.parquet(log)
    for _ in range(2):
        cli.main(["scaling", log, "--books", books, "--output", out])
    got = {(r.engine_a, r.engine_b): tuple(r)[2:] for r in spark.read.parquet(out).collect()}
    assert set(got) == {("hadoop", "linux"), ("hadoop", "spark"), ("linux", "spark")}
    assert got["hadoop", "spark"][:5] == pytest.approx((900, 100_000, 100, 300_000, 4))
    assert got["hadoop", "spark"][5] == "hadoop"
    assert got["linux", "spark"][:2] == (None, None) and got["linux", "spark"][4:] == (None, None)
