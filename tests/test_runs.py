"""Run-log analysis on a small invented log."""

from __future__ import annotations

import datetime as dt
import random

from kith.operators import runs

SCHEMA = (
    "run_id bigint, dataset string, engine string, iteration int, host string, started_at timestamp, "
    "elapsed_ms bigint, exit_code int, logged_at timestamp, stderr_tail string"
)

# Invented timings: dataset d1 on three engines, d2 on hadoop only.
TIMINGS = [
    ("d1", "hadoop", [3000, 4000, 5000]),
    ("d1", "linux", [200, 250, 300]),
    ("d1", "spark", [11000, 12000, 13000]),
    ("d2", "hadoop", [1000]),
]


def log(spark, extra=()):
    t = dt.datetime(2024, 9, 1)
    rows = []
    for dataset, engine, times in TIMINGS:
        for i, ms in enumerate(times):
            rows.append((len(rows) + 1, dataset, engine, i + 1, "h", t, ms, 0, t, None))
    rows.append(rows[0])  # the first record sent twice
    rows.extend(extra)
    return spark.createDataFrame(rows, SCHEMA)


def test_mean_and_report(spark):
    means = {(r.dataset, r.engine): (r.runs, r.mean_ms) for r in runs.mean_run_time(log(spark)).collect()}
    assert means == {("d1", "hadoop"): (3, 4000.0), ("d1", "linux"): (3, 250.0), ("d1", "spark"): (3, 12000.0), ("d2", "hadoop"): (1, 1000.0)}
    report = {r.dataset: r for r in runs.engine_benchmark_report(log(spark)).collect()}
    assert (report["d1"].hadoop_over_linux, report["d1"].spark_over_hadoop) == (16.0, 3.0)
    assert (report["d2"].hadoop_over_linux, report["d2"].spark_over_hadoop) == (None, None)


def test_compare_engines_and_spread(spark):
    rows = {r.dataset: (r.first_ms, r.second_ms, r.ratio) for r in runs.compare_engines(log(spark), "spark", "hadoop").collect()}
    assert rows == {"d1": (12000.0, 4000.0, 3.0), "d2": (None, 1000.0, None)}
    spread = {(r.dataset, r.engine): r for r in runs.run_time_spread(log(spark)).collect()}
    assert spread[("d1", "linux")].stddev_ms == 50.0 and spread[("d1", "linux")].cv == 0.2
    assert spread[("d2", "hadoop")].stddev_ms is None and spread[("d2", "hadoop")].cv is None


def test_failures_killed_and_unknown(spark):
    t = dt.datetime(2024, 9, 2)
    extra = [
        (100, "d2", "hadoop", 2, "h", t, 9000, 1, t, "boom"),
        (101, "d2", "hadoop", 3, "h", t, None, None, t, None),
        (102, "d2", "hadoop", 4, "h", t, 2000, None, t, None),
    ]
    report = {r.engine: r for r in runs.failed_runs_report(log(spark, extra)).where("dataset = 'd2'").collect()}
    assert (report["hadoop"].runs, report["hadoop"].failed, report["hadoop"].unknown_status, report["hadoop"].killed) == (4, 1, 2, 1)
    ok = {(r.dataset, r.engine): (r.runs, r.mean_ms) for r in runs.successful_run_time(log(spark, extra)).collect()}
    assert ok[("d2", "hadoop")] == (1, 1000.0)
    mean = {(r.dataset, r.engine): (r.runs, r.mean_ms) for r in runs.mean_run_time(log(spark, extra)).collect()}
    assert mean[("d2", "hadoop")] == (3, 4000.0)


def test_median_and_headline(spark):
    med = {(r.dataset, r.engine): r.median_ms for r in runs.approx_median_run_time(log(spark)).collect()}
    assert med[("d1", "hadoop")] == 4000.0
    head = {(r.slower, r.faster): r for r in runs.headline_speedups(log(spark)).collect()}
    assert abs(head[("hadoop", "linux")].geo_mean_ratio - 16.0) < 1e-9
    assert head[("spark", "hadoop")].datasets == 1


def test_outliers_against_exact_medians(spark):
    import statistics

    t = dt.datetime(2024, 9, 3)
    extra = [(200 + i, "d1", "hadoop", 4, "h", t, ms, 0, t, None) for i, ms in enumerate([16000, 15001, 14999, 4000])]
    df = log(spark, extra)
    rows = {r.run_id: r for r in runs.engine_run_outliers(df).collect()}
    times = {}
    for r in runs.timed_runs(df).collect():
        times.setdefault((r.dataset, r.engine), []).append((r.run_id, r.elapsed_ms))
    expected = set()
    for group in times.values():
        median = statistics.median_low([ms for _, ms in group])
        expected |= {run_id for run_id, ms in group if ms > 3 * median}
    assert set(rows) == expected == {200, 201}
    assert all(r.ratio > 3 for r in rows.values())


def timed_log(spark, spans):
    """A made-up log of ``(run_id, host, start in ms, elapsed ms)``, every record sent twice."""
    t = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "d", "spark", 1, host, t + dt.timedelta(milliseconds=at), ms, 0, t, None) for i, host, at, ms in spans]
    return spark.createDataFrame(rows + rows, SCHEMA)


def test_disturbed_runs_touching_nested_and_over_midnight(spark):
    day = 86_400_000
    spans = [
        (1, "a", 0, 100), (2, "a", 100, 50), (3, "a", 120, 10), (4, "a", 125, 10),  # 1 only touches 2
        (5, "b", day - 50, 3 * day), (6, "b", 2 * day, 10), (7, "b", 2 * day, 10),  # over several midnights
        (8, "c", 0, 10), (9, "c", 5, None), (10, "c", 5, 0), (11, "c", 5, -3), (12, "d", 0, 10),
    ]
    got = {r.run_id: (r.other_runs, r.shared_ms) for r in runs.disturbed_runs(timed_log(spark, spans)).collect()}
    assert got == {2: (2, 15.0), 3: (2, 10.0), 4: (2, 10.0), 5: (2, 10.0), 6: (2, 10.0), 7: (2, 10.0)}


def test_disturbed_runs_against_every_millisecond(spark):
    chance = random.Random(3)
    spans = [(i, chance.choice("ab"), chance.randrange(600), chance.randrange(1, 40)) for i in range(60)]
    expected = {}
    for i, host, at, ms in spans:
        others = [set(range(a, a + m)) & set(range(at, at + ms)) for j, h, a, m in spans if j != i and h == host]
        if any(others):
            expected[i] = sum(map(bool, others)), float(len(set().union(*others)))
    got = {r.run_id: (r.other_runs, r.shared_ms) for r in runs.disturbed_runs(timed_log(spark, spans)).collect()}
    assert got == expected


def test_variance_comes_from_the_host_that_causes_it(spark):
    spans = [(i, "ab"[i % 2], i * 3_600_000 // 2, 100 + 50 * (i % 2) + i % 3) for i in range(96)]
    got = {r.factor: r for r in runs.run_time_variance_sources(timed_log(spark, spans)).collect()}
    assert got["host"].explained > 0.99 and got["host"].groups == 2 and got["hour"].groups == 24
    assert abs(got["hour"].explained) < 0.4 and abs(got["iteration"].explained) < 1e-6
    equal = runs.run_time_variance_sources(timed_log(spark, [(1, "a", 0, 7), (2, "b", 0, 7)])).collect()
    assert len(equal) == 3 and all(r.explained is None for r in equal)
