"""Queries without a fixed output, checked against exact computations on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from kith.operators import graph, runs
from kith.plans import graph as graph_plans
from kith.plans import runs as run_plans
from kith.sources.tables import read_table
from tests import compare

ROOT_SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return compare.data_root(ROOT_SCALE)


def test_median_within_rank_bounds(spark, root):
    times = defaultdict(list)
    for r in runs.timed_runs(read_table(spark, root, "run_log")).collect():
        times[(r.dataset, r.engine)].append(r.elapsed_ms)
    for r in run_plans.approx_median_run_time(spark, root).collect():
        values = sorted(times[(r.dataset, r.engine)])
        n = len(values)
        assert r.runs == n
        slack = max(1, 0.01 * n)
        middle = (n + 1) / 2
        positions = [i + 1 for i, v in enumerate(values) if v == r.median_ms]
        assert any(abs(p - middle) <= slack for p in positions)


def test_candidate_pair_estimate_within_two_percent(spark, root):
    est = graph_plans.approx_candidate_pair_count(spark, root).first()
    lists = graph.friend_lists(read_table(spark, root, "friend_lists"))
    exact = graph.candidate_pairs(lists).count()
    assert est.generated_pairs == graph.friend_pairs(lists).count()
    assert abs(est.candidate_pairs_est - exact) <= 0.02 * exact


def test_headline_speedups_match_per_dataset_means(spark, root):
    means = defaultdict(dict)
    for r in runs.mean_run_time(read_table(spark, root, "run_log")).collect():
        means[r.dataset][r.engine] = r.mean_ms
    rows = {(r.slower, r.faster): r for r in run_plans.headline_speedups(spark, root).collect()}
    for (slow, fast), row in rows.items():
        ratios = [m[slow] / m[fast] for m in means.values() if slow in m and fast in m and m[fast] > 0]
        assert row.datasets == len(ratios)
        assert math.isclose(row.geo_mean_ratio, math.exp(sum(map(math.log, ratios)) / len(ratios)), rel_tol=1e-9)
        assert math.isclose(row.min_ratio, min(ratios)) and math.isclose(row.max_ratio, max(ratios))
