"""Physical plans: no Python evaluation or Cartesian product, top-k before the shuffle, pruned scans."""

from __future__ import annotations

import pytest
from kith.plans import graph as graph_plans
from kith.plans import runs as run_plans
from kith.plans import text as text_plans
from tests import compare

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


QUERIES = [
    graph_plans.recommend_friends,
    graph_plans.recommend_friends_symmetric,
    graph_plans.recommendations_for_requests,
    graph_plans.graph_pair_totals,
    graph_plans.approx_candidate_pair_count,
    text_plans.word_count_all_modes,
    text_plans.tokenizer_disagreements,
    text_plans.top_words_by_dataset,
    run_plans.compare_engines,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, query):
    text = plan_text(query(spark, compare.data_root("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text


def test_one_aggregate_scores_and_excludes(spark):
    df = graph_plans.exclude_direct_friends(spark, compare.data_root("sf0.001"))
    optimized = optimized_text(df)
    assert "Join" not in optimized
    assert optimized.count("Aggregate") == 1


def test_scan_reads_only_needed_columns(spark):
    df = run_plans.failed_runs_report(spark, compare.data_root("sf0.001"))
    text = plan_text(df)
    assert "stderr_tail" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_lookup_broadcasts_wanted_users_before_scoring(spark):
    df = graph_plans.recommend_for_users(spark, compare.data_root("sf0.001"))
    text = optimized_text(df)
    physical = plan_text(df)
    assert "LeftSemi" in text
    assert "BroadcastExchange" in physical or "BroadcastHashJoin" in physical


def test_corpus_scan_never_shuffles_file_contents(spark):
    from kith.plans import corpus as corpus_plans

    df = corpus_plans.scan_corpus(spark, compare.data_root("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
    for exchange in final.split("Exchange")[1:]:
        assert "content" not in exchange.split("\n")[0]
