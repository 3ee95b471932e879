"""Friend recommendation on small hand-derived graphs and against a brute-force implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from kith.operators import graph

SCHEMA = "user_id bigint, friends array<bigint>"


def parse_case(text: str) -> list[tuple[int, list[int]]]:
    """``"1:2,3 7:"`` as rows ``[(1, [2, 3]), (7, [])]``."""
    rows = []
    for item in text.split():
        user, _, friends = item.partition(":")
        rows.append((int(user), [int(f) for f in friends.split(",") if f]))
    return rows


def lists_df(spark, rows):
    return graph.friend_lists(spark.createDataFrame(rows, SCHEMA))


def recs_of(df) -> dict[int, list[int]]:
    return {r["user_id"]: list(r["recommendations"]) for r in df.collect()}


def brute_candidates(rows, dedupe=False):
    """Each user's ``(candidate, score)`` list computed directly from the definition."""
    score = Counter()
    direct = set()
    for user, friends in rows:
        if dedupe:
            friends = list(dict.fromkeys(friends))
        for i in range(len(friends)):
            for j in range(i + 1, len(friends)):
                score[tuple(sorted((friends[i], friends[j])))] += 1
            direct.add(tuple(sorted((user, friends[i]))))
    candidates = defaultdict(list)
    for (a, b), s in score.items():
        if (a, b) in direct:
            continue
        candidates[a].append((b, s))
        candidates[b].append((a, s))
    return candidates


def brute_force(rows, k=10, dedupe=False):
    """Recommendations computed directly from the definition, position pair by position pair."""
    return {
        u: [c for c, _ in sorted(cs, key=lambda x: (-x[1], x[0]))[:k]]
        for u, cs in brute_candidates(rows, dedupe).items()
    }


def brute_degree_report(rows, k=10):
    """The degree report computed per user in Python: bucket -> (users, with recs, full, recs, top scores)."""
    degree = Counter()
    ids = set()
    for user, friends in rows:
        degree[user] += len(friends)
        ids.add(user)
        ids.update(friends)
    candidates = brute_candidates(rows)
    report = defaultdict(lambda: [0, 0, 0, [], []])
    for u in ids:
        d = degree[u]
        low = 0 if d == 0 else 1 << (d.bit_length() - 1)
        cs = sorted(candidates.get(u, []), key=lambda x: (-x[1], x[0]))[:k]
        entry = report[(low, 0 if d == 0 else 2 * low - 1)]
        entry[0] += 1
        entry[1] += bool(cs)
        entry[2] += len(cs) >= k
        entry[3].append(len(cs))
        if cs:
            entry[4].append(cs[0][1])
    return {
        key: (users, served, full, sum(recs) / len(recs), sum(top) / len(top) if top else None)
        for key, (users, served, full, recs, top) in report.items()
    }


CASES = [
    ("1:2,3,4 2:1,3,5 3:1,2,5 4:1,6 5:2,3 6:4 7:", "1:5,6 2:4 3:4 4:2,3 5:1 6:1"),
    ("1:2,3 2:1,4,9 3:1,9 4:2 9:2,3", "1:9,4 2:3 3:2 4:1,9 9:1,4"),
    ("1:2,3 2:1,3 3:1,2", ""),
    ("1:2,3,4 2:3", "2:4 3:4 4:2,3"),
    ("1:2,2,3", "2:3,2,2 3:2"),
    ("1:2,3 1:2,3 1:4", "2:3 3:2"),
    ("1:1,2,3", "2:3 3:2"),
]


@pytest.mark.parametrize("adjacency,expected", CASES)
def test_hand_derived_cases(spark, adjacency, expected):
    got = recs_of(graph.recommend_friends(lists_df(spark, parse_case(adjacency))))
    assert got == dict(parse_case(expected))


def test_repeated_line_scores_twice(spark):
    lists = lists_df(spark, parse_case("1:2,3 1:2,3 1:4"))
    scores = {(r.user_a, r.user_b): r.mutual_friends for r in graph.candidate_pairs(lists).collect()}
    assert scores[(2, 3)] == 2


def test_scored_pairs_of_basic_case(spark):
    lists = lists_df(spark, parse_case(CASES[0][0]))
    scores = {(r.user_a, r.user_b): r.mutual_friends for r in graph.candidate_pairs(lists).collect()}
    assert scores == {(1, 5): 2, (1, 6): 1, (2, 4): 1, (3, 4): 1}


def star_rows():
    return [(0, list(range(12, 0, -1)))] + [(u, [0]) for u in range(1, 13)]


def test_star_cuts_at_ten(spark):
    got = recs_of(graph.recommend_friends(lists_df(spark, star_rows())))
    assert got[1] == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert got[12] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert 0 not in got


# A graph constructed to give the ten published recommendation rows; ids 1 to 4 are invented.
PUBLISHED_GRAPH = """
1:924,439,2409,6995,11860,15416,43748,45881
2:8939,8940,8941,8942,8943,8944
8939:8941,8943,8944
8941:8942
3:317,9016,9017,9019,9020,9021,9022,9023
4:9019,9020,9021,9022
9019:9016,9017,9020,9021
35667:9990,9993,13134,13478,13877,34299,34485,34642,37941
9990:9987,9989,9991,9992,9993
9993:9987,9989,9992
"""

PUBLISHED_ROWS = """
924:439,2409,6995,11860,15416,43748,45881
8941:8943,8944,8940
8942:8939,8940,8943,8944
9019:9022,317,9023
9020:9021,9016,9017,9022,317,9023
9021:9020,9016,9017,9022,317,9023
9022:9019,9020,9021,317,9016,9017,9023
9990:13134,13478,13877,34299,34485,34642,37941
9992:9987,9989,35667,9991
9993:9991,13134,13478,13877,34299,34485,34642,37941
"""


def test_published_rows(spark):
    adjacency = defaultdict(list)
    for user, friends in parse_case(PUBLISHED_GRAPH):
        for f in friends:
            adjacency[user].append(f)
            adjacency[f].append(user)
    got = recs_of(graph.recommend_friends(lists_df(spark, list(adjacency.items()))))
    for user, expected in parse_case(PUBLISHED_ROWS):
        assert got[user] == expected


def test_include_empty_adds_owners_without_candidates(spark):
    lists = lists_df(spark, parse_case("1:2,3 2:1,3 3:1,2 7:"))
    got = recs_of(graph.recommend_friends(lists, include_empty=True))
    assert got == {1: [], 2: [], 3: [], 7: []}


def test_dedupe_removes_self_recommendation(spark):
    lists = graph.friend_lists(spark.createDataFrame(parse_case("1:2,2,3"), SCHEMA), dedupe=True)
    assert recs_of(graph.recommend_friends(lists)) == {2: [3], 3: [2]}


def test_symmetric_lists_are_symmetric_and_sorted(spark):
    rows = parse_case("1:3,2,2,1 5:1 9:")
    got = {r.user_id: list(r.friends) for r in graph.symmetric_friend_lists(lists_df(spark, rows)).collect()}
    assert got == {1: [2, 3, 5], 2: [1], 3: [1], 5: [1], 9: []}


def test_users_without_recommendations(spark):
    rows = parse_case("1:2,3 2:1,3 3:1,2 7: 8:9")
    got = {r.user_id: r.has_row for r in graph.users_without_recommendations(lists_df(spark, rows)).collect()}
    assert got == {1: True, 2: True, 3: True, 7: True, 8: True, 9: False}


def test_block_split_matches_unsplit(spark):
    rows = star_rows() + parse_case("5:1,2,3,4,6,7,8,9,10,11 6:5,1,1,2 40:41,42,43,44,45,46,47")
    lists = lists_df(spark, rows)
    whole = recs_of(graph.recommend_friends(lists))
    split = recs_of(graph.recommend_friends(lists, block_size=3))
    assert whole == split == brute_force(rows)
    pairs = graph.friend_pairs(lists, block_size=3).count()
    assert pairs == sum(len(f) * (len(f) - 1) // 2 for _, f in rows)


def test_recommend_for_users_both_ways(spark):
    rows = parse_case(CASES[0][0]) + parse_case("8:2,2,3")
    lists = lists_df(spark, rows)
    users = spark.createDataFrame([(1,), (2,), (2,), (None,), (99,)], "user_id bigint")
    expected = {u: r for u, r in brute_force(rows).items() if u in (1, 2)}
    assert recs_of(graph.recommend_for_users(lists, users)) == expected
    assert recs_of(graph.recommend_for_users(lists, users, broadcast_limit=0)) == expected


def test_recommend_for_users_self_pairs(spark):
    rows = parse_case("1:2,2,3 4:2,5")
    lists = lists_df(spark, rows)
    users = spark.createDataFrame([(2,), (3,)], "user_id bigint")
    expected = {u: r for u, r in brute_force(rows).items() if u in (2, 3)}
    assert recs_of(graph.recommend_for_users(lists, users)) == expected


def test_recommend_for_users_over_many_blocks(spark):
    rows = [(1, [*range(10, 33), 12, 12]), (2, [12, 40, 41]), (3, [40, 12, 13]), (12, [15])]
    users = spark.createDataFrame([(12,), (40,), (31,)], "user_id bigint")
    expected = {u: r for u, r in brute_force(rows).items() if u in (12, 40, 31)}
    assert recs_of(graph.recommend_for_users(lists_df(spark, rows), users, block_size=4)) == expected


def test_per_graph_key_keeps_graphs_apart(spark):
    # In graph a, 2 lists 4 directly; that link must not hide the pair (2, 4) of graph b.
    rows = [("a", 1, [2, 3]), ("a", 2, [4]), ("b", 1, [4]), ("b", 5, [2, 4])]
    lists = graph.friend_lists(
        spark.createDataFrame(rows, "file string, user_id bigint, friends array<bigint>"), by=("file",)
    )
    got = {(r.file, r.user_id): list(r.recommendations) for r in graph.recommend_friends(lists, by=("file",)).collect()}
    assert got == {("a", 2): [3], ("a", 3): [2], ("b", 2): [4], ("b", 4): [2]}


def test_approx_candidate_pair_count_is_close(spark):
    rows = [(u, [(u * 7 + i * 13) % 300 for i in range(12)]) for u in range(300)]
    lists = lists_df(spark, rows)
    exact = graph.candidate_pairs(lists).count()
    est = graph.approx_candidate_pair_count(lists).first()
    assert est.generated_pairs == sum(len(f) * (len(f) - 1) // 2 for _, f in rows)
    assert abs(est.candidate_pairs_est - exact) <= 0.02 * exact


def test_graph_pair_totals_of_basic_case(spark):
    row = graph.graph_pair_totals(lists_df(spark, parse_case(CASES[0][0]))).first().asDict()
    assert row == {
        "generated_pairs": 3 + 3 + 3 + 1 + 1,
        "distinct_pairs": 9,
        "candidate_pairs": 4,
        "direct_edges": 3 + 3 + 3 + 2 + 2 + 1,
        "users_with_recommendations": 6,
        "users_with_fewer_than_ten": 6,
    }


ids = st.integers(min_value=1, max_value=12)
graphs = st.lists(st.tuples(ids, st.lists(ids, max_size=8)), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=graphs, k=st.integers(min_value=1, max_value=4), dedupe=st.booleans())
def test_matches_brute_force(spark, rows, k, dedupe):
    lists = graph.friend_lists(spark.createDataFrame(rows, SCHEMA), dedupe=dedupe)
    got = recs_of(graph.recommend_friends(lists, k=k, block_size=3))
    assert got == brute_force(rows, k=k, dedupe=dedupe)
    # The result for k is a prefix of the result for k + 1.
    longer = recs_of(graph.recommend_friends(lists, k=k + 1))
    assert all(longer[u][: len(v)] == v for u, v in got.items())


def test_hub_pair_work_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from kith.operators.graph import _position_blocks

    # One hub lists 2000 ids and a third of all rows are copies of one small list.
    rows = [(0, list(range(1, 2001)))] + [(u, [u + 1, u + 2, u + 3]) for u in range(1, 400)] + [(7, [1, 2, 3])] * 200
    lists = lists_df(spark, rows)
    blocks = _position_blocks(lists, (), 100)
    left, right = F.size("_left"), F.size("_right")
    work = F.when(F.col("_right").isNull(), left * (left - 1) / 2).otherwise(left * right)
    per_task = [r.w for r in blocks.groupBy(F.spark_partition_id()).agg(F.sum(work).alias("w")).collect()]
    total = sum(len(f) * (len(f) - 1) // 2 for _, f in rows)
    assert sum(per_task) == total
    assert len(per_task) >= 8
    assert max(per_task) <= 2 * total / len(per_task)


def test_many_blocks_keep_every_pair(spark):
    rows = [(0, list(range(1, 41)) + [5, 5]), (1, [2, 3, 4, 5, 6, 7, 8])]
    lists = lists_df(spark, rows)
    assert graph.friend_pairs(lists, block_size=4).count() == 42 * 41 // 2 + 21
    assert recs_of(graph.recommend_friends(lists, block_size=4)) == brute_force(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=graphs, seed=st.integers(min_value=0, max_value=10_000))
def test_order_and_partitioning_do_not_matter(spark, rows, seed):
    import random

    rng = random.Random(seed)
    shuffled = [(u, rng.sample(f, len(f))) for u, f in rows]
    rng.shuffle(shuffled)
    base = recs_of(graph.recommend_friends(lists_df(spark, rows)))
    moved = graph.friend_lists(spark.createDataFrame(shuffled, SCHEMA).repartition(rng.randint(1, 7)))
    assert recs_of(graph.recommend_friends(moved, block_size=2)) == base


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=graphs)
def test_scores_symmetric_and_no_direct_friend_recommended(spark, rows):
    lists = lists_df(spark, rows)
    top = graph.top_k_candidates(graph.mirror_candidates(graph.candidate_pairs(lists)), k=100).collect()
    scores = {(r.user_id, r.candidate_id): r.mutual_friends for r in top}
    assert all(scores.get((c, u)) == s for (u, c), s in scores.items())
    direct = {(u, f) for u, fs in rows for f in fs} | {(f, u) for u, fs in rows for f in fs}
    assert not any((u, c) in direct for u, c in scores)


def test_recommendations_by_degree_of_hub_and_listed_only_ids(spark):
    # A hub of nine, a repeated row and id 99 that only appears inside a list.
    rows = [(1, list(range(2, 11))), (2, [1, 3]), (2, [1, 3]), (3, [99]), (4, [])]
    got = {
        (r.degree_low, r.degree_high): (
            r.users, r.users_with_recommendations, r.full_lists, r.mean_recommendations, r.mean_top_score
        )
        for r in graph.recommendations_by_degree(lists_df(spark, rows), k=3, block_size=4).collect()
    }
    assert got == brute_degree_report(rows, k=3)
    assert got[(8, 15)][0] == 1 and got[(0, 0)][0] == 8  # 4 (empty list), 5..10 and 99


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=graphs, k=st.integers(min_value=1, max_value=4))
def test_recommendations_by_degree_matches_brute_force(spark, rows, k):
    report = graph.recommendations_by_degree(lists_df(spark, rows), k=k, block_size=3).collect()
    got = {
        (r.degree_low, r.degree_high): (
            r.users, r.users_with_recommendations, r.full_lists, r.mean_recommendations, r.mean_top_score
        )
        for r in report
    }
    expected = brute_degree_report(rows, k=k)
    assert got.keys() == expected.keys()
    for key, (users, served, full, recs, top) in expected.items():
        g = got[key]
        assert g[:3] == (users, served, full)
        assert g[3] == pytest.approx(recs)
        assert g[4] == (None if top is None else pytest.approx(top))


def brute_symmetric(rows, k=10):
    """Recommendations on the symmetric graph, by common friends, computed directly."""
    nbrs = defaultdict(set)
    for user, friends in rows:
        for f in friends:
            if f != user:
                nbrs[user].add(f)
                nbrs[f].add(user)
    ids = sorted(nbrs)
    out = {}
    for u in ids:
        scored = [
            (v, len(nbrs[u] & nbrs[v])) for v in ids if v != u and v not in nbrs[u] and nbrs[u] & nbrs[v]
        ]
        if scored:
            out[u] = [v for v, _ in sorted(scored, key=lambda x: (-x[1], x[0]))[:k]]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=graphs, k=st.integers(min_value=1, max_value=4), block_size=st.integers(min_value=1, max_value=3))
def test_symmetric_recommendations_from_small_blocks_match_brute_force(spark, rows, k, block_size):
    got = recs_of(graph.recommend_friends_symmetric(lists_df(spark, rows), k=k, block_size=block_size))
    assert got == brute_symmetric(rows, k=k)


def test_symmetric_hub_blocks_are_bounded(spark):
    # One hub linked to 400 ids, each of which also links to its successor.
    rows = [(0, list(range(1, 401)))] + [(i, [i + 1]) for i in range(1, 400)]
    lists = lists_df(spark, rows)
    blocks = graph._symmetric_blocks(graph._symmetric_links(lists, ()), (), 32)
    sizes = [r[0] for r in blocks.select(F.greatest(F.size("_left"), F.coalesce(F.size("_right"), F.lit(0)))).collect()]
    assert max(sizes) < 80
    got = recs_of(graph.recommend_friends_symmetric(lists, k=3, block_size=32))
    assert got == brute_symmetric(rows, k=3)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=graphs, k=st.integers(min_value=1, max_value=4))
def test_recommendation_overlap_matches_brute_force(spark, rows, k):
    got = {
        r.user_id: (r.listed, r.symmetric, r.common, r.same)
        for r in graph.recommendation_overlap(lists_df(spark, rows), k=k, block_size=3).collect()
    }
    listed, symmetric = brute_force(rows, k=k), brute_symmetric(rows, k=k)
    expected = {}
    for u in set(listed) | set(symmetric):
        a, b = listed.get(u, []), symmetric.get(u, [])
        expected[u] = (len(a), len(b), len(set(a) & set(b)), a == b)
    assert got == expected


def test_symmetric_hub_is_spread_without_broadcasts(spark):
    rows = [(0, list(range(1, 2001)))]
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    try:
        links = graph._symmetric_links(lists_df(spark, rows), ())
        plan = graph._symmetric_blocks(links, (), 32)._jdf.queryExecution().executedPlan().toString()
        got = recs_of(graph.recommend_friends_symmetric(lists_df(spark, [(0, list(range(1, 101)))]), k=3, block_size=8))
    finally:
        for name in names:
            spark.conf.unset(name)
    by_block = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line and "REPARTITION" in line]
    assert any(", _b#" in line for line in by_block) and any("_lo#" in line for line in by_block)
    assert got == brute_symmetric([(0, list(range(1, 101)))], k=3)


def test_exclude_direct_friends_drops_pairs_of_another_table(spark):
    scored = spark.createDataFrame([(1, 2, 5), (1, 3, 4)], "user_a long, user_b long, mutual_friends long")
    edges = spark.createDataFrame([(1, 2), (1, 2), (4, 5)], "user_a long, user_b long")
    assert [tuple(r) for r in graph.exclude_direct_friends(scored, edges).collect()] == [(1, 3, 4)]


def test_pairs_are_expanded_only_where_they_are_counted(spark):
    """Rows travel with all partners of a user; repeats within and across blocks count like single pairs."""
    lists = lists_df(spark, [(100, [3, 1, 3, 2, 3, 9]), (101, [9, 1]), (3, [7, 7, 7, 7, 1]), (5, [4])])
    keys = ["user_a", "user_b"]
    for block_size in (2, 256):
        scored = graph.scored_pairs(lists, (), block_size)
        assert "user_b" not in "".join(
            line for line in scored._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line
        )
        counts = graph.mutual_friend_counts(lists, (), block_size).select(*keys, "mutual_friends")
        found = scored.where("mutual_friends > 0").select(*keys, "mutual_friends")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, counts.collect()))


def test_ranking_candidates_needs_no_shuffle_after_scoring(spark):
    """All candidates of a user are scored in one task, so only the lists themselves travel by user."""
    lists = lists_df(spark, [(100, [3, 1, 3, 2, 9]), (101, [9, 1]), (-(2**63), [2**63 - 1, -1, 65536]), (5, [4])])
    for recommend in (graph.recommend_friends, graph.recommend_friends_symmetric):
        plan = recommend(lists)._jdf.queryExecution().executedPlan().toString()
        after = plan.split("WindowGroupLimit")[0]
        assert "WindowGroupLimit" in plan and "Exchange" not in after
    assert recs_of(graph.recommend_friends(lists))[2**63 - 1] == [-1, 65536]
    assert recs_of(graph.recommend_friends(lists, block_size=1))[-1] == [65536, 2**63 - 1]


def test_pair_totals_score_the_graph_once(spark):
    lists = lists_df(spark, [(100, [3, 1, 3, 2, 9]), (101, [9, 1]), (3, [7, 7, 7, 1])])
    totals = graph.graph_pair_totals(lists)
    assert totals._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM, [") <= 3
    pairs = graph.scored_pairs(lists)
    row = totals.first()
    assert (row.distinct_pairs, row.candidate_pairs) == (pairs.where("mutual_friends > 0").count(), pairs.where("not direct").count())


def test_long_lists_are_scored_where_their_users_are(spark, monkeypatch):
    """Of a long list only the places travel, not all partners of each; equal lists and repeated ids count as elsewhere."""
    long = [3, 1, 3, 2, 9, -5, 100, 12, 3, 14]
    lists = lists_df(spark, [(100, long), (100, long), (101, [9, 1, 2, 4, 7]), (3, [7, 7, 1]), (6, []), (9, [*range(20, 37), 1, 2])])
    keys = ["user_a", "user_b", "mutual_friends", "direct"]

    def found(both_ways):
        return sorted(map(tuple, graph.scored_pairs(lists, (), both_ways=both_ways).select(*keys).collect()))

    expected = [found(both_ways) for both_ways in (False, True)]
    monkeypatch.setattr(graph, "LONG_LIST", 4)
    assert [found(both_ways) for both_ways in (False, True)] == expected
    assert graph._measure_lists(lists)[1] == 4
    assert "BroadcastHashJoin" in graph.scored_pairs(lists)._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(graph, "BROADCAST_IDS", 20)
    assert graph._measure_lists(lists)[1] == 16
    assert [found(both_ways) for both_ways in (False, True)] == expected
    monkeypatch.setattr(graph, "BROADCAST_IDS", 18)
    assert graph._measure_lists(lists)[1] is None


def test_added_lists_are_compared_within_one_scoring(spark, monkeypatch):
    old = star_rows() + parse_case("5:1,2,3,4,6,7,8,9 6:5,1,1,2 7:3,3")
    new = parse_case("8:1,2,3,9,9,50 2:1 50:60,61")
    rows = [(u, f, False) for u, f in old] + [(u, f, True) for u, f in new]
    frame = spark.createDataFrame(rows, f"{SCHEMA}, new boolean")
    before, after = brute_force(old), brute_force(old + new)
    expected = {u: (before.get(u, []), after.get(u, [])) for u in before.keys() | after.keys()}
    scorings = []
    score = graph._score_blocks
    monkeypatch.setattr(graph, "_score_blocks", lambda *a, **b: scorings.append(1) or score(*a, **b))
    for long_list in (1024, 4):
        monkeypatch.setattr(graph, "LONG_LIST", long_list)
        got = graph.recommend_friends(graph.friend_lists(frame, by=["new"]), block_size=3, added="new").collect()
        assert {r.user_id: (r.before, r.recommendations) for r in got} == expected
    assert len(scorings) == 2


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_users_are_served_by_any_place_of_a_list(spark, broadcast_limit):
    chance = random.Random(5)
    rows = parse_case("1:2,3,4,5 2:3,5 3:4 4:5 70:71,71 72:73,73 73:73 80:81 82:")  # 2 and 4 are not side by side
    rows += [(u, [90 + chance.randrange(9) for _ in range(chance.randrange(4))]) for u in range(90, 99)]
    served = brute_force(rows)
    ids = {u for u, _ in rows} | {f for _, friends in rows for f in friends}
    got = graph.users_without_recommendations(lists_df(spark, rows), 3, broadcast_limit).collect()
    assert {r.user_id: r.has_row for r in got} == {u: any(u == o for o, _ in rows) for u in ids - served.keys()}
    assert {2, 4, 71} <= served.keys() and 73 not in served


def test_users_without_recommendations_are_found_without_scoring_the_graph(spark, monkeypatch):
    monkeypatch.setattr(graph, "_score_blocks", None)
    lists = lists_df(spark, [*star_rows(), (900, [901])])
    assert {r.user_id for r in graph.users_without_recommendations(lists).collect()} >= {900, 901}
