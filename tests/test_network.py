"""Components, influence, triangles and reasons against plain Python on small made-up graphs."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from kith.operators import joins
from kith.operators.components import connected_components
from kith.plans import graph as plans
from tests import compare

SCHEMA = "user_id bigint, friends array<bigint>"


def made_up_lists() -> list[tuple[int, list[int]]]:
    """A hub that 150 users list, small circles, one-way links, repeats, self links and lonely users."""
    chance = random.Random(5)
    rows = [(1, list(range(100, 160))), (2, []), (3, [3]), (4, [5, 5, 6]), (4, [5, 5, 6]), (5, [6, 7])]
    rows += [(i, [1, *chance.sample(range(100, 250), 3)]) for i in range(100, 250)]
    rows += [(i, [j for j in range(300, 304) if j != i]) for i in range(300, 304)]
    return rows + [(-9, [9_000_000_000]), (100, [101, 101])]


def neighbours() -> dict[int, set[int]]:
    found = {}
    for user, friends in made_up_lists():
        found.setdefault(user, set())
        for friend in friends:
            found.setdefault(friend, set())
            if friend != user:
                found[user].add(friend)
                found[friend].add(user)
    return found


def test_the_edges_of_a_heavy_node_stay_spread(spark, monkeypatch):
    """A star of 4,000 edges: its centre is broadcast, and no task of the join gathers its edges."""
    monkeypatch.setattr(joins, "LEAST_HEAVY", 100)
    star = spark.range(1, 4001, numPartitions=8).selectExpr("0L as a", "id as b")
    values = spark.createDataFrame([(0, 7), (5, 8)], "a long, least int")
    rows = joins.join_skewed(star, values, "a", 4000)
    assert sorted(n for n in rows.rdd.glom().map(len).collect() if n) == [500] * 8
    assert connected_components(star).where("component = 0").count() == 4001


def test_queries_have_a_row_for_every_id_of_the_odd_tables(spark):
    root = compare.data_root("odd")
    ids = compare.duckdb_rows("SELECT user_id FROM friend_lists UNION SELECT unnest(friends) FROM friend_lists", root)[1]
    for query in (plans.friend_components, plans.user_influence, plans.friend_triangles):
        assert query(spark, root).select("user_id").distinct().count() == len([i for i in ids if i[0] is not None])
