"""Search by inner product against plain Python over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from kith.llm import maxscore

SCHEMA = "vec_id long, embedding array<double>, score string, id int"


def made_up_vectors(count: int) -> list[tuple]:
    """Random directions, among them copies, near copies, zero vectors and sparse ones."""
    chance = random.Random(3)
    rows = []
    for i in range(count):
        vector = [chance.gauss(0, 0.2) for _ in range(12)]
        if i % 7 == 3:
            vector = [x + chance.gauss(0, 0.01) for x in rows[i - 3][1]]
        if i % 11 == 4:
            vector = list(rows[i - 4][1])
        if i % 13 == 5:
            vector = [x if chance.random() < 0.2 else 0.0 for x in vector]
        rows.append((i, vector))
    return rows


def plain_search(rows: list[tuple], every: int, k: int) -> list[tuple]:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    expected = []
    for i in [i for i in whole if i % every == 0]:
        scores = [(-sum(map(lambda a, b: a * b, whole[i], v)), j) for j, v in whole.items() if j != i]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(expected)


@pytest.mark.parametrize(("count", "shard", "first"), [(900, 200, 20), (6, 16_384, 512), (700, 16_384, 30)])
def test_search_matches_plain_python(spark, monkeypatch, count, shard, first):
    monkeypatch.setattr(maxscore, "SHARD", shard)
    monkeypatch.setattr(maxscore, "QUERIES", 40)
    monkeypatch.setattr(maxscore, "FIRST", first)
    rows = made_up_vectors(count)
    odd = [(None, [1.0] * 12), (10_001, None), (10_002, [None] * 12), (10_003, [math.nan] * 12), (10_004, [math.inf] * 12), rows[0]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    got = maxscore.search_vectors(table, table.where("vec_id % 3 = 0"))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 3, 10)


def test_large_values_and_empty_tables(spark):
    rows = [(1, [3e5, 1.0]), (2, [3e5, 2.0]), (3, [-3e5]), (4, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = maxscore.search_vectors(table, table.where("vec_id = 1"), k=2).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, (3 * 1024 * 10**5) ** 2 + 2 * 1024**2), (1, 2, 4, 0)]
    assert maxscore.search_vectors(table.limit(0), table).count() == 0
    assert maxscore.search_vectors(table, table.limit(0)).count() == 0


def test_terms_that_cannot_matter_are_skipped():
    """A vector without an essential term is never looked at."""
    import numpy as np

    vectors = np.zeros((3, 2), np.int64)
    vectors[0, 0], vectors[1, 1] = 1000, 10
    shard = maxscore.Shard(np.arange(3), vectors)
    assert shard._competitive(np.array([100.0, 1.0]), 5000.0).tolist() == [0]
