"""Operators on whole tables, against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from kith.llm import hash_ring, packing, pivot_index, queries, shingle_join
from kith.operators.components import connected_components


def components(keys: list, linked) -> list:
    """For each position, the least key reachable through ``linked(i, j)``."""
    label = list(range(len(keys)))
    for i in range(len(keys)):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min(k for k, y in zip(keys, label, strict=True) if y == x) for x in label]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(50)}


@pytest.mark.parametrize(("block", "part"), [(2, 50), (1024, 16_000_000)])
def test_similar_texts_match_brute_force(spark, monkeypatch, block, part):
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", part)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (3, 5, 30, 60, 61, 200)]
    texts = [None, "", " \n", "a b", "A  b", "a b c"]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [" ".join(base[3] + [f"t{i}-{k}" for k in range(60)]) for i in range(5)]
    rows = [(i - 3, t) for i, t in enumerate(texts)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    linked = lambda i, j: i != j and bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0
    groups = components([k for k, _ in rows], linked)
    links = [sum(linked(i, j) for j in range(len(rows))) for i in range(len(rows))]
    expected = [(k, len(s), c, n) for (k, _), s, c, n in zip(rows, sets, groups, links, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, shingle_join.join_similar_texts(docs).collect())) == expected


def test_similar_texts_of_an_empty_table(spark):
    assert shingle_join.join_similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([c + rng.normal(size=(10, 16)) * 0.15 for c in centres]).tolist()
    vectors += [vectors[0], vectors[0], (np.array(vectors[1]) * 3).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in pivot_index.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(rows)))
    true = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= true).all()
    assert found.sum() >= 0.95 * true.sum()


def test_close_vectors_share_pivots_however_many_there_are():
    """Pairs at cosine 0.9 among as many pivots as 4 million vectors get."""
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    pivots, first = unit(rng.normal(size=(4000, 64))), unit(rng.normal(size=(1000, 64)))
    other = rng.normal(size=first.shape)
    other = unit(other - (other * first).sum(1, keepdims=True) * first)
    near = [pivot_index.nearest_pivots(x, pivots) for x in (first, 0.9 * first + np.sqrt(0.19) * other)]
    assert np.mean([len(np.intersect1d(a, b)) >= pivot_index.SHARED for a, b in zip(*near, strict=True)]) >= 0.95


def test_near_vectors_of_an_empty_table(spark):
    assert pivot_index.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_shards_depend_on_the_rows_alone(spark):
    docs = spark.createDataFrame([(i % 900, f"text {i}") for i in range(1000)], "doc_id long, text string")
    first, second = (hash_ring.assign_shards(docs.repartition(n), 7) for n in (3, 11))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


@pytest.mark.parametrize("rows", [0, 7, 997])
def test_shards_are_balanced_and_gapless(spark, rows):
    data = [(None if i % 3 == 0 else i, "é" * (i % 5) if i % 7 else None) for i in range(rows)]
    got = hash_ring.assign_shards(spark.createDataFrame(data, "doc_id long, text string").repartition(4), 10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(10)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.size for r in got) == sorted(16 + len((t or "").encode()) for _, t in data)


def test_a_new_shard_moves_keys_only_to_itself():
    owner = lambda arcs: {p: a.shard for a in arcs for p in range(a.first, a.last + 1)}
    before, after = owner(hash_ring.ring(10)), owner(hash_ring.ring(11))
    assert len(before) == hash_ring.PLACES
    assert {after[p] for p in before if before[p] != after[p]} == {10}


def test_best_fit_takes_the_tightest_compatible_bin():
    bins = packing.Bins(10, 0.5)
    assert bins.place(6, 1, 0) == (0, 0)
    assert bins.place(7, 2, 0) == (1, 0)
    assert bins.place(3, 2, 0) == (0, 6)  # bin 1 fits exactly but holds the cluster
    assert bins.place(3, 4, 0) == (1, 7)
    assert bins.place(2, 1, 0) == (2, 0)  # bin 0 has too little room


def test_no_sequence_holds_two_near_copies(spark, scratch_dir):
    """Texts of 200 made-up words with one word changed are near copies, which the packed table keeps apart."""
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(["changed" if k == edit else w for k, w in enumerate(words[at : at + 200])]) for at in range(0, 2000, 200) for edit in range(5)]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    got = queries.pack_documents(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in got) == list(range(50))
    held = [(r.bin, r.doc_id // 5) for r in got]
    assert len(set(held)) == len(held)


def test_no_source_takes_more_than_its_share_of_a_bin():
    """Pieces of one source fill at most half of a bin before it is closed to that source."""
    bins = packing.Bins(10, 0.5)
    placed = [bins.place(3, 0, 1)[0] for _ in range(4)]
    assert placed == [0, 0, 1, 1]  # a third piece would fit, but the source has reached its share
    assert bins.place(3, 0, 2) in [(0, 6), (1, 6)]


def test_packing_is_whole_and_without_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", i if i % 5 else 0, rng.choice([0, 1, 5, 20, 64, 130, 333])) for i in range(600)]
    rows += [(1, None, None, 5), (None, "hot", 3, 9), (1000, "hot", 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_words long")
    got = packing.pack_texts(docs, capacity=64).collect()
    assert sum(r.length for r in got) == sum(n or 0 for *_, n in rows)
    bins, texts = defaultdict(list), defaultdict(list)
    for r in got:
        bins[r.bin].append(r)
        texts[r.doc_id].append((r.first, r.length))
    about = {i: (s, c) for i, s, c, _ in rows if i not in (1, None)}
    for pieces in bins.values():
        pieces.sort(key=lambda r: r.start)
        ends = [0, *(r.start + r.length for r in pieces)]
        assert [r.start for r in pieces] == ends[:-1] and ends[-1] <= 64
        clusters = [about[r.doc_id][1] for r in pieces if r.doc_id in about]
        assert len(clusters) == len(set(clusters))
    for doc, pieces in texts.items():
        if doc in about:
            ends = [0]
            for first, length in sorted(pieces):
                assert first == ends[-1]
                ends.append(first + length)
