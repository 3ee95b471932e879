"""Token alignment against a plain Python version that uses the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kith.llm import token_alignment
from tests.llm.test_texts import TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]
A_PATH, B_PATH = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

#: Made up for the tests: the stand-in character for a space, byte pieces as text, spaces at the ends.
MORE = ["a▁b", "<0x41> <s> <unk>", " x ", "end ", "  ", "The quick brown fox.", "The quick brown fox."]


@pytest.fixture(scope="module")
def vocabularies():
    return token_alignment.byte_level_tokens(A_PATH), token_alignment.piece_tokens(B_PATH)


def plain_alignment(text, first, second, vocabularies):
    """Both id lists cut at common ends, as a list of groups; None if the tokens spell other bytes."""
    if not text:
        return []
    ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    ends = []
    for side, own in zip(vocabularies, ids, strict=True):
        if b"".join(side.tokens[i] for i in own) != (" " + text).encode():
            return []
        ends.append(np.cumsum([len(side.tokens[i]) for i in own]).tolist())
    common = sorted(set(ends[0]) & set(ends[1]))
    groups, begin = [], 0
    for end in common:
        groups.append([[i for i, e in zip(own, at, strict=True) if begin < e <= end] for own, at in zip(ids, ends, strict=True)])
        begin = end
    return groups


@pytest.mark.parametrize("pairs_at_once", [100, 4_000_000])
def test_alignment_matches_plain_python(spark, vocabularies, monkeypatch, pairs_at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", pairs_at_once)
    first = Tokenizer.from_file(A_PATH)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    texts = TEXTS + MORE
    groups = [plain_alignment(t, first, second, vocabularies) for t in texts]
    assert groups[texts.index("a▁b")] == []
    linked = [Counter((a, b) for g in own for a in g[0] for b in g[1]) for own in groups]
    documents = Counter(pair for own in linked for pair in own)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)

    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, A_IDS string")
    aligned = token_alignment.align_texts(docs, *vocabularies, keep=["doc_id"])
    for row in token_alignment.list_groups(aligned).collect():
        assert row.a_ids == [i for g in groups[row.doc_id] for i in g[0]]
        assert list(zip(row.a_sizes, row.b_sizes, strict=True)) == [(len(a), len(b)) for a, b in groups[row.doc_id]]
    sizes = [len(side.tokens) for side in vocabularies]
    counts = token_alignment.count_linked_pairs(aligned, sizes[1])
    assert {(r.a, r.b): r.documents for r in counts.collect()} == dict(documents)
    got = token_alignment.describe_alignment(aligned, counts, *sizes).collect()
    assert len(got) == len(texts)
    for row in got:
        own, links = groups[row.doc_id], linked[row.doc_id]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if own else "")
        assert (row.n_a, row.n_b) == tuple(sum(len(g[k]) for g in own) for k in (0, 1))
        assert (row.n_groups, row.n_links) == (len(own), sum(links.values()))
        assert row.count_sum == sum(n * documents[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]])


def test_large_groups_are_reduced_to_their_different_tokens(spark):
    sides = [5] * 300 + [6], [7] * 200 + [8], [300, 1], [200, 1]
    rows = [(1, 502, token_alignment.pack_groups(*map(np.array, sides)))]
    aligned = spark.createDataFrame(rows, "doc_id long, " + token_alignment.ALIGNED)
    counts = token_alignment.count_linked_pairs(aligned, 10)
    assert sorted(map(tuple, counts.collect())) == [(5, 7, 1), (6, 8, 1)]
    described = token_alignment.describe_alignment(aligned, counts, 10, 10).first()
    assert (described.n_best, described.count_sum) == (60_001, 60_001)


def test_an_empty_table_gives_an_empty_table(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_texts(docs, *vocabularies)
    counts = token_alignment.count_linked_pairs(aligned, 10)
    assert token_alignment.describe_alignment(aligned, counts, 10, 10).count() == counts.count() == 0


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 70))
def test_common_ends_are_all_common_values(first, second, last):
    a, b = (np.array([*sorted(ends), last]) for ends in (first, second))
    at_a, at_b = token_alignment.common_ends(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
