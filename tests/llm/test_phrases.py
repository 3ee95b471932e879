"""Phrase mining against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kith.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def made_up_texts() -> list[tuple]:
    """Sentences of few words, some of which mostly stand together; odd white space and marks."""
    chance = random.Random(7)
    fixed = ["New  York", "in\tthe end", "São Paulo city hall", "a a a a"]
    rows = [(0, None, "en", "x", 1), (1, "", None, "x", 1), (2, " \t.;\n", "en", "x", 1), (3, "rare words only", "xx", "x", 1)]
    for i in range(4, 160):
        words = [chance.choice([*fixed, "the", "end", "of", "Hall", "ß\x1cz"]) for _ in range(40)]
        text = "".join(w + chance.choice([" ", " ", " ", "  ", ". ", ",", "\n"]) for w in words)
        rows.append((i % 150, text, chance.choice(["en", "en", "de", None]), "x", 1))
    return rows


def plain_phrases(rows: list[tuple], most: int, least: int) -> list[tuple]:
    found, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in found.items() if a >= least}
    results = {}
    for (lang, *words), a in frequent.items():
        if len(words) < 2:
            continue
        parts = [(frequent[lang, *words[:k]], frequent[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, cut = min((2_000_000 * a // sum(p), k, p) for k, p in enumerate(parts))
        text = " ".join(words)
        if not any(
            other[0] == lang and len(other) > len(words) + 1 and f" {text} " in f" {' '.join(other[1:])} " and 100 * b >= 80 * a
            for other, b in frequent.items()
        ):
            results.setdefault(lang, []).append((-score, -a, text.encode(), text, a, *cut, total[lang], score))
    return [(lang, rank, *r[3:]) for lang, own in results.items() for rank, r in enumerate(sorted(own)[:most], 1)]


@pytest.mark.parametrize("bits", [64, 5])
def test_collocations_match_plain_python(spark, bits):
    """With fingerprints of 5 bits nearly all phrases collide and are told apart by their words."""
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = phrases.mine_collocations(docs, most=60, bits=bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = sorted(plain_phrases(rows, 60, 30))
    assert {r[0] for r in expected} == {"en", "de", "und"}
    assert sorted(map(tuple, got.collect())) == expected


def test_tables_without_phrases_give_no_rows(spark):
    assert phrases.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.mine_collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0
