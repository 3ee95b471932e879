"""Operators on single texts, against plain Python or an exact round trip."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from kith.llm import byte_bpe, language_id, license_scan, quality_model, quality_rules, warc

SCHEMA = "doc_id long, text string, score string, N_WORDS int"

#: Made up for the tests: odd white space, marks, repeats, other scripts and long runs.
TEXTS = [
    None, "", " ", "\n\n", "a", "1234", "don't we'll  stop\t\tnow\r\n", "a a a a b b b", "x y z x y z\nx y z\n\nx y z",
    "\x1c\x1d a\x85b c　", "naïve café ½ ² ١٢٣ 漢字 😀", "z" * 5000, "ab " * 4000, " " * 700 + "x", "***$$$ ### <|endoftext|>",
    "The quick brown fox. " * 30, "one two three four five six seven eight nine ten " * 8,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "old", 7) for i, t in enumerate(TEXTS)] + [(3, "x y z", None, None), (None, "x y z", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_bpe_matches_the_reference_encoder_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert len(got) == docs.count()
    for row in got:
        assert row.token_ids == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def counts_of(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_counts_match_plain_python(docs):
    got = quality_rules.apply_rules(quality_rules.measure_texts(docs))
    assert [c.lower() for c in got.columns].count("n_words") == 1
    for r in got.collect():
        counts = counts_of(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (r.base_failed and r.kept)


def test_compression_rejects_repeats_and_noise(spark):
    noise = base64.b85encode(hashlib.shake_256(b"noise").digest(20_000)).decode()
    prose = " ".join(hashlib.md5(str(i % 997).encode()).hexdigest()[: 2 + i * i % 7] for i in range(4000))
    rows = [(0, "same line again\n" * 900), (1, noise), (2, prose)]
    measured = quality_rules.measure_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.compression_ok for r in measured.collect()} == {0: False, 1: False, 2: True}


def test_random_words_of_every_length_are_rejected(spark):
    # Made-up noise: random letters and digits, cut into words.
    digits = base64.b64encode(hashlib.shake_256(b"words").digest(60_000)).decode()
    noise = " ".join(digits[i : i + 5] for i in range(0, len(digits), 5))
    rows = [(n, noise[:n]) for n in (300, 399, 500, 599, 800, 1023, 2000, 4095, 8000, 30_000, 70_000)]
    measured = quality_rules.measure_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in measured.collect() if r.compression_ok] == []


def test_texts_that_are_half_junk_are_rejected(spark):
    # Made-up texts: prose-like words, then one phrase over and over, or random letters.
    prose = " ".join(hashlib.md5(str(i % 997).encode()).hexdigest()[: 2 + i * i % 7] for i in range(6000))
    phrase, noise = "buy it now " * 3000, base64.b64encode(hashlib.shake_256(b"half").digest(20_000)).decode()
    rows = [
        (0, prose[:4096] + phrase[:4095]), (1, prose[:12_288] + phrase[:12_288]), (2, prose[:12_288] + noise[:12_288]),
        (3, prose[:8191]), (4, prose[:24_576]),
    ]
    measured = quality_rules.measure_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in measured.collect() if r.compression_ok} == {3, 4}


def test_quality_model_separates_held_out_texts(spark):
    # Made-up documents: poor ones carry marks or repeat a word.
    word = lambda i: hashlib.md5(str(i).encode()).hexdigest()[:5]
    good = [" ".join(word(i * 50 + k) for k in range(50)) for i in range(120)]
    poor = [" ".join(word(i * 50 + k) + "***" for k in range(50)) if i % 2 else f"{word(i)} " * 50 for i in range(120)]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + poor)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_model.train_quality_model(table, table.where("doc_id % 3 != 1"))
    held = quality_model.score_quality(table, weights).where("doc_id % 3 = 1").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_quality_model_without_labels(spark, docs):
    weights = quality_model.train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality_model.score_quality(docs, weights).collect()} == {0.5}


def test_language_of_held_out_texts(spark):
    english = "the house and the garden were full of people who waited for the rain "
    german = "das haus und der garten waren voller leute die auf den regen gewartet haben "
    rows = [(i, (english if i % 2 else german)[i % 11 :], "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 20"))
    odd = spark.createDataFrame([(90, None, "en"), (91, "12 34 !?", "en"), (92, "", None)], docs.schema)
    got = {r.doc_id: r for r in language_id.identify_language(docs.unionByName(odd), model).collect()}
    assert all(got[i].lang_pred == got[i].lang for i in range(20, 40))
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3
    nothing = language_id.train_language_model(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}


def test_models_learn_once_from_a_repeated_row(spark):
    rows = [(i, f"{'good words' if i % 2 else 'bad bad'} {i}", "x" if i % 3 else "y") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    repeated = docs.unionByName(docs.where("doc_id < 5")).unionByName(docs.where("doc_id = 3"))
    once, again = (language_id.train_language_model(d, texts=4) for d in (docs, repeated))
    assert once.languages == ["x", "y"] and (once.costs == again.costs).all()
    assert (quality_model.train_quality_model(docs, labels) == quality_model.train_quality_model(repeated, labels)).all()


def test_code_length_is_that_of_the_context_tree(spark):
    import numpy as np
    import pyarrow as pa

    docs = spark.createDataFrame([(1, "abab", "x")], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    # "a" begins a text: seen once after three line starts, with one escape.
    assert np.isclose(language_id.code_lengths(pa.array(["a"]), model)[0, 0], 1.0)
    # "q" was never seen: an escape from each context (1/2, 1/2, 1/2), from no context (2/6), then 1/256.
    assert np.isclose(language_id.code_lengths(pa.array(["q"]), model)[0, 0], 3 + np.log2(3) + 8)


def test_licenses_are_found_and_nothing_else(spark):
    filler = " ".join(f"w{i}" for i in range(300))
    notice = {name: text for name, _, text in license_scan.NOTICES if name in ("GPL-3.0", "BSD-3-Clause") and len(text) < 150}
    bsd = notice["BSD-3-Clause"]
    rows = [
        (1, f"{filler} Released under the MIT License. {filler}"), (2, f"{filler}\n{bsd.upper()}\n{filler}"), (3, filler),
        (4, "released under the"), (5, None), (6, ""), (7, notice["GPL-3.0"]),
        (8, f"{filler} {bsd.replace('forms', 'shapes')} {filler}"), (1, "Released, under the: MIT license"),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.notices(spark))
    got = sorted((r.doc_id, r.license) for r in found.collect())
    words = len(re.findall(r"[a-z0-9]+", bsd.lower()))
    near = [(8, "BSD-3-Clause")] if (words - 9) / (words - 4) >= 0.8 else []
    assert got == [(1, "MIT"), (2, "BSD-3-Clause"), (7, "GPL-3.0"), *near]


def test_license_headers_match_containment_by_brute_force(spark):
    """Every wording, whole and with small edits, in lines of comment; against shingle sets in plain Python."""
    words = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    shingles = lambda text: [tuple(words(text)[i : i + 5]) for i in range(len(words(text)) - 4)]
    filler = " ".join(f"w{i}" for i in range(60))
    rows = []
    for _, _, text in license_scan.NOTICES:
        lines = "\n # ".join(text.split(" "))
        rows += [f"{filler}\n # {lines}\n{filler}", f"{filler} {text.replace('the', 'this', 1)} {filler}", f"{text} x {filler}"]
    got = defaultdict(set)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in license_scan.scan_licenses(docs, license_scan.notices(spark)).collect():
        got[r.doc_id].add(r.license)
    for n, text in enumerate(rows):
        best = defaultdict(dict)
        for name, family, notice in license_scan.NOTICES:
            wanted = set(shingles(notice))
            share = len(wanted & set(shingles(text))) / len(wanted)
            best[family][name] = max(share, best[family].get(name, 0))
        expected = {
            name for own in best.values() for name, share in own.items() if share >= 0.8 and share == max(own.values())
        }
        assert got[n] == expected, text
        assert n % 3 or license_scan.NOTICES[n // 3][0] in expected


def test_archives_of_version_1_1_are_read(spark, scratch_dir):
    """A made-up record as other writers make them."""
    with open(os.path.join(scratch_dir, "a.warc"), "wb") as file:
        file.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 10\r\n\r\nWARC/1.0\r\n\r\n\r\n")
    got = warc.read_warc(spark, scratch_dir).collect()
    assert [(r.header, bytes(r.payload)) for r in got] == [("WARC-Type: response\r\nContent-Length: 10", b"WARC/1.0\r\n")]


@pytest.mark.parametrize(("compression", "split"), [("gzip", "128m"), ("none", "128m"), ("none", "1k"), ("none", "300")])
def test_warc_round_trip(spark, scratch_dir, monkeypatch, compression, split):
    if split == "1k":
        monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", 0)
    # Made-up pages; some hold whole records in their text.
    fake = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\n"
    rows = [
        (1, "u", "a"), (2, "u\r\nX: y", "a"), (3, None, None), (4, "v", ""), (5, "v", fake * 60), (6, "v", fake),
        (7, "é", "é" * 1000), (9, "z", "WARC/1.0\r\n"), (None, "q", "a"), (10, "z", fake * 60), (10, "z", fake * 60),
    ]
    path = os.path.join(scratch_dir, "archive")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path, compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = warc.describe_pages(warc.read_warc(spark, path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        last = max(p for p, _, h in rows if (h or "") == (html or "") and p is not None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, *(("response", None) if page == last else ("revisit", last))))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.where("false")
    weights = quality_model.train_quality_model(none, none.withColumn("quality", F.lit(1)))
    assert quality_model.score_quality(none, weights).count() == 0
    assert quality_rules.measure_texts(none).count() == 0
    assert license_scan.scan_licenses(none, license_scan.notices(spark)).count() == 0
    path = os.path.join(scratch_dir, "none")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_warc(spark, path).count() == 0
