"""Tokenizers, word counts and byte decoding on small hand-made inputs."""

from __future__ import annotations

import os
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kith.functions.tokens import tokens

LINES = "dataset string, line_no bigint, line string"
FILES = "url string, fetched_at timestamp, content binary"

# The text "the cat  The\r\n\r\ncat\tdog cat,\r\nthe\xa0end \r\n" as one line per row, the way a
# line reader that keeps CR would hold it.
SAMPLE = ["the cat  The\r", "\r", "cat\tdog cat,\r", "the\xa0end \r"]

EXPECTED = {
    "space": {"": 7, "The": 1, "cat": 1, "cat\tdog": 1, "cat,": 1, "the": 1, "the\xa0end": 1},
    "space_lf": {"": 1, "\r": 2, "The\r": 1, "cat": 1, "cat\tdog": 1, "cat,\r": 1, "the": 1, "the\xa0end": 1},
    "ascii_ws": {"The": 1, "cat": 2, "cat,": 1, "dog": 1, "the": 1, "the\xa0end": 1},
    "unicode_ws": {"The": 1, "cat": 2, "cat,": 1, "dog": 1, "end": 1, "the": 2},
}


def sample(spark, lines=SAMPLE, dataset="d"):
    return spark.createDataFrame([(dataset, i + 1, s) for i, s in enumerate(lines)], LINES)


def counts(df):
    return {r.word: r.n for r in df.collect()}


def file_rows(spark, contents):
    import datetime as dt

    base = dt.datetime(2024, 9, 1)
    return spark.createDataFrame(
        [(f"https://h/x/{name}", base + dt.timedelta(days=i), data) for i, (name, data) in enumerate(contents)],
        FILES,
    )


# Characters around every separator the four modes treat differently.
ALPHABET = "ab \u00e9\t\r\n\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2000\u200a\u200b\u2028\u202f\u205f\u3000\ufffd"

PYTHON_MODES = {
    "space": lambda s: re.split(r"\r\n|[ \r\n]", s),
    "space_lf": lambda s: re.split(r"[ \n]", s),
    "ascii_ws": lambda s: re.findall(r"[^ \t\n\r\f]+", s),
    "unicode_ws": str.split,
}


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=12))
def test_tokenizers_match_python(spark, lines):
    df = sample(spark, lines)
    columns = [tokens(F.col("line"), m).alias(m) for m in PYTHON_MODES]
    rows = df.select("line_no", *columns).orderBy("line_no").collect()
    for line, row in zip(lines, rows):
        for mode, split in PYTHON_MODES.items():
            assert list(row[mode]) == split(line), (mode, line)
