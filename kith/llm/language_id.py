"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts of up to three bytes with the counts of the bytes that
follow them. A byte costs -log2 of its probability in the longest known context; where it was never
seen, an escape probability leads on to the shorter context, down to a uniform distribution over all
bytes. The statistics are frozen after training, so the costs are tabulated once, and a text's exact
code length under every language is a sum of table look-ups. The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.llm.blocks import broadcast_if_small
from kith.llm.columns import append_columns, slices, text_buffers
from kith.session import checkpoint_root

#: Texts per language that training uses at most, chosen by a hash of their id.
TRAINING_TEXTS = 400

#: Parts that a language's ids are dealt over before the sample is chosen among all of them.
SAMPLE_PARTS = 256

UNDETERMINED = "und"

#: How far a text's bits per byte may exceed those of nearly all left-out texts of its language.
TOLERANCE = 1.4

#: Bits that a text may take beyond its language's limit, whatever its length: a key of 64 digits.
SPARE_BITS = 512

#: Limit of a language without left-out texts. Under a model of three texts, unseen texts of a
#: language take up to 5.7 bits per byte, and random letters 7.7 or more.
FEW_TEXTS_BITS = 6.0

#: What stands before the first byte of a text.
_START = ord("\n")

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_letter = regex.compile(r"\p{L}").search


class Model(NamedTuple):
    """Tabulated costs. ``nodes`` maps three context symbols to a context of the trees."""

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    costs: np.ndarray


def _histories(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The bytes one, two and three places before each byte, within its text."""
    out = []
    for back in (1, 2, 3):
        before = np.full(len(data), _START, np.uint8)
        before[back:] = data[:-back]
        for k in range(back):
            first = offsets[:-1] + k
            before[first[first < len(data)]] = _START
        out.append(before)
    return out


def _tree_costs(grams: np.ndarray, counts: np.ndarray, size: int, known: list[np.ndarray]) -> np.ndarray:
    """Cost in bits of every symbol after every known context of one language.

    ``grams`` are four symbols as digits of base ``size``; ``known`` are the contexts of one, two
    and three symbols that any language has. Rows come in the order: no context, then ``known``.
    """
    shorter = np.full((1, size), 1 / 256)
    rows = []
    for length in range(4):
        contexts = np.zeros(1, np.int64) if length == 0 else known[length - 1]
        context = grams // size % size**length
        at = np.searchsorted(contexts, context)
        seen = np.bincount(at * size + grams % size, counts, len(contexts) * size).reshape(-1, size)
        total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        if length > 1:
            parent = np.searchsorted(known[length - 2], contexts % size ** (length - 1))
        else:
            parent = np.zeros(len(contexts), np.int64)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        chances = np.where(seen > 0, seen / np.maximum(total + distinct, 1), escape * shorter[parent])
        rows.append(chances)
        shorter = chances
    return -np.log2(np.concatenate(rows)).astype(np.float32)


def _build(found: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Tabulate the trees of all languages from their counted four-byte strings."""
    languages = sorted(found)
    raw = np.unique(np.concatenate([grams for grams, _ in found.values()] or [np.empty(0, np.uint32)]))
    used = np.unique(np.append(raw[:, None] >> np.arange(0, 32, 8, dtype=np.uint32) & 255, _START))
    size = len(used) + 1
    symbols = np.full(256, size - 1, np.int64)
    symbols[used] = np.arange(len(used))

    def digits(grams: np.ndarray) -> np.ndarray:
        value = np.zeros(len(grams), np.int64)
        for shift in (24, 16, 8, 0):
            value = value * size + symbols[grams >> np.uint32(shift) & np.uint32(255)]
        return value

    contexts = digits(raw) // size
    known = [np.unique(contexts % size**length) for length in (1, 2, 3)]
    nodes = np.zeros(1, np.int32)
    first = 1
    for length, own in enumerate(known, 1):
        nodes = np.tile(nodes, size)
        nodes[own] = first + np.arange(len(own), dtype=np.int32)
        first += len(own)
    costs = [_tree_costs(digits(grams), counts, size, known).ravel() for grams, counts in map(found.get, languages)]
    table = np.stack(costs, axis=1) if costs else np.zeros((first * size, 0), np.float32)
    return Model(languages, symbols, nodes, table)


def _sample(docs: DataFrame, text: str, lang: str, key: str, texts: int) -> DataFrame:
    """At most ``texts`` rows of every language: ``_key``, ``_lang`` and ``_text``, none of them null.

    Of rows that share key and language the least text is taken. Only keys are shuffled to choose
    the sample, never all texts.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("_key"), F.col(lang).alias("_lang"), F.col(text).cast("string").alias("_text"))
    rows = rows.where("_key is not null and _lang is not null and _text is not null")
    chosen = rows.select("_key", "_lang").distinct()
    chosen = chosen.withColumn("_part", F.pmod(F.xxhash64("_key"), F.lit(SAMPLE_PARTS)))
    for group in (["_lang", "_part"], ["_lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("_key"), "_key"))
        chosen = chosen.withColumn("_rank", rank).where(F.col("_rank") <= texts)
    chosen = chosen.select("_key", "_lang").checkpoint()
    sample = rows.join(broadcast_if_small(chosen, chosen.count()), ["_key", "_lang"])
    return sample.groupBy("_key", "_lang").agg(F.min("_text").alias("_text"))


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", texts: int = TRAINING_TEXTS
) -> Model:
    """Learn from at most ``texts`` texts of every language in ``lang``.

    Rows with a null text, language or key teach nothing, and of rows that share key and language
    only the least text does. Tasks count four-byte strings; the driver gets those counts, whose
    number the sample bounds.
    """
    sample = _sample(docs, text, lang, key, texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                data, offsets = text_buffers(part.column("_text"))
                one, two, three = (h.astype(np.uint32) for h in _histories(data, offsets))
                grams = three << 24 | two << 16 | one << 8 | data
                names = np.array(part.column("_lang").to_pylist(), object)
                owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                for name in sorted(set(names)):
                    own, counts = np.unique(grams[(names == name)[owner]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([own.tobytes()]), pa.array([counts.astype(np.int64).tobytes()])],
                        names=["lang", "grams", "counts"],
                    )

    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for row in sample.mapInArrow(count, "lang string, grams binary, counts binary").collect():
        pair = np.frombuffer(row.grams, np.uint32), np.frombuffer(row.counts, np.int64)
        found.setdefault(row.lang, []).append(pair)
    summed = {}
    for name, parts in found.items():
        grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        summed[name] = grams, np.bincount(at, np.concatenate([c for _, c in parts]), len(grams))
    return _build(summed)


def code_lengths(texts: pa.Array, model: Model) -> np.ndarray:
    """Bits that each whole text takes under each language: one row per text."""
    data, offsets = text_buffers(texts)
    size = int(model.symbols.max()) + 1
    symbol = model.symbols[data]
    one, two, three = (model.symbols[h] for h in _histories(data, offsets))
    costs = model.costs[model.nodes[(three * size + two) * size + one] * size + symbol]
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled) and model.languages:
        out[filled] = np.add.reduceat(costs, offsets[:-1][filled], axis=0, dtype=np.float64)
    return out


def identify_language(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``bits_per_byte`` of every whole text.

    ``score`` is the probability of the predicted language, with equal priors, if each ten bytes
    counted as one independent observation. Null texts and texts without a letter are ``und`` with
    score 0; ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        model = shared.value
        data, offsets = text_buffers(texts)
        letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]
        known = np.diff(letters) > 0
        for i in np.flatnonzero(~known & (np.diff(offsets) > 0)):
            known[i] = _letter(texts[int(i)].as_py()) is not None
        if not model.languages:
            known[:] = False
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))]
        bits = code_lengths(texts, model)
        best = bits.argmin(1)
        least = bits[np.arange(len(bits)), best]
        chance = 1 / np.exp2(np.maximum((least[:, None] - bits) / 10, -1000)).sum(1)
        names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return [names, np.where(known, chance, 0.0), least / np.maximum(np.diff(offsets), 1)]

    return append_columns(docs, "lang_pred string, score double, bits_per_byte double", compute, text, keep)


def learn_limits(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", texts: int = TRAINING_TEXTS
) -> dict[str, float]:
    """The most bits per byte that texts of each language in ``lang`` take, for ``in_known_language``.

    A model of one half of the texts measures at most ``texts`` of the other half per language, each
    under its own language. Equal texts fall into the same half. The limit is ``TOLERANCE`` times the
    99th percentile, where each text counts by its bytes, so that a short odd one moves it little.
    Languages with texts in one half only have none.
    """
    half = F.pmod(F.xxhash64(F.col(text).cast("string")), F.lit(2))
    model = train_language_model(docs.where(half == 0), text, lang, key, texts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    left_out = _sample(docs.where(half == 1), text, lang, key, texts).where("_text != ''")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = {name: i for i, name in enumerate(shared.value.languages)}
        for batch in batches:
            for part in slices(batch, "_text"):
                names = part.column("_lang").to_pylist()
                known = [i for i, name in enumerate(names) if name in column]
                own = [column[names[i]] for i in known]
                _, offsets = text_buffers(part.column("_text"))
                size = np.diff(offsets)[known]
                bits = code_lengths(part.column("_text"), shared.value)[known, own] / size
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in known], pa.string()), pa.array(bits), pa.array(size)],
                    names=["lang", "bits", "size"],
                )

    measured = left_out.select("_lang", "_text").mapInArrow(measure, "lang string, bits double, size long")
    found = measured.groupBy("lang").agg(F.percentile("bits", F.lit(0.99), F.col("size")).alias("bits")).collect()
    return {r.lang: TOLERANCE * r.bits for r in found}


def in_known_language(limits: dict[str, float], text: Column) -> Column:
    """Whether an identified text is in its ``lang_pred``, or only less unlike it than the others.

    Its ``bits_per_byte`` must keep to the limit of that language, apart from ``SPARE_BITS`` for the
    whole text: a few words with a number in them are too short to be judged.
    """
    limit = F.lit(FEW_TEXTS_BITS)
    for name, most in limits.items():
        limit = F.when(F.col("lang_pred") == name, most).otherwise(limit)
    size = F.octet_length(text.cast("string"))
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") * size <= limit * size + SPARE_BITS)
