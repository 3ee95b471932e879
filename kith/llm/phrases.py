"""Phrases whose words stand together far more often than their parts do.

Phrases are counted by fingerprint. Prefix sums of a polynomial over the hashes of a text's words give
the fingerprint of every n-gram at once (Rabin-Karp). The shuffle adds up fingerprints, each with the
hash of one document that holds the phrase; only phrases that are frequent enough are then spelled
out, from those documents. A second, independent hash goes along: where one fingerprint comes with
two different ones, the phrases that collide are counted again by their words.

An n-gram can only be frequent if both of its parts of n - 1 words are. Lengths are therefore counted
one after the other, and n-grams with a rare part are left out by a bitmap of the frequent ones. The
bitmap has a fixed size and no false negatives, so the counts are exact however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kith.llm.blocks import broadcast_if_small
from kith.llm.columns import slices, text_buffers
from kith.llm.words import find_words, hash_words, mix
from kith.session import write_scratch

#: Byte classes: white space and breaks (class 0) separate words, and no phrase crosses a break.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORDS = np.where(BREAKS, 0, 1).astype(np.uint8)
WORDS[[0x20, 0x09]] = 0

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

#: Bits of the map of frequent fingerprints (16 MB), in blocks as Spark's bitmap functions build them.
MAP_BITS = 1 << 27
_BLOCK_BITS = 1 << 15


class Ngrams:
    """All n-grams of several texts for a fixed n: where they begin, and two hashes of each."""

    def __init__(self, texts: pa.Array, salts: np.ndarray, bits: int):
        self.data, offsets = text_buffers(texts)
        self.words = find_words(self.data, offsets, WORDS)
        self._hashes = hash_words(self.data, self.words, fold_case=True)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.words.bounds))
        # Both numbers never fall, so their sum is equal only within one piece of one text.
        self._piece = np.cumsum(BREAKS[self.data])[self.words.starts] + self.text if len(self.text) else self.text
        self._salt = salts[self.text]
        self._shift = np.uint64(64 - bits)

    def starts(self, n: int) -> np.ndarray:
        """The index of the first word of every n-gram that lies within one piece."""
        first = np.arange(max(len(self._piece) - n + 1, 0))
        return first[self._piece[first] == self._piece[first + n - 1]]

    def hashes(self, n: int, which: int) -> np.ndarray:
        """One of two independent fingerprints of the n words from every word on; the language counts too."""
        codes = mix(self._hashes + np.uint64(which))
        powers = np.full(len(codes) + 1, _BASES[which], np.uint64)
        powers[0] = 1
        back = np.full(len(codes) + 1, pow(_BASES[which], -1, 1 << 64), np.uint64)
        back[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(powers)[:-1])])
        windows = max(len(codes) - n + 1, 0)
        found = (sums[n:] - sums[: len(sums) - n]) * np.cumprod(back)[:windows] if windows else codes[:0]
        found = mix(found + self._salt[:windows] + np.uint64(n))
        return found >> self._shift if which == 0 else found

    def spell(self, start: int, n: int) -> str:
        """The n words from word ``start`` on in lower case (A-Z alone), with one space between them."""
        ranges = zip(self.words.starts[start : start + n], self.words.ends[start : start + n], strict=True)
        return b" ".join(self.data[i:j].tobytes() for i, j in ranges).lower().decode()


def _source(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Language and text without nulls, the hash of the language, and that of both as the document's name."""
    rows = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    return rows.select("lang", "text", F.xxhash64("lang").alias("salt"), F.xxhash64("lang", "text").alias("document"))


def _read(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, Ngrams]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, Ngrams(part.column("text"), part.column("salt").to_numpy().view(np.uint64), bits)


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A map with a set bit for every fingerprint in ``frequent``; its size does not depend on their number."""
    place = F.pmod("fingerprint", F.lit(MAP_BITS)) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros((MAP_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for row in blocks.collect():  # at most 4,096 rows of 4 KB
        found[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _count(source: DataFrame, n: int, least: int, shorter: DataFrame | None, bits: int) -> DataFrame:
    """Fingerprints of the n-grams that occur ``least`` times or more, each with a document that holds it.

    ``collides`` marks a fingerprint that stands for several phrases. For single words there is also
    a phrase without words (length 0) per language, which counts all words.
    """
    kept = None if shorter is None else source.sparkSession.sparkContext.broadcast(_bitmap(shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ngrams in _read(batches, bits):
            documents = part.column("document").to_numpy()
            for length in (n,) if n > 1 else (0, 1):
                starts = ngrams.starts(max(length, 1))
                if kept is not None:
                    place = (ngrams.hashes(n - 1, 0) & np.uint64(MAP_BITS - 1)).astype(np.int64)
                    frequent = (kept.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                    starts = starts[frequent[starts] & frequent[starts + 1]]
                if length:
                    prints, checks = (ngrams.hashes(n, which)[starts] for which in (0, 1))
                else:
                    prints, checks = (mix(ngrams._salt + np.uint64(which)) for which in (0, 1))
                order = np.lexsort((checks, prints))
                prints, checks = prints[order], checks[order]
                new = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])])[: len(prints)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(new), length, np.int8)),
                        pa.array(prints[new].view(np.int64)),
                        pa.array(checks[new].view(np.int64)),
                        pa.array(np.diff(new, append=len(prints))),
                        pa.array(documents[ngrams.text[starts[order[new]]]]),
                    ],
                    names=["words", "fingerprint", "check", "n", "document"],
                )

    found = source.mapInArrow(run, "words byte, fingerprint long, check long, n long, document long")
    return found.groupBy("words", "fingerprint").agg(
        F.sum("n").alias("n"), F.min("document").alias("document"), (F.min("check") != F.max("check")).alias("collides")
    ).where(F.col("n") >= least)


def _spell(source: DataFrame, frequent: DataFrame, bits: int) -> DataFrame:
    """Language, words and number of the phrases that ``frequent`` lists without a collision.

    Each fingerprint names the document with the least hash among those that hold it. So few
    documents, found again by their hash, spell nearly all phrases.
    """
    wanted = frequent.groupBy("document").agg(F.collect_list(F.struct("words", "fingerprint")).alias("wanted"))
    wanted = write_scratch(wanted, "phrases")
    names = wanted.select("document")
    chosen = source.join(broadcast_if_small(names, names.count()), "document", "left_semi").dropDuplicates(["document"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ngrams in _read(batches, bits):
            languages = part.column("lang").to_pylist()
            wanted = part.column("wanted").flatten()
            lengths, prints = (wanted.field(k).to_numpy() for k in (0, 1))
            rows = []
            for n in np.unique(lengths[lengths > 0]).tolist():
                starts = ngrams.starts(n)
                found, first = np.unique(ngrams.hashes(n, 0)[starts].view(np.int64), return_index=True)
                for i in np.flatnonzero(np.isin(found, prints[lengths == n])):
                    start = int(starts[first[i]])
                    rows.append((n, int(found[i]), languages[ngrams.text[start]], ngrams.spell(start, n)))
            totals = mix(part.column("salt").to_numpy().view(np.uint64)).view(np.int64)
            for i in np.flatnonzero(np.isin(totals, prints[lengths == 0])):
                rows.append((0, int(totals[i]), languages[i], ""))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            types = (pa.int8(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["words", "fingerprint", "lang", "phrase"],
            )

    spelled = chosen.join(wanted, "document").mapInArrow(run, "words byte, fingerprint long, lang string, phrase string")
    spelled = spelled.dropDuplicates(["words", "fingerprint"])
    return frequent.join(spelled, ["words", "fingerprint"]).select("lang", "words", "phrase", "n")


def _count_by_words(source: DataFrame, colliding: DataFrame, least: int, bits: int) -> DataFrame:
    """As ``_spell``, for phrases that share a fingerprint: every occurrence is read and compared.

    Two of ``N`` different phrases share one of 64 bits with a chance of N * N / 2 ** 65, so there are
    hardly any even in a corpus of 10 ** 11 different phrases.
    """
    rows = colliding.select("words", "fingerprint").toArrow()
    lengths, prints = (rows.column(k).to_numpy() for k in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ngrams in _read(batches, bits):
            languages = part.column("lang").to_pylist()
            for n in np.unique(lengths).tolist():
                starts = ngrams.starts(n)
                starts = starts[np.isin(ngrams.hashes(n, 0)[starts].view(np.int64), prints[lengths == n])].tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([languages[ngrams.text[i]] for i in starts], pa.string()),
                        pa.array([n] * len(starts), pa.int8()),
                        pa.array([ngrams.spell(i, n) for i in starts], pa.string()),
                    ],
                    names=["lang", "words", "phrase"],
                )

    found = source.mapInArrow(run, "lang string, words byte, phrase string")
    return found.groupBy("lang", "words", "phrase").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def frequent_phrases(
    docs: DataFrame, least: int = 30, longest: int = 4, text: str = "text", lang: str = "lang", bits: int = 64
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in its language.

    Returns ``lang``, ``words`` (their number), ``phrase`` and ``n``. A phrase without words gives the
    number of all words of a language. Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces
    into words at spaces and tabs; A-Z are lower-cased. Overlapping occurrences and repeated rows all
    count. A null language is ``und``, a null text empty. ``bits`` narrows the fingerprints.
    """
    source = _source(docs, text, lang)
    levels: list[DataFrame] = []
    for n in range(1, longest + 1):
        shorter = levels[-1].where(F.col("words") == n - 1) if levels else None
        levels.append(write_scratch(_count(source, n, least, shorter, bits), "ngrams"))
    frequent = reduce(DataFrame.unionByName, levels)
    colliding = frequent.where("collides")
    found = _spell(source, frequent.where("not collides"), bits)
    if colliding.isEmpty():
        return found
    return found.unionByName(_count_by_words(source, colliding, least, bits))


def mine_collocations(docs: DataFrame, most: int = 2000, least: int = 30, **options) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs. It may be cut behind any word; ``l`` and ``r`` are the numbers of
    both parts, and the cut with the lowest ``score``, floor(2,000,000 * a / (l + r)), counts, of equal ones
    the first. ``n`` is the number of words in the language. A phrase is left out if a longer one that holds it
    occurs at least 80 % as often. Equal scores are ordered by ``a``, then by the phrase's bytes.
    ``options`` are those of ``frequent_phrases``. An empty table gives an empty table.
    """
    phrases = write_scratch(frequent_phrases(docs, least, **options), "frequent-phrases")
    words = F.split("phrase", " ")
    several = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inner = several.where("words > 2").select("lang", "phrase", "words", "a", size)
    inner = inner.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    inner = inner.select("lang", F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr("cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * 80")
    kept = several.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    cuts = kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"),
    )
    parts = phrases.where("words > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best))
    totals = phrases.where("words = 0").select("lang", F.col("n"))  # a row per language
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
