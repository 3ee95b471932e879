"""Quality rules: counts of words, marks and repeats, and limits on how well a text compresses.

Repetitive text compresses far better than prose, and noise far worse. How far prose compresses
depends on its length, so the limits are given by length. They apply to the ratio of the whole
text, and to that of each chunk of fixed size, which finds a repetitive or noisy part of a long text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.columns import append_columns, text_buffers
from kith.llm.words import find_words, hash_ngrams, hash_words, mix


class Band(NamedTuple):
    """Ratios of raw to compressed bytes that a text of at least ``from_bytes`` bytes may have.

    ``lowest_wide`` is the lower limit for texts with more than ``WIDE`` of their bytes outside ASCII.
    """

    from_bytes: int
    lowest: float
    lowest_wide: float
    highest: float


#: Random words of letters and digits reach 1.20, 1.27, 1.33 and 1.40 at the upper ends of the bands
#: from 256 bytes on; prose in Latin letters has more at the lower ends. Chinese prose compresses no
#: better than such noise up to 2,048 bytes, so wide scripts have limits of their own.
BANDS = (
    Band(0, 0.0, 0.0, 6.0),
    Band(256, 1.2, 0.9, 5.0),
    Band(400, 1.28, 0.95, 5.0),
    Band(600, 1.36, 1.05, 5.0),
    Band(1024, 1.45, 1.15, 5.0),
    Band(4096, 1.5, 1.42, 6.0),
    Band(32768, 1.5, 1.5, 8.0),
)
WIDE = 0.05
CHUNK_BYTES = 4096

#: Share of a text's chunks that may lie outside the band of their size: none below 80 KB, and an odd table in a book.
BAD_CHUNKS = 0.05

LEVEL = 3
SYMBOLS = b"#*$%&|<>"

_RESULTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks int, n_bad_chunks int, compression_ok boolean"
)


def _repeated_lines(text: bytes) -> int:
    seen: set[bytes] = set()
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen.update(lines)
    return len(lines) - len(seen)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a three-word window found twice or more in that text."""
    windows, window_bounds = hash_ngrams(hashes, bounds, 3, whole=False)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(window_bounds))
    keys = mix(windows + text.astype(np.uint64))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    first = (np.arange(len(keys)) - window_bounds[text] + bounds[text])[again]
    covered = np.zeros(len(hashes) + 1, np.int64)
    for k in range(3):
        covered[first + k + 1] = 1
    return np.diff(np.cumsum(covered)[bounds])


def _band(size: int, bands: tuple[Band, ...]) -> Band:
    return max((b for b in bands if b.from_bytes <= size), default=Band(0, 0.0, 0.0, float("inf")))


def _within(raw: bytes, ratio: float, bands: tuple[Band, ...]) -> bool:
    band = _band(len(raw), bands)
    wide = np.count_nonzero(np.frombuffer(raw, np.uint8) >= 0x80) > WIDE * len(raw)
    return (band.lowest_wide if wide else band.lowest) <= ratio <= band.highest


def measure_texts(
    docs: DataFrame,
    bands: tuple[Band, ...] = BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    bad_chunks: float = BAD_CHUNKS,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Append the counts, compression ratios and the bands' verdict of every whole text.

    Words are runs of characters other than space and the controls from tab to carriage return.
    A text of at least ``chunk_bytes`` is measured in chunks of that size; what remains at its end is
    measured as the text's last ``chunk_bytes``. Null counts as empty; an empty text has zero counts, ratio 0 and passes the bands.
    """

    def compute(texts: pa.Array) -> list:
        data, offsets = text_buffers(texts)
        words = find_words(data, offsets)
        totals = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])
        spaces = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        symbols = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
        repeated = _repeated_words(hash_words(data, words), words.bounds)
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        raw = data.tobytes()
        lines, ratios, chunks, bad, passed = [], [], [], [], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            one = raw[start:end]
            lines.append(_repeated_lines(one))
            ratio = len(one) / len(compress(one)) if one else 0.0
            starts = list(range(0, len(one) - chunk_bytes + 1, chunk_bytes))
            if starts and len(one) % chunk_bytes:
                starts.append(len(one) - chunk_bytes)
            parts = [one[i : i + chunk_bytes] for i in starts]
            outside = sum(not _within(part, chunk_bytes / len(compress(part)), bands) for part in parts)
            ratios.append(ratio)
            chunks.append(len(parts))
            bad.append(outside)
            passed.append((not one or _within(one, ratio, bands)) and outside <= bad_chunks * len(parts))
        return [
            np.diff(words.bounds),
            totals(((data & 0xC0) != 0x80) & ~spaces),
            totals(symbols),
            np.array(lines, np.int64),
            repeated,
            np.array(ratios),
            np.array(chunks, np.int32),
            np.array(bad, np.int32),
            np.array(passed),
        ]

    return append_columns(docs, _RESULTS, compute, text, keep)


def apply_rules(measured: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Append ``base_failed`` (too short, or too many repeated words) and ``kept``."""
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("compression_ok"))
