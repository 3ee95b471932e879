"""Find and hash words and word n-grams of many texts at once with numpy.

Hashes are 64-bit. A word's hash depends on its bytes alone, so every task and every run gives the
same word the same hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LENGTH_SALT = np.uint64(0xD6E8FEB86659FD93)

#: Byte classes for ``find_words``: 0 separates, and a word is a run of one other class.
SPACE_SEPARATED = np.ones(256, np.uint8)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = 0

#: As above, but runs of ASCII punctuation are words of their own.
WORDS_AND_MARKS = SPACE_SEPARATED.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_POSITION_CODES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``count``; the usual sizes are kept."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, 1 << 20), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if count <= 1 << 22:
            _powers[base] = have
    return have[:count]


class Words(NamedTuple):
    """Words of several texts: byte ranges, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACE_SEPARATED) -> Words:
    """The words of every text; no word crosses from one text into the next."""
    kind = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    is_word = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][is_word], edges[1:][is_word]
    return Words(starts, ends, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: Words, fold_case: bool = False) -> np.ndarray:
    """A hash for each word; ``fold_case`` treats A-Z as a-z."""
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    codes *= _powers_of(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    found = sums[words.ends] - sums[words.starts]
    return mix(found * _powers_of(_INVERSE, len(data) + 1)[words.starts])


def hash_ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's n-word windows in order, and the index of each text's first one.

    A text with fewer than ``n`` words gives its whole sequence as one window if ``whole`` is set,
    else none. A text without words gives none.
    """
    counts = np.diff(bounds)
    windows = np.maximum(counts - n + 1, (counts > 0) if whole else 0)
    out_bounds = np.concatenate([[0], np.cumsum(windows)])
    made = np.zeros(out_bounds[-1], np.uint64)
    used = np.zeros(len(hashes) + 1, np.int8)  # a full window begins at every word but a text's last n - 1
    long = counts >= n
    np.add.at(used, bounds[:-1][long], 1)
    np.add.at(used, bounds[1:][long] - n + 1, -1)
    begins = np.cumsum(used[:-1], dtype=np.int8).astype(bool)
    if long.any():
        every = np.zeros(len(hashes) - n + 1, np.uint64)
        for k in range(n):
            every += hashes[k : k + len(every)] * _POSITION_CODES[k]
        full = every[begins[: len(every)]] + np.full(1, n, np.uint64) * _LENGTH_SALT
    else:
        full = made[:0]
    if whole and (short := np.flatnonzero((counts > 0) & ~long)).size:
        single = np.zeros(len(made), bool)
        single[out_bounds[short]] = True
        made[~single] = full
        sums = counts[short].astype(np.uint64) * _LENGTH_SALT
        for k in range(n - 1):
            inside = counts[short] > k
            sums[inside] += hashes[bounds[short[inside]] + k] * _POSITION_CODES[k]
        made[single] = sums
    else:
        made = full
    return mix(made), out_bounds
