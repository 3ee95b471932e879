"""Align the tokens that two tokenizers make of the same text, and count which tokens belong together.

Both tokenizations cover the same bytes, so each is described by the byte offsets where its tokens
end. Offsets where tokens of both end cut the text into groups. Most groups are one token against
one: there the two arrays of ends agree at a fixed index shift. Such a stretch is jumped over by
comparing slices of doubling length at the present shift. Where the ends differ, the few tokens up to
the next common end are walked through one by one, and the shift is updated.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kith.llm.byte_bpe import REMEMBERED, REMEMBERED_LENGTH, Encoder, sentencepiece_model
from kith.llm.columns import append_columns, even_slices
from kith.session import write_scratch

ALIGNED = "tokens long, alignment binary"
GROUPS = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"

#: Pairs of token ids whose counts are sent to every task at once: 16 bytes each.
PAIRS_AT_ONCE = 4_000_000

#: Ends that are compared at the start of a one-to-one stretch; from there on the number doubles.
FIRST_STEP = 8

#: A group with more links than this is first reduced to its different tokens.
GROUP_LINKS = 1 << 12


class TokenList(NamedTuple):
    """The bytes of every token id and, for the second tokenizer, its serialised model."""

    tokens: list[bytes]
    model: bytes


def byte_level_tokens(path: str) -> TokenList:
    """Tokens of a byte-level BPE vocabulary in a tokenizer JSON file.

    Such a file spells each byte as one character: printable Latin-1 characters stand for
    themselves, the other bytes in order for the characters from U+0100 on. The ids must follow the
    order of the merges, as the ranks of the encoder do.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    value = {chr(b): b for b in plain}
    value |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["id"] for t in content["added_tokens"]}
    ids = {n: word for word, n in content["model"]["vocab"].items() if n not in special}
    if sorted(ids) != list(range(len(ids))):
        raise ValueError(f"the token ids in {path} have gaps")
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in content["model"]["merges"]]
    if [ids[n] for n in range(256, len(ids))] != merged:
        raise ValueError(f"the token ids in {path} do not follow the merges")
    tokens = [bytes(value[c] for c in ids[n]) for n in range(len(ids))]
    return TokenList(tokens, sentencepiece_model(tokens))


def piece_tokens(path: str) -> TokenList:
    """Tokens of a sentencepiece model file: U+2581 stands for a space, a byte piece for its byte."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(n) for n in range(pieces.get_piece_size())]
    tokens = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(n) else name.replace("▁", " ").encode()
        for n, name in enumerate(names)
    ]
    return TokenList(tokens, model)


class PieceEncoder:
    """Encode texts with a sentencepiece model, which puts a space before each.

    When no piece holds a space behind another character, no merge crosses from a word into the
    spaces behind it. Words are then encoded one by one, and the ids of those seen lately remembered.
    """

    _words = re.compile(" +[^ ]*").findall

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self._pieces.id_to_piece, range(self._pieces.get_piece_size()))
        self._by_word = not any(re.search("[^▁]▁", name) for name in names)
        self._first = {" ": struct.pack("<i", self._pieces.piece_to_id("▁"))}
        self._known = dict(self._first)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the index where each text's ids begin."""
        cuts = [self._words(" " + t) if self._by_word else [" " + t] if t else [] for t in texts]
        known = self._known
        new = list(set().union(*cuts).difference(known))
        ids = self._pieces.encode([cut[1:] for cut in new], num_threads=1)
        known.update(zip(new, [struct.pack(f"<{len(x)}i", *x) for x in ids], strict=True))
        made = [b"".join(map(known.__getitem__, c)) if t else b"" for c, t in zip(cuts, texts, strict=True)]
        for cut in [cut for cut in new if len(cut) > REMEMBERED_LENGTH]:
            del known[cut]
        if len(known) > REMEMBERED:
            self._known = dict(self._first)
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in made], dtype=np.int64)])
        return np.frombuffer(b"".join(made), np.int32), offsets


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays with the same last value agree: the indices in each, in order."""
    raw_a, raw_b = a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes()
    list_a, list_b = a.tolist(), b.tolist()
    begins, shifts, stops = [], [], []
    i = j = 0
    while i < len(list_a):
        start, shift = i, j - i
        # Most stretches are short: their first ends are compared one by one. All ends before the last
        # value are smaller in both arrays, so neither index can leave its array before they agree there.
        while list_a[i] == list_b[i + shift]:
            i += 1
            if i - start == FIRST_STEP or i == len(list_a):
                break
        if i - start == FIRST_STEP:
            last, step = min(len(a), len(b) - shift), FIRST_STEP
            while i + step <= last and raw_a[8 * i : 8 * (i + step)] == raw_b[8 * (i + shift) : 8 * (i + shift + step)]:
                i += step
                step *= 2
            while step > 1:
                step //= 2
                if i + step <= last and raw_a[8 * i : 8 * (i + step)] == raw_b[8 * (i + shift) : 8 * (i + shift + step)]:
                    i += step
        if i > start:
            begins.append(start)
            shifts.append(shift)
            stops.append(i)
            if i == len(list_a):
                break
        j = i + shift
        at_a, at_b = list_a[i], list_b[j]
        while at_a != at_b:
            if at_a < at_b:
                i += 1
                at_a = list_a[i]
            else:
                j += 1
                at_b = list_b[j]
    first, length = np.array(begins, np.int64), np.array(stops, np.int64) - np.array(begins, np.int64)
    common = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - first, length)
    return common, common + np.repeat(np.array(shifts, np.int64), length)


def pack_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """The groups of one text as few bytes: a table of lists takes ten times the memory to read back."""
    values = np.concatenate([[len(a_ids), len(b_ids), len(a_sizes)], a_ids, b_ids, a_sizes, b_sizes]).astype("<i4")
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T)  # the high bytes are nearly all zero
    return zstandard.compress(planes, 1)


def unpack_groups(packed: bytes) -> list[np.ndarray]:
    """What ``pack_groups`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    values = np.ascontiguousarray(planes.T).view("<i4").ravel()
    return np.split(values[3:], np.cumsum([*values[:3]]))


def align_texts(
    docs: DataFrame, a: TokenList, b: TokenList, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Append both tokenizations of a space and the whole text, and the groups that they share.

    ``alignment`` holds them packed, for the functions below, and ``tokens`` is the number of tokens of
    both; ``list_groups`` makes lists of them. ``a`` comes from ``byte_level_tokens`` and ``b`` from
    ``piece_tokens``. Texts that are null or empty, or whose tokens spell other bytes than the text (one
    that holds U+2581, for example), have no tokens. ``keep`` names the columns carried on, by default all.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    encoders: list[Encoder | PieceEncoder] = []
    widths: list[np.ndarray] = []

    def compute(column: pa.Array) -> list:
        if not encoders:
            encoders.extend([Encoder(shared.value[0].model), PieceEncoder(shared.value[1].model)])
            widths.extend(np.array([len(t) for t in side.tokens]) for side in shared.value)
        texts = [t or "" for t in column.to_pylist()]
        spaced = [" " + t if t else "" for t in texts]
        made = [encoders[0].encode(spaced), encoders[1].encode(texts)]
        same = np.ones(len(texts), bool)
        for side, (ids, offsets) in zip(shared.value, made, strict=True):
            spelled = list(map(side.tokens.__getitem__, ids.tolist()))
            for n, whole in enumerate(spaced):
                same[n] &= b"".join(spelled[offsets[n] : offsets[n + 1]]) == whole.encode()
        kept, ends, bounds = [], [], []
        for width, (ids, offsets) in zip(widths, made, strict=True):
            counts = np.diff(offsets)
            kept.append(ids[np.repeat(same, counts)])
            bounds.append(np.concatenate([[0], np.cumsum(counts * same)]))
            ends.append(np.cumsum(width[kept[-1]]))
        cuts = [at + 1 for at in common_ends(*ends)]
        groups = np.searchsorted(cuts[0], bounds[0], side="right")
        flat = [*zip(kept, bounds, strict=True), *((np.diff(cut, prepend=0), groups) for cut in cuts)]
        packed = [pack_groups(*(x[at[n] : at[n + 1]] for x, at in flat)) for n in range(len(texts))]
        return [np.diff(bounds[0]) + np.diff(bounds[1]), pa.array(packed, pa.binary())]

    return append_columns(docs, ALIGNED, compute, text, keep)


def list_groups(aligned: DataFrame) -> DataFrame:
    """Replace ``tokens`` and ``alignment`` by lists.

    ``a_ids`` and ``b_ids`` are the token ids in order; group ``g`` takes the next ``a_sizes[g]`` and
    ``b_sizes[g]`` of them.
    """
    kept = [c for c in aligned.columns if c not in ("tokens", "alignment")]
    schema = T.StructType([*aligned.select(*kept).schema, *T.StructType.fromDDL(GROUPS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in even_slices(batch, batch.column("tokens")):
                lists = zip(*map(unpack_groups, part.column("alignment").to_pylist()), strict=True)
                made = [pa.array(list(side), pa.list_(pa.int32())) for side in lists]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], names=schema.names)

    return aligned.mapInArrow(run, schema)


class Groups(NamedTuple):
    """The aligned tokens of several texts: flat arrays, and where each text begins in them."""

    ids: list[np.ndarray]
    sizes: list[np.ndarray]
    id_bounds: list[np.ndarray]
    bounds: np.ndarray


def _groups(batch: pa.RecordBatch) -> Groups:
    rows = [unpack_groups(packed) for packed in batch.column("alignment").to_pylist()]
    a, b, a_sizes, b_sizes = zip(*rows, strict=True)
    flat = [np.concatenate(side).astype(np.int64) for side in (a, b, a_sizes, b_sizes)]
    a_bounds, b_bounds, bounds = (np.cumsum([0, *map(len, side)]) for side in (a, b, a_sizes))
    return Groups(flat[:2], flat[2:], [a_bounds, b_bounds], bounds)


def _without_repeats(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different tokens of every group, their number per group, and how often each occurs."""
    width = int(ids.max()) + 1
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + ids, return_counts=True)
    return keys % width, np.bincount(keys // width, minlength=len(sizes)), times


def _links(groups: Groups, b_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different linked id pairs of every text: text index, ``a * b_tokens + b`` and the links."""
    ids, sizes = groups.ids, groups.sizes
    times = [np.ones(len(x), np.int64) for x in ids]
    if len(sizes[0]) and (sizes[0] * sizes[1]).max() > GROUP_LINKS:
        ids, sizes, times = zip(*map(_without_repeats, ids, sizes), strict=True)
    partners = np.repeat(sizes[1], sizes[0])  # for every token of the first side
    first = np.repeat(np.arange(len(ids[0])), partners)
    begin = np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])
    second = np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners) + begin[first]
    text_of_group = np.repeat(np.arange(len(groups.bounds) - 1), np.diff(groups.bounds))
    text = np.repeat(text_of_group, sizes[0])[first]
    pair = ids[0][first] * b_tokens + ids[1][second]
    order = np.lexsort((pair, text))
    text, pair, links = text[order], pair[order], (times[0][first] * times[1][second])[order]
    new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(pair, prepend=-1))
    return text[new], pair[new], np.add.reduceat(links, new) if len(new) else links


def count_linked_pairs(aligned: DataFrame, b_tokens: int) -> DataFrame:
    """In how many rows each pair of token ids is linked: ``a``, ``b`` and ``documents``.

    Tokens are linked when they lie in one group. Each task adds up what it has seen before it sends
    anything, so a pair that occurs everywhere costs a row or a few per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added(found: list) -> tuple[np.ndarray, np.ndarray]:
            pairs = np.concatenate([p for p, _ in found])
            counts = np.concatenate([c for _, c in found])
            names, at = np.unique(pairs, return_inverse=True)
            sums = np.zeros(len(names), np.int64)
            np.add.at(sums, at, counts)
            return names, sums

        def rows(pairs: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for n in range(0, len(pairs), 1 << 16):
                part = slice(n, n + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[part]) for x in (pairs // b_tokens, pairs % b_tokens, counts)],
                    names=["a", "b", "documents"],
                )

        found, held = [], 0
        for batch in batches:
            for part in even_slices(batch, batch.column("tokens")):
                _, pairs, _ = _links(_groups(part), b_tokens)
                found.append(np.unique(pairs, return_counts=True))
                held += len(found[-1][0])
                if held > 1 << 20:
                    found = [added(found)]
                    held = len(found[0][0])
                    if held > 1 << 19:
                        yield from rows(*found[0])
                        found, held = [], 0
        if found:
            yield from rows(*added(found))

    counted = aligned.select("tokens", "alignment").mapInArrow(run, "a long, b long, documents long")
    return counted.groupBy("a", "b").agg(F.sum("documents").alias("documents"))


def _digests(groups: Groups, names: list[bytes]) -> list[str]:
    """The SHA-256 of every text's groups as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.

    ``names`` holds every id with each of the three marks behind it, and grows as needed.
    """
    ends = [np.cumsum(s) for s in groups.sizes]
    # Token n of one side comes behind the other side's tokens of all earlier groups.
    place = [
        np.arange(len(groups.ids[0])) + np.repeat(ends[1] - groups.sizes[1], groups.sizes[0]),
        np.arange(len(groups.ids[1])) + np.repeat(ends[0], groups.sizes[1]),
    ]
    written = np.empty(len(place[0]) + len(place[1]), np.int64)
    for side in (0, 1):
        closes = np.zeros(len(groups.ids[side]), np.int64)
        closes[ends[side] - 1] = side + 1
        written[place[side]] = groups.ids[side] * 3 + closes
    top = int(written.max(initial=0)) // 3 + 1
    names.extend(b"%d%b" % (n, mark) for n in range(len(names) // 3, top) for mark in (b",", b"|", b";"))
    spelled = list(map(names.__getitem__, written.tolist()))
    bounds = (groups.id_bounds[0] + groups.id_bounds[1]).tolist()
    return [
        hashlib.sha256(b"".join(spelled[i:j])[:-1]).hexdigest() if j > i else ""
        for i, j in zip(bounds[:-1], bounds[1:], strict=True)
    ]


DESCRIBED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def describe_alignment(aligned: DataFrame, counts: DataFrame, a_tokens: int, b_tokens: int) -> DataFrame:
    """Replace the packed alignment by numbers of tokens, groups and links, the links' weights and a digest.

    ``counts`` comes from ``count_linked_pairs`` of the rows to compare with. ``count_sum`` adds up the
    pair's count over all links; ``n_best`` is the number of links whose count is the highest of their
    first token. The digest is the SHA-256 of all groups as ``a1,a2|b1;a3|b2,b3``, or empty without
    tokens. Tasks get the counts in parts of at most ``PAIRS_AT_ONCE``, or one token's; when there are
    several parts, the rows are written and read again between them.
    """
    spark = aligned.sparkSession
    per_token = dict(counts.groupBy("a").count().collect())  # at most one row per token of the vocabulary
    bounds, held = [0], 0
    for token in sorted(per_token):
        if held and held + per_token[token] > PAIRS_AT_ONCE:
            bounds.append(token)
            held = 0
        held += per_token[token]
    bounds.append(a_tokens)
    kept = [c for c in aligned.columns if c not in ("tokens", "alignment")]
    described = T.StructType([*aligned.select(*kept).schema, *T.StructType.fromDDL(DESCRIBED)])
    zero = F.lit(0).cast("long")
    rows = aligned.withColumns({"_best": zero, "_sum": zero})
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if low:
            rows = write_scratch(rows, "alignment")
        own = counts.where((F.col("a") >= low) & (F.col("a") < high)).toArrow()
        a, b, documents = [own.column(c).to_numpy() for c in ("a", "b", "documents")]
        order = np.argsort(a * b_tokens + b)
        highest = np.zeros(a_tokens, np.int64)
        np.maximum.at(highest, a, documents)
        shared = spark.sparkContext.broadcast(((a * b_tokens + b)[order], documents[order], highest))
        last = high == a_tokens

        def run(
            batches: Iterator[pa.RecordBatch], shared=shared, low=low, high=high, last=last
        ) -> Iterator[pa.RecordBatch]:
            pairs, documents, highest = shared.value
            names: list[bytes] = []
            for batch in batches:
                for part in even_slices(batch, batch.column("tokens")):
                    groups = _groups(part)
                    text, pair, links = _links(groups, b_tokens)
                    own = (pair >= low * b_tokens) & (pair < high * b_tokens)
                    text, pair, links = text[own], pair[own], links[own]
                    count = documents[np.searchsorted(pairs, pair)]
                    sums = [part.column(c).to_numpy().copy() for c in ("_best", "_sum")]
                    np.add.at(sums[0], text, links * (count == highest[pair // b_tokens]))
                    np.add.at(sums[1], text, links * count)
                    if not last:
                        carried = part.select([*kept, "tokens", "alignment"])
                        yield pa.RecordBatch.from_arrays([*carried.columns, *map(pa.array, sums)], names=part.schema.names)
                        continue
                    total = np.concatenate([[0], np.cumsum(groups.sizes[0] * groups.sizes[1])])[groups.bounds]
                    numbers = [np.diff(x) for x in (*groups.id_bounds, groups.bounds, total)] + sums
                    made = [*(pa.array(x, pa.int64()) for x in numbers), pa.array(_digests(groups, names), pa.string())]
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], names=described.names)

        rows = rows.select(*kept, "tokens", "alignment", "_best", "_sum")
        rows = rows.mapInArrow(run, described if last else rows.schema)
    return rows
