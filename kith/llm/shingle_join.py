"""Join texts whose sets of word shingles have a Jaccard similarity of at least a threshold, exactly.

A set is every distinct five-word shingle of a whole text, as 64-bit hashes. Texts with equal sets
form one class, and classes are compared in three steps:

1. **Index.** Similar sets share a shingle among the first few of each, in any fixed order. The order
   here puts shingles by the number of sets that hold them, rarest first. To keep the index small, it
   covers a fixed part of all hash values; the rest follow in the order of their hashes. A set
   whose first shingles occur nowhere else is similar to none, and drops out of the comparison.
2. **Lists.** An index list is cut into blocks by set size. A set enters the block of larger sets only
   if its position in the list still allows the wanted overlap; other blocks are skipped.
3. **Answers.** Sets that lists connect are compared in one task, or in pairs of blocks when they are
   many. There, the overlaps of a set with all others are derived from those of the most similar set
   already answered: only the lists of shingles that the two do not share are read.

Tasks return links per set and the least set that these reach, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.blocks import block_pairs, broadcast_if_small
from kith.llm.columns import slices, text_buffers
from kith.llm.pivot_index import label_rows
from kith.llm.words import find_words, hash_ngrams, hash_words, mix
from kith.operators.components import connected_components
from kith.session import checkpoint_root, shuffle_partitions

WORDS = 5

#: Wanted similarity as a percentage.
PERCENT = 80

#: Shingles whose hash lies below this bound are in the index.
INDEXED = np.uint64(int(0.375 * (1 << 64)))

#: Shingles of a group of texts that are sent to the index together.
GROUP_SHINGLES = 2_000_000

#: Shingles of all texts for each part of the index, which a task holds whole: about 100 MB.
PART_SHINGLES = 16_000_000

#: Sets that one task compares at once.
BLOCK = 1024

#: Marks a shingle that several sets of a group hold.
_SEVERAL = np.uint16(0xFFFF)


def _distinct_shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every whole text in one array, and where each text's begin; A-Z count as a-z."""
    data, offsets = text_buffers(texts)
    found = find_words(data, offsets)
    hashes, bounds = hash_ngrams(hash_words(data, found, fold_case=True), found.bounds, words)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=first[1:])
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[bounds]


def _class_keys(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit name for each set, null for an empty one."""
    sizes = np.diff(bounds)
    filled = sizes > 0
    keys = np.zeros(len(sizes), np.uint64)
    if filled.any():
        mixed = mix(shingles ^ np.repeat(sizes, sizes).astype(np.uint64))
        keys[filled] = mix(np.add.reduceat(mixed, bounds[:-1][filled]))
    return pa.array(keys.view(np.int64), mask=~filled)


def _first_shingles(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles of a set must be looked at to meet every similar set."""
    return size - (percent * size + 99) // 100 + 1


def _name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, bounds = _distinct_shingles(part.column("text"))
            columns = [part.column("id"), _class_keys(shingles, bounds), pa.array(np.diff(bounds), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "n_shingles"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, np.ndarray]]:
    """Distinct sets by their key, in groups of bounded size."""
    group: dict[int, np.ndarray] = {}
    held = 0
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, bounds = _distinct_shingles(part.column("text"))
            for at, key in enumerate(_class_keys(shingles, bounds).to_pylist()):
                if key is None or key in group:
                    continue
                group[key] = own = shingles[bounds[at] : bounds[at + 1]].copy()
                held += len(own)
                if held >= GROUP_SHINGLES or len(group) == _SEVERAL - 1:
                    yield group
                    group, held = {}, 0
    if group:
        yield group


_ENTRIES = "grp long, part int, shingles binary, owners binary, counts binary"


def _index_entries(parts: int, percent: int):
    """Per group: a row for every part of the index, and one (part -1) that describes the group.

    A shingle that several sets of the group hold is sent to the index once; who holds it stays in
    the group's own row. So a shingle that very many texts hold costs each group one entry.
    """

    def describe(number: int, group: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys = np.fromiter(group, np.int64, len(group))
        sizes = np.array([len(s) for s in group.values()])
        sent = []
        for own, first in zip(group.values(), _first_shingles(sizes, percent).tolist(), strict=True):
            sent.append(own[: max(int(np.searchsorted(own, INDEXED)), first)])
        owner = np.repeat(np.arange(len(sent), dtype=np.uint16), [len(s) for s in sent])
        every = np.concatenate(sent)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        start = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        counts = np.diff(np.append(start, len(every)))
        shingles, single = every[start], np.where(counts > 1, _SEVERAL, owner[start])
        shared = np.repeat(counts > 1, counts)
        indexed = np.array([np.searchsorted(own, INDEXED) for own in group.values()])
        name = TaskContext.get().partitionId() << 32 | number
        part = (mix(shingles) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [(name, -1, every[shared].tobytes(), owner[shared].tobytes(), np.concatenate([keys, sizes, indexed]).tobytes())]
        for p in np.flatnonzero(np.diff(bounds)).tolist():
            at = order[bounds[p] : bounds[p + 1]]
            repeated = counts[at][counts[at] > 1].astype(np.uint32)
            rows.append((name, p, shingles[at].tobytes(), single[at].tobytes(), repeated.tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["grp", "part", "shingles", "owners", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No name here holds a group, so its memory is free again before the next one is gathered.
        return map(describe, count(), _groups(batches))

    return run


_ARROW = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())


def _count_holders(table: pa.Table) -> pa.Table:
    """For each group, the shingles of one index part that other groups hold too, with all holders."""
    if table.column("part")[0].as_py() < 0:
        return table
    rows = table.to_pylist()
    shingles = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    owners = [np.frombuffer(r["owners"], np.uint16) for r in rows]
    weights = []
    for r, own in zip(rows, owners, strict=True):
        weight = np.ones(len(own), np.uint32)
        weight[own == _SEVERAL] = np.frombuffer(r["counts"], np.uint32)
        weights.append(weight)
    every = np.concatenate(shingles)
    names, at = np.unique(every, return_inverse=True)
    holders = np.bincount(at, np.concatenate(weights), len(names)).astype(np.uint32)
    groups = np.bincount(at, minlength=len(names))
    out, start = [], 0
    for r, own in zip(rows, owners, strict=True):
        mine = at[start : start + len(own)]
        start += len(own)
        keep = groups[mine] > 1
        if keep.any():
            found = mine[keep]
            out.append((r["grp"], r["part"], names[found].tobytes(), own[keep].tobytes(), holders[found].tobytes()))
    columns = zip(*out, strict=True) if out else [()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, _ARROW, strict=True)], names=table.column_names)


def _size_class(size: np.ndarray, percent: int) -> np.ndarray:
    """Sizes of similar sets are in the same class or in neighbouring ones."""
    return np.floor(np.log(size) / math.log(100 / percent) + 1e-9).astype(np.int32)


def _list_entries(percent: int):
    """For each set of a group, its entries in the lists of the first shingles that others hold."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        (about,) = [r for r in rows if r["part"] < 0]
        told = [r for r in rows if r["part"] >= 0]
        keys, sizes, indexed = np.frombuffer(about["counts"], np.int64).reshape(3, -1)

        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.empty(0, kind), *(np.frombuffer(r[name], kind) for r in told)])

        names, by, holders = joined("shingles", np.uint64), joined("owners", np.uint16), joined("counts", np.uint32)
        within = np.frombuffer(about["shingles"], np.uint64)
        repeated, count = np.unique(within, return_counts=True)
        several = by == _SEVERAL
        count[np.searchsorted(repeated, names[several])] = holders[several]
        shingle = np.concatenate([within, names[~several]])
        owner = np.concatenate([np.frombuffer(about["owners"], np.uint16), by[~several]])
        held = np.concatenate([count[np.searchsorted(repeated, within)], holders[~several]])

        later = shingle >= INDEXED
        order = np.lexsort((shingle, held, later, owner))
        shingle, owner, later = shingle[order], owner[order], later[order]
        alone = indexed - np.bincount(owner[~later], minlength=len(keys))
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        position = np.where(later, indexed[owner], alone[owner] + rank)
        used = later | (position < _first_shingles(sizes, percent)[owner])
        shingle, owner, position = shingle[used], owner[used], position[used]

        size = sizes[owner]
        block = _size_class(size, percent)
        reach = _size_class(np.maximum((size - position) * 100 // percent, 1), percent) > block
        return pa.table({
            "shingle": np.concatenate([shingle, shingle[reach]]).view(np.int64),
            "block": np.concatenate([block, block[reach] + 1]).astype(np.int32),
            "key": np.concatenate([keys[owner], keys[owner][reach]]),
        })

    return run


def _wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the texts that belong to the class they were fetched for."""
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, bounds = _distinct_shingles(part.column("text"))
            right = pc.fill_null(pc.equal(_class_keys(shingles, bounds), part.column("key")), False)
            made = pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            names = [n for n in part.schema.names if n != "text"]
            columns = [part.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, made], names=[*names, "shingles"]).filter(right)


class _Lists:
    """Index lists of a few sets: which of them hold each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        every = np.concatenate(sets)
        _, at = np.unique(every, return_inverse=True)
        bounds = np.cumsum([0, *map(len, sets)])
        self.sets = [at[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self._holders = np.repeat(np.arange(len(sets)), np.diff(bounds))[np.argsort(at, kind="stable")]
        self._starts = np.concatenate([[0], np.cumsum(np.bincount(at))])

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """How many of the given shingles each set holds."""
        lengths = self._starts[shingles + 1] - self._starts[shingles]
        first = np.repeat(self._starts[shingles] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self._holders[first + np.arange(len(first))], minlength=len(self.sets))


def _answer(percent: int):
    """Links of every set of a group, and the least set that they reach within the group."""

    def run(table: pa.Table) -> pa.Table:
        _, once = np.unique(table.column("key").to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        keys, weight, block = (table.column(c).to_numpy() for c in ("key", "size", "_block"))
        within = table.column("_low")[0].as_py() == table.column("_high")[0].as_py()
        lists = _Lists([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])
        size = np.array([len(s) for s in lists.sets])
        count = len(keys)
        overlap = np.zeros((count, count), np.int32)
        nearest, likeness = np.zeros(count, np.int64), np.zeros(count)
        label, links = np.arange(count), np.zeros(count, np.int64)
        for _ in range(count):
            x = int(likeness.argmax())
            own, known = lists.sets[x], lists.sets[nearest[x]]
            if likeness[x] > 0.5:
                gained, lost = np.setdiff1d(own, known, True), np.setdiff1d(known, own, True)
                overlap[x] = overlap[nearest[x]] + lists.overlaps(gained) - lists.overlaps(lost)
            else:
                overlap[x] = lists.overlaps(own)
            union = size + size[x] - overlap[x]
            linked = 100 * overlap[x] >= percent * union
            linked[x] = False
            if not within:
                linked &= block != block[x]
            links[x] = weight[linked].sum()
            groups = np.unique(label[linked])
            if len(groups) and (len(groups) > 1 or groups[0] != label[x]):
                groups = np.append(groups, label[x])
                label[np.isin(label, groups)] = groups.min()
            like = overlap[x] / union
            closer = (like > likeness) & (likeness >= 0)
            likeness[closer], nearest[closer] = like[closer], x
            likeness[x] = -1
        found = np.flatnonzero(links)
        return pa.table({"key": keys[found], "other": keys[label[found]], "links": links[found]})

    return run


def join_similar_texts(docs: DataFrame, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``n_shingles`` (size of its set), ``component_id`` (the least
    key that links reach, its own included) and ``n_links`` (other rows linked directly).

    Two texts link when ``100 * shared >= percent * all`` shingles, for a ``percent`` from 1 to 99. A text of
    fewer than five words has its whole sequence as its one shingle. Null texts and texts without
    words have no shingles and link with nothing. Rows that share a key are texts of their own; null
    keys order last.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    named = rows.mapInArrow(_name_sets, "id long, key long, n_shingles long").checkpoint()
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(shuffle_partitions(spark), -(-total // PART_SHINGLES))
    classes = named.where("key is not null").groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("least"))

    entries = rows.select("text").mapInArrow(_index_entries(parts, percent), _ENTRIES)
    alone = F.when(F.col("part") < 0, F.col("grp")).otherwise(F.lit(-1)).alias("alone")
    told = entries.groupBy("part", alone).applyInArrow(_count_holders, _ENTRIES)
    lists = told.groupBy("grp").applyInArrow(_list_entries(percent), "shingle long, block int, key long").checkpoint()
    heads = lists.groupBy("shingle", "block").agg(F.min("key").alias("head"), F.max("key").alias("last"))
    met = lists.join(heads.where("head < last"), ["shingle", "block"]).where("key > head").select("key", "head").distinct()
    groups = connected_components(met).withColumnRenamed("node", "key")

    tasks = max(1, groups.count() // BLOCK)
    dealt = groups.join(classes, "key").select(
        "key", "size", "least", F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("grp")
    ).checkpoint()
    placed = block_pairs(dealt, ["grp"], "key", 2 * BLOCK)
    placed = broadcast_if_small(placed, placed.count())
    fetched = rows.join(placed, rows.id.eqNullSafe(placed.least)).drop("id", "least")
    sets = fetched.select("key", "size", "grp", "_block", "_low", "_high", "text").mapInArrow(
        _wanted_sets, "key long, size long, grp long, _block int, _low int, _high int, shingles binary"
    )
    links = sets.groupBy("grp", "_low", "_high").applyInArrow(_answer(percent), "key long, other long, links long")
    return label_rows(named, classes, links.checkpoint()).select(
        F.col("id").alias(key), "n_shingles", "component_id", "n_links"
    )
