"""Pack texts into training sequences of fixed length by conflict-constrained best fit.

Bins are ordered by the room they have left. A piece of text goes to the fullest bin that still has
room for it and no conflict with it; where a bin conflicts, the search goes on to the next larger
room until a compatible bin turns up, and only then opens a new one. A bin carries two bitmaps: of
the duplicate clusters it holds, which may not repeat in it, and of the sources that have reached
their share of it.

Texts longer than a bin are cut; their full pieces are bins of their own. The rest are dealt at random
over tasks of bounded size, each packing its own bins, the longest pieces first.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.columns import append_columns, text_buffers
from kith.llm.words import find_words, hash_words, mix
from kith.session import checkpoint_root

#: Words in a bin.
CAPACITY = 4096

#: Share of a bin after which it takes no further piece of the same source.
SOURCE_SHARE = 0.5

#: Pieces that one task packs.
TASK_PIECES = 20_000


class Bins:
    """Open bins by their room; a bitmap of the rooms in use finds the next larger one."""

    def __init__(self, capacity: int, source_share: float):
        self._capacity, self._share = capacity, source_share * capacity
        self._by_room: dict[int, list[int]] = {}
        self._rooms = 0
        self._clusters: list[int] = []
        self._full_sources: list[int] = []
        self._sources: list[Counter] = []

    def _file(self, bin_id: int, room: int) -> None:
        self._by_room.setdefault(room, []).append(bin_id)
        self._rooms |= 1 << room

    def _find(self, length: int, cluster: int, source: int) -> tuple[int, int]:
        """The tightest compatible bin and its room; a new bin if there is none."""
        larger = self._rooms >> length
        room = length - 1
        while larger:
            step = (larger & -larger).bit_length()
            room += step
            larger >>= step
            bins = self._by_room[room]
            for at in range(len(bins) - 1, -1, -1):
                if not (self._clusters[bins[at]] & cluster or self._full_sources[bins[at]] & source):
                    found = bins.pop(at)
                    if not bins:
                        self._rooms ^= 1 << room
                    return found, room
        self._clusters.append(0)
        self._full_sources.append(0)
        self._sources.append(Counter())
        return len(self._clusters) - 1, self._capacity

    def place(self, length: int, cluster: int, source: int) -> tuple[int, int]:
        """Put a piece into a bin; its cluster and source are single bits. Returns bin and offset."""
        bin_id, room = self._find(length, cluster, source)
        self._clusters[bin_id] |= cluster
        self._sources[bin_id][source] += length
        if self._sources[bin_id][source] >= self._share:
            self._full_sources[bin_id] |= source
        self._file(bin_id, room - length)
        return bin_id, self._capacity - room


def measure_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_words`` and ``cluster``, a hash of the text's words without case; null counts as empty."""

    def compute(texts: pa.Array) -> list:
        data, offsets = text_buffers(texts)
        words = find_words(data, offsets)
        hashes = hash_words(data, words, fold_case=True)
        count = np.diff(words.bounds)
        place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], count)
        sums = np.concatenate([[0], np.cumsum(mix(hashes + mix(place.astype(np.uint64))), dtype=np.uint64)]).astype(np.uint64)
        return [count, (sums[words.bounds[1:]] - sums[words.bounds[:-1]]).view(np.int64)]

    return append_columns(docs, "n_words long, cluster long", compute, text, keep)


def count_words(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_words`` alone, for texts whose clusters are known; null counts as empty."""
    return append_columns(docs, "n_words long", lambda texts: [np.diff(find_words(*text_buffers(texts)).bounds)], text, keep)


def _bits(values: list) -> list[int]:
    """A bit of its own for each value that occurs more than once, 0 for the others."""
    repeated = [v for v, n in Counter(values).items() if n > 1]
    bit = {v: 1 << i for i, v in enumerate(repeated)}
    return [bit.get(v, 0) for v in values]


def _pack(capacity: int, source_share: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending"), ("cluster", "ascending")])
        bins = Bins(capacity, source_share)
        clusters, sources = _bits(table.column("cluster").to_pylist()), _bits(table.column("source").to_pylist())
        placed = [bins.place(*x) for x in zip(table.column("length").to_pylist(), clusters, sources, strict=True)]
        first = table.column("task")[0].as_py() << 32
        return pa.table({
            "id": table.column("id"), "piece": table.column("piece"), "length": table.column("length"),
            "bin": pa.array([first + b for b, _ in placed], pa.int64()),
            "start": pa.array([s for _, s in placed], pa.int64()),
        })

    return run


def pack_texts(
    measured: DataFrame,
    capacity: int = CAPACITY,
    source_share: float = SOURCE_SHARE,
    key: str = "doc_id",
    length: str = "n_words",
    cluster: str = "cluster",
    source: str = "source",
) -> DataFrame:
    """One row per piece of a text: the key, ``piece`` (from 0), ``first`` (the piece's first word in
    the text), ``length``, ``bin`` and ``start`` (its place in the bin).

    Every text is packed whole: its pieces cover it without gaps. Texts of length 0 or null have no
    piece. Null clusters conflict with nothing; null sources count as one source. Rows that share a
    key are texts of their own.
    """
    checkpoint_root(measured.sparkSession)
    rows = measured.select(
        F.col(key).alias("id"),
        F.col(length).cast("long").alias("words"),
        F.coalesce(F.col(cluster).cast("long"), F.monotonically_increasing_id()).alias("cluster"),
        F.xxhash64(F.col(source)).alias("source"),
    ).where("words > 0").checkpoint()
    full = rows.where(F.col("words") >= capacity).select(
        "id", F.explode(F.sequence(F.lit(0), F.floor(F.col("words") / capacity) - 1)).alias("piece"),
        F.lit(capacity).cast("long").alias("length"),
        F.lit(0).cast("long").alias("start"),
    ).withColumn("bin", -1 - F.monotonically_increasing_id())
    rest = rows.withColumn("piece", F.floor(F.col("words") / capacity)).withColumn("length", F.col("words") % capacity)
    tasks = max(1, -(-rows.count() // TASK_PIECES))
    rest = rest.where("length > 0").select(
        "id", "piece", "length", "cluster", "source",
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tasks)).alias("task"),
    )
    kind = dict(rows.dtypes)["id"]
    packed = rest.groupBy("task").applyInArrow(
        _pack(capacity, source_share), f"id {kind}, piece long, length long, bin long, start long"
    )
    return packed.unionByName(full).select(
        F.col("id").alias(key), "piece", (F.col("piece") * capacity).alias("first"), "length", "bin", "start"
    )
