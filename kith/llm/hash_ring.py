"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several places on a ring, and a key belongs to the next place clockwise. A shard
takes rows only up to its bound; rows beyond it continue clockwise to the next shard with room. The
bounds add up to the number of rows, so shard sizes differ by one row at most, while only overflowing
rows leave the shard that their key hashes to.

Counts per arc of the ring decide which ranks of an arc move on, so the decision needs only as many
numbers as the ring has virtual nodes, whatever the size of the table.
"""

from __future__ import annotations

import json
import zlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kith.session import checkpoint_root

#: Places on the ring that a key can hash to.
PLACES = 1 << 16
VIRTUAL_NODES = 64

#: Tasks that may number the rows of one arc; the hash of a row tells its task.
PARTS = 256


class Arc(NamedTuple):
    """The places from ``first`` to ``last``, which belong to one virtual node of ``shard``."""

    arc: int
    first: int
    last: int
    shard: int


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[Arc]:
    """The arcs in clockwise order. Adding a shard only cuts arcs, it moves no other."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            owner.setdefault(zlib.crc32(f"shard {shard} node {node}".encode()) % PLACES, shard)
    ends = sorted(owner)
    arcs = [Arc(i, ends[i - 1] + 1, end, owner[end]) for i, end in enumerate(ends) if i]
    wrapped = owner[ends[0]]
    arcs.insert(0, Arc(0, 0, ends[0], wrapped))
    if ends[-1] < PLACES - 1:
        arcs.append(Arc(len(ends), ends[-1] + 1, PLACES - 1, wrapped))
    return arcs


def place_overflow(arcs: list[Arc], counts: dict[int, int], shards: int) -> list[dict[str, int]]:
    """Ranges of ranks in each arc, the shard that takes them and their first slot there."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    ranges: list[dict[str, int]] = []

    def take(arc: int, start: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - used[shard])
        if taken:
            ranges.append({"arc": arc, "start": start, "end": start + taken, "shard": shard, "slot": used[shard]})
            used[shard] += taken
        return taken

    waiting: dict[int, tuple[int, int]] = {}
    for arc in arcs:
        count = counts.get(arc.arc, 0)
        taken = take(arc.arc, 0, count, arc.shard)
        if taken < count:
            waiting[arc.arc] = taken, count - taken
    carried: list[tuple[int, int, int]] = []
    for turn in range(2):
        for arc in arcs:
            if not turn and arc.arc in waiting:
                carried.append((arc.arc, *waiting[arc.arc]))
            while carried and room[arc.shard] > used[arc.shard]:
                source, start, count = carried.pop(0)
                taken = take(source, start, count, arc.shard)
                if taken < count:
                    carried.insert(0, (source, start + taken, count - taken))
    return ranges


def _small_table(spark: SparkSession, rows: list[dict[str, int]], schema: str) -> DataFrame:
    """A table of a few rows that are known here."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def assign_shards(
    docs: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: the key, ``size`` (UTF-8 bytes of the text and 16), ``text_crc32``, ``shard``,
    ``slot`` (the row's number in its shard, from 0 without gaps) and ``home_shard`` (where its key hashes to).

    Null texts count as empty. Null keys share one place on the ring, as equal keys do; the bound
    spreads them when they are many. Rows that are equal in all these columns may swap slots; otherwise
    the result depends on the rows alone, not on how the table is partitioned.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    arcs = ring(shards, virtual_nodes)
    places = _small_table(
        spark, [a._asdict() for a in arcs], "arc: int, first: int, last: int, shard: int"
    ).select("arc", F.col("shard").alias("home_shard"), F.explode(F.sequence("first", "last")).alias("place"))
    text_or_empty = F.coalesce(F.col(text).cast("string"), F.lit(""))
    part = F.pmod(F.xxhash64(F.col(key), "size", "text_crc32"), F.lit(PARTS)).cast("int").alias("part")
    rows = docs.select(
        F.col(key),
        (F.octet_length(text_or_empty) + 16).cast("long").alias("size"),
        F.crc32(text_or_empty).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(PLACES)).cast("int").alias("place"),
    ).select("*", part)
    rows = rows.join(F.broadcast(places), "place").drop("place").checkpoint()

    cells = rows.groupBy("arc", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    counts = {r.arc: r.rows for r in rows.groupBy("arc").agg(F.count("*").alias("rows")).collect()}
    ranges = _small_table(
        spark, place_overflow(arcs, counts, shards), "arc: int, start: long, end: long, shard: int, slot: long"
    )

    in_cell = Window.partitionBy("arc", "part").orderBy(key, "size", "text_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell) - 1).join(cells, ["arc", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    inside = (F.col("r.arc") == F.col("s.arc")) & (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end"))
    return ranked.alias("r").join(F.broadcast(ranges.alias("s")), inside).select(
        F.col(f"r.{key}"), "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("start")).alias("slot"), "home_shard"
    )
