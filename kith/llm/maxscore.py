"""Exact search for the vectors with the largest inner products, by the MaxScore rule.

Vectors are rounded to integers and indexed like texts: every component with its sign is a term, and
a term's postings are the vectors that have it, with their weights. The candidates are dealt over
shards. For a query, the terms of a shard are ordered by the most that each can add to a score. As
long as the terms with the lowest bounds cannot lift a vector to the query's tenth best score so far,
they are not essential: only vectors in the postings of the other terms are looked at. These are then
probed for the remaining terms, from the highest bound down, and dropped as soon as what is left
cannot make them competitive. Those that remain are scored exactly. Last, the shards' best are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kith.session import write_scratch

#: Candidates of one shard, and queries that a task answers over it.
SHARD = 16_384
QUERIES = 16_384

#: Candidates of a shard that are scored first, to give every query a score to beat.
FIRST = 512

#: Probed terms between two checks which vectors are still competitive.
PROBED = 8


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix; a shorter one is filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(lists), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return values


class Shard:
    """Candidates with their postings per term; term d is a positive component d, term width + d a negative one."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.columns = np.ascontiguousarray(self.vectors.T.astype(np.float64))
        signed = np.concatenate([np.maximum(self.columns, 0), np.minimum(self.columns, 0)])
        self.most = np.abs(signed).max(axis=1, initial=0)
        self.postings = [np.flatnonzero(term) for term in signed]
        self.weights = [term[at] for term, at in zip(signed, self.postings, strict=True)]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best candidates but ``own``, equal scores by ascending id."""
        best, scores = self._top(np.arange(min(FIRST, len(self.ids))), own, query, k)
        if len(self.ids) > FIRST:
            beat = scores[-1] if len(scores) == k else -np.inf
            more = self._competitive(query.astype(np.float64), float(beat))
            best, scores = self._top(np.union1d(best, more), own, query, k)
        return self.ids[best], scores

    def _top(self, rows: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self.ids[rows] != own]
        scores = self.vectors[rows] @ query
        best = np.lexsort((rows, -scores))[:k]
        return rows[best], scores[best]

    def _competitive(self, query: np.ndarray, beat: float) -> np.ndarray:
        """All candidates that may score ``beat`` or more, and perhaps some that do not."""
        width = len(query)
        weights = np.concatenate([query, query])
        # A component of the other sign than the query's only lowers a score: the term's bound is 0.
        bounds = np.where(np.concatenate([query > 0, query < 0]), np.abs(weights) * self.most, 0)
        order = np.argsort(bounds)
        reach = np.cumsum(bounds[order])
        slack = 1e-9 * reach[-1] + 0.5  # sums of floats are compared, so that rounding drops nothing
        if beat <= 0:
            return np.arange(len(self.ids))
        spare = int(np.searchsorted(reach, beat - slack))  # these terms alone stay below the score to beat
        rest, essential = order[:spare], order[spare:]
        if not len(essential):
            return essential
        sums = np.zeros(len(self.ids))
        seen = np.zeros(len(self.ids), bool)
        for term in essential:
            sums[self.postings[term]] += weights[term] * self.weights[term]
            seen[self.postings[term]] = True
        left = reach[spare - 1] if spare else 0.0
        rows = np.flatnonzero(seen & (sums + left >= beat - slack))
        sums = sums[rows]
        for end in range(spare, 0, -PROBED):
            if not len(rows):
                break
            for term in rest[max(end - PROBED, 0) : end]:
                value = self.columns[term % width, rows]
                sums += weights[term] * (np.maximum(value, 0) if term < width else np.minimum(value, 0))
            left = reach[end - PROBED - 1] if end > PROBED else 0.0
            still = sums + left >= beat - slack
            rows, sums = rows[still], sums[still]
        return rows


def search_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries``: ``query_id, rank, vec_id, score``.

    A component x counts as floor(scale * x), and the score is the inner product of these integers, exact
    up to 64 bits. Equal scores are ordered by the smaller id. A row whose id is the query's is no
    candidate. Rows without an id, and vectors that are null or hold null or non-finite components, take
    no part; of rows that share an id, the greatest vector counts. Missing components count as zero.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("id").isNotNull() & finite)
        return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))

    def single(rows: DataFrame) -> DataFrame:
        return write_scratch(rows.groupBy("id").agg(F.max("vector").alias("vector")), "vectors")

    candidates, asked = single(usable(vectors)), single(usable(queries))
    sizes = [r.agg(F.count("*"), F.max(F.size("vector"))).first() for r in (candidates, asked)]
    shards, blocks = (max(1, math.ceil(n / most)) for (n, _), most in zip(sizes, (SHARD, QUERIES), strict=True))
    width = max(1, *(w or 0 for _, w in sizes))

    def part(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = candidates.select("*", part(shards).alias("shard")).select("*", every(blocks).alias("block"))
    copied = asked.select("*", part(blocks).alias("block")).select("*", every(shards).alias("shard"))

    def answer(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        shard = Shard(candidates.column("id").to_numpy(), _matrix(candidates.column("vector"), width))
        ids = queries.column("id").to_numpy()
        found = [shard.search(own, query, k) for own, query in zip(ids, _matrix(queries.column("vector"), width), strict=True)]
        return pa.table({
            "query_id": np.repeat(ids, [len(best) for best, _ in found]),
            "vec_id": np.concatenate([best for best, _ in found] or [ids]),
            "score": np.concatenate([scores for _, scores in found] or [ids]),
        })

    keys = ["shard", "block"]
    found = copied.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
