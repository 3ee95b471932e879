"""Near-duplicate vectors through a pivot-permutation index.

Pivots are a sample of the vectors. Every vector is described by its ``NEAREST`` closest pivots in
order, and enters the inverted lists of these pivots. Within a list, two vectors that share at least
``SHARED`` of these pivots are candidates, and their exact cosine decides. Close vectors see the
pivots at nearly the same distances, so they share most of them. A pair is looked at only in the list
of the least pivot that it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.blocks import block_pairs, least_linked
from kith.operators.components import connected_components
from kith.session import checkpoint_root

#: Pivots per square root of the number of vectors: lists then grow with that root too.
PIVOTS = 2.0
#: With 16 of them and 3 shared, pairs at cosine 0.9 meet nearly always, however many pivots there are;
#: with 8, one in four would be missed among 10 million vectors.
NEAREST = 16
SHARED = 3

#: Vectors of one list that a task compares at once.
BLOCK = 2048


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def nearest_pivots(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The indices of the ``NEAREST`` pivots of every vector, the closest first."""
    far = -(unit @ pivots.T)
    count = min(NEAREST, len(pivots))
    near = np.argpartition(far, count - 1, axis=1)[:, :count]
    order = np.lexsort((near, np.take_along_axis(far, near, axis=1)), axis=1)
    return np.take_along_axis(near, order, axis=1).astype(np.int32)


def _links(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors of one list: per vector the linked ones and the least of its group."""
    table = table.combine_chunks()
    unit = _unit(table.column("vector").chunk(0))
    near = table.column("near").chunk(0).flatten().to_numpy().reshape(len(unit), -1)
    pivot = table.column("pivot")[0].as_py()
    block = table.column("_block").to_numpy()
    same = table.column("_low")[0].as_py() == table.column("_high")[0].as_py()
    ids, size = table.column("key").to_numpy(), table.column("size").to_numpy()
    names, at = np.unique(near, return_inverse=True)
    has = np.zeros((len(unit), len(names)), np.float32)
    has[np.repeat(np.arange(len(unit)), near.shape[1]), at.ravel()] = 1
    smaller = has[:, names < pivot]
    first, second = [], []
    for start in range(0, len(unit), 256):
        part = slice(start, start + 256)
        wanted = (has[part] @ has.T >= min(SHARED, near.shape[1])) & (smaller[part] @ smaller.T == 0)
        wanted &= np.arange(len(unit)) > np.arange(len(unit))[part, None]
        if not same:
            wanted &= block[part, None] != block
        i, j = np.nonzero(wanted & (unit[part] @ unit.T >= cosine - 1e-9))
        close = np.einsum("ij,ij->i", unit[i + start], unit[j]) >= cosine
        first.append(i[close] + start)
        second.append(j[close])
    i, j = np.concatenate(first), np.concatenate(second)
    links = np.bincount(i, size[j], len(unit)) + np.bincount(j, size[i], len(unit))
    linked = np.flatnonzero(links)
    return pa.table({
        "key": ids[linked], "other": ids[least_linked(len(unit), i, j)[linked]], "links": links[linked].astype(np.int64)
    })


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per input row: the key, ``n_links`` (other vectors within ``cosine``),
    ``component_id`` (the least key that links reach) and ``kept`` (key equals component).

    Equal vectors count as one in the index and are linked with each other. Vectors that are null,
    empty, zero, or hold null or non-finite components link with nothing, nor do vectors of
    different lengths. Rows that share a key are vectors of their own. A null key orders last. An empty
    table gives an empty table.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(F.coalesce(usable, F.lit(False)), F.col("vector")))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    equal = rows.where("key is not null").groupBy("key", "vector").agg(F.count("*").alias("size"), F.min("id").alias("least"))
    equal = equal.withColumn("dims", F.size("vector")).checkpoint()

    found = []
    for dims, count in [(r.dims, r.n) for r in equal.groupBy("dims").agg(F.count("*").alias("n")).collect()]:
        own = equal.where(F.col("dims") == dims)
        number = max(NEAREST, math.ceil(PIVOTS * math.sqrt(count)))
        sample = own.orderBy(F.xxhash64("key"), "key").limit(number).select("vector").toArrow()
        pivots = spark.sparkContext.broadcast(_unit(sample.combine_chunks().column("vector").chunk(0)))

        def describe(batches: Iterator[pa.RecordBatch], pivots=pivots) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                    near = nearest_pivots(_unit(part.column("vector")), pivots.value)
                    lists = pa.array(list(near), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "near"])

        described = own.select("key", "size", "vector").mapInArrow(
            describe, "key long, size long, vector array<double>, near array<int>"
        )
        listed = described.select("*", F.explode("near").alias("pivot"))
        paired = block_pairs(listed, ["pivot"], "key", BLOCK)
        found.append(
            paired.groupBy("pivot", "_low", "_high").applyInArrow(
                lambda table: _links(table, cosine), "key long, other long, links long"
            )
        )
    if not found:
        links = spark.createDataFrame([], "key long, other long, links long")
    else:
        links = found[0]
        for more in found[1:]:
            links = links.unionByName(more)
    return label_rows(rows, equal, links.checkpoint()).select(
        F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def label_rows(rows: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """Append ``n_links`` and ``component_id`` to rows with an ``id`` and the ``key`` of their class.

    ``classes`` has ``key``, ``size`` and ``least`` (id); ``links`` has for a class ``key`` another
    class that it is connected with (``other``) and a number of ``links`` that adds up. Rows without
    a class are alone.
    """
    component = connected_components(links.select("key", "other"))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    known = classes.select("key", "size", "least").join(component.withColumnRenamed("node", "key"), "key", "left")
    known = known.join(counts, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select(
        "key", "component_id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.join(known, "key", "left").withColumns({
        "n_links": F.coalesce("n_links", F.lit(0)).cast("long"), "component_id": F.coalesce("component_id", "id")
    })
