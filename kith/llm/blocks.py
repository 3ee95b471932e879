"""Compare the members of groups pair by pair without holding a large group in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Mark ``rows``, of which there are ``count``, for a broadcast join up to a fixed number."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def block_pairs(rows: DataFrame, group: list[str], key: str, size: int) -> DataFrame:
    """Copy rows so that any two of a group meet in one group of ``group`` with ``_low`` and ``_high``.

    A group of up to ``size`` rows stays whole, with both at 0. A larger one is dealt by the hash of
    ``key`` over blocks of about ``size`` rows, and every two blocks make a group of their own. There,
    rows of different blocks are to be compared with each other, and rows of one block (``_block``)
    with each other only where ``_low`` equals ``_high``.
    """
    large = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks")).where("_blocks > 1")
    dealt = rows.join(large, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    both: tuple[Column, Column] = F.least("_block", "_other"), F.greatest("_block", "_other")
    return dealt.select(*rows.columns, "_block", others).select(
        *rows.columns, "_block", both[0].alias("_low"), both[1].alias("_high")
    )


def least_linked(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For nodes 0 to count - 1, the least node that the given links reach."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[first], label[second])
        new = label.copy()
        np.minimum.at(new, first, least)
        np.minimum.at(new, second, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
