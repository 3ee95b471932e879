"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with fewer rows than this is no burden to a task and never treated as heavy.
LEAST_HEAVY = 100_000

#: There are at most this many heavy keys, because each holds more than its share of the rows.
MOST_HEAVY = 100_000


def join_skewed(rows: DataFrame, values: DataFrame, key: str, count: int) -> DataFrame:
    """Inner join of ``rows`` with ``values`` on ``key``, in which no key gathers its rows in one task.

    ``count`` is the number of ``rows``. The values of a key with more than ``count / MOST_HEAVY`` rows are
    broadcast, so that these rows stay where they are; all other keys are joined by a shuffle. ``values``
    has one small row per key, or a few. Both tables are read more than once and should be materialised.
    """
    limit = max(LEAST_HEAVY, count // MOST_HEAVY)
    if count <= limit:
        return rows.join(values, key)
    heavy = F.broadcast(rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > limit).select(key))
    still = rows.join(F.broadcast(values.join(heavy, key, "left_semi")), key)
    return still.unionByName(rows.join(heavy, key, "left_anti").join(values, key))
