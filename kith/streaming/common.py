"""Sinks shared by the streaming jobs.

A micro-batch writes its rows into its own ``batch_id`` partition with dynamic partition
overwrite. A batch replayed after a stop rewrites exactly its own partition, so results are never
counted twice, and the query checkpoint guarantees that no batch is skipped.

Tables whose batches are merged when read (sums, or the latest row per key) are compacted every
few batches: the merged rows up to a batch are written as a snapshot in a folder of its own, and
the snapshot becomes visible only when a record of it is appended to the snapshot log. Readers
merge the latest logged snapshot with the batches after it, so a stop during compaction leaves
the earlier state readable and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ID = "batch_id"

_SNAPSHOT_LOG = T.StructType(
    [T.StructField("upto", T.LongType()), T.StructField("folder", T.StringType())]
)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of the table at ``path``, replacing that partition."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def write_bucketed_batch(df: DataFrame, path: str, batch_id: int, bucket: str) -> None:
    """As ``write_batch``, with a folder per value of ``bucket`` inside the batch's partition.

    The batch's folder is replaced as a whole, so a replay leaves no bucket of an earlier attempt.
    """
    rows = df.hint("rebalance", bucket)
    rows.write.mode("overwrite").partitionBy(bucket).parquet(os.path.join(path, f"{BATCH_ID}={batch_id}"))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch partitions of the table at ``path``; ``schema`` names its data columns."""
    full = _with_batch(schema)
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _latest_snapshot(spark: SparkSession, path: str, upto: int | None) -> tuple[int, str | None]:
    """``(upto, folder)`` of the latest logged snapshot at or before batch ``upto``."""
    try:
        log = spark.read.schema(_SNAPSHOT_LOG).parquet(os.path.join(path, "_snapshot_log"))
    except AnalysisException:
        return -1, None
    if upto is not None:
        log = log.where(F.col("upto") <= upto)
    row = log.orderBy(F.col("upto").desc(), F.col("folder")).select("upto", "folder").first()
    return (row.upto, row.folder) if row else (-1, None)


def read_unmerged(spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The rows to merge for the table at ``path``: its latest snapshot and the batches after it.

    ``upto`` limits the batches read. Callers that need only some keys filter these rows before
    merging them.
    """
    since, folder = _latest_snapshot(spark, path, upto)
    batches = read_batches(spark, path, schema).where(F.col(BATCH_ID) > since)
    if upto is not None:
        batches = batches.where(F.col(BATCH_ID) <= upto)
    if folder is not None:
        snapshot = spark.read.schema(_with_batch(schema)).parquet(os.path.join(path, "_snapshots", folder))
        batches = snapshot.unionByName(batches)
    return batches


def read_merged(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
    upto: int | None = None,
) -> DataFrame:
    """The table at ``path`` merged by ``merge``.

    ``merge`` takes rows with a ``batch_id`` column and returns the merged rows, keeping
    ``batch_id`` when later merges need it.
    """
    return merge(read_unmerged(spark, path, schema, upto))


def compact(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
    upto: int,
    bucket: str | None = None,
) -> None:
    """Write the merged rows up to batch ``upto`` as a new snapshot, by ``bucket`` if given, then log it."""
    merged = read_merged(spark, path, schema, merge, upto)
    if BATCH_ID not in merged.columns:
        merged = merged.withColumn(BATCH_ID, F.lit(upto).cast("bigint"))
    folder = f"upto-{upto}-{uuid.uuid4().hex}"
    rows = merged.select(*schema.fieldNames(), BATCH_ID)
    writer = rows.hint("rebalance", bucket).write.partitionBy(bucket) if bucket else rows.write
    writer.parquet(os.path.join(path, "_snapshots", folder))
    spark.createDataFrame([(upto, folder)], _SNAPSHOT_LOG).write.mode("append").parquet(
        os.path.join(path, "_snapshot_log")
    )


# Deduplication state keeps every key a stream has seen, so it is kept in RocksDB on local disk,
# with changelog checkpoints, rather than in executor memory. Applied only where the session
# names no state store of its own; a restarted query keeps the store its checkpoint recorded.
_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a state store."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is not None:
        return
    for key, value in _DISK_STATE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def start(stream_writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start a configured ``DataStreamWriter`` with its checkpoint and trigger."""
    use_disk_state(SparkSession.active())
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
