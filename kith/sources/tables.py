"""Declared schemas of the input tables and their batch and streaming readers.

A folder of tables holds one parquet file (or folder) per table, named ``<table>.parquet``.
Reading always uses the declared schema, so no job depends on inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRIEND_LISTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("friends", T.ArrayType(T.LongType())),
    ]
)

ADJACENCY_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BOOK_LINES = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BOOK_FILES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("engine", T.StringType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("stderr_tail", T.StringType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "friend_lists": FRIEND_LISTS,
    "adjacency_lines": ADJACENCY_LINES,
    "book_lines": BOOK_LINES,
    "book_files": BOOK_FILES,
    "run_log": RUN_LOG,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` from ``root`` as a file stream with its declared schema.

    The file source needs a folder or a glob, so the table is named through a glob that matches
    only its own path: a table stored as one file streams that file, and a table stored as a
    folder streams the folder's files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(root, f"[{name[0]}]{name[1:]}.parquet"))
