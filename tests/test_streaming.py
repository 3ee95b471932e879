"""Streaming jobs over several arriving files, with a stop and a resume in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kith.operators import runs
from tests import compare


def arrive(spark, df, folder, parts):
    """Write ``df`` as ``parts`` parquet files into ``folder``, one file per write."""
    os.makedirs(folder, exist_ok=True)
    rows = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def table(name, spark):
    from kith.sources.tables import read_table

    return read_table(spark, compare.data_root("sf0.001"), name)


def same(a, b):
    return compare.normalise(a.collect()) == compare.normalise(b.select(*a.columns).collect())


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_disk_state_keeps_a_chosen_state_store(spark):
    from kith.streaming.common import use_disk_state

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, chosen)
    try:
        use_disk_state(spark)
        assert spark.conf.get(key) == chosen
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
