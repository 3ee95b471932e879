"""Session helpers: where jobs keep checkpoints and scratch tables.

Jobs that cut lineage or write intermediate tables use the shared folder named by the session's
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh folder of its
own; a cluster session must name a shared folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kith-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, "kith", f"{name}-{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    """The parallelism used when a job has to choose a partition count itself."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def write_scratch(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a fresh scratch table and return it read back, which cuts its lineage."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
