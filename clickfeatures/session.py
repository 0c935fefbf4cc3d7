"""Shared storage locations taken from the Spark session.

Jobs that cut lineage or keep intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local-mode session without that setting gets a private temporary
folder, because there the driver's disk is the executors' disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: A third smaller than Spark's default for log rows, and no slower.
STORED_COMPRESSION = "zstd"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickfeatures-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "work", f"{purpose}-{uuid.uuid4().hex}")


def kept_dir(spark: SparkSession, purpose: str) -> str:
    """The folder for results that later runs of the session may use again."""
    return os.path.join(checkpoint_dir(spark), "kept", purpose)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Store ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor recomputes from the stored files, not
    from the raw log) and lets several consumers share one computation.  The
    data is computed exactly once, in the write job; the table is columnar,
    so later readers scan only the columns they use.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=STORED_COMPRESSION)
    return df.sparkSession.read.parquet(path)
