"""Where jobs put the tables they write when the caller gives no location.

Jobs that write (snapshots, logs, caches, the landing table) need a folder every
executor can reach. It is taken from the cluster's ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh folder of its own,
which is then also used as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local runs if absent."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="wagerflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/wagerflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared root and read back.

    Every later use sees the same rows, even if ``df`` has generated ids or
    an unstable order, and none depends on an executor that may be lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
