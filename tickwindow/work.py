"""The shared folder where jobs write tables, checkpoints and store versions.

Jobs use the folder the cluster names in ``spark.checkpoint.dir``; every run
takes a fresh sub-folder of its own, so runs never collide and nothing of
another run is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs that write need it to be set."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running this job")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` inside the shared folder."""
    return f"{shared_dir(spark)}/tickwindow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back, cutting its lineage.

    An existing ``path`` is an error: nothing already there is replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
