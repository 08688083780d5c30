"""Scratch storage for intermediate results, in the shared directory set by ``spark.checkpoint.dir``.

No data is stored only on executors, so jobs can recover from executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmill.session import changed_settings


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="salesmill-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return the checkpointed DataFrame."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for results that are read repeatedly and benefit from column pruning."""
    path = scratch_path(rows.sparkSession, "table")
    # Without this setting, the write's shuffle files stay on the executors until the next garbage collection.
    with changed_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
