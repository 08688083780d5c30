"""Helpers for starting, resuming and draining streaming jobs.

Every job takes ``every``: a trigger interval such as ``"5 seconds"`` keeps it running, and None
processes all available data and stops. Either way it resumes from its checkpoint in the warehouse.
"""

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmill.schema import TableSpec
from salesmill.session import changed_settings
from salesmill.sources.scratch import is_local, scratch_path
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema

# Trigger intervals for ingesting sales, refreshing dashboard tables and checking alerts.
INGEST_INTERVAL = "5 seconds"
REFRESH_INTERVAL = "30 seconds"
ALERT_INTERVAL = "1 hour"

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start the streaming query for ``writer``, resuming from ``checkpoint``."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint).start()


def start_stateful(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    job: str,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stateful query, keeping state off-heap in RocksDB unless the session configures another provider.

    Each state store adds overhead to every batch, so jobs with little state should use few ``state_partitions``.
    The default is one store per shuffle partition, or one per core in local mode.
    """
    spark = warehouse.spark
    settings = {
        _STATE_PROVIDER_KEY: spark.conf.get(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    }
    if state_partitions or is_local(spark):
        settings["spark.sql.shuffle.partitions"] = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so a temporary override is enough.
    with changed_settings(spark, settings):
        return start(writer, warehouse.checkpoint(job), every)


def snapshot_tables(
    spark: SparkSession, star: StarSchema, specs: Collection[TableSpec]
) -> StarSchema:
    """Return ``star`` with snapshots of the given tables, isolating a running job from concurrent loads and edits."""
    snapshot = Warehouse(spark, scratch_path(spark, "dimensions"))
    snapshot.store(star, specs)
    return StarSchema(
        lambda spec: snapshot.stored(spec).read() if spec in specs else star.table(spec)
    )
