"""Parquet tables with a declared schema, on any Hadoop-compatible file system."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id
from pyspark.sql.types import StructType

from salesmill.session import changed_settings

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16
_LISTING_LOCK = Lock()

# Sorting Parquet rows takes about ten times their on-disk size in memory.
_MAX_SORTED_BYTES = 32 * 2**20
# Below this average row count per file, rebalancing by the partition column is worth the shuffle.
_MIN_FILE_ROWS = 50_000
# Pack files into scan tasks by size, even if that reduces parallelism.
_PACKED_SCAN_SETTINGS = {
    "spark.sql.files.minPartitionNum": 1,
    "spark.sql.files.openCostInBytes": "16k",
}


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on its file system."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def limit_scan_partition_size(
    spark: SparkSession, full: bool = False
) -> AbstractContextManager[None]:
    """Temporarily cap the scan partition size so that each task can sort its input without spilling.

    If ``full`` is set, also pack partitions up to that size, so that writing them compacts small files.
    """
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(current_max_bytes, _MAX_SORTED_BYTES)
    }
    return changed_settings(
        spark, settings | _PACKED_SCAN_SETTINGS if full else settings
    )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table, optionally partitioned by a date or batch number column and sorted within its files.

    A table that has not been written yet reads as empty. If ``gather`` is false, each task writes
    its own rows, with no shuffle by the partition column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    order_by: tuple[str, ...] = ()
    subdivide_by: str | None = None
    gather: bool = True

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last ``overwrite`` completed, based on the ``_SUCCESS`` marker."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def partition(self, value: object) -> ParquetTable:
        """Return one partition as a standalone table, without the partition column."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        return ParquetTable(
            self.spark, f"{self.path}/{self.partition_by}={value}", data_schema
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema. Spark optimizes away joins and unions with it."""
        return self.conform(self.spark.range(1).drop("id")).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the table's columns from ``df``, filling missing ones with nulls."""
        null_exprs = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        }
        return df.selectExpr(
            *(
                name if name in df.columns else null_expr
                for name, null_expr in null_exprs.items()
            )
        )

    def read(self) -> DataFrame:
        if self._is_half_rewritten():
            return self._spare.read()
        return self.read_folders([self.path] if self.exists() else [])

    def read_partitions(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``df``, without listing files in the others."""
        return self.read_folders(self._folders(df))

    def read_partitions_apart(self, df: DataFrame) -> DataFrame:
        """Like ``read_partitions``, but scan each partition separately so that no task spans two of them."""
        scans = [self.read_folders([path]) for path in self._folders(df)]
        return reduce(DataFrame.union, scans) if scans else self.empty()

    def partition_values(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        values_df = (
            df.select(self.partition_by)
            .distinct()
            .select(col(self.partition_by).cast("string"))
        )
        return [value for (value,) in values_df.collect()]

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the given directories of the table, all of which must exist."""
        if not paths:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # By default Spark runs one listing task per partition, and that overhead exceeds the listing time.
        listing_tasks = max(
            _MIN_LISTING_TASKS, self.spark.sparkContext.defaultParallelism
        )
        with _LISTING_LOCK, changed_settings(
            self.spark, {_LISTING_PARALLELISM_KEY: listing_tasks}
        ):
            return reader.parquet(*paths).selectExpr(*self.schema.names)

    def highest(self, column: str) -> int:
        """Return the maximum of an integer column, or 0 if the table is empty. Reads only the Parquet footers."""
        pushdown_session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
        pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", True)
        return (
            replace(self, spark=pushdown_session)
            .read()
            .select(F.max(column))
            .first()[0]
            or 0
        )

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream existing and new rows of an unpartitioned, append-only table in batches of about ``max_bytes``."""
        rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        return (
            self.spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **rate_limit)
            .parquet(self.path)
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` to write few files per partition. Large partitions are still split across tasks."""
        return self._sorted(
            df.hint("rebalance", self.partition_by)
            if self.partition_by and self.gather
            else df
        )

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a rebalance would produce small files. Triggers a Spark job."""
        rows_by_file = df.select(
            spark_partition_id().alias("task"), self.partition_by
        ).groupBy("task", self.partition_by)
        return (
            rows_by_file.count().select(avg("count")).first()[0] or 0
        ) < _MIN_FILE_ROWS

    def create(self, df: DataFrame) -> None:
        """Write a new table, failing if its path already exists."""
        self._writer(self.arrange(df), "errorifexists").save()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing data unchanged."""
        if self._is_half_rewritten():
            self._copy_spare()
        self._writer(self.arrange(df), "append").save()

    def missing(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Files outside their key range are skipped."""
        if not self.exists():
            return df
        min_key, max_key = df.select(F.min(key_cols[0]), F.max(key_cols[0])).first()
        return df.join(
            self.read().filter(col(key_cols[0]).between(min_key, max_key)),
            list(key_cols),
            "left_anti",
        )

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table, making the append idempotent."""
        self.append(self.missing(df, key_cols))

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Replace all rows. If ``arranged`` is set, write ``df`` with its existing partitioning and sort order."""
        self._writer(df if arranged else self.arrange(df), "overwrite").save()

    def rewrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Safely overwrite a table that cannot be rebuilt from source. ``df`` may read from the table itself.

        Existing data is kept until the new data is fully written to a staging copy. If the job is
        then interrupted while replacing the table, ``read`` falls back to that copy and the next
        write restores the table from it.
        """
        if self._is_half_rewritten() or not self.exists():
            self.overwrite(df, arranged)
        else:
            self._spare.overwrite(df, arranged)
            self._copy_spare()
        if self._spare.exists():
            self._spare._writer(self.empty(), "overwrite").option(
                _WRITE_SUCCESS_MARKER, False
            ).save()

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
        self._writer(self.arrange(df), "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    @property
    def _spare(self) -> ParquetTable:
        return replace(self, path=f"{self.path}.spare")

    def _folders(self, df: DataFrame) -> list[str]:
        if not self.exists():
            return []
        partition_glob = self.partition(f"{{{','.join(self.partition_values(df))}}}")
        return glob_paths(self.spark, partition_glob.path)

    def _is_half_rewritten(self) -> bool:
        return not self.is_complete() and self._spare.is_complete()

    def _copy_spare(self) -> None:
        self.overwrite(self._sorted(self._spare.read()), arranged=True)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(self.partition_by, *self.order_by)
            if self.partition_by
            else df
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        options = {
            "path": self.path,
            "compression": "zstd",
            "partitionOverwriteMode": "static",
            _WRITE_SUCCESS_MARKER: True,
            # Jobs share one temporary directory by default and would commit files left there by a killed job.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
        }
        writer = (
            df.selectExpr(*self.schema.names)
            .write.format("parquet")
            .mode(mode)
            .options(**options)
        )
        return writer.partitionBy(*filter(None, [self.partition_by, self.subdivide_by]))
