"""Read-only source: a directory with one ``<table>.parquet`` file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmill.schema import TableSpec
from salesmill.star import StarSchema


@dataclass(frozen=True)
class Extracts:
    """Reader for operational table extracts and raw inputs, using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )

    def stream(self, spec: TableSpec, max_bytes: int | None = None) -> DataFrame:
        """Stream the table's existing and newly added files, oldest first.

        Each micro-batch is capped at ``max_bytes`` but always includes at least one file.
        Remaining files are deferred to later batches.
        """
        reader = self.spark.readStream.schema(spec.schema)
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{spec.name}.parquet}}")

    def star(self) -> StarSchema:
        return StarSchema(self.read)
