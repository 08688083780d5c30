"""The warehouse directory that jobs write to: one subdirectory per table, plus streaming checkpoints."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from salesmill.operators.sizing import fits_broadcast
from salesmill.schema import (
    AMOUNT,
    COUNT,
    DAY,
    ID,
    SALES,
    TEXT,
    TIMESTAMP_NTZ,
    TableSpec,
)
from salesmill.session import run_concurrently
from salesmill.sources.extracts import Extracts
from salesmill.sources.markers import VersionedDatasets
from salesmill.sources.parquet import ParquetTable, limit_scan_partition_size
from salesmill.sources.sales_book import SalesStore
from salesmill.star import StarSchema, with_derived_columns

# Stored sales include revenue and profit. Appended rows also record their source feed line or
# message, and their append transaction number (``arrival``).
STORED_SALES_SCHEMA = (
    SALES.schema.add("revenue", AMOUNT)
    .add("profit", AMOUNT)
    .add("burst_id", ID)
    .add("line_no", COUNT)
    .add("sent_at", TIMESTAMP_NTZ)
    .add("message_id", ID)
    .add("arrival", ID)
    .add("sale_month", DAY)
)


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``. A lock serializes sales writes; other tables assume one writer at a time."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> ParquetTable:
        """Return the table called ``name``. ``schema`` may be a ``StructType`` or a DDL string."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return ParquetTable(
            self.spark, f"{self.root}/{name}", table_schema, partition_by
        )

    def stored(self, spec: TableSpec) -> ParquetTable:
        """Return a star schema table. Sales are partitioned by month and sorted by time within each file."""
        if spec == SALES:
            return ParquetTable(
                self.spark,
                f"{self.root}/{spec.name}",
                STORED_SALES_SCHEMA,
                "sale_month",
                ("sale_date",),
            )
        return self.table(spec.name, spec.schema)

    @property
    def book(self) -> SalesStore:
        """The ``SalesStore`` used by jobs that write or stream sales."""
        return SalesStore(self.stored(SALES))

    def published(self, name: str) -> VersionedDatasets:
        return VersionedDatasets(self.spark, f"{self.root}/{name}")

    def store(self, star: StarSchema, specs: Iterable[TableSpec]) -> None:
        """Overwrite each table in ``specs`` with the corresponding table from ``star``."""

        def write_table(spec: TableSpec) -> None:
            table = self.stored(spec)
            if spec != SALES:
                table.rewrite(star.table(spec), arranged=True)
                return
            with self.book.rewriting(star.sales) as sales_df, limit_scan_partition_size(
                self.spark
            ):
                table = replace(
                    table,
                    gather=fits_broadcast(sales_df) or table.is_scattered(sales_df),
                )
                # Compute revenue and profit last to keep them out of the shuffle and sort.
                table.rewrite(
                    table.conform(
                        with_derived_columns(
                            table.arrange(sales_df.drop("revenue", "profit"))
                        )
                    ),
                    arranged=True,
                )

        run_concurrently(self.spark, [partial(write_table, spec) for spec in specs])

    def quarantine(self, name: str, schema: StructType) -> ParquetTable:
        """Return the quarantine table for unmodified rejected rows, with ``schema`` plus a ``reason`` column."""
        return self.table(
            f"quarantine/{name}", StructType([*schema, StructField("reason", TEXT)])
        )

    def checkpoint(self, job_name: str, across_builds: bool = False) -> str:
        """Return a streaming job's checkpoint location. Each sales build gets a new one unless ``across_builds``."""
        build_suffix = "" if across_builds else f"-build-{self.book.state()['build']}"
        return f"{self.root}/checkpoints/{job_name}{build_suffix}"

    def stream(self, spec: TableSpec, max_bytes: int | None = None) -> DataFrame:
        """Stream a table's existing and newly appended rows, so live views stay current with ingestion."""
        return (self.book if spec == SALES else self.stored(spec)).stream(max_bytes)

    def star(self) -> StarSchema:
        return StarSchema(lambda spec: self.stored(spec).read())


def open_folder(spark: SparkSession, data_dir: str) -> Warehouse | Extracts:
    """Open ``data_dir`` as a ``Warehouse`` if it contains the stored sales table, otherwise as ``Extracts``."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.stored(SALES).exists() else Extracts(spark, data_dir)


def open_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Load the star schema from ``data_dir``, which is either a warehouse or a directory of extracts."""
    return open_folder(spark, data_dir).star()
