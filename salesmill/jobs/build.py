"""Warehouse setup: write the star schema, cluster and compact the sales table, and publish the views."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from salesmill.jobs.ingest import feed_ledger
from salesmill.jobs.sql_views import publish_warehouse
from salesmill.operators.audits import table_row_counts
from salesmill.schema import SALES, STAR_TABLES, TableSpec
from salesmill.session import run_concurrently
from salesmill.sources.parquet import limit_scan_partition_size
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema, with_derived_columns

# Columns commonly used to filter sales, besides the date.
CLUSTER_COLUMNS = ("rep_id", "product_id", "customer_id", "status")


class ConstraintViolation(ValueError):
    """A table violates its primary key or has nulls in a required column."""


def build_warehouse(
    star: StarSchema, warehouse: Warehouse, today: date | None = None
) -> DataFrame:
    """Write the five tables of ``star``, publish the views over them and return the stored row counts.

    Nothing is written if any table violates a constraint. Rows that reference an unknown customer,
    product or rep are still written, because extracts are taken at different times.
    """
    checks = [
        partial(broken_constraints, spec, star.table(spec)) for spec in STAR_TABLES
    ]
    violations = [
        violation
        for table_violations in run_concurrently(warehouse.spark, checks)
        for violation in table_violations
    ]
    if violations:
        raise ConstraintViolation("; ".join(violations))
    ledger = feed_ledger(warehouse)
    if ledger.exists() and "burst_id" not in star.sales.columns:
        # Sales ingested from the feed are about to be overwritten, so clear the ledger to allow reloading them.
        ledger.overwrite(ledger.empty())
    warehouse.store(star, STAR_TABLES)
    publish_warehouse(warehouse, today)
    return table_row_counts(warehouse.star())


def broken_constraints(spec: TableSpec, rows: DataFrame) -> list[str]:
    """Return violation messages for duplicate keys and nulls in required columns of ``rows``."""
    required_cols = [field.name for field in spec.key + spec.fields if field.required]
    null_counts = rows.agg(
        *(count_if(col(name).isNull()).alias(name) for name in required_cols)
    ).first()
    violations = [
        f"{spec.name}.{name} is null in {null_counts[name]} row(s)"
        for name in required_cols
        if null_counts[name]
    ]
    if (
        duplicate_key_count := rows.select(spec.key_columns)
        .dropna()
        .groupBy(spec.key_columns)
        .count()
        .filter("count > 1")
        .count()
    ):
        violations.append(
            f"{spec.name}.{spec.id_column} repeats {duplicate_key_count} value(s)"
        )
    return violations


def cluster_sales(
    sales: DataFrame, warehouse: Warehouse, by: str | None = None
) -> None:
    """Write ``sales`` partitioned by month, sorted by one of ``CLUSTER_COLUMNS`` if given, and then by time.

    Files cover disjoint sort key ranges, so a lookup can skip most of them using file statistics.
    The sale id is the last sort key, which lets a skewed rep or customer span many files.
    If ``sales`` was read from this warehouse, streams that consume the table are unaffected.
    """
    if by is not None and by not in CLUSTER_COLUMNS:
        raise ValueError(
            f"Sales can be ordered by one of {', '.join(CLUSTER_COLUMNS)}, not by {by}."
        )
    table = replace(
        warehouse.stored(SALES),
        order_by=(*([by] if by else []), "sale_date", "sale_id"),
    )
    sort_cols = [table.partition_by, *table.order_by]
    with warehouse.book.rewriting(sales) as df:
        sorted_df = (
            df.drop("revenue", "profit")
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        table.rewrite(table.conform(with_derived_columns(sorted_df)), arranged=True)


def compact_sales(warehouse: Warehouse) -> None:
    """Compact the small files in month partitions that have had sales appended since the last compaction.

    Each task merges several files from one partition into a single file, which avoids a shuffle.
    Compacted partitions are fully written to a staging table before they replace the originals. If a
    run is interrupted in between, other writers are blocked until the next run completes the swap.
    """
    sales_book = warehouse.book
    fact_table = replace(sales_book.facts, gather=False)
    staging_table = replace(fact_table, path=f"{fact_table.path}.merged")
    with sales_book.turn("compact") as state, limit_scan_partition_size(
        warehouse.spark, full=True
    ):
        if not state.get("is_merged"):
            appended_df = fact_table.read().filter(
                col("arrival") > state.get("compacted_arrival", 0)
            )
            staging_table.overwrite(fact_table.read_partitions_apart(appended_df))
            sales_book.marker.update(is_merged=True)
        fact_table.overwrite_partitions(staging_table.read())
        state.update(is_merged=False, compacted_arrival=state["arrival"])
