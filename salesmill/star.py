"""The star schema as a collection of DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame

from salesmill.functions.clock import truncate_to_day, truncate_to_month
from salesmill.functions.money import stored_amount_columns
from salesmill.operators.sizing import prefilter_by_batch_keys, repartition_small_input
from salesmill.schema import CUSTOMERS, PRODUCTS, REPS, SALES, TARGETS, TableSpec


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Add any derived columns missing from ``sales``: revenue, profit, sale_day and sale_month.

    Revenue and profit are computed from the sale's own price and cost, and each is rounded to the
    cent independently. Supports both batch and streaming DataFrames.
    """
    derived = stored_amount_columns() | {
        "sale_day": truncate_to_day("sale_date"),
        "sale_month": truncate_to_month("sale_date"),
    }
    return sales.withColumns(
        {name: value for name, value in derived.items() if name not in sales.columns}
    )


class StarSchema:
    """The sales fact table, its three dimensions and the rep targets. Each table is loaded lazily."""

    def __init__(self, read: Callable[[TableSpec], DataFrame]):
        self._read = cache(read)

    @classmethod
    def of(cls, **tables: DataFrame) -> StarSchema:
        """Build a star schema from DataFrames keyed by table name."""
        return cls(lambda spec: tables[spec.name])

    def replace(self, spec: TableSpec, df: DataFrame) -> StarSchema:
        """Return a copy with the table for ``spec`` replaced by ``df``."""
        return StarSchema(
            lambda requested: df if requested == spec else self._read(requested)
        )

    def for_batch(self, sales: DataFrame) -> StarSchema:
        """Return a copy for a batch of ``sales``, prefiltering large dimensions so small batches avoid shuffling them."""

        def read(spec: TableSpec) -> DataFrame:
            return (
                prefilter_by_batch_keys(self._read(spec), sales, spec.id_column)
                if spec in SALES.parents
                else self._read(spec)
            )

        return StarSchema(read).replace(SALES, sales)

    def spread(self) -> StarSchema:
        """Return a copy with sales repartitioned across all cores if they are stored in a few small files."""
        return self.replace(
            SALES, repartition_small_input(self._read(SALES), SALES.id_column)
        )

    def table(self, spec: TableSpec) -> DataFrame:
        return self.sales if spec == SALES else self._read(spec)

    @cached_property
    def sales(self) -> DataFrame:
        """The fact table, including the columns added by ``with_derived_columns``."""
        return with_derived_columns(self._read(SALES))

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def reps(self) -> DataFrame:
        return self.table(REPS)

    @property
    def targets(self) -> DataFrame:
        return self.table(TARGETS)
