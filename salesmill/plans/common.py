"""Shared helpers for plans: scratch warehouses, view totals and reference SQL."""

import re
from importlib.resources import files

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from salesmill.schema import TOTAL, TableSpec
from salesmill.sources.scratch import scratch_path
from salesmill.sources.warehouse import Warehouse, open_star

# The orders, revenue and profit column names of each view.
VIEW_AMOUNTS = {
    "daily_sales_summary": ("total_orders", "total_revenue", "total_profit"),
    "rep_performance": ("total_orders", "actual_revenue", "actual_profit"),
    "today_kpi": ("orders_today", "revenue_today", "profit_today"),
}


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Warehouse:
    """Create a warehouse in scratch space, initialized with copies of ``seed_tables`` from ``data_dir``."""
    warehouse = Warehouse(spark, scratch_path(spark, "trial"))
    warehouse.store(open_star(spark, data_dir), seed_tables)
    return warehouse


def view_totals(view: str) -> list[Column]:
    """Return row count, orders, revenue and profit aggregates for a table with the schema of ``view``."""
    orders, revenue, profit = map(F.sum, VIEW_AMOUNTS[view])
    amounts = revenue.cast(TOTAL).alias("total_revenue"), profit.cast(TOTAL).alias(
        "total_profit"
    )
    return [count("*").alias("row_count"), orders.alias("total_orders"), *amounts]


def load_reference_sql(name: str) -> str:
    """Load the standalone DuckDB query that computes a plan's expected result from the input tables, for testing."""
    return f"{_render_sql_template('shared_relations')}SELECT * FROM (\n{_render_sql_template(name)})"


def _render_sql_template(name: str) -> str:
    """Read a template from the ``sql`` directory, recursively replacing each ``${name}`` with the named template."""
    template = (files("salesmill.plans") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: _render_sql_template(match[1]), template
    )
