"""Bulk loads of dimensions and rep targets, and upserts of customer account edits."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from salesmill.operators import validation
from salesmill.operators.customers import apply_edits
from salesmill.operators.feed import deduplicate_deliveries
from salesmill.operators.validation import VIOLATIONS_COLUMN
from salesmill.schema import (
    CUSTOMER_DETAILS,
    CUSTOMER_EDITS,
    CUSTOMERS,
    TARGETS,
    TableSpec,
)
from salesmill.session import run_concurrently
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse


def load_table(
    lines: DataFrame, warehouse: Warehouse, spec: TableSpec, now: datetime
) -> DataFrame:
    """Append bulk-load ``lines`` to the products, customers, reps or targets table.

    ``lines`` has a ``line_id``, a ``load_id`` and any of the table's columns, typed or as strings;
    missing columns get their defaults. If any line is invalid, its entire load is quarantined.
    Valid lines get consecutive surrogate keys in ``line_id`` order and are returned as stored.
    """
    table = warehouse.stored(spec)
    key_col = spec.id_column
    checked_df = validation.validate_rows(
        lines.withColumn("raw", struct("*")), spec, warehouse.star(), now
    )
    valid_df, rejected_df = validation.split_valid_and_rejected(
        materialize(checked_df), "load_id", "line_id"
    )

    max_key = table.highest(key_col)
    keyed_df = validation.assign_surrogate_keys(
        valid_df.drop("raw"), key_col, ["line_id"], max_key
    )
    quarantine = warehouse.quarantine(spec.name, lines.schema)
    writes = [
        partial(table.append, keyed_df),
        partial(quarantine.append, rejected_df.select("raw.*", "reason")),
    ]
    run_concurrently(warehouse.spark, writes)

    inserted_df = table.read().filter(col(key_col) > max_key)
    return (
        keyed_df.select("line_id", key_col)
        .join(inserted_df, key_col)
        .select("line_id", *spec.columns)
    )


def load_targets(lines: DataFrame, warehouse: Warehouse, now: datetime) -> DataFrame:
    """Append targets for the month of ``now``. A rep who already has a target gets an additional row."""
    return load_table(with_target_month(lines, now), warehouse, TARGETS, now)


def with_target_month(target_lines: DataFrame, now: datetime) -> DataFrame:
    """Set ``target_month`` to the first day of the month of ``now``."""
    return target_lines.withColumn("target_month", lit(now.date().replace(day=1)))


def merge_customer_edits(edits: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each customer's latest valid edit; return the stored customers with their ``merge_action``.

    Valid edits are appended to a log and the latest is selected from that log, so a late-arriving
    edit cannot overwrite a newer one. Invalid edits are quarantined.
    """
    table_name = CUSTOMER_EDITS.name
    key_cols = CUSTOMER_EDITS.key_columns
    edit_log = warehouse.stored(CUSTOMER_EDITS)
    quarantine = warehouse.quarantine(table_name, CUSTOMER_EDITS.schema)
    checked_df = validation.validate_schema(
        deduplicate_deliveries(edits), CUSTOMER_DETAILS
    ).withColumnRenamed(VIOLATIONS_COLUMN, "reason")
    run_concurrently(
        warehouse.spark,
        [
            partial(
                edit_log.append_missing,
                checked_df.filter(col("reason").isNull()),
                key_cols,
            ),
            partial(
                quarantine.append_missing, checked_df.dropna(subset="reason"), key_cols
            ),
        ],
    )
    customers_table = warehouse.stored(CUSTOMERS)
    merged_df = materialize(
        apply_edits(
            customers_table.read(),
            edit_log.read().join(edits, "customer_id", "left_semi"),
        )
    )
    customers_table.rewrite(merged_df)
    return customers_table.read().join(
        merged_df.select("customer_id", "merge_action"), "customer_id"
    )
