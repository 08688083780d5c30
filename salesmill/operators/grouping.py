"""Aggregation by labels that may have several spelling variants.

Rows are first summed by raw label value, using a hash aggregation with a map-side combine.
Labels are then normalized and merged on those subtotals only, so the cost of normalization does
not grow with the number of sales.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, grouping_id, lit
from pyspark.sql.types import DecimalType, StructField

from salesmill.functions.labels import label_key
from salesmill.functions.money import money_sum
from salesmill.schema import AMOUNT, TEXT, TOTAL

Amount = Column | str


def subtotals(df: DataFrame, by: Sequence[str], /, **amounts: Amount) -> DataFrame:
    """Sum ``amounts`` grouped by the exact values of ``by``. Supports batch and streaming DataFrames."""
    projected = select_amounts(df, by, amounts)
    return projected.groupBy(*by).agg(*_sum_expressions(projected, by))


def subtotals_by_grain(
    df: DataFrame, grains: Mapping[str, Sequence[str]], **amounts: Amount
) -> DataFrame:
    """Compute ``subtotals`` at several named grains in one pass using grouping sets.

    The ``grain`` column identifies each row's grain; grouping columns outside that grain are null.
    """
    by = list(
        dict.fromkeys(column for columns in grains.values() for column in columns)
    )
    grain_names = create_map(
        *(
            lit(item)
            for name, columns in grains.items()
            for item in (_grouping_id(by, columns), name)
        )
    )
    projected = select_amounts(df, by, amounts)
    grouped = projected.groupingSets(
        [list(columns) for columns in grains.values()], *by
    )
    return grouped.agg(
        grain_names[grouping_id().cast("int")].alias("grain"),
        *_sum_expressions(projected, by),
    )


def merge_label_variants(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge subtotals whose text columns in ``by`` normalize to the same labels.

    Non-grouping columns are summed. The lexicographically smallest variant is used as the display label.
    """
    label_columns = [column for column in by if df.schema[column].dataType == TEXT]
    if not label_columns:
        return df
    group_keys = [
        label_key(column).alias(f"{column}_key") if column in label_columns else column
        for column in by
    ]
    display_labels = [F.min(column).alias(column) for column in label_columns]
    return (
        df.groupBy(*group_keys)
        .agg(*display_labels, *_sum_expressions(df, by))
        .select(df.columns)
    )


def totals(df: DataFrame, by: Sequence[str], **amounts: Amount) -> DataFrame:
    """Sum ``amounts`` grouped by ``by``, merging label variants in its text columns."""
    return merge_label_variants(subtotals(df, by, **amounts), by)


def select_amounts(
    df: DataFrame, by: Sequence[str], amounts: Mapping[str, Amount]
) -> DataFrame:
    """Select only the ``by`` columns and the named ``amounts``."""
    return df.select(*by, *amounts.values()).toDF(*by, *amounts)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over ``df`` as a scalar subquery for use in row-level expressions."""
    return df.select(F.sum(column)).scalar()


def sum_column(field: StructField) -> Column:
    """Sum a column, keeping its name. Monetary sums stay exact and their precision does not grow on re-aggregation."""
    name, data_type = field.name, field.dataType
    if not isinstance(data_type, DecimalType) or data_type.scale != AMOUNT.scale:
        return F.sum(name).alias(name)
    if data_type.precision <= AMOUNT.precision:
        return money_sum(name).alias(name)
    return (
        F.sum(name)
        .cast(data_type if data_type.precision > TOTAL.precision else TOTAL)
        .alias(name)
    )


def _sum_expressions(df: DataFrame, by: Sequence[str]) -> list[Column]:
    return [sum_column(field) for field in df.schema if field.name not in by]


def _grouping_id(by: Sequence[str], grain: Sequence[str]) -> int:
    return sum(2**bit for bit, column in enumerate(reversed(by)) if column not in grain)
