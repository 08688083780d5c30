"""Exact money arithmetic. Amounts are decimals; only unrounded ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

# SQL expressions for a sale's unrounded amounts. The discount is a fraction: 0.10 is 10%.
AMOUNT_FORMULAS = {
    "revenue": "quantity * unit_price * (1 - discount)",
    "profit": "quantity * (unit_price * (1 - discount) - cost_price)",
}


def stored_amount_columns() -> dict[str, Column]:
    """Return revenue and profit columns, rounded to the cent (half away from zero) and null on overflow."""
    return {
        name: expr(f"try_cast({formula} AS DECIMAL(12,2))")
        for name, formula in AMOUNT_FORMULAS.items()
    }


def money_sum(amount_col: str) -> Column:
    """Return the exact sum of a decimal column with scale 2 and precision up to 12.

    Spark stores a running sum of more than 18 digits as a byte array and decodes it for every
    row, which costs more than the scan. These amounts convert losslessly to whole cents, so
    they are summed as integers, split into high and low bits that cannot overflow below 8e12 rows.
    """
    cents = f"CAST(rint(CAST(`{amount_col}` AS DOUBLE) * 100) AS BIGINT)"
    high_sum = f"sum(shiftright({cents}, 20))"
    low_sum = f"sum({cents} & {2**20 - 1})"
    return expr(
        f"CAST((CAST({high_sum} AS DECIMAL(20,0)) * {2**20} + {low_sum}) * 0.01 AS DECIMAL(22,2))"
    )


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is null or zero."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if ``denominator`` is null or zero."""
    return ratio(numerator, denominator) * 100


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
