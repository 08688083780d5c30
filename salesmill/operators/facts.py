"""Filters and dimension joins for the sales fact table.

No join forces a broadcast. Spark broadcasts dimensions within the configured threshold and
shuffles larger ones, in which case skewed keys are handled by pre-aggregation or salting.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmill.functions.clock import timestamp_ntz_literal
from salesmill.operators.grouping import (
    Amount,
    merge_label_variants,
    select_amounts,
    subtotals,
)
from salesmill.operators.sizing import fits_broadcast
from salesmill.operators.skew import join_dimension, join_two_dimensions
from salesmill.star import StarSchema

REPORTING_HORIZON_DAYS = 90

# Grouping by these columns reduces each customer's sales to a few rows.
_COARSE_GRAIN_COLUMNS = {"customer_id", "rep_id", "sale_month", "status"}


def product_attributes(star: StarSchema) -> DataFrame:
    """Select the product attributes used to enrich sales. ``list_price`` is the current catalogue price."""
    return star.products.selectExpr(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "unit_price list_price",
    )


def customer_attributes(star: StarSchema) -> DataFrame:
    """Select the customer attributes used to enrich sales, including the reporting ``region``."""
    return star.customers.selectExpr(
        "customer_id", "customer_name", "city", "state", "region", "segment"
    )


def rep_attributes(star: StarSchema) -> DataFrame:
    """Select the rep attributes used to enrich sales."""
    return star.reps.selectExpr("rep_id", "rep_name", "department", "region rep_region")


def enrich_sales(sales: DataFrame, star: StarSchema) -> DataFrame:
    """Inner join ``sales`` to their product, customer and rep attributes.

    Inactive products and reps still match. The small product dimension is joined last to keep its
    string columns out of the other two joins' shuffles. Supports batch and streaming DataFrames.
    """
    reps, customers, products = dimensions = (
        rep_attributes(star),
        customer_attributes(star),
        product_attributes(star),
    )
    if not sales.isStreaming and not any(map(fits_broadcast, (sales, reps, customers))):
        return join_dimensions(
            join_two_dimensions(sales, customers, reps), [products], like=sales
        )
    # Assume a stream has the same skewed keys as the stored sales.
    needs_history = sales.isStreaming and not all(map(fits_broadcast, dimensions))
    return join_dimensions(
        sales, dimensions, like=star.sales if needs_history else sales
    )


def join_dimensions(
    sales: DataFrame,
    dimensions: Sequence[DataFrame],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``sales`` to each of ``dimensions`` in order, using ``join_dimension``."""
    like = sales if like is None else like
    for dimension in dimensions:
        sales = join_dimension(sales, dimension, how, like)
    return sales


def star_subtotals(star: StarSchema, by: Sequence[str], **amounts: Amount) -> DataFrame:
    """Compute ``subtotals`` of the enriched sales. ``amounts`` may reference sale and product columns.

    The customer and rep dimensions grow over time. If either is too large to broadcast and the
    grain is coarse enough to benefit, sales are pre-aggregated by customer and rep before the
    shuffle joins. At a fine grain, this would add a second shuffle of nearly all sales.
    """
    dimensions = _prune_columns(customer_attributes(star), by), _prune_columns(
        rep_attributes(star), by
    )
    sales = star.sales.join(product_attributes(star), "product_id")
    grain = list(
        dict.fromkeys(
            [
                "customer_id",
                "rep_id",
                *(column for column in by if column in sales.columns),
            ]
        )
    )
    if _COARSE_GRAIN_COLUMNS.issuperset(grain) and not all(
        map(fits_broadcast, dimensions)
    ):
        joined = (
            subtotals(sales, grain, **amounts)
            .join(dimensions[0], "customer_id")
            .join(dimensions[1], "rep_id")
        )
    else:
        joined = join_dimensions(
            select_amounts(sales, ["sale_id", *grain], amounts),
            dimensions,
            like=star.sales,
        )
    return subtotals(joined, by, **{name: name for name in amounts})


def star_totals(star: StarSchema, by: Sequence[str], **amounts: Amount) -> DataFrame:
    """Compute ``star_subtotals`` and merge variants of the same label."""
    return merge_label_variants(star_subtotals(star, by, **amounts), by)


def sales_with_known_product_and_rep(star: StarSchema) -> DataFrame:
    """Return the sales whose product and rep exist, without checking the customer."""
    return star.sales.join(star.products, "product_id", "left_semi").join(
        star.reps, "rep_id", "left_semi"
    )


def customer_subtotals(
    star: StarSchema, by: Sequence[str] = (), **amounts: Amount
) -> DataFrame:
    """Sum sales with a known product and rep by customer id and ``by``, including unknown customer ids.

    Callers join the customer dimension after aggregation, when even a skewed key has only a few rows.
    """
    return subtotals(
        sales_with_known_product_and_rep(star), ["customer_id", *by], **amounts
    )


def sales_on_day(sales: DataFrame, day: date) -> DataFrame:
    """Return the sales for one calendar day. The month predicate enables partition pruning on stored tables."""
    return sales.filter(
        (col("sale_month") == day.replace(day=1)) & (col("sale_day") == day)
    )


def sales_since(sales: DataFrame, day: date) -> DataFrame:
    """Return the sales dated on or after ``day``."""
    return sales.filter(
        (col("sale_month") >= day.replace(day=1)) & (col("sale_day") >= day)
    )


def iter_expanding_sales_windows(sales: DataFrame) -> Iterator[DataFrame]:
    """Yield the latest day's sales, then progressively longer lookback windows, and finally all sales.

    For a stored table, only the latest month partition is scanned to find that day.
    """
    months = {
        match[1]
        for path in sales.inputFiles()
        if (match := re.search(r"/sale_month=([\d-]{10})/", path))
    }
    recent_sales = (
        sales.filter(col("sale_month") == date.fromisoformat(max(months)))
        if months
        else sales
    )
    (last_day,) = recent_sales.select(F.max("sale_day")).first()
    for lookback_days in (0, 7, 60, 500) if last_day else ():
        yield sales_since(
            sales, date.fromordinal(max(last_day.toordinal() - lookback_days, 1))
        )
    yield sales


def trailing_sales(
    sales: DataFrame, now: datetime, days: int = REPORTING_HORIZON_DAYS
) -> DataFrame:
    """Return the sales in the trailing window ``(now - days, now]``."""
    start = now - timedelta(days=days)
    month_filter = col("sale_month").between(start.date().replace(day=1), now.date())
    return sales.filter(
        month_filter
        & (col("sale_date") > timestamp_ntz_literal(start))
        & (col("sale_date") <= timestamp_ntz_literal(now))
    )


def _prune_columns(dimension: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    join_key, *attribute_columns = dimension.columns
    return dimension.select(
        join_key,
        *(column for column in attribute_columns if column in required_columns),
    )
