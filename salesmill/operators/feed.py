"""The live feed: incoming sale lines, grouped into bursts that are accepted or rejected atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from salesmill.operators.facts import join_dimensions
from salesmill.operators.validation import (
    VIOLATIONS_COLUMN,
    validate_amounts,
    validate_parent_keys,
    validate_schema,
    has_violation,
    split_valid_and_rejected,
)
from salesmill.schema import SALE_FIELDS, SALES
from salesmill.star import StarSchema

# Maps each count column in the rejected bursts report to its violation type.
_ERROR_COUNT_COLUMNS = {
    "null_lines": "null",
    "long_lines": "length",
    "orphan_lines": "unknown",
    "overflow_lines": "overflow",
}


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop redelivered rows. Duplicates match on every column, so they are combined map-side before the shuffle."""
    return deliveries.distinct()


def active_products(star: StarSchema) -> DataFrame:
    """Return the id, price and cost of active products."""
    return star.products.filter("is_active").select(
        "product_id", "unit_price", "cost_price"
    )


def active_reps(star: StarSchema) -> DataFrame:
    """Return the ids of active reps."""
    return star.reps.filter("is_active").select("rep_id")


def customer_ids(star: StarSchema) -> DataFrame:
    """Return all customer ids. Customers have no active flag."""
    return star.customers.select("customer_id")


def active_dimensions(star: StarSchema) -> DataFrame:
    """Union all dimension members that the feed may reference, keyed by ``dimension`` and ``member_id``."""

    def tag_dimension(dimension: str, df: DataFrame) -> DataFrame:
        return df.select(lit(dimension).alias("dimension"), "*").withColumnRenamed(
            f"{dimension}_id", "member_id"
        )

    reps_and_customers = tag_dimension("rep", active_reps(star)).union(
        tag_dimension("customer", customer_ids(star))
    )
    return tag_dimension("product", active_products(star)).unionByName(
        reps_and_customers, allowMissingColumns=True
    )


def eligible_sales(lines: DataFrame, star: StarSchema) -> DataFrame:
    """Return the ``lines`` that reference an active product, an active rep and a known customer."""
    dimensions = active_products(star), active_reps(star), customer_ids(star)
    return join_dimensions(lines, dimensions, "left_semi").select(lines.columns)


def fill_catalogue_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fill null prices and costs from the catalogue, and flag the values that were filled."""
    catalogue = products.select(
        "product_id", struct("unit_price", "cost_price").alias("listed")
    )
    flag_columns = {"unit_price": "price_looked_up", "cost_price": "cost_looked_up"}
    catalogue_prices = col("listed")
    return (
        lines.join(catalogue, "product_id", "left")
        .withColumns(
            {
                flag: col(name).isNull() & catalogue_prices[name].isNotNull()
                for name, flag in flag_columns.items()
            }
        )
        .withColumns(
            {name: coalesce(name, catalogue_prices[name]) for name in flag_columns}
        )
        .select(*lines.columns, *flag_columns.values())
    )


def check_sales(
    lines: DataFrame, star: StarSchema, like: DataFrame | None = None
) -> DataFrame:
    """Validate ``lines`` against all fact table constraints, adding revenue, profit and ``faults``."""
    return validate_parent_keys(
        validate_amounts(validate_schema(lines, SALE_FIELDS)), SALES.parents, star, like
    )


def split_bursts(validated_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``check_sales`` by burst into valid lines and rejected lines with a ``reason``."""
    return split_valid_and_rejected(validated_lines, "burst_id", "line_no")


def rejected_bursts(lines: DataFrame, star: StarSchema) -> DataFrame:
    """Return one row per burst that would be rejected, with line counts by violation type."""
    bursts = (
        check_sales(lines, star)
        .groupBy("burst_id")
        .agg(
            count("*").alias("line_count"),
            count(VIOLATIONS_COLUMN).alias("bad_lines"),
            F.min(when(col(VIOLATIONS_COLUMN).isNotNull(), col("line_no"))).alias(
                "first_bad_line"
            ),
            *(
                count_if(has_violation(violation)).alias(name)
                for name, violation in _ERROR_COUNT_COLUMNS.items()
            ),
        )
    )
    return bursts.filter(col("bad_lines") > 0)
