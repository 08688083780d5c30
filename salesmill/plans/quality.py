"""Plans for read-only data quality checks on stored and incoming data."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmill.functions.clock import current_time
from salesmill.functions.clock import truncate_to_month
from salesmill.jobs.loads import with_target_month
from salesmill.operators import audits, feed, validation
from salesmill.operators.messages import parse_messages
from salesmill.schema import (
    CUSTOMERS,
    NEW_CUSTOMERS,
    NEW_PRODUCTS,
    NEW_TARGETS,
    PRODUCTS,
    SALE_FEED,
    SALE_MESSAGES,
    SALES,
    TARGETS,
    TableSpec,
)
from salesmill.sources.extracts import Extracts
from salesmill.sources.warehouse import open_star


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each star schema table, with total sales revenue and profit."""
    return audits.table_row_counts(open_star(spark, data_dir))


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the fact table and the two main views, accounting for every difference."""
    return audits.reconcile_revenue(open_star(spark, data_dir))


def double_posted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales posted under different ids."""
    return audits.double_posted_sales(open_star(spark, data_dir).sales)


def price_deviation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price deviates from the catalogue by more than 5%."""
    return audits.find_price_deviations(open_star(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling variant of the grouping labels to its canonical label."""
    return audits.label_spellings(open_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and rep ids referenced by stored or incoming rows but missing from the dimensions."""
    star = open_star(spark, data_dir)
    inputs = Extracts(spark, data_dir)
    feed_ids = inputs.read(SALE_FEED).select(
        *SALE_FEED.key_columns, *(parent.id_column for parent in SALES.parents)
    )
    child_tables = {
        SALES: star.sales,
        SALE_FEED: feed.deduplicate_deliveries(feed_ids),
        TARGETS: star.targets,
        NEW_TARGETS: inputs.read(NEW_TARGETS),
    }
    return validation.find_orphan_keys(child_tables, star)


def check_target_keys(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Find null or duplicate (rep, month) keys across stored and incoming targets."""
    now = now or current_time()
    incoming = with_target_month(Extracts(spark, data_dir).read(NEW_TARGETS), now)
    existing = open_star(spark, data_dir).targets.withColumn(
        "target_month", truncate_to_month("target_month")
    )
    return validation.find_invalid_keys(incoming, ["rep_id", "target_month"], existing)


def check_bulk_loads(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """List all violations in the pending customer, product and target loads, so they can be fixed before loading."""
    now = now or current_time()
    star = open_star(spark, data_dir)
    inputs = Extracts(spark, data_dir)
    pending_loads = {
        CUSTOMERS: inputs.read(NEW_CUSTOMERS),
        PRODUCTS: inputs.read(NEW_PRODUCTS),
        TARGETS: with_target_month(inputs.read(NEW_TARGETS), now),
    }
    violations = []
    for spec, df in pending_loads.items():
        validated = validation.validate_rows(df, spec, star, now).withColumn(
            "table_name", lit(spec.name)
        )
        violations.append(
            validation.explode_violations(
                validated, ["table_name", "load_id", "line_id"]
            )
        )
    return reduce(DataFrame.union, violations)


def check_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all schema violations in the raw sale messages."""
    parsed = parse_messages(_read_deduplicated(spark, data_dir, SALE_MESSAGES))
    return validation.explode_violations(parsed, SALE_MESSAGES.key_columns)


def rejected_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed bursts would be rejected, why, and how many valid rows each contains."""
    return feed.rejected_bursts(
        _read_deduplicated(spark, data_dir, SALE_FEED), open_star(spark, data_dir)
    )


def active_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows the feed may reference: active products with price and cost, active reps and all customers."""
    return feed.active_dimensions(open_star(spark, data_dir))


def eligible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that reference an active product, an active rep and a known customer."""
    return feed.eligible_sales(
        _read_deduplicated(spark, data_dir, SALE_FEED), open_star(spark, data_dir)
    )


def lookup_catalogue_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and cost of each feed row, filling missing values from the catalogue."""
    required_cols = (*SALE_FEED.key_columns, "product_id", "unit_price", "cost_price")
    feed_df = feed.deduplicate_deliveries(
        Extracts(spark, data_dir).read(SALE_FEED).select(*required_cols)
    )
    return feed.fill_catalogue_prices(feed_df, open_star(spark, data_dir).products)


def _read_deduplicated(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return feed.deduplicate_deliveries(Extracts(spark, data_dir).read(spec))
