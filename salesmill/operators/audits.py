"""Data quality checks on stored tables: revenue reconciliation, duplicate sales and price deviations."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from salesmill.functions.clock import truncate_to_month
from salesmill.functions.labels import label_key
from salesmill.functions.money import zero_if_null, percent
from salesmill.operators.facts import product_attributes
from salesmill.operators.grouping import subtotals
from salesmill.operators.sizing import prepare_lookup
from salesmill.operators.targets import REP_MONTH_KEY
from salesmill.schema import (
    CUSTOMERS,
    PRODUCTS,
    REPS,
    SALE_FIELDS,
    SALES,
    STAR_TABLES,
    TEXT,
    TOTAL,
)
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema

# Expected deviation of the charged price from the list price, as a fraction of the list price.
PRICE_TOLERANCE = Decimal("0.05")

LABEL_COLUMNS = {
    PRODUCTS: ["category", "sub_category"],
    CUSTOMERS: ["city", "state", "region", "segment"],
    REPS: ["rep_name", "department", "region"],
    SALES: ["status", "channel"],
}


def table_row_counts(star: StarSchema) -> DataFrame:
    """Return the row count of each star schema table, plus total revenue and profit for the sales table."""
    counts = []
    for spec in STAR_TABLES:
        measures = (
            {"total_revenue": "revenue", "total_profit": "profit"}
            if spec == SALES
            else {}
        )
        totals = subtotals(star.table(spec), [], count=lit(1), **measures)
        counts.append(
            totals.select(
                lit(spec.name).alias("table_name"),
                zero_if_null("count").alias("row_count"),
                *measures
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts)


def reconcile_revenue(star: StarSchema) -> DataFrame:
    """Reconcile monthly revenue between the fact table and the two main views.

    The daily summary excludes sales with any unmatched foreign key. The rep view excludes unknown
    reps and counts a rep's monthly revenue once per target for that month.
    """
    target_counts = star.targets.groupBy(
        "rep_id", truncate_to_month("target_month").alias("sale_month")
    ).count()
    flagged_sales = star.sales.join(
        star.products.selectExpr("product_id", "true AS is_listed"),
        "product_id",
        "left",
    )
    matched_revenue = when(col("is_listed"), col("revenue"))
    customer_totals = subtotals(
        flagged_sales,
        ["customer_id", *REP_MONTH_KEY],
        revenue="revenue",
        matched=matched_revenue,
    )
    customer_totals = customer_totals.join(
        star.customers.selectExpr("customer_id", "true AS is_customer"),
        "customer_id",
        "left",
    )
    rep_months = (
        subtotals(
            customer_totals,
            REP_MONTH_KEY,
            revenue="revenue",
            matched=when(col("is_customer"), col("matched")),
        )
        .join(target_counts, REP_MONTH_KEY, "left")
        .join(star.reps.select("rep_id", lit(True).alias("is_known")), "rep_id", "left")
    )
    revenue = col("revenue")
    fan_out = when(col("is_known"), coalesce("count", lit(1))).otherwise(0)
    monthly_totals = subtotals(
        rep_months,
        ["sale_month"],
        fact_revenue=revenue,
        matched=when(col("is_known"), col("matched")),
        rep_view_revenue=(revenue * fan_out).cast(TOTAL),
        unknown_rep_revenue=zero_if_null(when(fan_out == 0, revenue)),
        overcounted_revenue=(revenue * greatest(fan_out - 1, lit(0))).cast(TOTAL),
    )
    return monthly_totals.select(
        "sale_month",
        "fact_revenue",
        zero_if_null("matched").alias("summary_revenue"),
        (col("fact_revenue") - zero_if_null("matched"))
        .cast(TOTAL)
        .alias("unmatched_revenue"),
        "rep_view_revenue",
        "unknown_rep_revenue",
        "overcounted_revenue",
    )


def double_posted_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that duplicate an earlier one in all ten sale fields, with the revenue they overstate.

    A cheap first pass over 64-bit fingerprints finds a small set of candidates. Only these are
    compared field by field, so hash collisions cannot cause false positives.
    """
    key_columns = [
        label_key(field.name) if field.data_type == TEXT else col(field.name)
        for field in SALE_FIELDS
    ]
    hashed_sales = sales.withColumn(
        "fingerprint", xxhash64(*(f.name for f in SALE_FIELDS if f.data_type != TEXT))
    )
    duplicate_hashes = (
        hashed_sales.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    candidates = hashed_sales.join(
        prepare_lookup(duplicate_hashes), "fingerprint", "left_semi"
    )
    candidates = materialize(
        candidates.select("sale_id", "revenue", struct(*key_columns).alias("posting"))
    )
    originals = candidates.groupBy("posting").agg(
        F.min("sale_id").alias("original_sale_id"), count("*").alias("postings")
    )
    return (
        candidates.join(prepare_lookup(originals), "posting")
        .filter(col("sale_id") != col("original_sale_id"))
        .select("sale_id", "original_sale_id", "postings", "revenue")
    )


def find_price_deviations(
    star: StarSchema, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Return the sales that deviate from the list price by more than ``tolerance``. Bounds are rounded to the cent."""
    list_price = col("list_price")
    unit_price = col("unit_price")
    price_bounds = product_attributes(star).withColumns(
        {
            "lowest": F.round(list_price * (1 - tolerance), 2),
            "highest": F.round(list_price * (1 + tolerance), 2),
        }
    )
    within_tolerance = unit_price.between(
        least("lowest", "highest"), greatest("lowest", "highest")
    )
    deviation = percent(unit_price - list_price, list_price).alias("deviation_pct")
    outliers = star.sales.join(price_bounds, "product_id").filter(~within_tolerance)
    return outliers.select(
        "sale_id",
        "sale_date",
        "product_id",
        "rep_id",
        unit_price,
        list_price,
        deviation,
    )


def label_spellings(star: StarSchema) -> DataFrame:
    """Map each spelling in the grouping columns to its canonical label: the equivalent spelling that sorts first."""
    spellings = reduce(
        DataFrame.unionByName,
        (
            star.table(spec)
            .unpivot([], columns, "column_name", "spelling")
            .select(lit(spec.name).alias("table_name"), "column_name", "spelling")
            for spec, columns in LABEL_COLUMNS.items()
        ),
    )
    spelling_counts = subtotals(spellings.dropna(), spellings.columns, row_count=lit(1))
    label_window = Window.partitionBy(
        "table_name", "column_name", label_key("spelling")
    )
    return spelling_counts.withColumns(
        {
            "label": F.min("spelling").over(label_window),
            "label_rows": F.sum("row_count").over(label_window),
        }
    )
