"""Customer analysis: concentration, retention, duplicate accounts and the effect of edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from salesmill.functions.clock import month_index, truncate_to_month
from salesmill.functions.labels import label_key
from salesmill.functions.money import zero_if_null, percent
from salesmill.operators.facts import (
    customer_subtotals,
    sales_with_known_product_and_rep,
)
from salesmill.operators.graph import connected_components
from salesmill.operators.grouping import grand_total, subtotals, totals
from salesmill.operators.ranking import add_running_sums
from salesmill.operators.sizing import prepare_lookup
from salesmill.operators.validation import VIOLATIONS_COLUMN, validate_schema
from salesmill.schema import CUSTOMER_DETAILS, TOTAL
from salesmill.star import StarSchema

_DETAIL_COLUMNS = [field.name for field in CUSTOMER_DETAILS]


def customer_concentration(star: StarSchema) -> DataFrame:
    """Rank customers with sales by revenue and compute the cumulative revenue share at each rank."""
    customer_totals = customer_subtotals(
        star, total_orders=lit(1), total_revenue="revenue"
    )
    ranked = add_running_sums(
        customer_totals.join(star.customers, "customer_id", "left_semi"),
        [desc("total_revenue"), "customer_id"],
        place=lit(1),
        cumulative_revenue=col("total_revenue"),
    )
    share = zero_if_null(
        percent("cumulative_revenue", grand_total(ranked, "total_revenue"))
    )
    return ranked.select(
        "customer_id",
        "place",
        "total_orders",
        "total_revenue",
        col("cumulative_revenue").cast(TOTAL),
        share.alias("cumulative_pct"),
    )


def customer_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    monthly = customer_subtotals(star, ["sale_month"], revenue="revenue")
    with_cohort = (
        monthly.join(star.customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", month_index("sale_month") - month_index("cohort_month")
        )
    )
    group_columns = ["cohort_month", "months_since"]
    cohorts = subtotals(
        with_cohort, group_columns, active_customers=lit(1), total_revenue="revenue"
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    with_cohort_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = percent("active_customers", "cohort_size").alias("retention_pct")
    return with_cohort_size.select(
        *group_columns, "cohort_size", "active_customers", "total_revenue", retention
    )


def build_account_links(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest customer id with the same email, or the same name, city and state.

    Linking only to the lowest id keeps the edge count linear when many accounts share a match key.
    Blank emails are not matched.
    """
    email = nullif(label_key("email"), lit(""))
    match_keys = array(
        when(email.isNotNull(), array(email)),
        array(*(label_key(column) for column in ("customer_name", "city", "state"))),
    )
    account_keys = customers.select(
        "customer_id", explode(match_keys).alias("identity")
    ).dropna()
    shared_keys = (
        account_keys.groupBy("identity")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    return account_keys.join(prepare_lookup(shared_keys), "identity").select(
        "customer_id", "first_id"
    )


def linked_customer_accounts(star: StarSchema) -> DataFrame:
    """Group transitively linked accounts and add each group's size and revenue."""
    components = connected_components(
        build_account_links(star.customers)
    ).withColumnRenamed("node", "customer_id")
    accounts = star.customers.join(components, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("group_id")
    )
    with_revenue = accounts.join(
        subtotals(star.sales, ["customer_id"], revenue="revenue"), "customer_id", "left"
    )
    groups = subtotals(
        with_revenue,
        ["group_id"],
        group_size=lit(1),
        group_revenue=zero_if_null("revenue"),
    )
    return accounts.join(prepare_lookup(groups), "group_id").select(
        "customer_id", *groups.columns
    )


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that pass schema validation for the customers table."""
    return (
        validate_schema(edits, CUSTOMER_DETAILS)
        .filter(col(VIOLATIONS_COLUMN).isNull())
        .drop(VIOLATIONS_COLUMN)
    )


def latest_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each customer, ordered by ``edited_at`` and then ``edit_id``.

    Spark applies the top-1 limit per customer before the shuffle, regardless of the number of edits.
    """
    recency_window = Window.partitionBy("customer_id").orderBy(
        desc("edited_at"), desc("edit_id")
    )
    return (
        filter_valid_edits(edits)
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") == 1)
        .drop("age")
    )


def apply_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest valid edits into ``customers``, adding a ``merge_action`` of insert, update or keep."""
    existing = customers.select(
        "customer_id", "created_at", struct(*_DETAIL_COLUMNS).alias("old")
    )
    updates = latest_valid_edits(edits).select(
        "customer_id", "edited_at", struct(*_DETAIL_COLUMNS).alias("new")
    )
    old, new = col("old"), col("new")
    return existing.join(updates, "customer_id", "full").select(
        "customer_id",
        *(coalesce(new, old)[name].alias(name) for name in _DETAIL_COLUMNS),
        coalesce("created_at", "edited_at").alias("created_at"),
        when(old.isNull(), "insert")
        .when(old != new, "update")
        .otherwise("keep")
        .alias("merge_action"),
    )


def restate_region_revenue(star: StarSchema, edits: DataFrame) -> DataFrame:
    """Compute monthly revenue per region before and after applying ``edits``.

    Reports look up the customer's region at query time (SCD Type 1), so a region change reassigns all past sales.
    """
    regions = star.customers.select("customer_id", col("region").alias("before")).join(
        latest_valid_edits(edits).select("customer_id", col("region").alias("after")),
        "customer_id",
        "full",
    )
    monthly = customer_subtotals(star, ["sale_month"], revenue="revenue")
    with_regions = monthly.join(
        regions.withColumn("after", coalesce("after", "before")), "customer_id"
    )
    transitions = subtotals(
        with_regions, ["sale_month", "before", "after"], revenue="revenue"
    )
    unpivoted = transitions.unpivot(
        ["sale_month", "revenue"], ["before", "after"], "side", "region"
    ).dropna(subset="region")
    amounts = {
        f"revenue_{side}": zero_if_null(when(col("side") == side, col("revenue")))
        for side in ("before", "after")
    }
    return totals(unpivoted, ["sale_month", "region"], **amounts)


def revenue_by_region_as_sold(star: StarSchema, edits: DataFrame) -> DataFrame:
    """Compute monthly revenue by the customer's region as of the sale date, unaffected by later edits.

    The stored region applies until the customer's first valid edit. This point-in-time join unions
    sales and edits into one timeline and uses the running edit count as the version. Unlike a range
    join, it scales linearly for accounts with many sales and many edits.
    """
    sales = sales_with_known_product_and_rep(star).select(
        "sale_id", "customer_id", "sale_date", "revenue"
    )
    changes = (
        filter_valid_edits(edits)
        .select("customer_id", "edited_at", "edit_id", "region")
        .distinct()
    )
    timeline = add_running_sums(
        sales.join(edits, "customer_id", "left_semi").unionByName(
            changes, allowMissingColumns=True
        ),
        order_by=[
            coalesce("sale_date", "edited_at"),
            asc_nulls_last("edit_id"),
            "sale_id",
        ],
        group=["customer_id"],
        version=col("edit_id").isNotNull().cast("int"),
    )
    join_keys = ["customer_id", "version"]
    initial_version = lit(0).alias("version")
    region_history = timeline.dropna(subset="edit_id").select(*join_keys, "region")
    region_history = region_history.union(
        star.customers.select("customer_id", initial_version, "region")
    )
    sales_without_edits = sales.join(edits, "customer_id", "left_anti").select(
        "*", initial_version
    )
    versioned_sales = sales_without_edits.union(
        timeline.dropna(subset="sale_id").select(sales_without_edits.columns)
    )
    versioned_sales = versioned_sales.withColumn(
        "sale_month", truncate_to_month("sale_date")
    )
    monthly = subtotals(versioned_sales, [*join_keys, "sale_month"], revenue="revenue")
    return totals(
        monthly.join(region_history, join_keys),
        ["sale_month", "region"],
        total_revenue="revenue",
    )
