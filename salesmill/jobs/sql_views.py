"""Register the tables and the three reporting views as temporary views for ad-hoc SQL.

The views are defined in SQL here, in addition to their DataFrame versions in ``operators.views``, because
Spark re-resolves a SQL view for every query. A DataFrame-backed view keeps its original file listing.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmill.functions.labels import RETURNED, label_key_sql
from salesmill.operators.views import SUMMARY_LABELS
from salesmill.schema import SALES, STAR_TABLES
from salesmill.sources.parquet import glob_paths
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema

_TODAY = "coalesce(report_date, current_date())"
_SHUFFLE_KEYS = "sale_day, rep_key, customer_key, product_key"


def _label_keys_subquery(table: str, columns: str, *labels: str) -> str:
    label_exprs = ", ".join(
        f"{name}, label_key({name}) AS {name}_key" for name in labels
    )
    return f"(SELECT {columns}, {label_exprs} FROM {table})"


def _surrogate_key_subquery(table: str, entity: str, *labels: str) -> str:
    """Build a subquery that selects a dimension's id, its ``labels`` and a surrogate key shorter than the label text.

    The key identifies the first row with the same normalized labels. ``variant`` distinguishes rows that share an id.
    """
    label_cols = ", ".join(labels)
    key_cols = ", ".join(f"{name}_key" for name in labels)
    variant_expr = (
        f"dense_rank() OVER (PARTITION BY {entity}_id ORDER BY {label_cols}) AS variant"
    )
    subquery = _label_keys_subquery(
        f"(SELECT {entity}_id, {label_cols}, {variant_expr} FROM {table})",
        f"{entity}_id, variant",
        *labels,
    )
    surrogate_key_expr = (
        f"min(struct({entity}_id, variant)) OVER (PARTITION BY {key_cols})"
    )
    return f"(SELECT {entity}_id, {label_cols}, {surrogate_key_expr} AS {entity}_key FROM {subquery})"


# Customers are the first dimension to outgrow a broadcast join, so join them before other labels widen the sales rows.
_SUMMARY_LINES = f"""(
    SELECT *
    FROM sale_facts
    JOIN {_surrogate_key_subquery("customers", "customer", "region", "state", "city", "segment")} USING (customer_id)
    JOIN {_surrogate_key_subquery("sales_reps", "rep", "rep_name", "department")} USING (rep_id)
    JOIN {_surrogate_key_subquery("products", "product", "category", "sub_category")} USING (product_id)
    DISTRIBUTE BY {_SHUFFLE_KEYS}
)"""

_VIEWS = {
    "daily_sales_summary": f"""
        SELECT sale_day, {", ".join(f"min({label}) AS {label}" for label in SUMMARY_LABELS)},
               count(*) AS total_orders, sum(quantity) AS total_units,
               sum(revenue) AS total_revenue, sum(profit) AS total_profit,
               CAST(sum(discount) / count(*) AS DECIMAL(7,4)) AS avg_discount
        FROM {_label_keys_subquery(_SUMMARY_LINES, "* EXCEPT (channel, status)", "channel", "status")}
        GROUP BY {_SHUFFLE_KEYS}, channel_key, status_key""",
    "rep_performance": """
        SELECT rep_id, rep_name, region, department, CAST(sale_month AS STRING) AS sale_month,
               CAST(revenue * coalesce(entries, 1) AS DECIMAL(22,2)) AS actual_revenue,
               CAST(profit * coalesce(entries, 1) AS DECIMAL(22,2)) AS actual_profit,
               orders * coalesce(entries, 1) AS total_orders, revenue_target, unit_target,
               CAST(try_divide(actual_revenue * 100, revenue_target) AS DECIMAL(26,2)) AS target_achieved_pct
        FROM (
            SELECT rep_id, sale_month, sum(revenue) AS revenue, sum(profit) AS profit, count(*) AS orders
            FROM sale_facts
            GROUP BY ALL
        )
        LEFT JOIN (
            SELECT rep_id, trunc(target_month, 'month') AS sale_month, revenue_target, unit_target, count(*) AS entries
            FROM rep_targets
            GROUP BY ALL
        ) USING (rep_id, sale_month)
        JOIN sales_reps USING (rep_id)""",
    "today_kpi": f"""
        SELECT {_TODAY} AS today, count(*) AS orders_today,
               coalesce(sum(revenue), 0) AS revenue_today, coalesce(sum(profit), 0) AS profit_today,
               CAST(coalesce(try_divide(sum(revenue), count(*)), 0) AS DECIMAL(16,6)) AS avg_order_value,
               sum(CAST(status_key = '{RETURNED.lower()}' AS INT)) AS returns
        FROM {_label_keys_subquery("sale_facts", "sale_month, sale_day, revenue, profit", "status")}
        WHERE sale_month = trunc({_TODAY}, 'month') AND sale_day = {_TODAY}""",
}


def publish_warehouse(warehouse: Warehouse, today: date | None = None) -> None:
    """Register the warehouse's five tables and the three views. They reflect any data appended later."""
    sales_table = warehouse.stored(SALES)
    if not glob_paths(warehouse.spark, sales_table.partition("*").path):
        # A table queried by path needs at least one file for schema inference.
        sales_table.partition(date(1970, 1, 1)).create(sales_table.empty())
    for spec in STAR_TABLES:
        escaped_path = warehouse.stored(spec).path.replace("`", "``")
        columns = "*, to_date(sale_date) AS sale_day" if spec == SALES else "*"
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {spec.name} AS SELECT {columns} FROM parquet.`{escaped_path}`"
        )
    _publish_views(warehouse.spark, today)


def publish_star(
    spark: SparkSession, star: StarSchema, today: date | None = None
) -> None:
    """Register the five tables of ``star``, in their current state, and the three views."""
    for spec in STAR_TABLES:
        star.table(spec).createOrReplaceTempView(spec.name)
    _publish_views(spark, today)


def set_report_date(spark: SparkSession, today: date | None) -> None:
    """Set the ``report_date`` SQL variable used by ``today_kpi``. With None, the view uses the current date."""
    spark.sql(
        "SET VARIABLE report_date = "
        + (f"DATE '{today.isoformat()}'" if today else "NULL")
    )


def run_sql(
    spark: SparkSession, star: StarSchema, today: date, query: str
) -> DataFrame:
    """Register the tables and views of ``star`` and run the Spark SQL ``query`` against them."""
    publish_star(spark, star, today)
    return spark.sql(query)


def _publish_views(spark: SparkSession, today: date | None) -> None:
    """Register the views and the SQL function ``label_key(text)``, so queries can compare labels as the views do."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION label_key(label STRING) RETURN {label_key_sql('label')}"
    )
    spark.sql("DECLARE OR REPLACE VARIABLE report_date DATE")
    set_report_date(spark, today)
    for name, definition in _VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition}")
