"""Sales distributions by time of day and by attribute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from salesmill.functions.clock import daypart
from salesmill.functions.money import percent, ratio
from salesmill.operators.grouping import totals

MIX_ATTRIBUTES = ("status", "channel", "discount")


def daypart_profile(sales: DataFrame) -> DataFrame:
    """Summarize order volume and order size for peak, slow and other hours."""
    return sales.groupBy(daypart("sale_date").alias("daypart")).agg(
        count("*").alias("total_orders"),
        F.sum("quantity").alias("total_units"),
        F.min("quantity").alias("min_quantity"),
        ratio(F.sum("quantity"), count("*")).alias("avg_quantity"),
        F.max("quantity").alias("max_quantity"),
    )


def sales_mix(
    sales: DataFrame, attributes: tuple[str, ...] = MIX_ATTRIBUTES
) -> DataFrame:
    """Return the count and percentage of sales per value for each column in ``attributes``."""
    counts = sales.groupBy(*attributes).count()
    as_text = counts.select(
        "count", *(col(attribute).cast("string") for attribute in attributes)
    )
    unpivoted = as_text.unpivot("count", list(attributes), "attribute", "label")
    mix = totals(unpivoted, ["attribute", "label"], total_orders="count")
    attribute_total = F.sum("total_orders").over(Window.partitionBy("attribute"))
    return mix.withColumn("share_pct", percent("total_orders", attribute_total))
