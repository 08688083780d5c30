"""The three reporting views: the daily summary, rep performance and today's KPIs.

Each is split into an additive aggregation and a finalization step, so that the streaming jobs can
update it incrementally with the same code.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from salesmill.functions.clock import truncate_to_month
from salesmill.functions.labels import RETURNED, has_status, composite_label_key
from salesmill.functions.money import zero_if_null
from salesmill.operators import facts
from salesmill.operators.codebook import Codebook
from salesmill.operators.grouping import subtotals, subtotals_by_grain, sum_column
from salesmill.operators.id_blocks import broadcast_join_packed
from salesmill.operators.sizing import fits_broadcast
from salesmill.schema import SALES, TOTAL
from salesmill.sources.scratch import materialize, store
from salesmill.star import StarSchema

# Maps each grouping key of the daily summary to the label columns it represents (one key per source table).
_LABEL_KEYS = {
    "product_key": ("category", "sub_category"),
    "customer_key": ("region", "state", "city", "segment"),
    "rep_key": ("rep_name", "department"),
    "sale_key": ("channel", "status"),
}
SUMMARY_LABELS = tuple(label for labels in _LABEL_KEYS.values() for label in labels)
SUMMARY_TOTALS = ("total_orders", "total_units", "total_revenue", "total_profit")
KPI_COLUMNS = (
    "orders_today",
    "revenue_today",
    "profit_today",
    "avg_order_value",
    "returns",
)

# Hash buckets (slots) per day: a fixed number, or one per _SALES_PER_FILE sales when each bucket becomes a file.
_SLOTS_PER_DAY, _SALES_PER_FILE = 256, 200_000


def build_views(star: StarSchema, today: date) -> dict[str, DataFrame]:
    """Build the three views, keyed by published name."""
    return {
        "daily_sales_summary": daily_sales_summary(star),
        "rep_performance": rep_performance(star),
        "today_kpi": today_kpi(star.sales, today),
    }


def daily_sales_summary(star: StarSchema) -> DataFrame:
    """Aggregate orders, units, revenue, profit and mean discount by day and ``SUMMARY_LABELS``.

    Sales of every status are included if their product, customer and rep exist. The region comes
    from the customer, and reps are grouped by name and department only.
    """
    return finalize_summary(aggregate_daily_summary(star))


def aggregate_daily_summary(
    star: StarSchema, by_day: bool = False, day_orders: DataFrame | None = None
) -> DataFrame:
    """Compute the additive rows of the daily summary. ``by_day`` lays them out for a table partitioned by day.

    The summary has almost as many rows as there are sales, so pre-aggregating by raw label would
    only add a shuffle. Instead, each dimension's labels are dictionary-encoded before the shuffle,
    unless there are too few sales to justify the overhead.

    ``by_day`` needs an extra pass to count the sales, unless ``day_orders`` provides the ``orders``
    of each ``sale_day``. These counts only affect the number of files per day, never the rows.
    """
    dimensions = {} if fits_broadcast(star.sales) else _dimensions(star)
    candidates = (
        Codebook.of(dim_df, key, _LABEL_KEYS[key], star.sales)
        for key, dim_df in dimensions.items()
    )
    books = [book for book in candidates if book]
    day_orders = (
        star.sales.withColumn("orders", lit(1)) if day_orders is None else day_orders
    )
    day_slots = day_orders.groupBy("sale_day").agg(
        ceil(F.sum("orders") / _SALES_PER_FILE).alias("slots")
    )
    return aggregate_summary_rows(
        summary_lines(star, books), books=books, day_slots=day_slots if by_day else None
    )


def summary_lines(star: StarSchema, books: Sequence[Codebook] = ()) -> DataFrame:
    """Return one additive summary row per sale, dictionary-encoding the labels covered by ``books``."""
    # Code lookups are too cheap to justify repartitioning for parallelism.
    sales = (star if books else star.spread()).sales.selectExpr(
        "*",
        "1L AS total_orders",
        "quantity AS total_units",
        "revenue AS total_revenue",
        "profit AS total_profit",
        "discount AS discount_sum",
    )
    raw_dims = _dimensions(star)
    encoded_dims = [store(book.encode(raw_dims.pop(book.key))) for book in books]
    dim_columns = [
        column
        for dim_df in (*encoded_dims, *raw_dims.values())
        for column in dim_df.columns[1:]
    ]
    for dim_df in encoded_dims:
        joined = (
            None if fits_broadcast(dim_df) else broadcast_join_packed(sales, dim_df)
        )
        sales = (
            facts.join_dimensions(sales, [dim_df], like=star.sales)
            if joined is None
            else joined
        )
    # Join string labels last to keep them out of the other joins' shuffles.
    enriched = facts.join_dimensions(
        sales, sorted(raw_dims.values(), key=fits_broadcast), like=star.sales
    )
    return enriched.select(
        "sale_day",
        *dim_columns,
        *_LABEL_KEYS["sale_key"],
        *SUMMARY_TOTALS,
        "discount_sum",
    )


def _dimensions(star: StarSchema) -> dict[str, DataFrame]:
    """Return each dimension's id and summary label columns, keyed by its grouping key."""
    return {
        "rep_key": star.reps.select("rep_id", *_LABEL_KEYS["rep_key"]),
        "customer_key": star.customers.select(
            "customer_id", *_LABEL_KEYS["customer_key"]
        ),
        "product_key": star.products.select("product_id", *_LABEL_KEYS["product_key"]),
    }


def with_label_keys(df: DataFrame, books: Sequence[Codebook] = ()) -> DataFrame:
    """Add the grouping keys: from ``books`` for encoded labels, which become ranks, and by normalizing the rest."""
    for book in books:
        df = book.rank(df)
    return df.withColumns(
        {
            key: composite_label_key(*labels)
            for key, labels in _LABEL_KEYS.items()
            if key not in df.columns
        }
    )


def aggregate_summary_rows(
    df: DataFrame,
    *extra_aggregates: Column,
    books: Sequence[Codebook] = (),
    day_slots: DataFrame | None = None,
) -> DataFrame:
    """Aggregate additive summary rows by day and normalized labels, which may be encoded with ``books``.

    Spark uses sort-based aggregation for the minimum of a string. Few rows share a group, so they are
    shuffled first and sorted once, by a leading hash that resolves nearly every comparison. To keep
    the rows narrow, keys and hash are added after the shuffle, and encoded labels are decoded last.

    With ``day_slots``, each ``sale_day`` goes to at most ``slots`` tasks, and each task's output is sorted by day.
    """
    keyed = with_label_keys(df, books)
    num_slots = lit(_SLOTS_PER_DAY)
    sort_keys = ["group_hash", "sale_day"]
    if day_slots is not None:
        keyed = keyed.join(broadcast(day_slots), "sale_day", "left")
        num_slots = col("slots")
        sort_keys = ["sale_day", "group_hash"]
    slot = pmod(xxhash64("product_key", "customer_key", "rep_key"), num_slots).alias(
        "slot"
    )
    repartitioned = keyed.select(slot, *df.columns).repartition("sale_day", "slot")
    hashed = with_label_keys(repartitioned, books).withColumn(
        "group_hash", _group_hash()
    )
    display_labels = [F.min(label).alias(label) for label in SUMMARY_LABELS]
    sums = [sum_column(df.schema[name]) for name in (*SUMMARY_TOTALS, "discount_sum")]
    aggregated = hashed.groupBy(*sort_keys, "slot", *_LABEL_KEYS).agg(
        *display_labels, *sums, *extra_aggregates
    )
    for book in books:
        aggregated = book.spell(aggregated)
    return aggregated.drop("group_hash", "slot", *_LABEL_KEYS)


def _group_hash() -> Column:
    """Build a hash whose leading bits depend only on the rep, then the customer, so sorting clusters their labels."""
    rep = xxhash64("rep_key")
    customer = xxhash64("customer_key")
    group = xxhash64("sale_day", *_LABEL_KEYS)
    return rep.bitwiseXOR(shiftrightunsigned(customer, 24)).bitwiseXOR(
        shiftrightunsigned(group, 40)
    )


def merge_summary_rows(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Apply ``aggregate_summary_rows`` to stored rows, encoding their labels first unless the input is small."""
    books = [] if fits_broadcast(df) else _build_codebooks(df)
    for book in books:
        df = book.encode(df)
    return aggregate_summary_rows(df, *extra_aggregates, books=books)


def _build_codebooks(df: DataFrame) -> list[Codebook]:
    """Build codebooks from summary rows, finding the distinct labels of all three dimensions in one pass."""
    grains = {
        key: _LABEL_KEYS[key] for key in ("product_key", "customer_key", "rep_key")
    }
    variants = materialize(subtotals_by_grain(df, grains))
    candidates = (
        Codebook.of(variants.filter(col("grain") == key), key, labels)
        for key, labels in grains.items()
    )
    return [book for book in candidates if book]


def finalize_summary(summary_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project additive summary rows to the view's schema, deriving the unweighted mean discount."""
    avg_discount = (
        (col("discount_sum") / col("total_orders"))
        .cast("decimal(7,4)")
        .alias("avg_discount")
    )
    return summary_df.select(
        "sale_day", *SUMMARY_LABELS, *SUMMARY_TOTALS, avg_discount, *extra_columns
    )


def latest_summary_rows(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the latest ``count`` daily summary rows, ranked in ``place``, with ties broken by label.

    Only the most recent days are aggregated. The lookback window expands until it yields enough
    rows.
    """
    sort_order = [
        desc("sale_day"),
        *(asc_nulls_first(label) for label in SUMMARY_LABELS),
    ]
    for recent_sales in facts.iter_expanding_sales_windows(star.sales):
        latest = materialize(
            daily_sales_summary(star.replace(SALES, recent_sales))
            .orderBy(*sort_order)
            .limit(count)
        )
        if latest.count() == count:
            break
    row_number = F.row_number().over(Window.orderBy(*sort_order))
    return latest.coalesce(1).select(row_number.alias("place"), "*")


def rep_performance(star: StarSchema) -> DataFrame:
    """Return each rep's monthly revenue, profit and orders with their target and percent attainment."""
    return join_targets(aggregate_monthly_actuals(star.sales), star)


def aggregate_monthly_actuals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, profit and orders by rep id and month. Supports batch and streaming input."""
    return subtotals(
        sales,
        ["rep_id", "sale_month"],
        actual_revenue="revenue",
        actual_profit="profit",
        total_orders=lit(1),
    )


def join_targets(actuals: DataFrame, star: StarSchema) -> DataFrame:
    """Join ``aggregate_monthly_actuals`` output to known reps and their targets for the same calendar month.

    Each rep and month yields one row per distinct target, or one row with null targets. A target
    entered k times multiplies the month's totals by k, matching the fan-out of a direct join to sales;
    ``audits.reconcile_revenue`` reports the resulting overcount.
    """
    targets = star.targets.groupBy(
        "rep_id",
        truncate_to_month("target_month").alias("sale_month"),
        "revenue_target",
        "unit_target",
    ).agg(F.count("*").alias("entries"))
    fan_out = coalesce("entries", lit(1))
    revenue = (col("actual_revenue") * fan_out).cast(TOTAL)
    return (
        actuals.join(targets, ["rep_id", "sale_month"], "left")
        .join(star.reps, "rep_id")
        .select(
            "rep_id",
            "rep_name",
            "region",
            "department",
            col("sale_month").cast("string"),
            revenue.alias("actual_revenue"),
            (col("actual_profit") * fan_out).cast(TOTAL).alias("actual_profit"),
            (col("total_orders") * fan_out).alias("total_orders"),
            "revenue_target",
            "unit_target",
            try_divide(revenue * 100, col("revenue_target"))
            .cast("decimal(26,2)")
            .alias("target_achieved_pct"),
        )
    )


def today_kpi(sales: DataFrame, today: date) -> DataFrame:
    """Return one row with the orders, revenue, profit, mean order value and returns for ``today``."""
    totals = aggregate_kpis(facts.sales_on_day(sales, today), by=[])
    return finalize_kpis(totals.withColumn("today", lit(today)), ["today"])


def aggregate_kpis(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the additive KPIs. Revenue includes returned sales. Supports batch and streaming input."""
    returns = has_status(RETURNED).cast("int")
    return subtotals(
        sales,
        by,
        orders_today=lit(1),
        revenue_today="revenue",
        profit_today="profit",
        returns=returns,
    )


def finalize_kpis(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Project the totals to ``by`` and ``KPI_COLUMNS``. With no sales, ``returns`` is null and the other KPIs are 0."""
    return totals.select(
        *by,
        *(
            zero_if_null(name).alias(name)
            for name in ("orders_today", "revenue_today", "profit_today")
        ),
        zero_if_null(try_divide("revenue_today", "orders_today"))
        .cast("decimal(16,6)")
        .alias("avg_order_value"),
        "returns",
    )
