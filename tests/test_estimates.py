"""Test sketches against exact results and models against held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from salesmill.functions.clock import PEAK_HOURS, SLOW_HOURS
from salesmill.models import discounts, forecasts, returns, segments, target_hits
from salesmill.operators import sketches
from salesmill.plans import estimates
from salesmill.plans.common import load_reference_sql
from salesmill.schema import SALES
from salesmill.sources.warehouse import open_star
from tests.comparison import assert_same_rows, connect, to_sorted_tuples
from tests.samples import make_sale, make_small_star

NEW_YEAR = date(2025, 1, 1)
TODAY = date(2025, 3, 19)
PLANS = [
    estimates.approx_active_customers,
    estimates.approx_order_value_percentiles,
    estimates.approx_heavy_hitters,
    estimates.revenue_forecast,
    estimates.return_risk,
    estimates.target_hit_forecast,
    estimates.customer_clusters,
    estimates.discount_response,
]


def load_all_sales(data_dir: str) -> pd.DataFrame:
    """Load all sales with revenue, category (null for unknown products) and whether all foreign keys match."""
    query = f"""
        SELECT s.*, revenue, category, lower(strip_accents(rtrim(category, ' '))) AS category_key,
               sale_id IN (SELECT sale_id FROM ({load_reference_sql("enrich_sales")})) AS is_matched
        FROM sale_facts s
        JOIN ({load_reference_sql("sale_amounts")}) USING (sale_id)
        LEFT JOIN products USING (product_id)"""
    sales = connect(data_dir).sql(query).df()
    return sales.assign(
        day=sales.sale_date.dt.date,
        month=[day.replace(day=1) for day in sales.sale_date.dt.date],
    )


def with_updated_sales(star, condition: str, **updates):
    """Return ``star`` with ``updates`` applied to the sales matching the SQL ``condition``."""
    updated_columns = {
        name: when(expr(condition), value).otherwise(col(name))
        for name, value in updates.items()
    }
    return star.replace(
        SALES, star.sales.select(SALES.columns).withColumns(updated_columns)
    )


@pytest.fixture(params=["larger_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("plan", PLANS)
def test_empty_input_returns_no_rows(spark, empty_data, plan):
    assert plan(spark, empty_data).collect() == []


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    by_day = load_all_sales(data_dir).groupby("day").customer_id
    buyers = by_day.agg(set).to_dict()
    order_counts = by_day.size()
    rows = estimates.approx_active_customers(spark, data_dir).collect()
    assert sorted((row.sale_day, row.total_orders) for row in rows) == list(
        order_counts.items()
    )
    for row in rows:
        for window_days in (1, 7, 90):
            exact = len(
                set().union(
                    *(
                        buyers.get(row.sale_day - timedelta(lag), ())
                        for lag in range(window_days)
                    )
                )
            )
            assert row[f"buyers_{window_days}d"] == pytest.approx(exact, rel=0.05)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = (
        load_all_sales(data_dir).query("is_matched").groupby(["month", "category_key"])
    )
    revenues = {
        (month, sales.category.min()): sales.revenue.to_numpy()
        for (month, _), sales in groups
    }
    rows = estimates.approx_order_value_percentiles(spark, data_dir).collect()
    assert sorted((row.sale_month, row.category) for row in rows) == sorted(revenues)
    for row in rows:
        values = revenues[row.sale_month, row.category]
        assert row.total_orders == len(values)
        for percentile in (50, 90, 99):
            estimate = float(row[f"p{percentile}_revenue"])
            quantile = percentile / 100
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_orders = 300_000
    customer_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 WHEN id % 258 = 5 THEN -3 ELSE id END"
    ids = spark.range(num_orders, numPartitions=3)
    sales = ids.selectExpr(
        f"{customer_expr} AS customer_id", "id AS product_id", "id % 200 AS rep_id"
    )
    expected = {("customer", -1): num_orders / 3, ("customer", -2): num_orders / 200}
    expected |= {("rep", rep_id): num_orders / 200 for rep_id in range(200)}
    actual = {
        (dimension, member): count
        for dimension, member, count in sketches.find_heavy_hitters(sales).collect()
    }
    assert actual == pytest.approx(expected, abs=num_orders / 2000)


def test_discount_response_matches_least_squares_fit(spark, data_dir):
    eligible_sales = load_all_sales(data_dir).query(
        "quantity > 0 and 0 <= discount < 1"
    )
    expected = []
    for _, sales in eligible_sales.groupby("category_key"):
        hour = sales.sale_date.dt.hour
        design = np.column_stack(
            [
                np.ones(len(sales)),
                sales.discount,
                hour.isin(PEAK_HOURS),
                hour.isin(SLOW_HOURS),
            ]
        )
        fit, _, rank, _ = np.linalg.lstsq(design, sales.quantity, rcond=None)
        coefficients = [
            pytest.approx(value, abs=1e-9) if rank == 4 else None for value in fit
        ]
        expected.append((sales.category.min(), len(sales), *coefficients))
    assert to_sorted_tuples(estimates.discount_response(spark, data_dir)) == sorted(
        expected
    )


def test_discount_response_has_null_coefficients_for_collinear_features(spark):
    discount_by_time = {
        "2024-03-01 03:00": "0.10",
        "2024-03-01 10:00": "0.30",
        "2024-03-01 13:00": "0.70",
    }
    sales = [
        make_sale(n, sale_date=time, discount=discount_by_time[time], quantity=n)
        for time in discount_by_time
        for n in (1, 2, 9)
    ]
    assert to_sorted_tuples(
        discounts.fit_discount_response(make_small_star(spark, sale_facts=sales))
    ) == [("Tech", 9, *[None] * 4)]


def test_revenue_forecast_beats_recent_mean_without_data_leakage(spark, larger_data):
    forecast_start = TODAY - timedelta(28)
    sales = load_all_sales(larger_data)
    training = sales[sales.day < forecast_start]
    category_keys = {
        category: key
        for key, category in training.groupby("category_key").category.min().items()
    }
    recent_mean = (
        training[training.day >= forecast_start - timedelta(28)]
        .groupby("category_key")
        .revenue.sum()
        / 28
    )
    actual = sales.groupby(["category_key", "day"]).revenue.sum()

    forecast = estimates.revenue_forecast(spark, larger_data)
    rows = forecast.collect()
    assert (
        len(rows)
        == len({(row.category, row.sale_day) for row in rows})
        == 28 * len(category_keys)
    )
    error = baseline_error = 0
    for category, day, revenue, predicted in rows:
        assert float(revenue) == pytest.approx(
            actual.get((category_keys[category], day), 0)
        )
        error += abs(predicted - float(revenue))
        baseline_error += abs(
            recent_mean.get(category_keys[category], 0) - float(revenue)
        )
    assert error < 0.8 * baseline_error

    perturbed_star = with_updated_sales(
        open_star(spark, larger_data), f"sale_date >= '{forecast_start}'", quantity=500
    )
    perturbed_forecast = forecasts.forecast_revenue(perturbed_star, forecast_start)
    assert_same_rows(
        perturbed_forecast.drop("actual_revenue"), forecast.drop("actual_revenue")
    )


def test_revenue_forecast_recovers_weekly_seasonality_despite_outliers(spark):
    monday = date(2024, 1, 1)
    units_by_weekday = [10, 12, 12, 11, 9, 4, 0]
    units = {offset: units_by_weekday[offset % 7] for offset in range(140)} | {
        65: 0,
        71: 30,
    }
    sales = [
        make_sale(n, sale_date=str(monday + timedelta(n)), quantity=count)
        for n, count in units.items()
        if count
    ]
    edge_cases = [
        make_sale(900, product_id=99, quantity=999),
        make_sale(901, product_id=3, quantity=-1),
    ]
    forecast = forecasts.forecast_revenue(
        make_small_star(spark, sale_facts=sales + edge_cases),
        monday + timedelta(140),
        days=7,
    )
    predicted = [
        revenue
        for _, _, revenue in to_sorted_tuples(
            forecast, "category", "sale_day", "forecast_revenue"
        )
    ]
    assert predicted == pytest.approx(
        [0] * 7 + [10 * count for count in units_by_weekday], abs=1
    )


def test_return_risk_ranks_held_out_sales_without_label_leakage(spark, larger_data):
    scored = estimates.return_risk(spark, larger_data)
    assert scored.count() == (load_all_sales(larger_data).day >= NEW_YEAR).sum()
    labeled = scored.dropna().toPandas()
    num_positive = labeled.was_returned.sum()
    num_negative = (~labeled.was_returned).sum()
    rank_sum = labeled.return_probability.rank()[labeled.was_returned].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) > 0.7
    assert labeled.return_probability.mean() == pytest.approx(
        labeled.was_returned.mean(), abs=0.015
    )

    all_returned = with_updated_sales(
        open_star(spark, larger_data), "year(sale_date) = 2025", status="Returned"
    )
    assert_same_rows(
        returns.score_return_risk(all_returned, NEW_YEAR).drop("was_returned"),
        scored.drop("was_returned"),
    )


def test_return_risk_learns_channel_rate_across_label_variants(spark):
    history = (
        [("Online", "Returned")] * 150
        + [("ONLINE ", "completed")] * 150
        + [("Online", "Pending")] * 500
    )
    history += [("Direct", "réturned")] * 30 + [("Direct", "Completed")] * 270
    sales = [
        make_sale(n, channel=channel, status=status)
        for n, (channel, status) in enumerate(history)
    ]
    sales += [
        make_sale(-1, sale_date="2025-01-01", channel="Ónline", status=""),
        make_sale(-2, sale_date="2025-01-01"),
    ]
    assert to_sorted_tuples(
        returns.score_return_risk(make_small_star(spark, sale_facts=sales), NEW_YEAR)
    ) == [
        (-2, False, pytest.approx(0.1, abs=0.01)),
        (-1, None, pytest.approx(0.5, abs=0.01)),
    ]


def test_return_risk_distinguishes_rare_channels_at_high_cardinality(spark):
    history = [(f"channel {n}", n % 9 + 1, 12) for n in range(600)] + [
        ("calm", 1, 10),
        ("fickle", 10, 10),
    ]
    outcomes = [
        (channel, n < num_returned)
        for channel, num_returned, count in history
        for n in range(count)
    ]
    sales = [
        make_sale(n, channel=c, status="Returned" if is_returned else "Completed")
        for n, (c, is_returned) in enumerate(outcomes)
    ]
    sales += [
        make_sale(-2, sale_date="2025-01-01", channel="calm"),
        make_sale(-1, sale_date="2025-01-01", channel="fickle"),
    ]
    (*_, low_risk), (*_, high_risk) = to_sorted_tuples(
        returns.score_return_risk(make_small_star(spark, sale_facts=sales), NEW_YEAR)
    )
    assert low_risk < 0.2 and high_risk > 0.8


def test_return_risk_handles_single_class_history_and_unknown_products(spark):
    sales = [make_sale(n) for n in range(30)] + [
        make_sale(30, sale_date="2025-01-01", product_id=99, channel="New")
    ]
    ((sale_id, _, probability),) = to_sorted_tuples(
        returns.score_return_risk(make_small_star(spark, sale_facts=sales), NEW_YEAR)
    )
    assert sale_id == 30
    assert 0 <= probability < 0.05


def test_target_forecast_beats_base_rate_using_only_first_half_of_month(
    spark, larger_data
):
    months = (
        connect(larger_data)
        .sql(load_reference_sql("target_coverage"))
        .df()
        .query("revenue_target > 0")
    )
    months = months.assign(
        hit=months.actual_revenue >= months.revenue_target,
        month=months.report_month.dt.date,
    )
    hit_rate = months[months.month < NEW_YEAR].hit.mean()
    holdout = months[months.month.between(NEW_YEAR, TODAY)]

    forecast = estimates.target_hit_forecast(spark, larger_data)
    assert to_sorted_tuples(forecast, "rep_id", "target_month", "reached") == sorted(
        (row.rep_id, row.month, row.hit if row.month.month < 3 else None)
        for row in holdout.itertuples()
    )
    labeled = forecast.dropna().toPandas()
    brier_score = ((labeled.hit_probability - labeled.reached) ** 2).mean()
    assert brier_score < 0.6 * ((hit_rate - labeled.reached) ** 2).mean()

    after_15th = "year(sale_date) = 2025 AND day(sale_date) > 15"
    perturbed_star = with_updated_sales(
        open_star(spark, larger_data), after_15th, quantity=99
    )
    perturbed_forecast = target_hits.forecast_target_hits(
        perturbed_star, NEW_YEAR, TODAY
    )
    assert_same_rows(perturbed_forecast.drop("reached"), forecast.drop("reached"))


def test_target_forecast_strictly_increases_with_attainment(spark):
    # Each rep's (month, percent of target sold early in the month). Train on February and score March.
    attainment = [
        (2, 10),
        (2, 60),
        (2, 90),
        (2, 110),
        (3, -50),
        (3, 0),
        (3, 150),
        (3, 160),
    ]
    sales = [
        make_sale(
            rep, rep_id=rep, sale_date=f"2024-0{month}-02 10:00:00", quantity=percent
        )
        for rep, (month, percent) in enumerate(attainment)
    ]
    sales.append(make_sale(99, rep_id=1, sale_date="2024-02-20 10:00:00", quantity=40))
    targets = [
        (rep, rep, f"2024-0{month}-01", "1000.00", 1)
        for rep, (month, _) in enumerate(attainment)
    ]
    star = make_small_star(spark, sale_facts=sales, rep_targets=targets)
    forecast = target_hits.forecast_target_hits(
        star, date(2024, 3, 1), date(2024, 3, 19)
    )
    lowest, low, high, highest = (
        probability
        for _, probability in to_sorted_tuples(forecast, "rep_id", "hit_probability")
    )
    assert lowest < low < high < highest


def test_target_forecast_is_monotonic_in_attainment_on_edge_case_data(
    spark, awkward_data
):
    sales = load_all_sales(awkward_data)
    revenue_by_15th = (
        sales[sales.sale_date.dt.day <= 15].groupby(["rep_id", "month"]).revenue.sum()
    )
    rows = estimates.target_hit_forecast(spark, awkward_data).collect()
    assert rows
    for row in rows:
        assert float(row.revenue_by_15th) == pytest.approx(
            revenue_by_15th.get((row.rep_id, row.target_month), 0)
        )
    probabilities = [
        row.hit_probability
        for row in sorted(rows, key=lambda row: row.revenue_by_15th / row.month_target)
    ]
    assert probabilities == sorted(probabilities)
    assert 0 <= probabilities[0] < probabilities[-1] <= 1


@pytest.mark.parametrize("first_month", [date(2024, 3, 1), date(2024, 4, 1)])
def test_target_forecast_handles_little_or_no_history(spark, first_month):
    star = make_small_star(
        spark,
        rep_targets=[
            (1, 4, "2024-03-01", "50.00", 1),
            (2, 4, "2024-04-30", "50.00", 1),
        ],
    )
    forecast = target_hits.forecast_target_hits(
        star, first_month, today=date(2024, 4, 20)
    )
    ((reached, probability),) = to_sorted_tuples(
        forecast.where("target_month = '2024-04-01'"), "reached", "hit_probability"
    )
    assert reached is None
    assert 0 <= probability <= 0.5


def test_customer_clusters_are_compact_and_ordered_by_revenue(spark, larger_data):
    customers = (
        estimates.customer_clusters(spark, larger_data)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    sales = load_all_sales(larger_data).groupby("customer_id")
    rfm = customers[list(segments.RFM_COLUMNS)].astype(float)
    recency = [max(0, (TODAY - day).days) for day in sales.day.max()]
    np.testing.assert_allclose(
        rfm, np.column_stack([recency, sales.size(), sales.revenue.sum()]), atol=1e-6
    )

    log_rfm = np.log1p(rfm.clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.cluster_id).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.total_revenue.is_monotonic_decreasing
    assert (distances.argmin(axis=1) == customers.cluster_id).mean() > 0.98
    assert (
        distances[np.arange(len(customers)), customers.cluster_id].sum()
        < 0.3 * (features**2).to_numpy().sum()
    )


def test_five_distinct_customer_profiles_map_to_separate_clusters(spark):
    profiles = [
        ("2025-03-21", 30, 50),
        ("2025-03-19", 1, 1),
        ("2024-03-01", 30, 1),
        ("2024-03-01", 1, -1),
    ]
    profiles += [("2024-03-01", 1, 900)]
    sales = [
        make_sale(
            0,
            customer_id=100 * profile_id + offset,
            sale_date=day,
            quantity=units,
            unit_price=str(100 + offset),
        )
        for profile_id, (day, num_orders, units) in enumerate(profiles)
        for offset in range(20)
        for _ in range(num_orders)
    ]
    clusters = segments.cluster_customers(
        make_small_star(spark, sale_facts=sales).sales, TODAY
    )
    assignments = to_sorted_tuples(
        clusters.selectExpr("customer_id div 100", "cluster_id").distinct()
    )
    assert assignments == [(0, 0), (1, 3), (2, 2), (3, 4), (4, 1)]


def test_customers_with_identical_features_share_one_cluster(spark):
    sales = make_small_star(
        spark, sale_facts=[make_sale(n, customer_id=n) for n in range(7)]
    ).sales
    assert (
        to_sorted_tuples(segments.cluster_customers(sales, TODAY), "cluster_id")
        == [(0,)] * 7
    )
