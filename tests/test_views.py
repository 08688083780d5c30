"""Test the views and dashboard against hand-calculated results for seven sample sales."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from salesmill.operators import dashboard, measures, trends, views
from salesmill.schema import SALES, TARGETS
from salesmill.star import StarSchema
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.samples import SMALL_STAR, make_sale, make_small_star

MARCH_FIRST = date(2024, 3, 1)


def test_daily_summary_groups_reps_with_same_name(star):
    rows = to_sorted_tuples(
        views.daily_sales_summary(star), *views.SUMMARY_TOTALS, "avg_discount"
    )
    assert len(rows) == 5
    assert rows[-1] == (3, 5, Decimal("45.96"), Decimal("0.95"), Decimal("0.0833"))


def test_latest_summary_rows_skip_days_without_matched_sales(spark):
    unmatched_sales = [
        make_sale(100 + n, rep_id=99, sale_date=str(date(2024, 4, 1) + timedelta(n)))
        for n in range(20)
    ]
    latest = views.latest_summary_rows(
        make_small_star(spark, sale_facts=SMALL_STAR[SALES] + unmatched_sales), count=3
    )
    assert to_sorted_tuples(
        latest, "place", "sale_day", "category", "sub_category"
    ) == [
        (1, date(2024, 3, 4), "Tech", None),
        (2, MARCH_FIRST, "Home", "Lamp"),
        (3, MARCH_FIRST, "Tech", None),
    ]


def test_view_requires_only_the_tables_it_reads(star):
    partial_star = StarSchema.of(
        sale_facts=star.sales, sales_reps=star.reps, rep_targets=star.targets
    )
    assert_same_rows(views.rep_performance(partial_star), views.rep_performance(star))


def test_rep_performance_pct_is_null_without_positive_target(star):
    assert to_sorted_tuples(
        views.rep_performance(star),
        "rep_id",
        "sale_month",
        "actual_revenue",
        "target_achieved_pct",
    ) == [
        (1, "2024-02-01", Decimal("200.00"), None),
        (1, "2024-03-01", Decimal("491.19"), Decimal("49.12")),
        (2, "2024-03-01", Decimal("122.27"), None),
        (3, "2024-03-01", Decimal("80.00"), None),
    ]


def test_duplicate_targets_multiply_actuals_and_distinct_targets_add_rows(spark):
    extra_targets = [
        (4, 1, "2024-03-31", "1000.00", 10),
        (5, 1, "2024-03-01", "2000.00", 10),
    ]
    performance = views.rep_performance(
        make_small_star(spark, rep_targets=SMALL_STAR[TARGETS] + extra_targets)
    )
    march = performance.filter("rep_id = 1 AND sale_month = '2024-03-01'")
    assert to_sorted_tuples(
        march, "revenue_target", "actual_revenue", "total_orders"
    ) == [
        (1000, Decimal("982.38"), 6),
        (2000, Decimal("491.19"), 3),
    ]


def test_leaderboard_sorts_null_achievement_pct_last(star):
    leaderboard = dashboard.rep_leaderboard(views.rep_performance(star))
    assert to_sorted_tuples(leaderboard, "place", "rep_id", "sale_month") == [
        (1, 1, "2024-03-01"),
        (2, 1, "2024-02-01"),
        (3, 2, "2024-03-01"),
        (4, 3, "2024-03-01"),
    ]


@pytest.mark.parametrize(
    ("day", "digest"),
    [
        (
            MARCH_FIRST,
            "TODAY KPI | Orders=5 | Revenue=₹598.46 | Profit=₹229.45 | AvgOrder=₹119.69 | Returns=1",
        ),
        (
            date(2024, 3, 2),
            "TODAY KPI | Orders=0 | Revenue=₹0.00 | Profit=₹0.00 | AvgOrder=₹0.00 | Returns=None",
        ),
    ],
)
def test_today_kpi_covers_one_whole_day(star, day, digest):
    assert to_sorted_tuples(
        trends.with_digest(views.today_kpi(star.sales, day)), "today", "digest"
    ) == [(day, digest)]


def test_digest_uses_half_even_rounding_and_thousands_separators(spark):
    sales = make_small_star(
        spark,
        sale_facts=[
            make_sale(1, unit_price="1000.02"),
            make_sale(2, unit_price="1000.03"),
        ],
    ).sales
    assert (
        "AvgOrder=₹1,000.02 "
        in trends.with_digest(views.today_kpi(sales, MARCH_FIRST)).first().digest
    )


def test_kpi_cards_use_ratios_of_sums(star):
    cards = dashboard.kpi_cards(measures.summarize_sales_by(star)).first()
    assert cards[:4] == (Decimal("893.46"), Decimal("344.45"), 7, 15)
    assert cards[4:] == pytest.approx((38.552369, 127.637143))


@pytest.mark.parametrize(
    "visual",
    [dashboard.dashboard_page, dashboard.revenue_by_region, measures.revenue_by_status],
)
def test_visuals_from_daily_summary_match_direct_aggregation(star, visual):
    direct_summary = measures.summarize_sales_by(
        star, [*dashboard.PAGE_GRAIN, "status"]
    )
    assert_same_rows(visual(views.daily_sales_summary(star)), visual(direct_summary))


@pytest.mark.parametrize(
    ("regions", "revenue"),
    [([], Decimal("893.46")), (["sóuth "], Decimal("245.96")), (["North"], None)],
)
def test_slicer_filters_by_customer_region(star, regions, revenue):
    page = dashboard.dashboard_page(
        measures.summarize_sales_by(star, dashboard.PAGE_GRAIN), regions
    )
    assert to_sorted_tuples(page.filter("visual = 'cards'"), "total_revenue") == [
        (revenue,)
    ]


def test_target_achievement_includes_targets_without_sales(star):
    march = measures.target_achievement(
        views.daily_sales_summary(star), star.targets, month=date(2024, 3, 9)
    )
    assert to_sorted_tuples(march) == [
        (MARCH_FIRST, Decimal("693.46"), 1500, pytest.approx(46.230667))
    ]
