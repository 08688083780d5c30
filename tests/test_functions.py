import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from salesmill.functions import clock
from salesmill.functions.labels import (
    RETURNED,
    has_status,
    composite_label_key,
    label_key,
)
from salesmill.functions.money import money_sum
from salesmill.schema import SALES
from salesmill.star import with_derived_columns
from tests.comparison import to_sorted_tuples
from tests.samples import make_df, make_sale


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_amounts_round_to_cents_independently_and_half_away_from_zero(spark):
    half_cent = {"unit_price": "10.10", "discount": "0.15", "cost_price": "9.00"}
    sales = [
        make_sale(1, **half_cent),
        make_sale(2, quantity=-1, **half_cent),
        make_sale(3, quantity=1000, unit_price="99999999.99"),
    ]
    assert to_sorted_tuples(
        with_derived_columns(make_df(spark, SALES, sales)),
        "sale_id",
        "revenue",
        "profit",
    ) == [
        (1, Decimal("8.59"), Decimal("-0.42")),
        (2, Decimal("-8.59"), Decimal("0.42")),
        (3, None, None),
    ]


def test_money_sum_is_exact_for_any_amount(spark):
    rng = random.Random(1)
    cents = [10**12 - 1, 1 - 10**12, 0, -1, 29, 2**20, -(2**20)] + [
        rng.randint(1 - 10**12, 10**12) for _ in range(999)
    ]
    amounts = [(index, Decimal(value).scaleb(-2)) for index, value in enumerate(cents)]
    df = spark.createDataFrame(amounts, "index int, amount decimal(12,2)")
    assert to_sorted_tuples(df.groupBy("index").agg(money_sum("amount"))) == amounts


def test_money_sum_does_not_overflow_when_cents_exceed_long_range(spark):
    max_amount = Decimal("9999999999.99")
    count = 10_000_000
    df = spark.range(count).select(lit(max_amount).alias("amount"))
    assert max_amount * count * 100 > 2**63
    assert df.select(money_sum("amount")).first()[0] == max_amount * count


@pytest.mark.parametrize(
    ("one", "other", "same"),
    [
        ("Décor", "DECOR  ", True),
        ("Décor", "Décor", True),
        ("Việt", "VIET", True),
        ("İzmir", "izmir", True),
        ("ΟΔΌΣ", "οδος", True),
        ("Склад", "СКЛАД", True),
        ("", "  ", True),
        ("Straße", "STRASSE", True),
        ("STRA\u1e9eE", "strasse", True),
        ("a\u1dc4", "a", True),
        ("\u304c", "\u304b\u3099", True),
        ("\U00010400", "\U00010428", True),
        ("Łódź", "łodz", True),
        ("Łódź", "Lodz", False),
        ("Décor", " Décor", False),
        ("Décor", "Décor\t", False),
        ("Cold Storage", "Cold-Storage", False),
        ("कुल", "कल", False),
    ],
)
def test_label_key_ignores_only_case_accents_and_trailing_spaces(
    spark, one, other, same
):
    assert (
        evaluate_expression(spark, label_key(lit(one)) == label_key(lit(other))) is same
    )


def test_composite_label_key_avoids_collisions(spark):
    labels = [
        ("aE", "b"),
        ("a", "Eb"),
        ("a", None),
        ("a", "N"),
        ("a", ""),
        (None, "a"),
        ("", "a"),
    ]
    keys = spark.createDataFrame(labels, "one string, other string").select(
        composite_label_key("one", "other")
    )
    assert keys.distinct().count() == len(labels)


def test_has_status_matches_normalized_labels(spark):
    statuses = [
        "Returned",
        "réturned ",
        " Returned",
        "Returned to supplier",
        "Completed",
        "",
    ]
    sales = make_df(
        spark,
        SALES,
        [make_sale(index, status=status) for index, status in enumerate(statuses)],
    )
    assert to_sorted_tuples(sales.filter(has_status(RETURNED)), "sale_id") == [
        (0,),
        (1,),
    ]


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:44:59.75' AS at")
    results = dst_gap_df.select(
        clock.floor_timestamp("at", 15).cast("string"),
        clock.truncate_to_second(col("at")).cast("string"),
        clock.seconds_between(
            clock.timestamp_ntz_literal(datetime(2024, 3, 10)), col("at")
        ),
    )
    assert to_sorted_tuples(results) == [
        ("2024-03-10 02:30:00", "2024-03-10 02:44:59", 9899)
    ]
