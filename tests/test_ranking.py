import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc_nulls_last

from salesmill.operators.ranking import add_row_numbers, add_running_sums
from tests.comparison import to_sorted_tuples


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows, about half in one group, with some null group keys and amounts."""
    rng = random.Random(3)
    return [
        (rng.choice([1, 1, 1, 2, 3, None]), index, rng.choice([None, -4, 0, 7, 9]))
        for index in range(600)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    df = spark.createDataFrame(rows, "team int, id int, amount int")
    result = add_row_numbers(
        df, "place", [desc_nulls_last("amount"), "id"], first=2**40
    )
    expected = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
    assert to_sorted_tuples(result, "place", "id") == [
        (row_number, row[1]) for row_number, row in enumerate(expected, 2**40)
    ]
    assert result.rdd.getNumPartitions() > 1


def test_running_sum_over_all_rows(spark, rows):
    result = add_running_sums(
        spark.createDataFrame(rows, "team int, id int, amount int"),
        ["id"],
        so_far=col("amount"),
    )
    assert to_sorted_tuples(result, "id", "so_far") == list(
        enumerate(accumulate(row[2] or 0 for row in rows))
    )


@pytest.mark.parametrize("largest_group", [None, 600])
def test_running_sum_resets_for_each_group(spark, rows, largest_group):
    df = spark.createDataFrame(rows, "team int, id int, amount int")
    expected = {}
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: row[0] or 0), key=lambda row: row[0]
    ):
        _, ids, amounts = zip(*group_rows)
        expected |= dict(zip(ids, accumulate(amount or 0 for amount in amounts)))
    result = add_running_sums(df, ["id"], ["team"], largest_group, so_far=col("amount"))
    assert dict(to_sorted_tuples(result, "id", "so_far")) == expected
