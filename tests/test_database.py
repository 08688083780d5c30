"""Tests for transfers to and from an embedded, in-process database."""

import pytest
from salesmill.plans import batch_jobs
from salesmill.plans.common import load_reference_sql
from salesmill.schema import SALE_FEED, SALES
from tests.comparison import assert_same_rows, run_sql
from tests.samples import make_sale

EDGE_CASE_SALES = [
    make_sale(-5, sale_date="2024-03-10 02:30:00", status="", channel="Diréct  "),
    make_sale(
        1,
        sale_date="2024-11-03 01:30:00",
        status="🌿" * 20,
        unit_price="99999999.99",
        discount="-999.99",
    ),
    *(make_sale(sale_id) for sale_id in range(2, 40)),
    make_sale(2**62, quantity=-(2**31), sale_date="2024-03-01 10:00:00.123456"),
]


@pytest.mark.parametrize("data", ["typical_data", "awkward_data", "empty_data"])
def test_export_inserts_valid_bursts_with_database_computed_amounts(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    inserted_df = batch_jobs.database_export(spark, data_dir)
    expected = run_sql(data_dir, load_reference_sql("appended_sales")).drop_columns(
        ["burst_id", "line_no", "sale_id"]
    )
    assert_same_rows(inserted_df.drop("sale_id"), expected)
    assert inserted_df.select("sale_id").distinct().count() == expected.num_rows
