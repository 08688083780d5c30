"""Small sample tables for tests. All names, addresses and amounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from salesmill.schema import (
    CUSTOMERS,
    DAY,
    PRODUCTS,
    REPS,
    SALES,
    TARGETS,
    TIMESTAMP_NTZ,
    TableSpec,
)
from salesmill.star import StarSchema

DEFAULT_SALE = {
    "sale_date": "2024-03-01 10:00:00",
    "customer_id": 1,
    "product_id": 1,
    "rep_id": 1,
    "quantity": 1,
    "unit_price": "10.00",
    "discount": "0.00",
    "cost_price": "4.00",
    "status": "Completed",
    "channel": "Direct",
}
DEFAULT_CUSTOMER = {
    "customer_name": "Shop",
    "email": None,
    "city": "Town",
    "state": "Fen",
    "region": "East",
    "segment": "B2B",
}

SMALL_STAR = {
    PRODUCTS: [
        (1, "Hub", "Tech", "Hub", "10.10", "9.00", True, "2024-01-01"),
        (2, "Screen", "Tech", None, "100.00", "60.00", True, "2024-01-01"),
        (3, "Lamp", "Home", "Lamp", "40.00", "12.00", False, "2024-01-01"),
    ],
    CUSTOMERS: [
        (1, "Corner Shop", None, "CityA", "StateA", "South", "Retail", "2024-01-01"),
        (
            2,
            "Depot",
            "depot@example.com",
            "CityB",
            "StateB",
            "West",
            "Wholesale",
            "2024-01-01",
        ),
    ],
    REPS: [
        (1, "Rep A", "Inside", None, "North", True),
        (2, "Rep A", "Inside", None, "East", True),
        (3, "Rep C", "Field", None, "West", False),
        (4, "Rep D", "Field", None, "South", True),
    ],
    TARGETS: [
        (1, 1, "2024-03-01", "1000.00", 10),
        (2, 2, "2024-03-15", "0.00", 5),
        (3, 4, "2024-03-01", "500.00", 5),
    ],
    SALES: [
        (
            1,
            "2024-02-29 23:59:59",
            1,
            2,
            1,
            2,
            "100.00",
            "0.00",
            "60.00",
            "Completed",
            "Direct",
        ),
        (
            2,
            "2024-03-01 00:00:00",
            1,
            1,
            1,
            1,
            "10.10",
            "0.15",
            "9.00",
            "Completed",
            "Direct",
        ),
        (
            3,
            "2024-03-01 10:00:00",
            1,
            1,
            2,
            3,
            "10.10",
            "0.10",
            "9.00",
            "Completed",
            "Direct",
        ),
        (
            4,
            "2024-03-01 11:00:00",
            1,
            1,
            1,
            1,
            "10.10",
            "0.00",
            "9.00",
            "Completed",
            "Direct",
        ),
        (
            5,
            "2024-03-01 15:30:00",
            2,
            2,
            1,
            5,
            "105.00",
            "0.10",
            "60.00",
            "Returned",
            "Online",
        ),
        (
            6,
            "2024-03-01 23:59:59",
            2,
            3,
            3,
            2,
            "40.00",
            "0.00",
            "12.00",
            "Pending",
            "Partner",
        ),
        (
            7,
            "2024-03-04 08:00:00",
            2,
            2,
            2,
            1,
            "95.00",
            "0.00",
            "60.00",
            "Completed",
            "Online",
        ),
    ],
}


def make_sale(sale_id: int, **overrides) -> dict:
    return {"sale_id": sale_id, **DEFAULT_SALE, **overrides}


def make_feed_line(burst_id: int, line_no: int, **overrides) -> dict:
    return {
        "burst_id": burst_id,
        "line_no": line_no,
        "sent_at": "2024-03-05 09:00:00",
        **DEFAULT_SALE,
        **overrides,
    }


def make_arrow_table(spec: TableSpec, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, parsing decimals, dates and timestamps from strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    columns = {
        field.name: [
            _parse_value(record[field.name], field.dataType) for record in records
        ]
        for field in spec.schema
    }
    return pa.table(columns, schema=to_arrow_schema(spec.schema))


def _parse_value(value, data_type):
    if not isinstance(value, str):
        return value
    if isinstance(data_type, DecimalType):
        return Decimal(value)
    return {DAY: date.fromisoformat, TIMESTAMP_NTZ: datetime.fromisoformat}.get(
        data_type, str
    )(value)


def make_df(spark: SparkSession, spec: TableSpec, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def make_small_star(spark: SparkSession, **overrides: list) -> StarSchema:
    """Build a star schema from ``SMALL_STAR``, replacing the rows of any table named in ``overrides``."""
    return StarSchema(
        lambda spec: make_df(spark, spec, overrides.get(spec.name, SMALL_STAR[spec]))
    )


def write_extracts(output_dir: Path, tables: dict[TableSpec, list]) -> str:
    output_dir.mkdir(exist_ok=True)
    for spec, rows in tables.items():
        pq.write_table(
            make_arrow_table(spec, rows), output_dir / f"{spec.name}.parquet"
        )
    return str(output_dir)
