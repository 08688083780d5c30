"""Table specs for the five star schema tables and the raw inputs that feed them.

Parquet does not enforce keys, lengths or defaults, so they are declared here and enforced by
``salesmill.operators.validation`` before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
FRACTION = DecimalType(5, 2)
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

# Sentinel for fields that default to the load timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition with its constraints. ``max_length`` counts Unicode code points."""

    name: str
    data_type: DataType
    max_length: int | None = None
    required: bool = True
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its primary ``key``, non-key ``fields`` and the ``parents`` its foreign keys reference."""

    name: str
    key: tuple[Field, ...]
    fields: tuple[Field, ...]
    parents: tuple[TableSpec, ...] = ()

    @property
    def id_column(self) -> str:
        return self.key[0].name

    @property
    def key_columns(self) -> list[str]:
        return [field.name for field in self.key]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.key + self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(field.name, field.data_type)
                for field in self.key + self.fields
            ]
        )


def _relax_constraints(*fields: Field) -> tuple[Field, ...]:
    """Return copies of ``fields`` for raw input: nullable, with no length limit or default."""
    return tuple(
        replace(field, max_length=None, required=False, default=None)
        for field in fields
    )


PRODUCT_LABELS = (
    Field("product_name", TEXT, 100),
    Field("category", TEXT, 50),
    Field("sub_category", TEXT, 50, required=False),
)

CUSTOMER_DETAILS = (
    Field("customer_name", TEXT, 150),
    Field("email", TEXT, 150, required=False),
    Field("city", TEXT, 100),
    Field("state", TEXT, 50),
    Field("region", TEXT, 50),
    Field("segment", TEXT, 50),
)

REP_DETAILS = (
    Field("rep_name", TEXT, 100),
    Field("department", TEXT, 50),
    Field("manager_name", TEXT, 100, required=False),
    Field("region", TEXT, 50),
)

SALE_FIELDS = (
    Field("sale_date", TIMESTAMP_NTZ, default=LOAD_TIME),
    Field("customer_id", ID),
    Field("product_id", ID),
    Field("rep_id", ID),
    Field("quantity", COUNT),
    Field("unit_price", PRICE),
    Field("discount", FRACTION, default=Decimal("0.00")),
    Field("cost_price", PRICE),
    Field("status", TEXT, 20, default="Completed"),
    Field("channel", TEXT, 30, default="Direct"),
)
SALE_COLUMNS = [field.name for field in SALE_FIELDS]

PRODUCTS = TableSpec(
    "products",
    key=(Field("product_id", ID),),
    fields=(
        *PRODUCT_LABELS,
        Field("unit_price", PRICE),
        Field("cost_price", PRICE),
        Field("is_active", FLAG, default=True),
        Field("created_at", TIMESTAMP_NTZ, default=LOAD_TIME),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    key=(Field("customer_id", ID),),
    fields=(*CUSTOMER_DETAILS, Field("created_at", TIMESTAMP_NTZ, default=LOAD_TIME)),
)

REPS = TableSpec(
    "sales_reps",
    key=(Field("rep_id", ID),),
    fields=(*REP_DETAILS, Field("is_active", FLAG, default=True)),
)

TARGETS = TableSpec(
    "rep_targets",
    key=(Field("target_id", ID),),
    fields=(
        Field("rep_id", ID),
        Field("target_month", DAY),
        Field("revenue_target", AMOUNT),
        Field("unit_target", COUNT),
    ),
    parents=(REPS,),
)

SALES = TableSpec(
    "sale_facts",
    key=(Field("sale_id", ID),),
    fields=SALE_FIELDS,
    parents=(PRODUCTS, REPS, CUSTOMERS),
)

STAR_TABLES = (PRODUCTS, CUSTOMERS, REPS, TARGETS, SALES)

# Late-arriving dimensions: extracts delivered after the sales that reference them.
LATE_EXTRACTS = {
    PRODUCTS: replace(PRODUCTS, name="late_products"),
    CUSTOMERS: replace(CUSTOMERS, name="late_customers"),
    REPS: replace(REPS, name="late_reps"),
}

# Raw inputs. Rows with the same key are exact duplicates caused by redelivery.

SALE_FEED = TableSpec(
    "sale_feed",
    key=(Field("burst_id", ID), Field("line_no", COUNT)),
    fields=(Field("sent_at", TIMESTAMP_NTZ), *_relax_constraints(*SALE_FIELDS)),
    parents=SALES.parents,
)

SALE_MESSAGES = TableSpec(
    "sale_messages",
    key=(Field("message_id", ID),),
    fields=(
        Field("received_at", TIMESTAMP_NTZ),
        Field("payload", TEXT, required=False),
    ),
)

NEW_CUSTOMERS = TableSpec(
    "new_customers",
    key=(Field("line_id", ID),),
    fields=(Field("load_id", ID), *_relax_constraints(*CUSTOMER_DETAILS)),
)

NEW_PRODUCTS = TableSpec(
    "new_products",
    key=(Field("line_id", ID),),
    fields=(
        Field("load_id", ID),
        *_relax_constraints(
            *PRODUCT_LABELS, Field("unit_price", TEXT), Field("cost_price", TEXT)
        ),
    ),
)

NEW_REPS = TableSpec(
    "new_reps",
    key=(Field("line_id", ID),),
    fields=(Field("load_id", ID), *_relax_constraints(*REP_DETAILS)),
)

NEW_TARGETS = TableSpec(
    "new_targets",
    key=(Field("line_id", ID),),
    fields=(
        Field("load_id", ID),
        *_relax_constraints(
            Field("rep_id", ID),
            Field("revenue_target", DecimalType(16, 2)),
            Field("unit_target", COUNT),
        ),
    ),
    parents=TARGETS.parents,
)

CUSTOMER_EDITS = TableSpec(
    "customer_edits",
    key=(Field("edit_id", ID),),
    fields=(
        Field("customer_id", ID),
        Field("edited_at", TIMESTAMP_NTZ),
        *_relax_constraints(*CUSTOMER_DETAILS),
    ),
)
