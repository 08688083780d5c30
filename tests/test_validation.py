"""Tests for constraint validation and message parsing. The corrupted payloads are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from salesmill.functions.clock import timestamp_ntz_literal
from salesmill.operators import validation
from salesmill.operators.messages import validate_messages
from salesmill.schema import SALE_FIELDS, SALE_MESSAGES
from tests.comparison import to_sorted_tuples
from tests.samples import make_df

NOW = datetime(2024, 3, 10, 2, 30)
REQUIRED_FIELDS = {
    "customer_id": 1,
    "product_id": 1,
    "rep_id": 1,
    "quantity": 2,
    "unit_price": 10,
    "cost_price": 4,
}


def payload(**overrides: str) -> str:
    """Build a payload from valid defaults and raw JSON overrides. An empty override omits the field."""
    json_fields = {
        name: json.dumps(value) for name, value in REQUIRED_FIELDS.items()
    } | overrides
    return (
        "{"
        + ", ".join(f'"{name}": {text}' for name, text in json_fields.items() if text)
        + "}"
    )


INVALID_PAYLOADS = {
    None: "payload: malformed",
    "": "payload: malformed",
    json.dumps(payload()): "payload: malformed",
    f"[{payload()}]": "payload: malformed",
    f"{payload()}, 1]": "payload: malformed",
    f"{payload()} thanks": "payload: malformed",
    payload(unit_price="NaN"): "payload: malformed",
    "[" * 5000: "payload: malformed",
    payload(quantity=""): "quantity: missing",
    payload(quantity="", Quantity="2"): "quantity: missing",
    payload(status="null", discount="null"): "discount: null; status: null",
    payload(quantity='"2\\n"'): "quantity: type",
    payload(quantity="-2147483649"): "quantity: range",
    payload(rep_id="9" * 30): "rep_id: range",
    payload(customer_id="-" + "9" * 45): "customer_id: range",
    payload(unit_price="1e999"): "unit_price: range",
    payload(quantity="2." + "0" * 40 + "1"): "quantity: type",
    payload(quantity="25e-1"): "quantity: type",
    payload(quantity="1e10"): "quantity: range",
    payload(status="1e7"): "status: type",
    payload(unit_price='"1e-999999999"'): "unit_price: type",
    payload(unit_price="1e300"): "unit_price: range",
    payload(discount="-999.995"): "discount: range",
    payload(status="true"): "status: type",
    payload(channel=json.dumps("🌿" * 31)): "channel: length",
    payload(sale_date='"2023-02-29 10:00:00"'): "sale_date: type",
    payload(sale_date='"2024-03-01 24:00:00"'): "sale_date: type",
    payload(sale_date='"2024-03-01 10:00:00Z"'): "sale_date: type",
    payload(customer_id="99"): "customer_id: unknown",
    payload(quantity="2147483647"): "revenue: overflow; profit: overflow",
}

VALID_PAYLOADS = {
    payload(): {
        "sale_date": NOW,
        "discount": 0,
        "status": "Completed",
        "channel": "Direct",
        "revenue": 20,
    },
    " " + payload(note='{"status": null}') + "\n": {"status": "Completed"},
    payload(unit_price="1.005", cost_price='"-1.005"'): {
        "unit_price": Decimal("1.01"),
        "cost_price": Decimal("-1.01"),
    },
    payload(unit_price="1.25e2", quantity='"-3"'): {"revenue": -375},
    payload(sale_date='"2024-03-01 23:59:59.9999999"'): {
        "sale_date": datetime(2024, 3, 1, 23, 59, 59)
    },
    payload(status='""', channel=json.dumps("🌿" * 30)): {
        "status": "",
        "channel": "🌿" * 30,
    },
    payload(status='"null"'): {"status": "null"},
    payload(quantity="1e6"): {"quantity": 10**6},
    payload(quantity="1e7", channel='"1e7 \\" -5"'): {
        "quantity": 10**7,
        "channel": '1e7 " -5',
    },
    payload(quantity="-2500E-2", rep_id="0.01e2", discount="0e0"): {
        "quantity": -25,
        "rep_id": 1,
        "discount": 0,
    },
    payload(quantity="-0.0e-5"): {"quantity": 0},
    payload(unit_price="1.004" + "9" * 40): {"unit_price": 1},
}


@pytest.fixture(scope="module")
def checked(spark, star):
    messages = make_df(
        spark,
        SALE_MESSAGES,
        [
            (index, NOW, text)
            for index, text in enumerate(INVALID_PAYLOADS | VALID_PAYLOADS)
        ],
    )
    return {row.payload: row for row in validate_messages(messages, star).collect()}


@pytest.mark.parametrize(
    ("text", "faults"), INVALID_PAYLOADS.items(), ids=INVALID_PAYLOADS.values()
)
def test_invalid_payloads_report_validation_errors(checked, text, faults):
    assert checked[text].faults == faults


@pytest.mark.parametrize(
    ("text", "fields"),
    VALID_PAYLOADS.items(),
    ids=map(",".join, VALID_PAYLOADS.values()),
)
def test_valid_payloads_are_parsed_into_typed_columns(checked, text, fields):
    assert checked[text].faults is None
    assert {name: checked[text][name] for name in fields} == fields


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    input_df = spark.sql("SELECT CAST(NULL AS STRING) AS status")
    result = validation.apply_defaults(
        input_df, SALE_FIELDS, timestamp_ntz_literal(NOW)
    )
    assert to_sorted_tuples(
        result, "sale_date", "discount", "status", "channel", "rep_id"
    ) == [(NOW, 0, None, "Direct", None)]


def test_finds_null_and_duplicate_keys_without_stored_rows(spark):
    batch = spark.createDataFrame([(1,), (2,), (2,), (None,)], "sale_id long")
    invalid_keys = validation.find_invalid_keys(batch, ["sale_id"])
    assert to_sorted_tuples(invalid_keys) == [
        (None, 0, 1, "null_key"),
        (2, 0, 2, "repeated_in_batch"),
    ]
