"""A small, seeded dataset made up mostly of edge cases.

All data is synthetic, including the addresses and the corrupted payloads.
"""

import json
import random
from datetime import datetime, timedelta

from salesmill import schema
from salesmill.schema import TableSpec

REGIONS = [
    "North",
    "NORTH ",
    "Nörth",
    "Nörth",
    " North",
    "West",
    "west  ",
    "South",
    "",
    " ",
]
CATEGORIES = [
    "Décor",
    "decor ",
    "DECOR",
    "Décor",
    " Décor",
    "Склад",
    "СКЛАД",
    "倉庫",
    "🌿",
    "ｚ",
]
STATUSES = [
    "Completed",
    "Completed",
    "complétéd ",
    "Returned",
    "RETURNED",
    " Returned",
    "Pending",
    "",
    " ",
    "🌿" * 20,
]
CHANNELS = ["Direct", "direct", "Diréct ", "Online", " Online", ""]
NAMES = ["Ann", "ANN ", "Bo", "Cy", "Cý", "Di", "Ed", "Flo", "Gus", ""]
PRICES = [
    "0.00",
    "0.01",
    "0.10",
    "10.10",
    "10.61",
    "9.60",
    "9.59",
    "99.99",
    "-5.55",
    "42000.05",
]
DISCOUNTS = ["0.00", "0.00", "0.05", "0.15", "0.33", "0.50", "1.00", "-0.05", "1.20"]

# DST transitions, month and year ends, and the boundaries of today and of the trailing 90 days.
TIMESTAMPS = [
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 19, 18),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 2, 18, 23, 59, 59),
    datetime(2025, 3, 9, 2, 15),
    datetime(2025, 3, 19, 18),
    datetime(2025, 3, 19, 23, 59, 59),
]

INVALID_FIELD_VALUES = [
    ("quantity", 2.5),
    ("quantity", True),
    ("quantity", 2**31),
    ("quantity", "7"),
    ("rep_id", 2**63),
    ("product_id", [1]),
    ("unit_price", "NaN"),
    ("unit_price", "12.345"),
    ("unit_price", 99999999.995),
    ("cost_price", ""),
    ("discount", 999.995),
    ("discount", None),
    ("status", 7),
    ("status", "x" * 21),
    ("channel", {"code": 2}),
    ("sale_date", "2025-02-30 10:00:00"),
    ("sale_date", "2025-03-01T10:00:00"),
    ("sale_date", "2025-03-09 02:30:00.999999999"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[TableSpec, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return choice(TIMESTAMPS) + timedelta(seconds=choice([0, 0, 1, 900, -3600]))

    def make_sale() -> dict:
        max_ids = {"customer_id": 30, "product_id": 14, "rep_id": 12}
        return {
            "sale_date": random_timestamp(),
            **{
                key: 99 if rng.random() < 0.02 else choice([1, rng.randint(1, max_id)])
                for key, max_id in max_ids.items()
            },
            "quantity": choice([1, 1, 2, 3, 7, 0, -2]),
            "unit_price": choice(PRICES),
            "discount": choice(DISCOUNTS),
            "cost_price": choice(PRICES),
            "status": choice(STATUSES),
            "channel": choice(CHANNELS),
        }

    def make_customer() -> dict:
        return {
            "customer_name": choice([*NAMES, "🌿" * 150, 'Say "hi"\nagain']),
            "email": choice(
                [None, "", "  ", *(f"{name}@example.com" for name in NAMES)]
            ),
            "city": choice(["Alt", "ált ", "Bree"]),
            "state": choice(["Fen", "FEN", "Moor"]),
            "region": choice(REGIONS),
            "segment": choice(["Retail", "retail"]),
        }

    def maybe_corrupt(row: dict, *invalid_overrides: dict) -> dict:
        return (
            row | choice([{choice(list(row)): None}, *invalid_overrides])
            if rng.random() < 0.15
            else row
        )

    def make_payload() -> str | None:
        fields = {
            name: str(value) if name == "sale_date" else value
            for name, value in make_sale().items()
        }
        fields = {name: value for name, value in fields.items() if rng.random() > 0.04}
        text = json.dumps(
            fields
            | dict(rng.sample(INVALID_FIELD_VALUES, choice([0, 0, 1, 2])))
            | {"Status": None}
        )
        return (
            choice([None, "", "[]", "null", text[:-9], text + "}", text + text])
            if rng.random() < 0.1
            else text
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 4)

    sales = add_duplicates([make_sale() for _ in range(500)])
    sales += [row | {"channel": row["channel"].upper()} for row in sales[:9]]
    overflow_values = {"quantity": 2**31 - 1, "unit_price": "99999999.99"}
    return {
        schema.PRODUCTS: [
            (
                i,
                choice(NAMES),
                choice(CATEGORIES),
                choice([None, "", " ", "Vases", "vases"]),
                *rng.choices(PRICES, k=2),
            )
            + (i % 4 > 0, random_timestamp())
            for i in range(1, 16)
        ],
        schema.CUSTOMERS: [
            {"customer_id": i, **make_customer(), "created_at": random_timestamp()}
            for i in range(1, 33)
        ],
        schema.REPS: [
            (
                i,
                choice(NAMES),
                choice(["Field", "field "]),
                choice([None, "Outsider", *NAMES]),
                choice(REGIONS),
                i % 5 > 0,
            )
            for i in range(1, 14)
        ],
        schema.TARGETS: [
            (
                i,
                choice([99, *range(1, 14)]),
                random_timestamp().date(),
                choice(["0", "-80", "80", "900000"]),
                choice([0, 3]),
            )
            for i in range(1, 130)
        ],
        schema.SALES: [{"sale_id": i * i, **row} for i, row in enumerate(sales)],
        schema.SALE_FEED: add_duplicates(
            [
                {
                    "burst_id": burst_id,
                    "line_no": line_no,
                    "sent_at": random_timestamp(),
                }
                | maybe_corrupt(
                    choice([make_sale(), choice(sales)]),
                    overflow_values,
                    {"status": "🌿" * 21},
                    {"unit_price": None},
                )
                for burst_id in range(1, 80)
                for line_no in range(1, choice([2, 4]))
            ]
        ),
        schema.SALE_MESSAGES: add_duplicates(
            [(i, random_timestamp(), make_payload()) for i in range(200)]
        ),
        schema.NEW_CUSTOMERS: [
            {
                "line_id": 3 * i,
                "load_id": i % 17,
                **maybe_corrupt(make_customer(), {"state": "x" * 50 + " "}),
            }
            for i in range(40)
        ],
        schema.NEW_PRODUCTS: [
            (i, i // 2, choice(NAMES), choice(CATEGORIES), None, price, " +1.005 ")
            for i, price in enumerate(
                [
                    "1",
                    "-0.005",
                    "99999999.994",
                    "007",
                    "99999999.995",
                    "2",
                    "1e2",
                    "2",
                    ".5",
                    "2",
                    "5.",
                    "2",
                    "٣",
                    "2",
                ]
                + ["1\n", "2", None, "2", "1,000", "2"]
            )
        ],
        schema.NEW_TARGETS: [
            {"line_id": i, "load_id": i // 2}
            | maybe_corrupt(
                {
                    "rep_id": rng.randint(1, 14),
                    "revenue_target": choice(PRICES),
                    "unit_target": 3,
                },
                {"rep_id": None},
                {"revenue_target": "10000000000.00"},
            )
            for i in range(40)
        ],
        schema.CUSTOMER_EDITS: add_duplicates(
            [
                {
                    "edit_id": i,
                    "customer_id": choice([99, *range(1, 36)]),
                    "edited_at": choice(TIMESTAMPS[:3]),
                }
                | maybe_corrupt(make_customer(), {"email": "x" * 151})
                for i in range(70)
            ]
        ),
        schema.NEW_REPS: [
            {"line_id": 2 * i, "load_id": i % 13}
            | maybe_corrupt(
                {
                    "rep_name": choice(NAMES),
                    "department": choice(["", "Field"]),
                    "manager_name": None,
                    "region": "West",
                },
                {"manager_name": "x" * 101},
            )
            for i in range(30)
        ],
        schema.LATE_EXTRACTS[schema.PRODUCTS]: [
            (i, "Late", "Home", None, "3", "1", False, random_timestamp())
            for i in (1, 99)
        ],
        schema.LATE_EXTRACTS[schema.CUSTOMERS]: [
            {"customer_id": i, **make_customer(), "created_at": random_timestamp()}
            for i in (1, 98, 99)
        ],
        schema.LATE_EXTRACTS[schema.REPS]: [
            (i, "Late", "Field", None, "West", True) for i in (1, 98)
        ],
    }
