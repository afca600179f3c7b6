"""A small dataset in which nearly every row is an edge case. All malformed text is synthetic test data."""

import json
from pathlib import Path

from cartsift.vocabulary import DEFAULT_LABELS
from tests.support import (
    ALIPAY,
    APPAREL,
    ELECTRONICS,
    FOOD,
    FULL_REFUND,
    HOME,
    NAN,
    OFFICE,
    PARTIAL_REFUND,
    PRODUCTS,
    TABLE_SCHEMAS,
    item,
    with_order_numbers,
    order,
    purchase,
    user,
    write_table,
)

LARGE_ID = 2**62 + 1

AVERAGE_PRICES = [0, -0.01, "12.5", "n/a", "NaN", True, [1]]
PURCHASES = [
    None,
    "",
    "null",
    "[1]",
    "{broken",
    "{'items': [{'id': 1}]}",
    purchase(1) + " x",
    purchase(1) + purchase(2),
    "{}",
    '{"Items": [{"id": 1}], "avg_price": 1}',
    '{"items": null, "avg_price": 1}',
    '{"items": {"id": 1}, "avg_price": 1}',
    '{"items": "[]", "avg_price": 1}',
    '{"items": [{"id": 1}, {}], "avg_price": 1}',
    '{"items": [{"id": 1}, 2], "avg_price": 1}',
    '{"items": [null], "avg_price": 1}',
    ' {\n"\\u0069tems" : [ {"gift": true, "id": 3} ], "coupon": {"avg_price": -5}} ',
    purchase(),
    purchase(99, 99, 98),
    purchase(1, None, "2", 99, 1),
    purchase(LARGE_ID, 6, 7, -8),
    purchase(6),
    purchase(
        1,
        3,
        4,
        payment_method=ALIPAY,
        payment_status=FULL_REFUND,
        purchase_date="2023-3-5",
    ),
    purchase(
        3,
        4,
        payment_method=None,
        payment_status=PARTIAL_REFUND,
        purchase_date="2023-02-30",
    ),
    purchase(
        5,
        2,
        payment_method=f" {ALIPAY}",
        payment_status=f"{FULL_REFUND} ",
        purchase_date="2023-04-01 10:00",
    ),
    *(
        purchase(4, avg_price=price, purchase_date="2022-12-31")
        for price in AVERAGE_PRICES
    ),
]
LOGINS = [
    None,
    "{}",
    '{"login_count": 3',
    *(json.dumps({"login_count": n}) for n in (-1, -0.5, 3.7, "4", 2**31, None)),
]
INVALID_DATES = [None, "", "2024-02-30", "2024/01/01", "2024-01-15x", "never"]
DATE_STRINGS = ["2024", "2024-2", "2024-1-15 23:59", " 2024-01-16", *INVALID_DATES]
PHONES = [
    None,
    "",
    "555-0100x12",
    "555-0100ｘ5",
    "000-0000-0000",
    "(555) 0199",
    "555.0199",
    "12345",
]

USERS = [
    *[user()] * 3,
    *[user(id=2, income=NAN, user_name=None)] * 2,
    user(id=None),
    user(user_name="Someone"),
    user(user_name="someone "),
    user(newsletter=None),
    user(id=LARGE_ID, shard=7, gender=None),
    {**dict.fromkeys(user()), "shard": 9},
    *(
        user(id=10 + n % 3, purchase_history=text, shard=n % 2, phone_number="")
        for n, text in enumerate(PURCHASES)
    ),
    *(user(id=20, login_history=text) for text in LOGINS),
    *(
        user(id=30, registration_date=text, phone_number="555-0199")
        for text in DATE_STRINGS
    ),
    *(
        user(id=31 + n % 2, last_login=text, gender="")
        for n, text in enumerate(DATE_STRINGS)
    ),
    *(user(id=40 + n, phone_number=text, gender="M") for n, text in enumerate(PHONES)),
    *(user(id=50, age=age) for age in (None, -1, 0, 120, 121)),
    *(user(id=60, income=income, age=121) for income in (None, -1.0, 0.0, 1e9)),
]
DELIVERY = [
    *USERS[::4],
    *[user(id=70, shard=11)] * 2,
    user(id=20, last_login="2019-01-01"),
    user(id=50, last_login="2024-01-15T01:00:00", user_name=None),
    user(id=60, last_login="2025-03-01", purchase_history=purchase(2, 3)),
    user(id=71, last_login=None, shard=12, purchase_history=None),
]

RELEASES = [
    (
        3,
        json.dumps(
            {
                "products": [
                    {"id": 6},
                    {"id": 4, "category": "零食", "price": 10.0},
                    None,
                    5,
                    {"id": "3"},
                ]
            }
        ),
    ),
    (
        1,
        json.dumps(
            {
                "products": [
                    {"id": 1, "price": 1},
                    *PRODUCTS,
                    {"id": 6, "category": "耳机"},
                ]
            },
            indent=2,
        ),
    ),
    (
        2,
        json.dumps(
            {
                "products": [
                    {"category": "零食"},
                    {"id": 7, "category": "零食 ", "price": "9"},
                ]
            }
        ),
    ),
    (4, '{"products": [{"id": 1, "category": "零食"}'),
    (5, '{"products": {"id": 1}}'),
    (
        7,
        json.dumps(
            {
                "products": [
                    {"id": LARGE_ID, "category": 5, "price": 0.5},
                    {"id": -8, "category": ""},
                ]
            }
        ),
    ),
]
TAXONOMY = [
    (6, "模型", OFFICE),
    (1, "模型", HOME),
    (2, "智能手机", ELECTRONICS),
    (3, "耳机", ELECTRONICS),
    (4, "上衣", APPAREL),
    (5, "零食", FOOD),
]
LABELS = [
    (code, kind, label)
    for kind, labels in vars(DEFAULT_LABELS).items()
    for code, label in labels.items()
]

PHONE = item(ELECTRONICS, 6000.0, 1, "智能手机")
SHIRT = item(APPAREL, 200.0, 3, "上衣")
ORDERS = [
    order(),
    order(
        None,
        item(None, None, None, None),
        payment_method=None,
        payment_status=None,
        purchase_date=None,
    ),
    *[
        order(
            PHONE,
            SHIRT,
            PHONE,
            payment_status=FULL_REFUND,
            purchase_date="2023-3-31",
            item_count=99,
        )
    ]
    * 2,
    order(
        item(ELECTRONICS, 5000.0, 2, "耳机"),
        SHIRT,
        payment_method=ALIPAY,
        payment_status=f"{FULL_REFUND} ",
    ),
    order(
        item(f"{FOOD} ", 7000.0, 99, ""),
        item(FOOD, 9.0, 4),
        payment_method="cash",
        purchase_date=" 2024-01-01",
    ),
    order(
        *(item(FOOD, 1.0, n, f"kind {n % 3}") for n in range(40)),
        payment_status=PARTIAL_REFUND,
    ),
    order(
        *(item(FOOD, 1.0, n) for n in range(20, 60)), PHONE, purchase_date="2021-12-31"
    ),
]
LINES = [
    *(json.dumps(row, ensure_ascii=bool(n % 2)) for n, row in enumerate(ORDERS)),
    "",
    "   ",
    "[]",
    '{"items": null, "purchase_date": "1999-1-1"}',
    '{"purchase_date": "2999-1-1"}',
    '{"items": 3}',
    json.dumps(order(PHONE))[:-9],
    json.dumps(order(PHONE)) + "}",
    json.dumps(
        order(
            7,
            {"price": "6000", "major_category": 1},
            PHONE,
            payment_method=5,
            item_count="three",
        )
    ),
]


def write_edge_case_dataset(output_dir: Path) -> Path:
    """Write all edge-case tables to ``output_dir``."""
    rows_by_table = {
        "user_records": USERS,
        "user_delivery": DELIVERY,
        "catalog_files": RELEASES,
        "category_taxonomy": TAXONOMY,
        "code_labels": LABELS,
        "stored_orders": with_order_numbers(
            [*ORDERS, order(item(HOME, NAN, 5, "模型"))]
        ),
        "order_jsonl": [(n, n % 3, line) for n, line in enumerate(LINES)]
        + [(len(LINES), 8, "")],
    }
    for table_name, schema in TABLE_SCHEMAS.items():
        write_table(
            output_dir / f"{table_name}.parquet", rows_by_table[table_name], schema
        )
    return output_dir


def write_empty_dataset(output_dir: Path) -> Path:
    """Write a dataset in which every table except ``code_labels`` is empty."""
    for table_name, schema in TABLE_SCHEMAS.items():
        write_table(
            output_dir / f"{table_name}.parquet",
            LABELS if table_name == "code_labels" else [],
            schema,
        )
    return output_dir
