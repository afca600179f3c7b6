"""Pure-Python reference implementation of dataset parsing and validation, used as an independent test oracle."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq

from cartsift.schemas import REQUIRED_COLUMNS
from tests.support import NAN

INVALID = object()
THRESHOLDS = {"category": (0.02, 0.5), "payment": (0.01, 0.6), "refund": (0.005, 0.4)}


def parse_strict_json(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def get_typed_field(document, key: str, *types: type):
    value = document.get(key) if isinstance(document, dict) else None
    return value if type(value) in types else None


def day(text: str | None, pattern: str = r"(\d{4})-(\d\d?)-(\d\d?)") -> date | None:
    match = re.fullmatch(pattern, text or "", re.ASCII | re.DOTALL)
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


def parse_date_prefix(text: str | None) -> date | None:
    return day((text or "").strip(), r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?")


def number(text: str | None, key: str) -> float | None:
    value = str(get_typed_field(parse_strict_json(text), key, int, float, str))
    return (
        float(value)
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", value, re.I)
        else None
    )


def group_by(rows: Iterable, key: Callable) -> Iterable[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def sum_item_prices(items: Iterable) -> float:
    return sum(
        (
            item.price
            for item in items
            if item.price is not None and item.price == item.price
        ),
        0.0,
    )


def cells(orders: list) -> dict[tuple, tuple]:
    """Return ``(n, support, confidence, is_rule)`` for each observed ``(family, antecedent, category)`` cell."""
    counts, totals = Counter(), Counter()
    for order in orders:
        counts.update(("category", *pair) for pair in product(order.basket, repeat=2))
        totals.update(("category", category) for category in order.basket)
        for family, label in (("payment", order.payment), ("refund", order.refund)):
            counts.update((family, label, item.label) for item in order.items if label)
            totals[family, label] += len(order.items)
    metrics = {
        cell: (n, n / len(orders), n / totals[cell[:2]]) for cell, n in counts.items()
    }
    return {
        cell: (
            n,
            support,
            confidence,
            support >= THRESHOLDS[cell[0]][0] and confidence >= THRESHOLDS[cell[0]][1],
        )
        for cell, (n, support, confidence) in metrics.items()
    }


@cache
class ReferenceDataset:
    def __init__(self, folder: str) -> None:
        def read_rows(table: str) -> list[dict]:
            return pq.read_table(f"{folder}/{table}.parquet").to_pylist()

        self.labels = {
            (row["kind"], row["code"]): row["label"] for row in read_rows("code_labels")
        }
        taxonomy = sorted(
            read_rows("category_taxonomy"), key=lambda row: row["entry_no"]
        )
        major_by_category = {row["category"]: row["major_category"] for row in taxonomy}
        self.catalog = {}
        for release in sorted(
            read_rows("catalog_files"), key=lambda row: row["release_no"]
        ):
            for entry in (
                get_typed_field(
                    parse_strict_json(release["document"]), "products", list
                )
                or []
            ):
                if get_typed_field(entry, "id", int) is not None:
                    major_category = major_by_category.get(
                        get_typed_field(entry, "category", str), "其他"
                    )
                    self.catalog[entry["id"]] = self._item(
                        entry | {"major_category": major_category}
                    )

        self.users = [self._user(row) for row in read_rows("user_records")]
        self.delivery = [self._user(row) for row in read_rows("user_delivery")]
        self.orders = [
            self._order(row, map(self._item, row["items"]))
            for row in read_rows("stored_orders")
        ]
        self.lines = [self._line(row) for row in read_rows("order_jsonl")]

    def _item(self, fields) -> SimpleNamespace:
        price = get_typed_field(fields, "price", int, float)
        code = get_typed_field(fields, "major_category", str)
        return SimpleNamespace(
            id=get_typed_field(fields, "id", int),
            category=get_typed_field(fields, "category", str),
            price=None if price is None else float(price),
            code=code,
            label=self.labels.get(("category", code), "Other"),
        )

    def _order(self, fields: dict, items: Iterable) -> SimpleNamespace:
        items, status = list(items), get_typed_field(fields, "payment_status", str)
        purchase_date = day(get_typed_field(fields, "purchase_date", str))
        return SimpleNamespace(
            number=fields.get("order_no"),
            items=items,
            basket=tuple(sorted({item.label for item in items})),
            payment=self.labels.get(
                ("payment", get_typed_field(fields, "payment_method", str)), "Other"
            ),
            status=status,
            refund=self.labels.get(("refund", status)),
            day=purchase_date,
            quarter=purchase_date and (purchase_date.month + 2) // 3,
        )

    def _line(self, row: dict) -> SimpleNamespace:
        document = parse_strict_json(row["line_text"])
        items = get_typed_field(document, "items", list)
        order = None if items is None else self._order(document, map(self._item, items))
        return SimpleNamespace(**row, document=document, order=order)

    def _user(self, row: dict) -> SimpleNamespace:
        # Normalize NaNs to one shared object so that identical rows compare equal as tuples.
        row = {name: value if value == value else NAN for name, value in row.items()}
        user = SimpleNamespace(
            **row,
            row=tuple(row.values()),
            login_day=parse_date_prefix(row["last_login"]),
        )
        avg_price = number(user.purchase_history, "avg_price")
        login_count = number(user.login_history, "login_count")
        registration_date = parse_date_prefix(user.registration_date)
        check_results = {
            "age": user.age in range(121),
            "income": user.income is not None and not user.income < 0,
            "avg_price": avg_price is not None and avg_price >= 0,
            "login_count": login_count is not None and -1 < login_count < 2**31,
            "date_order": registration_date
            and user.login_day
            and registration_date <= user.login_day,
            "phone": user.phone_number is not None
            and not re.search("[A-Za-z]", user.phone_number),
        }
        user.missing = [name for name in REQUIRED_COLUMNS if row[name] in (None, NAN)]
        user.failed = [name for name, passed in check_results.items() if not passed]
        user.clean = not user.missing and not user.failed

        document = parse_strict_json(user.purchase_history)
        raw_items = get_typed_field(document, "items", list)
        rejection_flags = {
            "null_document": user.purchase_history is None,
            "not_an_object": not isinstance(document, dict),
            "no_items": raw_items is None,
            "item_without_id": not all(
                isinstance(entry, dict) and "id" in entry for entry in raw_items or []
            ),
        }
        user.rejection = next(filter(rejection_flags.get, rejection_flags), None)
        user.ids = (
            []
            if user.rejection
            else [get_typed_field(entry, "id", int) for entry in raw_items]
        )
        user.items = [
            self.catalog[product_id]
            for product_id in user.ids
            if product_id in self.catalog
        ]
        user.order = self._order(document, user.items) if user.items else None
        return user
