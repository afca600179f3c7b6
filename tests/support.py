"""Test data builders and assertion helpers. All personal details and values are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartsift import schemas
from cartsift.sources.files import CommitLog

Rows = DataFrame | Iterable[Sequence]

NAN = float("nan")
ELECTRONICS = "电子产品"
APPAREL = "服装用品"
FOOD = "食品"
OFFICE = "办公用品"
HOME = "家居用品"
CASH = "现金"
ALIPAY = "支付宝"
CREDIT_CARD = "信用卡"
FULL_REFUND = "已退款"
PARTIAL_REFUND = "部分退款"

TABLE_SCHEMAS = {
    "user_records": schemas.USER_SCHEMA,
    "user_delivery": schemas.USER_SCHEMA,
    "catalog_files": schemas.CATALOG_RELEASE_SCHEMA,
    "category_taxonomy": schemas.TAXONOMY_ENTRY_SCHEMA,
    "code_labels": schemas.CODE_LABEL_SCHEMA,
    "stored_orders": schemas.STORED_ORDER_SCHEMA,
    "order_jsonl": schemas.ORDER_LINE_SCHEMA,
}

PRODUCTS = [
    {"id": 1, "category": "智能手机", "price": 6000},
    {"id": 2, "category": "耳机", "price": 5000},
    {"id": 3, "category": "上衣", "price": 200},
    {"id": 4, "category": "零食", "price": 10},
    {"id": 5, "category": "模型", "price": 80},
]


def purchase(*product_ids, **overrides) -> str:
    """Build a valid purchase JSON document for the given product IDs."""
    defaults = {
        "avg_price": 10.5,
        "payment_method": CASH,
        "payment_status": "paid",
        "purchase_date": "2024-01-15",
    }
    return json.dumps(
        {
            "items": [{"id": product_id} for product_id in product_ids],
            **defaults,
            **overrides,
        },
        ensure_ascii=False,
    )


def user(**overrides) -> dict:
    """Build a user row from valid defaults and any ``overrides``."""
    return {
        "id": 1,
        "user_name": "someone",
        "age": 30,
        "income": 1000.0,
        "gender": "F",
        "registration_date": "2020-01-01",
        "last_login": "2024-01-15T10:00:00+00:00",
        "purchase_history": purchase(1),
        "login_history": '{"login_count": 3}',
        "phone_number": "555-0100",
        "newsletter": False,
        "shard": 0,
        **overrides,
    }


def item(major_category=FOOD, price=1.0, id=1, category="零食") -> dict:
    """Build an order item."""
    return {
        "category": category,
        "price": price,
        "major_category": major_category,
        "id": id,
    }


def order(*items, **overrides) -> dict:
    """Build an order with the given items, paid in cash and not refunded by default."""
    defaults = {
        "payment_method": CASH,
        "payment_status": "paid",
        "purchase_date": "2024-01-15",
    }
    return {"items": list(items), **defaults, "item_count": len(items), **overrides}


def with_order_numbers(orders: Iterable[dict]) -> list[dict]:
    """Add a sequential ``order_no`` to each order, starting at 1."""
    return [{"order_no": order_no, **row} for order_no, row in enumerate(orders, 1)]


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = schemas.USER_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def write_table(
    path: Path, rows: Iterable[dict | tuple], schema: StructType = schemas.USER_SCHEMA
) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_lines(path: Path, lines: Iterable[dict | str]) -> None:
    """Write a JSON Lines file, serializing dicts and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized = (
        line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)
        for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized), encoding="utf-8")


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files under a Spark output directory."""
    part_files = sorted(Path(output_dir).rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def stop_here(*arguments, **options):
    """Raise ``InterruptedError``. Use as a stub for a job step to simulate a failure at that step."""
    raise InterruptedError("stopped by the test")


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Interrupt the enclosed job just before it commits, and assert that the interruption occurs."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "add", stop_here)
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``df.explain``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def connect_duckdb(dataset_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a dataset directory."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        # Parquet statistics exclude NaN, and DuckDB relies on them unless can_have_nan is set.
        scan_sql = f"read_parquet('{dataset_dir}/{table}.parquet', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM {scan_sql}")
    return connection


def assert_rows_equal(
    actual: Rows, expected: Rows, message: str = "rows differ"
) -> None:
    """Assert that rows match, ignoring order. Doubles use a tolerance because summation order affects rounding."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), message
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx(value) if isinstance(value, float) else value
                for value in expected_row
            ), message


def _approx(value: float):
    return pytest.approx(value, rel=1e-11, nan_ok=True)


def _sorted_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.8e}" for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
