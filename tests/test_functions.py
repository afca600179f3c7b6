"""Test column functions against plain Python reference results. Malformed JSON and dates are synthetic."""

import json
from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartsift.functions.dates import exact_day, leading_day, month_name, quarter_name
from cartsift.functions.documents import (
    parse_json_object,
    with_json_number,
    with_json_records,
    with_json_object,
)
from cartsift.functions.frames import spread
from cartsift.functions.hashing import row_digest, row_fingerprint
from cartsift.functions.numbers import format_percent, safe_divide, thousands_text
from cartsift.session import temporary_settings
from cartsift.vocabulary import DEFAULT_LABELS, Labels, default_taxonomy
from tests.support import CASH, NAN, make_df

# Each example is a batch of rows and costs a Spark job.
HYPOTHESIS_SETTINGS = settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children, max_size=3),
    max_leaves=6,
)


@st.composite
def damaged_documents(draw):
    text = json.dumps(
        draw(st.dictionaries(st.sampled_from("abc"), JSON_VALUES)),
        ensure_ascii=draw(st.booleans()),
    )
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text("{}[],:'\"\\ \t0-.eN", max_size=2))
        + text[start + draw(st.integers(0, 2)) :]
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


LISTING_SCHEMA = (
    "entries array<struct<a string, b double, c long>>, a string, b double, c long"
)
RECORDS = st.dictionaries(st.sampled_from("abc"), JSON_VALUES)
LISTINGS = st.tuples(st.lists(RECORDS | JSON_VALUES, max_size=4), RECORDS)


def well_typed(value):
    if not isinstance(value, dict):
        return None
    a, b, c = map(value.get, "abc")
    return (
        a if type(a) is str else None,
        float(b) if type(b) in (int, float) else None,
        c if type(c) is int and -(2**63) <= c < 2**63 else None,
    )


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    conf_overrides = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    with temporary_settings(spark, conf_overrides):
        yield


@HYPOTHESIS_SETTINGS
@given(st.lists(damaged_documents(), min_size=25, max_size=25))
def test_parsing_succeeds_iff_text_is_valid_json_object(spark, texts):
    df = with_json_object(
        make_df(spark, [(text,) for text in texts], "text string"),
        "read",
        F.col("text"),
        "a string",
    )
    parse_status_df = df.select(
        "text",
        F.col("read").isNotNull(),
        parse_json_object(F.col("text"), "a string").isNotNull(),
    )
    assert parse_status_df.collect() == [
        (text, is_json_object(text), is_json_object(text)) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(LISTINGS, min_size=25, max_size=25))
def test_json_records_keep_only_values_matching_schema(spark, listings):
    json_df = make_df(
        spark,
        [(json.dumps({"entries": entries, **fields}),) for entries, fields in listings],
        "text string",
    )
    parsed_df = with_json_records(
        json_df, F.col("text"), StructType.fromDDL(LISTING_SCHEMA), "entries"
    ).drop("text")
    assert parsed_df.collect() == [
        (list(map(well_typed, entries)), *well_typed(fields))
        for entries, fields in listings
    ]


def test_json_numbers(spark, either_ansi_mode):
    cases = {
        '{"n": 3}': (3.0, 3),
        '{"n": -3.7}': (-3.7, -3),
        '{"n": "1e2"}': (100.0, 100),
        '{"n": 1, "n": 2}': (2.0, 2),
        '{"n": 2147483647.9}': (2147483647.9, 2147483647),
        '{"n": 2147483648}': (2147483648.0, None),
    }
    invalid_inputs = [
        '{"n": "1d"}',
        '{"n": "Infinity"}',
        '{"n": NaN}',
        '{"n": true}',
        '{"x": {"n": 1}}',
        '{"N": 1}',
    ]
    invalid_inputs += [
        '{"n": 1,}',
        '{"n": 01}',
        '{"n": 1} x',
        '{"n": 1},"x":1',
        '[{"n": 1}]',
        '{"n": 1, "x": "cut',
        None,
    ]
    cases |= dict.fromkeys(invalid_inputs, (None, None))
    df = make_df(spark, [(text,) for text in cases], "text string")
    parsed_df = with_json_number(
        with_json_number(df, "real", F.col("text"), "n"),
        "whole",
        F.col("text"),
        "n",
        "int",
    )
    assert {text: tuple(numbers) for text, *numbers in parsed_df.collect()} == cases


def test_leading_day_parses_date_prefix(spark, either_ansi_mode):
    cases = {
        "2024-01-05T23:59:59-11:00": date(2024, 1, 5),
        " 2024-1-5 junk": date(2024, 1, 5),
        "2024-2": date(2024, 2, 1),
        "2024": date(2024, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-01-05x",
                "2024/01/05",
                "20240105",
                "+2024-01-05",
                "0000-01-01",
                "",
                None,
            ]
        ),
    }
    assert apply_column_function(spark, leading_day, cases) == list(cases.values())
    assert apply_column_function(spark, leading_day, [date(2024, 1, 5)], "date") == [
        date(2024, 1, 5)
    ]
    assert apply_column_function(
        spark, leading_day, [datetime(2024, 1, 5, 23)], "timestamp_ntz"
    ) == [date(2024, 1, 5)]


def test_exact_day_requires_full_date_match(spark, either_ansi_mode):
    invalid_dates = [
        "2024-01-05 10:00",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-1",
        "2023-02-29",
        "２０２４-01-05",
        "",
        None,
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        **dict.fromkeys(invalid_dates),
    }
    assert apply_column_function(spark, exact_day, cases) == list(cases.values())


def test_period_names(spark):
    dates = [date(2023, 3, 31), date(2023, 10, 1), None]
    assert apply_column_function(spark, month_name, dates, "date") == [
        "2023-03",
        "2023-10",
        None,
    ]
    assert apply_column_function(spark, quarter_name, dates, "date") == [
        "2023-Q1",
        "2023-Q4",
        None,
    ]


@pytest.mark.parametrize("decimals", [0, 2, 4])
def test_format_percent_rounds_half_to_even(spark, decimals):
    pairs = [
        (count, total)
        for total in (3, 8, 200, 20_000, 2_000_000)
        for count in range(60)
    ]
    pairs += [(10**12 + 1, 8 * 10**12), (5, 0)]
    formatted_df = make_df(spark, pairs, "n long, d long").select(
        format_percent(F.col("n"), F.col("d"), decimals)
    )
    expected = [
        round(Fraction(100 * count, total), decimals) if total else 0
        for count, total in pairs
    ]
    assert [row[0] for row in formatted_df.collect()] == [
        f"{float(value):.{decimals}f}%" for value in expected
    ]


def test_safe_divide_and_thousands_formatting(spark):
    assert apply_column_function(
        spark, lambda value: safe_divide(F.lit(1), value), [4, 0, None], "long"
    ) == [0.25, 0.0, 0.0]
    assert apply_column_function(spark, thousands_text, [0, 1234567], "long") == [
        "0",
        "1,234,567",
    ]


def test_row_hashes_differ_iff_rows_differ(spark):
    timestamp = datetime(2024, 1, 1)
    distinct_rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("", "a", 0.0),
        ("ab", "", 0.0),
        ("a", "b", 0.0),
        ("a", "b", NAN),
    ]
    rows = [
        (*row, timestamp) for row in [*distinct_rows, ("a", "b", -0.0), ("a", "b", NAN)]
    ]
    rows.append(("a", "b", 0.0, timestamp.replace(microsecond=1)))
    df = make_df(spark, rows, "`a.x` string, b string, c double, t timestamp")
    assert df.select(row_digest(df.schema)).distinct().count() == len(distinct_rows) + 1
    assert (
        df.select(*row_fingerprint(df.columns)).distinct().count()
        == len(distinct_rows) + 1
    )


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    many_partitions_df = spark.range(100, numPartitions=16)
    assert spread(many_partitions_df) is many_partitions_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_labels_support_large_lookup_table(spark):
    rows = [(f"code {i}", "payment", f"label {i}") for i in range(5_000)]
    labels = Labels.from_table(
        make_df(spark, rows, "code string, kind string, label string")
    )
    assert apply_column_function(
        spark, labels.payment_of, ["code 4999", "code 5000"]
    ) == ["label 4999", "Other"]


def test_labels_match_code_and_kind_exactly(spark):
    labels = Labels.from_table(
        make_df(
            spark, [(CASH, "payment", "Cash")], "code string, kind string, label string"
        )
    )
    assert apply_column_function(
        spark, labels.payment_of, [CASH, f"{CASH} ", None]
    ) == ["Cash", "Other", "Other"]
    assert apply_column_function(spark, labels.category_of, [CASH]) == ["Other"]
    assert apply_column_function(spark, labels.refund_of, [CASH]) == [None]


def test_default_taxonomy_maps_each_category_to_one_labelled_major_category(spark):
    entries = default_taxonomy(spark).collect()
    assert len({entry.category for entry in entries}) == len(entries) == 42
    assert {entry.major_category for entry in entries} == set(DEFAULT_LABELS.category)
