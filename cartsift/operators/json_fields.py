"""Profiling of the paths and types in JSON string columns, without a predefined schema."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import column
from cartsift.operators.profiling import require_columns
from cartsift.sources.shipping import distribute_library

_FIELD_COLUMNS = ("column_name", "json_path", "json_type")
_COUNT_COLUMNS = ("value_count", "row_count")
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def json_field_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of each JSON path and type in ``columns``, and the rows that contain them.

    A path starts at ``$`` and adds ``.key`` for a member and ``[]`` for an element. Duplicate keys use the last
    value. At ``$``, a SQL null has the type ``missing`` and text that is not strictly valid JSON has ``invalid``.

    SQL functions cannot traverse arbitrary nesting in one pass, so tasks traverse the documents in Python.
    They return only counts per field and batch.
    """
    distribute_library(df.sparkSession)
    documents = require_columns(df, columns).select(
        *(column(name).cast("binary").alias(name) for name in columns)
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in _FIELD_COLUMNS),
            *(f"{name} long" for name in _COUNT_COLUMNS),
        ]
    )
    return (
        documents.mapInArrow(_count_fields, schema)
        .groupBy(*_FIELD_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for name in batch.column_names:
            value_counts, row_counts = Counter(), Counter()
            for document in batch[name].to_pylist():
                fields = list(_iter_json_fields(document))
                value_counts.update(fields)
                row_counts.update(set(fields))
            # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
            field_keys = [
                (name, path.encode(errors="replace").decode(), json_type)
                for path, json_type in value_counts
            ]
            yield pa.record_batch(
                [
                    *zip(*field_keys),
                    [*value_counts.values()],
                    [*map(row_counts.get, value_counts)],
                ],
                [*_FIELD_COLUMNS, *_COUNT_COLUMNS],
            )


def _iter_json_fields(document: bytes | None) -> Iterator[tuple[str, str]]:
    if document is None:
        yield "$", "missing"
        return
    try:
        stack = [("$", _DECODER.decode(document.decode(errors="replace")))]
    except (ValueError, RecursionError):
        yield "$", "invalid"
        return
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
