"""Strict parsing of JSON documents in string columns.

On its own, ``from_json`` stops at the first closing brace and returns partial results for malformed documents.
These helpers wrap the input as the first element of a two-element array, forcing the parser to validate all of it.
"""

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from cartsift.functions.expressions import evaluate_once, named_struct
from cartsift.functions.frames import with_expensive_columns

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Key of the wrapper array and its sentinel element. It is random so that input cannot close the array and inject another.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
_NUMBER_TYPE = "^(BIGINT|DECIMAL|DOUBLE)"
_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def with_json_object(df: DataFrame, name: str, text: Column, fields: str) -> DataFrame:
    """Add a struct column with the given ``fields`` (DDL); null unless the entire string is one matching JSON object."""
    return with_expensive_columns(
        df, **{name: _parse_wrapped(text, fields)}
    ).withColumn(name, _unwrap_document(F.col(name)))


def parse_json_object(text: Column, fields: str) -> Column:
    """Expression form of :func:`with_json_object`. It is slower, so use it in branches that apply to few rows."""
    return evaluate_once(_parse_wrapped(text, fields), _unwrap_document)


def has_key(text: Column, key: str) -> Column:
    """Return whether a JSON object contains a top-level key, even if its value is null."""
    as_string, as_variant = (
        parse_json_object(text, f"`{key}` {data_type}")[key]
        for data_type in ("string", "variant")
    )
    return as_string.isNotNull() | as_variant.isNotNull()


def with_json_number(
    df: DataFrame, name: str, text: Column, key: str, data_type: str = "double"
) -> DataFrame:
    """Add a column from a top-level JSON field containing a number or a numeric string.

    The result is null for any other value and for invalid JSON. Integer types truncate toward zero and
    yield null on overflow.
    """
    parsed_df = with_json_object(df, name, text, f"`{key}` string")
    return parsed_df.withColumn(name, to_number(F.col(name)[key]).try_cast(data_type))


def with_json_records(
    df: DataFrame, text: Column, schema: StructType, array_field: str
) -> DataFrame:
    """Add the fields of ``schema`` from a JSON object whose ``array_field`` is an array of flat records.

    All fields are null for any other input. Fields with the wrong JSON type are null, as are
    array elements that are not objects.
    """
    sanitized_df = with_expensive_columns(
        df, _text=_null_mistyped_text_fields(text, schema)
    )
    text = F.col("_text")
    # The slower lenient parser only runs for the few documents that do not match the schema.
    document = F.coalesce(
        "_listing", _parse_records_leniently(text, schema, array_field)
    )
    parsed_df = with_expensive_columns(
        with_json_object(sanitized_df, "_listing", text, schema.toDDL()),
        _listing=document,
    )
    has_array = F.col("_listing")[array_field].isNotNull()
    fields = {name: F.when(has_array, F.col("_listing")[name]) for name in schema.names}
    return parsed_df.withColumns(fields).drop("_text", "_listing")


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double. Other strings a cast would accept, such as ``NaN`` or ``1d``, become null."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def _parse_wrapped(text: Column, fields: str) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    return F.from_json(
        wrapped,
        f"{_SENTINEL_FIELD} array<struct<{fields}, {_SENTINEL_FIELD} boolean>>, corrupt string",
        _STRICT_JSON,
    )


def _unwrap_document(wrapper: Column) -> Column:
    elements = wrapper[_SENTINEL_FIELD]
    is_valid = (
        wrapper["corrupt"].isNull()
        & (F.size(elements) == 2)
        & F.get(elements, 1)[_SENTINEL_FIELD]
    )
    return F.when(is_valid, F.get(elements, 0).dropFields(_SENTINEL_FIELD))


def _null_mistyped_text_fields(text: Column, schema: StructType) -> Column:
    """Null out non-string values of string fields by moving them to an unused key.

    Otherwise the parser would coerce ``5`` to ``"5"``.
    """
    keys_pattern = "|".join(map(_json_key_pattern, _text_field_names(schema)))
    return F.regexp_replace(
        text, rf'"(?:{keys_pattern})"\s*+:\s*+(?!["n])', '$0null,"mistyped":'
    )


def _json_key_pattern(key: str) -> str:
    """Build a regex for a JSON key, matching each character either literally or as a Unicode escape."""
    return "".join(
        rf"(?:{re.escape(character)}|\\u(?i:{ord(character):04x}))" for character in key
    )


def _text_field_names(data_type: DataType, name: str = "") -> list[str]:
    if isinstance(data_type, StructType):
        return [
            field_name
            for field in data_type
            for field_name in _text_field_names(field.dataType, field.name)
        ]
    if isinstance(data_type, ArrayType):
        return _text_field_names(data_type.elementType)
    return [name] if isinstance(data_type, StringType) else []


def _parse_records_leniently(
    text: Column, schema: StructType, array_field: str
) -> Column:
    """Parse a valid document entry by entry, so that a type mismatch nulls only the affected value."""

    def parse_entry(entry_json: Column, entry_variant: Column) -> Column:
        entry_type = schema[array_field].dataType.elementType
        return F.when(
            entry_json.startswith("{") & ~_is_string_variant(entry_variant),
            _parse_flat_record(entry_json, entry_type),
        )

    def parse_entries(wrapped: Column) -> Column:
        as_strings, as_variants = (
            parse_json_object(wrapped, f"list array<{data_type}>")["list"]
            for data_type in ("string", "variant")
        )
        return F.zip_with(as_strings, F.coalesce(as_variants, F.array()), parse_entry)

    # Reading a duplicated key as a string returns the JSON of its last value, regardless of the earlier values' types.
    array_json, variant = (
        parse_json_object(text, f"{array_field} {data_type}")[array_field]
        for data_type in ("string", "variant")
    )
    entries = evaluate_once(
        F.when(
            ~_is_string_variant(variant),
            F.concat(F.lit('{"list":'), array_json, F.lit("}")),
        ),
        parse_entries,
    )

    def build_document(other_fields: Column) -> Column:
        return named_struct(
            **{
                name: entries if name == array_field else other_fields[name]
                for name in schema.names
            }
        )

    return evaluate_once(
        _parse_flat_record(
            text, StructType([field for field in schema if field.name != array_field])
        ),
        build_document,
    )


def _parse_flat_record(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON object, nulling numeric fields whose last value is not a number.

    Otherwise the parser would keep an earlier number when a duplicate key has a non-numeric value.
    """
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_fields:
        return F.from_json(text, schema, _STRICT_JSON)

    def null_mistyped_numbers(parsed: Column) -> Column:
        is_number = {
            name: F.schema_of_variant(parsed["last"][name]).rlike(_NUMBER_TYPE)
            for name in numeric_fields
        }
        return named_struct(
            **{
                name: F.when(is_number.get(name, F.lit(True)), parsed["read"][name])
                for name in schema.names
            }
        )

    last_values = F.from_json(
        text, ", ".join(f"{name} variant" for name in numeric_fields), _STRICT_JSON
    )
    return evaluate_once(
        named_struct(read=F.from_json(text, schema, _STRICT_JSON), last=last_values),
        null_mistyped_numbers,
    )


def _is_string_variant(variant: Column) -> Column:
    return F.schema_of_variant(variant).eqNullSafe("STRING")
