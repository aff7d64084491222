"""Strict parsing of potentially malformed JSON, with lenient type coercion of its values."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    from_json,
    inline,
    map_entries,
    regexp_replace,
    rint,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StructType

from voltwarden.functions.columns import (
    ColumnOrName,
    as_column,
    label,
    alias_columns,
    fill_null,
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?\s*\z"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = rf'("{_STRING_BODY_PATTERN}"\s*:)|("){_STRING_BODY_PATTERN}(")'


def is_object_sql(column: str) -> str:
    """Build a null-safe SQL predicate that checks whether ``column`` holds exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel. The sentinel only parses as the second element if the text is valid.
    """
    wrapped_sql = (
        f"""concat('[', {column}, ',{{"__seal__":', xxhash64({column}), '}}]')"""
    )
    items_sql = f"from_json({wrapped_sql}, 'array<struct<__seal__:string>>', {_STRICT_JSON_OPTIONS})"
    # Accept any object as the first element, regardless of its field names.
    markers_sql = f"transform({items_sql}, (item, place) -> if(place = 0, string(item IS NOT NULL), item.__seal__))"
    return f"({markers_sql} <=> array('true', string(xxhash64({column}))))"


def parse_object_sql(column: str, schema: str) -> str:
    """Build SQL to parse ``column`` with ``schema``. Malformed JSON yields null; type mismatches yield null fields."""
    single_line_schema = " ".join(schema.split())
    return f"CASE WHEN {is_object_sql(column)} THEN from_json({column}, '{single_line_schema}', {_STRICT_JSON_OPTIONS}) END"


def parse_record_sql(column: str, schema: str) -> str:
    """Like ``parse_object_sql``, but integer fields also accept values such as ``3.0`` and ``1.7E12``.

    Fractional values become null in ``int`` fields. ``bigint`` fields hold timestamps of up to 53 bits and are floored.
    """
    parsed_sql = parse_object_sql(column, re.sub(r"\b(big)?int\b", "double", schema))
    return f"transform(array({parsed_sql}), parsed -> {_build_cast_sql('parsed', StructType.fromDDL(schema))})[0]"


def _build_cast_sql(expr: str, target_type: DataType) -> str:
    """Build SQL that recursively casts ``expr``, whose numbers were parsed as doubles, to ``target_type``."""
    if not re.search(r"\b(big)?int\b", target_type.simpleString()):
        return expr
    if isinstance(target_type, IntegerType):
        return f"if({expr} = rint({expr}), try_cast({expr} AS int), NULL)"
    if isinstance(target_type, LongType):
        return f"if(abs({expr}) < {2**53}, floor({expr}), NULL)"
    if isinstance(target_type, ArrayType):
        return f"transform({expr}, item -> {_build_cast_sql('item', target_type.elementType)})"
    fields_sql = ", ".join(
        f"'{field.name}', {_build_cast_sql(f'{expr}.{field.name}', field.dataType)}"
        for field in target_type
    )
    return f"if({expr} IS NULL, NULL, named_struct({fields_sql}))"


def is_object(column: str) -> Column:
    """Check whether ``column`` holds exactly one well-formed JSON object."""
    return F.expr(is_object_sql(column))


def is_json(column: str) -> Column:
    """Check whether ``column`` holds exactly one well-formed JSON value of any type."""
    items_sql = f"from_json(concat('[', {column}, ',', xxhash64({column}), ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return F.expr(f"slice({items_sql}, 2, 2) <=> array(string(xxhash64({column})))")


def explode_json_fields(
    column: str,
    schema: str,
    build_parse_sql: Callable[[str, str], str] = parse_object_sql,
) -> Column:
    """Return a generator expression that expands a JSON object into columns, dropping malformed rows.

    Spark does not push filters through a generator, so each string is parsed once regardless of how fields are used.
    """
    return inline(array_compact(array(F.expr(build_parse_sql(column, schema)))))


def get_value_types(column: str) -> Column:
    """Return a well-formed object's field names and JSON types as ``(key, value)`` pairs, including duplicate keys."""
    # Blank out string values first so each value's first character identifies its type.
    blanked_json = regexp_replace(column, _KEY_OR_STRING_PATTERN, "$1$2$3")
    types_by_first_char = {
        "": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }

    def to_type_entry(entry: Column) -> Column:
        first_char = substring(fill_null(entry["value"], "null"), 1, 1)
        return struct(
            *alias_columns(
                key=entry["key"], value=label(first_char, types_by_first_char, "number")
            )
        )

    return transform(
        map_entries(from_json(blanked_json, "map<string,string>")), to_type_entry
    )


def number(text: ColumnOrName) -> Column:
    """Parse a number sent with or without quotes as a double, returning null for non-numeric input."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Like ``number``, but cast to ``data_type``, returning null for fractional or out-of-range values."""
    value = number(text)
    return when(value == rint(value), value.try_cast(data_type))
