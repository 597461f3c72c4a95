"""Parse JSON bodies that may be truncated, loosely typed or inconsistent with the expected schema.

Syntax is strict: a body must be exactly one well-formed JSON value to yield any data. Types are
lenient: quoted numbers are coerced, and a field of the wrong type becomes null without invalidating
its record.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from viewlake.functions.numbers import parse_count, parse_flag, parse_number

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
# A JSON key assumed never to appear in a body.
_SENTINEL = "viewlake_body_guard"
_TEXT = StringType()
_LEAF_PARSERS = {
    LongType(): parse_count,
    DoubleType(): parse_number,
    BooleanType(): parse_flag,
}


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per reference."""
    return F.transform(F.array(value), func)[0]


def _parse(body: Column, schema: DataType) -> Column:
    """Parse the body with ``schema``, returning null on any syntax error or schema mismatch.

    Spark ignores text after the first value and returns partial results for malformed input. To detect
    both, the body is wrapped as the first entry of a two-entry map. Trailing text or truncation then
    causes a syntax error, drops the sentinel entry or adds a third entry.
    """
    wrapper_schema = (
        StructType().add(_SENTINEL, MapType(_TEXT, schema)).add("problem", _TEXT)
    )
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"value":'), body, F.lit(f',"{_SENTINEL}":null}}}}')
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            F.map_keys(parsed[_SENTINEL]) == F.lit(["value", _SENTINEL])
        ) & parsed["problem"].isNull()
        return F.when(is_valid, parsed[_SENTINEL]["value"])

    validated = _let(
        F.from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )
    # Check the opening character first, since a mismatch triggers a costly exception in the parser.
    return F.when(
        body.rlike(r"^\s*\[" if isinstance(schema, ArrayType) else r"^\s*\{"), validated
    )


def _with_text_leaves(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, _with_text_leaves(field.dataType))
                for field in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_with_text_leaves(schema.elementType))
    return _TEXT


def _mark_strings(body: Column) -> Column:
    """Insert a space after every double quote in the JSON body.

    When values are then parsed as strings, only JSON strings start with a space, which distinguishes
    ``"12"`` from ``12``.
    """
    return F.replace(body, F.lit('"'), F.lit('" '))


def _json_kind(first_char: Column) -> Column:
    """Infer a value's JSON type from its first character after ``_mark_strings`` is applied."""
    return (
        F.when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def array_length(body: Column) -> Column:
    """Return the number of elements if the body is a JSON array, otherwise null."""
    # Empty structs let the parser skip over objects instead of copying their text.
    object_count = F.array_size(_parse(body, ArrayType(StructType())))
    return F.coalesce(object_count, F.array_size(_parse(body, ArrayType(_TEXT))))


def is_object(body: Column) -> Column:
    """Return whether the body is a JSON object. The result is never null."""
    return _parse(body, StructType()).isNotNull()


def extract_object_texts(body: Column) -> Column:
    """Extract each array element as a JSON string, with null for elements that are not objects."""
    return F.zip_with(
        _parse(body, ArrayType(_TEXT)),
        _parse(_mark_strings(body), ArrayType(_TEXT)),
        lambda element, marked_element: F.when(marked_element.startswith("{"), element),
    )


def parse_array_records(body: Column, schema: StructType) -> Column:
    """Parse a JSON array into structs with string leaf fields, ready for ``cast_to_schema``.

    Non-object elements become null, and the result is null if the body is not an array.
    A body with the expected structure is parsed once; others fall back to per-element parsing.
    """
    string_schema = _with_text_leaves(schema)
    return F.coalesce(
        _parse(body, ArrayType(string_schema)),
        F.transform(
            extract_object_texts(body), lambda text: F.from_json(text, string_schema)
        ),
    )


def parse_object_record(body: Column, schema: StructType) -> Column:
    """Parse a JSON object into a typed struct, returning null if the body is not an object.

    A body that matches the schema is parsed directly. Otherwise, fields are parsed as strings and then cast.
    """
    fallback = _let(
        F.from_json(body, _with_text_leaves(schema)),
        lambda record: cast_to_schema(record, schema),
    )
    return F.coalesce(_parse(body, schema), F.when(is_object(body), fallback))


def cast_to_schema(value: Column, schema: DataType) -> Column:
    """Recursively cast string leaf fields to the types in ``schema``. Invalid values become null."""
    if schema == _with_text_leaves(schema):
        return value
    if isinstance(schema, StructType):
        return F.when(value.isNotNull(), F.struct(*cast_fields(value, schema)))
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: cast_to_schema(element, schema.elementType)
        )
    return _LEAF_PARSERS[schema](value)


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast a parsed record's fields, returning one aliased column per field in ``schema``."""
    return [
        cast_to_schema(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def extract_record_layouts(body: Column) -> Column:
    """Extract the layout of a single object, or of each object in an array, for ``layout_fields`` to expand.

    A layout holds an object's field names and the first character of each value. A feed has few
    distinct layouts, so aggregating by layout first avoids most of the per-field work.
    """
    map_type = MapType(_TEXT, _TEXT)
    marked_body = _mark_strings(body)
    objects = F.coalesce(
        _parse(marked_body, ArrayType(map_type)),
        F.transform(
            extract_object_texts(body),
            lambda text: F.from_json(_mark_strings(text), map_type),
        ),
        F.array(_parse(marked_body, map_type)),
    )
    return F.transform(F.array_compact(objects), _layout)


def _layout(members: Column) -> Column:
    first_chars = F.transform(
        F.map_values(members), lambda value: F.substring(value, 1, 1)
    )
    return F.struct(
        F.map_keys(members).alias("names"),
        F.array_join(first_chars, "", "n").alias("initials"),
    )


def layout_fields(layout: Column) -> Column:
    """Expand a layout into (field, kind) structs, keeping the last occurrence of each duplicate name."""
    names = layout["names"]

    def build_field(marked_name: Column, index: Column) -> Column:
        name = F.replace(F.substr(marked_name, F.lit(2)), F.lit('" '), F.lit('"'))
        has_later_duplicate = F.array_contains(
            F.slice(names, index + 2, F.size(names)), marked_name
        )
        kind = _json_kind(F.substr(layout["initials"], index + 1, F.lit(1)))
        return F.when(
            ~has_later_duplicate, F.struct(name.alias("field"), kind.alias("kind"))
        )

    return F.array_compact(F.transform(names, build_field))
