"""Strict JSON parsing that distinguishes malformed documents from field type mismatches.

`from_json` alone ignores text after the first object, and reports syntax errors and type
mismatches in the same way. The input is therefore parsed as the array `[text, sentinel]`, where
the sentinel is the second element only if the text is exactly one value. The wrapper's field
names are random, so producers can't spoof them or collide with them by accident.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from nadirflow.functions.evaluation import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ITEMS, _SEAL, _FAULT = (f"_{secrets.token_hex(8)}" for _ in range(3))

# The parser rejects numbers longer than 1000 characters. 320 digits cover the range of a double.
_MAX_NUMBER_LENGTH = 1000
_STRING_OR_EXCESS_DIGITS_PATTERN = r'(?s)("(?:[^"\\]++|\\.?)*+"?)|(\d{1,320}+)\d*+'

# Patterns for brace-enclosed text, a decimal number, a valid JSON string without its quotes, and
# valid digit sequences in a JSON number.
_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"
_NUMBER_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_DIGITS_PATTERN = r"(?:[1-9]\d*+|(?<=[.eE+])\d++|0(?!\d))"


def with_json_object(df: DataFrame, source: Column, schema: StructType) -> DataFrame:
    """Parse the string or binary column `source` into a struct column named `json`.

    `json` is null unless the source is valid UTF-8 containing exactly one JSON object. Missing or
    wrongly typed fields become null without affecting other fields. Error-free objects are parsed
    once; only the rest need a second, syntax-only parse. In long inputs, digit sequences in
    numbers are truncated to 320 digits.
    """
    text = source.cast("string")
    is_candidate = is_valid_utf8(text) & text.rlike(_OBJECT_PATTERN)
    truncated = regexp_replace(text, _STRING_OR_EXCESS_DIGITS_PATTERN, "$1$2")
    parsable = when(octet_length(text) > _MAX_NUMBER_LENGTH, truncated).otherwise(text)
    wrapped_json = concat(
        lit(f'{{"{_ITEMS}":['), parsable, lit(f',{{"{_SEAL}":true}}]}}')
    )
    parsed = col("_parsed")
    is_object = _is_well_formed(parsed) | _is_well_formed(col("_syntax"))
    syntax_check = _parse(
        when(parsed[_FAULT].isNotNull(), col("_sealed")), StructType()
    )
    df = (
        df.withColumn("_sealed", when(is_candidate, wrapped_json))
        .withColumn("_parsed", _parse(col("_sealed"), schema))
        .withColumn("_syntax", syntax_check)
    )
    decoded = evaluate_once(df, "json", when(is_object, parsed[_ITEMS][0]))
    return decoded.drop("_sealed", "_parsed", "_syntax")


def _parse(wrapped_json: Column, schema: StructType) -> Column:
    items_type = ArrayType(StructType(list(schema)).add(_SEAL, "boolean"))
    wrapper_schema = StructType().add(_ITEMS, items_type).add(_FAULT, "string")
    return from_json(
        wrapped_json,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _FAULT},
    )


def _is_well_formed(parsed: Column) -> Column:
    return parsed[_FAULT].isNull() & get(parsed[_ITEMS], 1)[_SEAL]


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign and surrounding spaces; null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def mask_json_values(source: Column) -> Column:
    """Replace the contents of JSON string values and the digit sequences in numbers with `1`.

    Field names, types and syntax errors are preserved, so documents with the same shape produce
    the same text and only need to be parsed once. Returns null for invalid UTF-8.
    """
    text = source.cast("string")
    prefix_pattern = rf'\G((?:[^"\d]++|"{_STRING_CONTENT_PATTERN}"(?=\s*+:))*+)'
    value_pattern = rf'(?:("){_STRING_CONTENT_PATTERN}"|{_DIGITS_PATTERN})'
    return when(
        is_valid_utf8(text),
        regexp_replace(text, prefix_pattern + value_pattern, r"$1$2\1$2"),
    )


def member_types(text: Column) -> Column:
    """Return a JSON object's top-level members as an array of (name, json_type), keeping duplicates.

    Parsing into a map of strings preserves each value's text but strips its quotes, so every
    string is first prefixed with `s` to distinguish it from other types.
    """
    prefixed = regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    members = map_entries(
        from_json(prefixed, "map<string,string>", STRICT_JSON_OPTIONS)
    )

    def infer_member_type(member: Column) -> Column:
        value = member["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"\A-?\d+\z"), "integer")
            .otherwise("decimal")
        )
        name = substr(member["key"], lit(2))
        return struct(name.alias("name"), json_type.alias("json_type"))

    return transform(members, infer_member_type)
