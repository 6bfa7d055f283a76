"""Strict parsing of JSON strings into typed values."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "timeZone": "UTC",
}
# Spark's parser allows 1,000 nesting levels, and the `parse_json` envelope uses two of them.
MAX_DEPTH = 998

_SENTINEL = uuid.uuid4().hex
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LONG_INTEGER = r"-?[1-9][0-9]{18,}+(?![.eE]|\s*+:)"


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value matching `data_type`.

    Spark's parser ignores anything after the first value. To detect trailing content, the input
    is wrapped as an object member and accepted only if a random sentinel is the sole key after it.
    """
    wrapped = F.concat(
        F.lit('{"members":{"":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    schema = (
        StructType()
        .add("members", MapType(StringType(), data_type))
        .add("error", "string")
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = F.map_keys(parsed["members"]) == F.lit(["", _SENTINEL])
        return F.when(parsed["error"].isNull() & is_single_value, parsed["members"][""])

    # Transforming a single-element array binds the parsed envelope to a lambda variable, so it is
    # evaluated once despite being referenced three times.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def parse_collection(
    text: Column, data_type: DataType, allow_null_elements: bool = False
) -> Column:
    """Parse like `parse_json`, but reject string arrays whose elements would need coercion."""
    parsed = parse_json(text, data_type)
    element = rf"\s*+(?:{_STRING}{'|null' * allow_null_elements})\s*+"
    is_string_array = text.rlike(rf"\A\s*+\[(?:{element}(?:,{element})*+|\s*+)\]")
    return (
        F.when(is_string_array, parsed)
        if data_type == ArrayType(StringType())
        else parsed
    )


def quote_long_integers(text: Column) -> Column:
    """Quote JSON integers with 19 or more digits to avoid precision loss."""
    other_token = rf'{_STRING}|[^"0-9-]++|(?!{_LONG_INTEGER})[0-9-][0-9.eE+-]*+'
    quoted = F.regexp_replace(
        text, rf"\G((?:{other_token})*+)({_LONG_INTEGER})", '$1"$2"'
    )
    return F.when(text.rlike("[0-9]{19}"), quoted).otherwise(text)


def is_string_or_integer(value: Column) -> Column:
    """Check whether a variant is a JSON string or a 64-bit integer written without a fraction."""
    return F.schema_of_variant(value).isin("STRING", "BIGINT")


def is_too_deep(text: Column) -> Column:
    """Check whether the JSON nesting depth exceeds `MAX_DEPTH`."""
    tokens = F.regexp_extract_all(text, F.lit(rf"{_STRING}|([\[\]{{}}])"), 1)

    def update_depth(depth: Column, token: Column) -> Column:
        delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        return F.when(depth > MAX_DEPTH, depth).otherwise(depth + delta)

    return F.aggregate(tokens, F.lit(0), update_depth) > MAX_DEPTH
