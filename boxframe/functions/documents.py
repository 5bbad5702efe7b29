"""Column expressions for JSON documents of unknown schema, stored as variants."""

from __future__ import annotations

import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from boxframe.session import prepare

# Spark's parser limits nesting depth and the length of strings, keys and numbers. Shorter input can't hit a limit.
_MIN_OVER_LIMIT_LENGTH = 1_000
# Limits enforced by `_sanitize_json`. The library reads no field nested deeper than `_MAX_DEPTH`.
_MAX_STRING = 40_000
_MAX_NUMBER = 500
_MAX_DEPTH = 64

_JSON_TOKEN_PATTERN = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|.',
    re.DOTALL | re.ASCII,
)


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse the JSON in `text` into `output_col`, in the format the other functions in this module expect.

    Every value is parsed natively first. Only values that fail and are long enough to have hit a parser limit are
    sanitized in a Python UDF and parsed again.
    """
    prepare(df.sparkSession)
    # Spark stops parsing after the first complete value, so it would accept `{} trailing junk`. To detect this, wrap
    # the text in an array and require the second element to be a random sentinel that clients can't guess.
    sentinel = uuid.uuid4().hex
    sanitized_type = pa.struct(
        {"text": pa.string(), "strings": pa.map_(pa.string(), pa.string())}
    )

    def parse(json_text: Column) -> Column:
        return try_parse_json(concat(lit("["), json_text, lit(f',"{sentinel}"]')))

    @arrow_udf("text string, strings map<string, string>")
    def sanitize_json_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and _sanitize_json(value, sentinel) for value in texts.to_pylist()],
            sanitized_type,
        )

    parsed = col(output_col)
    retry_text = when(
        parsed.isNull() & (octet_length(text) > _MIN_OVER_LIMIT_LENGTH),
        make_valid_utf8(text),
    )
    is_valid = try_variant_get(parsed, "$[1]", "string").eqNullSafe(sentinel)
    return (
        df.withColumn(output_col, parse(text))
        .withColumn("_reduced", sanitize_json_udf.asNondeterministic()(retry_text))
        .withColumn(output_col, coalesce(parsed, parse(col("_reduced.text"))))
        .withColumn(
            output_col,
            struct(
                parsed.alias("parsed"), is_valid.alias("is_whole"), "_reduced.strings"
            ),
        )
        .drop("_reduced")
    )


def is_valid_json(document: Column) -> Column:
    """Return whether the input was exactly one JSON value. False for null input."""
    return document["is_whole"]


def is_json_object(document: Column) -> Column:
    """Return whether the input was exactly one JSON object."""
    return (
        is_valid_json(document) & get_field(document, "", "struct<_: int>").isNotNull()
    )


def get_field(document: Column, path: str, data_type: str) -> Column:
    """Return the value at a dotted path ("" for the root) as `data_type`, or null if missing or not castable."""
    return try_variant_get(
        document["parsed"], f"$[0].{path}" if path else "$[0]", data_type
    )


def get_string_field(document: Column, path: str) -> Column:
    """Return the value at a dotted path if it is a JSON string of any length, otherwise null.

    Reading the value as binary acts as a type check, since only strings support that cast.
    """
    value = get_field(document, path, "binary").cast("string")
    long_strings = document["strings"]
    return when(long_strings.isNull(), value).otherwise(
        coalesce(try_element_at(long_strings, value), value)
    )


def _sanitize_json(text: str, placeholder_prefix: str) -> dict | None:
    """Rewrite JSON to fit Spark's parser limits, or return None if it is malformed.

    Long strings are moved to a lookup map, long numbers are rounded and deeply nested containers are emptied.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    long_strings, stack = {}, [[]]
    try:
        for token in (match[0] for match in _JSON_TOKEN_PATTERN.finditer(text)):
            if token in ("[", "{"):
                stack.append([])
            elif token in ("]", "}") and len(stack) > 1:
                token = "".join(stack.pop()) + token
                if len(stack) > _MAX_DEPTH:
                    json.loads(token, parse_constant=reject_constant)
                    token = token[0] + token[-1]
            elif token[0] == '"' and len(token) > _MAX_STRING:
                key = f"{placeholder_prefix}:{len(long_strings)}"
                long_strings[key], token = (
                    json.loads(token).encode(errors="replace"),
                    f'"{key}"',
                )
            elif token[0] != '"' and len(token) > _MAX_NUMBER:
                token = f" {float(token)!r} ".replace("inf", "1e999")
            stack[-1].append(token)
    except ValueError:
        return None
    return (
        {"text": "".join(stack[0]), "strings": long_strings}
        if len(stack) == 1
        else None
    )
