"""Test column expressions against their Python equivalents."""

import base64
import itertools
import math
import random
import struct
from datetime import UTC, datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col, concat, get, lit

from boxframe.functions import classes, documents, numbers, text, times
from tests.support import collect_rows, settings


def evaluate(spark, inputs, data_type, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


def as_float_token(value):
    return get(numbers.split_numeric_tokens(concat(lit("Car "), value)), 1).try_cast(
        "float"
    )


def all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("decimals", [1, 2, 6, 9])
def test_fixed_point_formatting_matches_python(spark, decimals):
    rng = random.Random(decimals)
    ties = [(rng.randrange(-(10**7), 10**7) + 0.5) / 10**decimals for _ in range(3000)]
    inputs = [
        *[
            value
            for tie in ties
            for value in (
                math.nextafter(tie, -math.inf),
                tie,
                math.nextafter(tie, math.inf),
            )
        ],
        *[n / 1280 for n in range(2600)],
        *[n / 1000 for n in range(1001)],
        *[struct.unpack("d", rng.randbytes(8))[0] for _ in range(60)],
        *[2.0**power + offset for power in range(45, 70) for offset in (-0.5, 0, 0.25)],
        *[
            0.0,
            -0.0,
            -1e-30,
            0.9999999999,
            5e-324,
            1.7976931348623157e308,
            math.nan,
            math.inf,
            -math.inf,
        ],
    ]
    formatted = evaluate(
        spark, [*inputs, None], "double", numbers.format_fixed_point("value", decimals)
    )
    assert formatted == [*(f"{value:.{decimals}f}" for value in inputs), None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly_regardless_of_ansi_mode(spark, ansi):
    cases = {
        "12": (12, 12, 12),
        "+1.75": (1.75, 1.75, 1),
        "-1.": (-1, -1, -1),
        "-.5": (-0.5, -0.5, 0),
        "25e-2": (0.25, 0.25, None),
        "4294967296": (2**32, 2**32, None),
        "-Inf": (None, -math.inf, None),
        # Whitespace delimits tokens in a line but is invalid in a standalone number.
        " 1": (None, 1, None),
        "1\n": (None, 1, None),
        **dict.fromkeys(
            ["", ".", "-", "1,5", "1f", "2D", "0x10", "0x1p3", "1\0", "1e", "٣", "1_0"],
            (None,) * 3,
        ),
    }
    parsers = (numbers.parse_decimal, as_float_token, numbers.parse_truncated_int)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = [
            evaluate(spark, cases, "string", parse(col("value"))) for parse in parsers
        ]
    assert dict(zip(cases, zip(*parsed))) == cases
    assert all(
        map(
            math.isnan,
            evaluate(spark, ["nan", "-NaN"], "string", as_float_token(col("value"))),
        )
    )


def test_lines_end_only_at_line_feeds_and_carriage_returns(spark):
    inputs = all_strings("a\r\n\x0c ", 4)
    expected = [
        [line.decode() for line in value.encode().splitlines()] for value in inputs
    ]
    assert evaluate(spark, inputs, "string", text.split_lines(col("value"))) == expected


def test_url_decoding_tolerates_malformed_escapes(spark):
    inputs = [*all_strings("%25+z", 4), "c%C3%A1mara", "%FF", "ñ%20"]
    assert evaluate(spark, inputs, "string", text.url_decode(col("value"))) == list(
        map(unquote_plus, inputs)
    )


def test_base64_length_accepts_only_strict_base64(spark):
    def decoded_length(value):
        try:
            return len(base64.b64decode(value, validate=True))
        except ValueError:
            return None

    inputs = [*all_strings("A=", 9), *all_strings("/-\n=é", 4)]
    assert evaluate(spark, inputs, "string", text.base64_length(col("value"))) == list(
        map(decoded_length, inputs)
    )


def test_valid_json_requires_exactly_one_top_level_value(spark):
    valid = [" {} ", "[]", "null", "1"]
    malformed = [None, "", "{", "{} x", "{}{}", "1,2", "{}]", "[1],[2]"]
    input_df = spark.createDataFrame(
        [(value,) for value in valid + malformed], "value string"
    )
    parsed_df = documents.with_parsed_json(input_df, "json", col("value"))
    actual = [
        is_valid
        for (is_valid,) in parsed_df.select(
            documents.is_valid_json(col("json"))
        ).collect()
    ]
    assert actual == [True] * len(valid) + [False] * len(malformed)


def test_class_names_and_ids(spark):
    names = ["Car", "Truck", "car", None]
    assert evaluate(spark, names, "string", classes.encode_class(col("value"))) == [
        0,
        4,
        None,
        None,
    ]
    assert evaluate(
        spark, [0, 4, 5, -1], "int", classes.decode_class(col("value"))
    ) == ["Car", "Truck", "5", "-1"]


def test_time_functions_use_utc(spark):
    # The first timestamp falls in the session time zone's daylight saving time gap.
    timestamps = [
        datetime(2025, 3, 9, 2, 34, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert evaluate(
        spark, timestamps, "timestamp", times.format_utc_timestamp("value")
    ) == ["20250309T023459Z", "19691231T235959Z"]
    assert evaluate(spark, timestamps, "timestamp", times.utc_month("value")) == [
        ts.date().replace(day=1) for ts in timestamps
    ]
    period_starts = [
        ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0)
        for ts in timestamps
    ]
    assert (
        evaluate(spark, timestamps, "timestamp", times.period_start("value"))
        == period_starts
    )
