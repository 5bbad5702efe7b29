"""Column expressions for lines, file names, URL encoding and base64."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    try_to_binary,
    when,
)


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not produce an extra empty line."""
    eol_length = (
        when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .otherwise(0)
    )
    trimmed = left(text, length(text) - eol_length)
    # Splitting on a single character is much faster than on a regex, and is sufficient for most input.
    delimiter = when(text.contains("\r"), r"\r\n?|\n").otherwise("\n")
    return when(text == "", array()).otherwise(split(trimmed, delimiter))


def stem(file_name: Column, suffix: str) -> Column:
    """Remove the last `len(suffix)` characters from a file name."""
    return left(file_name, length(file_name) - len(suffix))


def url_decode(text: Column) -> Column:
    """Decode '+' and %XX escapes once, leaving malformed escapes unchanged."""
    return F.url_decode(regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def base64_length(text: Column) -> Column:
    """Return the decoded size of strict base64 (standard alphabet, padded, no whitespace), or null if invalid."""
    padding = text.endswith("=").cast("int") + text.endswith("==").cast("int")
    # Spark also decodes input with whitespace or missing padding. Comparing lengths rejects both cases.
    expected_length = octet_length(text) / 4 * 3 - padding
    decoded_length = octet_length(try_to_binary(text, lit("base64")))
    return when(decoded_length == expected_length, expected_length.cast("bigint"))
