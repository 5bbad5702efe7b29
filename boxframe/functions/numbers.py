"""Strict parsing and exact formatting of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    ltrim,
    regexp_replace,
    split,
    substring_index,
    try_divide,
    when,
)

# Spark's casts also accept "1f", "0x1p3" and surrounding whitespace, none of which is valid in our formats.
_FRACTION = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
DECIMAL = rf"{_FRACTION}(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = rf"^{DECIMAL}\z"


def all_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. Never returns null."""
    condition = " AND ".join(f"abs(`{name}`) < double('inf')" for name in columns)
    return expr(f"coalesce({condition}, false)")


def parse_decimal(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a double. Return null for other input."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def split_numeric_tokens(line: Column) -> Column:
    """Split a line on whitespace. Tokens after the first become '' unless they can safely be cast to float.

    Decimal numbers, "nan" and "inf" are castable. As a fast path for the common case, lines of plain numbers
    separated by single spaces are validated with one regex match instead of token by token.
    """
    is_plain = line.rlike(r"^\S*+(?: [-.0-9]++)*+\z")
    cleaned = regexp_replace(
        line,
        rf"(?i)\s++(?:(?:({DECIMAL}|[+-]?inf(?:inity)?)|[+-]?(nan))(?!\S)|\S*+)",
        " $1$2",
    )
    return split(when(is_plain, line).otherwise(cleaned), " ")


def parse_truncated_int(text: Column) -> Column:
    """Parse a number with no exponent and truncate it to an int ("1.7" becomes 1). Return null for other input."""
    # Use zero when the integer part is missing, as in ".5".
    int_part = when(ltrim(text, lit("+-")).startswith("."), "0").otherwise(
        substring_index(text, ".", 1)
    )
    return when(text.rlike(rf"^{_FRACTION}\z"), int_part.try_cast("int"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_fixed_point(column: str, decimals: int) -> Column:
    """Format a double column with 1 to 9 decimal places, exactly matching "%.Nf" in C and Python.

    Spark's `format_string` rounds the shortest decimal representation half up, so 10/1280 would give 0.007813.
    This function rounds the exact binary value half to even, which gives 0.007812.
    """
    if not 1 <= decimals <= 9:
        raise ValueError(f"decimals must be from 1 to 9, not {decimals}")
    value, scale = f"`{column}`", 10**decimals
    fraction = f"(abs({value}) - floor(abs({value})))"
    scaled = f"({fraction} * {scale})"
    # Rounding error from scaling can produce a false tie. Splitting the fraction into a 24-bit high part and a
    # low part makes both products exact, so the sign of the error determines which way to round.
    high = f"double(float({fraction}))"
    error = f"(({high} * {scale} - {scaled}) + ({fraction} - {high}) * {scale})"
    rounded = f"bigint(rint({scaled} + if({scaled} - floor({scaled}) = 0.5D, signum({error}) / 4, 0)))"
    digits = f"concat(floor(abs({value})) + {rounded} div {scale}, '.', lpad({rounded} % {scale}, {decimals}, '0'))"
    is_negative = f"{value} < 0 OR ({value} = 0 AND pow({value}, -1) < 0)"
    return expr(f"""concat(
            if({is_negative}, '-', ''),
            CASE WHEN abs({value}) < {2**62}D THEN {digits}
                 WHEN isnan({value}) THEN 'nan'
                 WHEN abs({value}) = double('inf') THEN 'inf'
                 WHEN {value} IS NOT NULL THEN concat({_large_double_digits_sql(f"abs({value})")}, '.{"0" * decimals}')
            END)""")


def _large_double_digits_sql(value: str) -> str:
    """Build SQL for the exact decimal digits of a double beyond bigint range by repeatedly doubling a digit array."""
    exponent = f"int(log2({value})) - 60"
    initial_digits = (
        f"cast(split(bigint({value} / pow(2, {exponent})), '') AS array<int>)"
    )
    doubled = (
        "zip_with(array_prepend(digits, 0), array_append(digits, 0),"
        " (digit, next) -> digit * 2 % 10 + int(next >= 5))"
    )
    digits = f"aggregate(sequence(1, {exponent}), {initial_digits}, (digits, step) -> {doubled})"
    return f"trim(LEADING '0' FROM array_join({digits}, ''))"
