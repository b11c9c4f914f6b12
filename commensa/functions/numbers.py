"""Numeric predicates, parsers and formatters. None of them raises, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_string,
    isnan,
    length,
    lit,
    log10,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    when,
)

_DECIMAL_PATTERN = r"(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"
_SIGNIFICANT_DIGITS = 15


def is_finite(column_name: str) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(column_name) < math.inf


def is_finite_above(column_name: str, threshold: float = 0.0) -> Column:
    """Return true for finite values strictly above ``threshold``; a plain ``>`` would also match NaN."""
    return (col(column_name) > threshold) & (col(column_name) < math.inf)


def sum_where(condition: Column | str, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    condition = col(condition) if isinstance(condition, str) else condition
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double. Invalid input, including NaN and Java literals such as ``1d``, becomes null."""
    return when(
        text.rlike(rf"(?i)^\s*[+-]?({_DECIMAL_PATTERN}|inf(inity)?)\s*$"),
        text.try_cast("double"),
    )


def parse_whole(text: Column) -> Column:
    """Parse ``text`` as a long, accepting forms such as ``12.0`` and ``1e+05``. Non-integer input becomes null."""
    as_decimal = when(
        text.rlike(rf"(?i)^\s*[+-]?{_DECIMAL_PATTERN}\s*$"),
        text.try_cast("decimal(38,19)"),
    )
    as_long = as_decimal.try_cast("long")
    return coalesce(
        text.try_cast("long"),
        when(as_decimal == as_long.cast("decimal(38,19)"), as_long),
    )


def short_scientific(number: Column) -> Column:
    """Format a non-negative number in scientific notation with three significant digits, e.g. ``4.23e-132``."""
    magnitude = log10(number)
    mantissa = rint(F.pow(10, magnitude - floor(magnitude) + 2)) / 100
    text = concat(mantissa.cast("string"), lit("e"), floor(magnitude).cast("string"))
    return when(number == 0, "0.0").otherwise(text)


def plain_decimal(number: Column) -> Column:
    """Format ``number`` with at most 15 significant digits and no exponent or trailing zeros: ``100``, ``96.5``."""
    scientific = format_string(f"%.{_SIGNIFICANT_DIGITS - 1}e", F.abs(number))
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    n_integer_digits = substring_index(scientific, "e", -1).try_cast("int") + 1
    magnitude = (
        when(isnan(number), "NaN")
        .when(F.abs(number) == math.inf, "Inf")
        .when(
            n_integer_digits <= 0,
            concat(lit("0."), repeat(lit("0"), -n_integer_digits), digits),
        )
        .when(n_integer_digits >= length(digits), rpad(digits, n_integer_digits, "0"))
        .otherwise(overlay(digits, lit("."), n_integer_digits + 1, 0))
    )
    return concat(when(number < 0, "-").otherwise(""), magnitude)
