"""Column expressions for parsing text fields and normalizing taxon names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    left,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType

from commensa.functions.numbers import parse_double, parse_whole

# Missing-value markers written by R and pandas.
NULL_MARKERS = ("", "NA", "NaN")


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks that ``F.col`` would parse as syntax."""
    return col("`" + name.replace("`", "``") + "`")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as ``data_type``; missing and unparsable values become null."""
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, IntegralType):
        return parse_whole(text).try_cast(data_type)
    return when(~text.isin(*NULL_MARKERS), text).try_cast(data_type)


def remove_suffix(name: Column | str, suffix: str) -> Column:
    """Strip ``suffix`` from ``name``, which must end with it."""
    return left(name, length(name) - len(suffix))


def comparable_name(name: Column | str) -> Column:
    """Normalize a taxon name for matching across tools: lowercase ASCII, drop square brackets and unify spaces."""
    spaces = "_\t\N{NO-BREAK SPACE}"
    normalized = translate(
        name,
        string.ascii_uppercase + spaces + "[]",
        string.ascii_lowercase + " " * len(spaces),
    )
    return trim(regexp_replace(normalized, " +", " "))
