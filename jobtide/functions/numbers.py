"""Numeric string parsing. Malformed or out-of-range values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.common import ColumnOrName, as_column

INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++) *\z"
MAX_DOUBLE_DIGITS = 308


def whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces and leading zeros."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def is_comma_number(text: ColumnOrName) -> Column:
    """Check whether `text` is a number with at most one decimal separator, either a comma or a dot."""
    return as_column(text).rlike(DECIMAL_PATTERN)


def comma_number(text: ColumnOrName) -> Column:
    """Parse a decimal such as '1500,50' to a double. Thousands separators, as in '1.234,56', are invalid."""
    value = _normalize_decimal_separator(text).try_cast("double")
    # The length check short-circuits so that typical values are not parsed twice.
    is_finite = (F.octet_length(text) <= MAX_DOUBLE_DIGITS) | (
        F.abs(value) < float("inf")
    )
    return F.when(is_comma_number(text) & is_finite, value)


def truncated_comma_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a decimal, truncating toward zero. The string is truncated before casting, so 0.999... never rounds up."""
    integer_part = F.trim(F.substring_index(_normalize_decimal_separator(text), ".", 1))
    digits = F.when(integer_part.isin("", "+", "-"), "0").otherwise(integer_part)
    return F.when(is_comma_number(text), digits.try_cast(data_type))


def _normalize_decimal_separator(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))
