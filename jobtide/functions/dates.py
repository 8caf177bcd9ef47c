"""Month and date expressions. None converts through a timestamp, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.common import ColumnOrName, as_column

YEAR_MONTH_PATTERN = r"\A[1-9][0-9]{3}(?:0[1-9]|1[0-2])\z"
DATETIME_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def month_from_text(period: ColumnOrName) -> Column:
    """Parse a six-digit yyyyMM string to the first day of the month. Return null for any other string."""
    period = as_column(period)
    return F.when(
        period.rlike(YEAR_MONTH_PATTERN), _first_day_of_month(period.try_cast("int"))
    )


def month_from_number(period: ColumnOrName) -> Column:
    """Convert a yyyyMM integer to the first day of the month. Return null for any other number."""
    period = as_column(period)
    is_valid = period.between(100001, 999912) & (period % 100).between(1, 12)
    return F.when(is_valid, _first_day_of_month(period.try_cast("int")))


def parse_date(value: ColumnOrName) -> Column:
    """Convert a date, or a yyyy-MM-dd string with an optional time, to a date. Return null otherwise."""
    date_text = F.regexp_extract(as_column(value).cast("string"), DATETIME_PATTERN, 1)
    return F.nullif(date_text, F.lit("")).try_cast("date")


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the month (`mes`) and year (`ano`) of a date as unpadded strings, as used in partition paths."""
    return {"mes": F.month(date).cast("string"), "ano": F.year(date).cast("string")}


def month_index(date: ColumnOrName) -> Column:
    """Return the months since the start of year 0, so that differences count calendar months and ignore the day."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` value back to the first day of its month."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def _first_day_of_month(period: Column) -> Column:
    return F.make_date((period / 100).cast("int"), period % 100, F.lit(1))
