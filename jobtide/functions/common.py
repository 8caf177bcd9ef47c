"""Helpers shared by the expression modules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote `name` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def lookup_literal(key: ColumnOrName, mapping: Mapping[str, str | None]) -> Column:
    """Look up `key` in a small literal map. Return null if it is missing."""
    literals = [F.lit(text) for entry in mapping.items() for text in entry]
    return F.try_element_at(
        F.create_map(*literals).cast("map<string,string>"), as_column(key)
    )
