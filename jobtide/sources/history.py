"""Read and write the history file, a CSV of national monthly totals for the legacy years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import parse_date
from jobtide.functions.numbers import whole_number
from jobtide.sources.storage import Location, SharedPath, is_hidden, scratch_folder

NAMED_COLUMNS = ("data_movimentacao", "admissoes", "desligamentos", "saldo")
SCHEMA = ", ".join(f"{name} string" for name in ("row_index", *NAMED_COLUMNS))
OPTIONS = {"quote": "", "mode": "PERMISSIVE"}


def read_history(
    spark: SparkSession, path: Location, with_counts: bool = False
) -> DataFrame:
    """Read `data_movimentacao` and `saldo`, dropping rows that lack either, such as the header and malformed lines."""
    return _parse_valid_rows(
        spark.read.schema(SCHEMA).options(**OPTIONS).csv(str(path)), with_counts
    )


def parse_history(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Parse a DataFrame of history file lines using the same rules as `read_history`."""
    return _parse_valid_rows(
        lines.select(F.from_csv(column, SCHEMA, OPTIONS).alias("fields")).select(
            "fields.*"
        )
    )


def write_history(monthly_totals: DataFrame, path: Location) -> None:
    """Write monthly totals to a single CSV sorted by month, with a header and an unnamed leading index column.

    `monthly_totals` has one row per calendar month, so the single write task stays small at any data volume.
    """
    target = SharedPath.of(monthly_totals.sparkSession, path)
    row_index = F.row_number().over(Window.orderBy("data_movimentacao")) - 1
    indexed_totals = monthly_totals.select(
        row_index.alias(""), *NAMED_COLUMNS
    ).coalesce(1)
    with scratch_folder(target.parent) as temp_dir:
        staging_dir = temp_dir / "history"
        indexed_totals.write.csv(staging_dir.uri, header=True, emptyValue="")
        (part_file,) = (name for name in staging_dir.entries() if not is_hidden(name))
        (staging_dir / part_file).move_to(target)


def _parse_valid_rows(df: DataFrame, with_counts: bool = False) -> DataFrame:
    date_col, *count_cols, balance_col = NAMED_COLUMNS
    numeric_cols = (
        whole_number(name).alias(name)
        for name in (*(count_cols if with_counts else ()), balance_col)
    )
    return df.select(parse_date(date_col).alias(date_col), *numeric_cols).dropna(
        subset=[date_col, balance_col]
    )
