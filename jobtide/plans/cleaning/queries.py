"""Individual cleaning steps between the bronze layer and the fact table.

Most queries return each distinct input value with its cleaned value and row count, which is the quickest
way to preview a step's effect on a new source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import dates, numbers, text
from jobtide.layouts import DELIVERY_COLUMNS
from jobtide.operators import columns, dimensions, fact
from jobtide.operators.movements import MONTH_COLUMN, with_movement_flags
from jobtide.plans.dataset import Dataset


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the movement columns that the fact table does not use."""
    return Dataset(spark, data_dir)["movements"].drop(
        *fact.EXCLUDED_COLUMNS, *DELIVERY_COLUMNS
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename movement columns to match the fact table, leaving values unchanged."""
    return Dataset(spark, data_dir)["movements"].withColumnsRenamed(
        fact.FOREIGN_KEYS | fact.ATTRIBUTES
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the numeric movement columns. Malformed values become null."""
    column_types = {
        "municipio": "bigint",
        "cbo2002ocupacao": "bigint",
        "idade": "int",
        "valorsalariofixo": "double",
    }
    return columns.cast_columns(
        Dataset(spark, data_dir)["movements"].select(*column_types), column_types
    )


def movement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct movement sign with its hire and dismissal flags."""
    return with_movement_flags(_count_by_value(spark, data_dir, "saldomovimentacao"))


def decimal_comma_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct salary string with its parsed amount."""
    return _count_by_value(spark, data_dir, "salario").withColumn(
        "amount", numbers.comma_number("salario")
    )


def decimal_comma_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct weekly hours string with its value truncated to an integer."""
    hours = numbers.truncated_comma_number("horascontratuais")
    return _count_by_value(spark, data_dir, "horascontratuais").withColumn(
        "hours", hours
    )


def period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct month string with the first day of that month, or null if invalid."""
    return _count_by_value(spark, data_dir, "competenciamov").withColumn(
        MONTH_COLUMN, dates.month_from_text("competenciamov")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that will be written to each year and month partition of the fact table."""
    monthly_counts = period_to_date(spark, data_dir).withColumns(
        dates.date_parts(MONTH_COLUMN)
    )
    return monthly_counts.groupBy(*fact.PARTITION_BY).agg(
        F.sum("row_count").alias("row_count")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for each line of the history file."""
    date_text = F.get(F.split("line_text", ","), 1).alias("date_text")
    lines = Dataset(spark, data_dir)["history_lines"].select("line_no", date_text)
    return lines.withColumn(MONTH_COLUMN, dates.parse_date("date_text"))


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook label with the ASCII-folded form used for publishing."""
    labels = Dataset(spark, data_dir)["code_sheets"].select(
        "sheet_name", "row_no", "label_text"
    )
    return labels.withColumn("ascii_label", text.ascii_fold("label_text"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per occupation, keeping the canonical codes used to label its dimension row."""
    return dimensions.select_canonical_codes(
        Dataset(spark, data_dir)["movements"], dimensions.OCCUPATION
    )


def _count_by_value(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)["movements"]
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
