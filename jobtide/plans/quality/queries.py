"""Data quality checks for raw files, bronze rows and code dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.jobs import inspection
from jobtide.layouts import CURRENT, DELIVERY_COLUMNS
from jobtide.operators import deliveries, dimensions, quality, raw_files
from jobtide.plans.dataset import Dataset, Workspace
from jobtide.sources.delimited import extract_headers, count_file_records


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's record count, malformed line counts, and the file it duplicates, if any.

    Lines with too few or too many fields are quarantined.
    """
    workspace = Workspace(spark, "csv_delivery_audit")
    return inspection.audit_raw_files(
        spark,
        workspace.tree("raw", Dataset(spark, data_dir)["csv_files"]),
        workspace / "quarantine",
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count, date range and column positions for each layout and header name."""
    return raw_files.detect_header_drift(
        extract_headers(
            raw_files.filter_layout_files(Dataset(spark, data_dir)["csv_files"])
        )
    )


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery status (present, missing, empty or unexpected) and arrival delay per layout and month."""
    return deliveries.delivery_calendar(
        count_file_records(Dataset(spark, data_dir)["csv_files"])
    )


def movement_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid values per delivery and quarantine their rows.

    These values would otherwise become nulls or be counted as dismissals in the fact table.
    """
    quarantine_path = Workspace(spark, "movement_validation") / "quarantine"
    return inspection.validate_movements(
        spark, Dataset(spark, data_dir).path("movements"), quarantine_path
    )


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes in use that have no dictionary label, so the workbook can be corrected."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unknown_codes(dataset["movements"], dataset.sheet_dictionary())


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension keys with conflicting attribute values and the movements misclassified as a result."""
    movements_df = Dataset(spark, data_dir)["movements"]
    location_conflicts_df, occupation_conflicts_df = (
        dimensions.find_key_conflicts(movements_df, dimension)
        for dimension in dimensions.DIMENSIONS
    )
    return location_conflicts_df.unionByName(occupation_conflicts_df)


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unchanged, added and removed rows per reissued delivery, with the effect on each month's balance."""
    dataset = Dataset(spark, data_dir)
    return quality.reissue_changes(dataset["movements"], dataset["movement_reissues"])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column per delivery year to detect source data drift early."""
    return quality.profile_columns(
        Dataset(spark, data_dir)["movements"],
        DELIVERY_COLUMNS[:1],
        list(CURRENT.columns),
    )
