"""Convert code workbooks to JSON dictionaries in the mapping directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import ascii_fold
from jobtide.operators.dictionary import deduplicate_codes
from jobtide.sources.files import read_files
from jobtide.sources.json_dictionaries import render_documents, write_documents
from jobtide.sources.storage import Location
from jobtide.sources.workbooks import WorkbookScanResult, scan_workbooks

log = logging.getLogger(__name__)

DOCUMENT_SUFFIX = ".json"


def convert_workbooks(
    spark: SparkSession, workbook_folder: Location, mapping_folder: Location
) -> DataFrame:
    """Write one dictionary per readable workbook, and return each workbook's `document_path` or `problem`."""
    workbooks = scan_workbooks_with_warnings(read_files(spark, workbook_folder))
    is_readable = F.col("problem").isNull()
    document_path = F.concat("file_path", F.lit(DOCUMENT_SUFFIX))
    # Sheets and workbooks with no rows must still appear in the output as empty objects.
    rows = workbooks.rows.unionByName(
        workbooks.sheets, allowMissingColumns=True
    ).unionByName(
        workbooks.files.filter(is_readable).select("file_path"),
        allowMissingColumns=True,
    )
    _publish(rows.withColumn("file_path", document_path), mapping_folder)
    return workbooks.files.select(
        "file_path",
        F.when(is_readable, document_path).alias("document_path"),
        "problem",
    )


def publish_dictionary(
    sheet_rows: DataFrame, mapping_folder: Location, name: str
) -> None:
    """Write long-format sheet rows to a single document called `name`, overwriting any existing one."""
    placeholder_row = sheet_rows.sparkSession.range(0, 1, numPartitions=1).select()
    rows = sheet_rows.unionByName(placeholder_row, allowMissingColumns=True)
    _publish(rows.withColumn("file_path", F.lit(name)), mapping_folder)


def scan_workbooks_with_warnings(files: DataFrame) -> WorkbookScanResult:
    """Scan the workbooks in `files`, logging a warning for each unreadable one."""
    workbooks = scan_workbooks(files)
    for path, error in workbooks.files.dropna(subset="problem").toLocalIterator():
        log.warning("Unreadable workbook %s: %s", path, error)
    return workbooks


def _publish(sheet_rows: DataFrame, mapping_folder: Location) -> None:
    entries = deduplicate_codes(sheet_rows, within=("file_path", "sheet_name")).select(
        "file_path",
        F.col("sheet_name").alias("domain_name"),
        "code_text",
        ascii_fold("label_text").alias("label_text"),
    )
    write_documents(render_documents(entries), mapping_folder)
