"""Code workbooks, JSON dictionaries and decoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs import mapping
from jobtide.operators import dictionary
from jobtide.operators.dimensions import DIMENSIONS
from jobtide.operators.fact import ATTRIBUTES
from jobtide.plans.dataset import Dataset, Workspace
from jobtide.sources.json_dictionaries import parse_documents, read_documents


def workbook_dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and labels from all sheets of the readable workbooks."""
    return mapping.scan_workbooks_with_warnings(
        Dataset(spark, data_dir)["code_workbooks"]
    ).rows


def workbook_to_json_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook to a JSON dictionary with ASCII labels, and read the entries back."""
    workspace = Workspace(spark, "workbook_to_json_dictionary")
    workbooks_dir = workspace.tree(
        "workbooks", Dataset(spark, data_dir)["code_workbooks"]
    )
    mapping.convert_workbooks(spark, workbooks_dir, workspace / "mapping")
    workbook_path = F.substr(
        "file_path", F.lit(1), F.length("file_path") - len(mapping.DOCUMENT_SUFFIX)
    )
    return _parse_dictionary_entries(
        read_documents(spark, workspace / "mapping")
    ).withColumn("file_path", workbook_path)


def json_dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all JSON dictionary entries, flagging those from the active version as `in_force`."""
    documents = Dataset(spark, data_dir)["code_documents"]
    is_active = F.col("file_path") == documents.agg(F.min("file_path")).scalar()
    return _parse_dictionary_entries(documents).withColumn("in_force", is_active)


def json_dictionary_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the code sheets as one JSON dictionary with ASCII labels, and read the entries back."""
    output_dir = Workspace(spark, "json_dictionary_sink") / "mapping"
    mapping.publish_dictionary(
        Dataset(spark, data_dir)["code_sheets"], output_dir, "dictionary.json"
    )
    return _parse_dictionary_entries(read_documents(spark, output_dir)).drop(
        "file_path"
    )


def dictionary_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sheet and code, keeping the last row's label and counting the candidate rows and labels."""
    return dictionary.deduplicate_codes(
        Dataset(spark, data_dir)["code_sheets"].dropna(subset="code_text")
    )


def dictionary_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes added, removed and relabelled between each inactive version and the active one."""
    return dictionary.diff_dictionary_versions(
        Dataset(spark, data_dir)["code_documents"]
    )


def decode_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement's six location and occupation codes with label columns appended."""
    dataset = Dataset(spark, data_dir)
    code_columns = [column for dimension in DIMENSIONS for column in dimension.labels]
    movements = dataset["movements"].select(
        "competenciamov", "saldomovimentacao", *code_columns
    )
    return dictionary.append_labels(
        movements, dataset.sheet_dictionary(strict=True), code_columns
    )


def decode_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement's 14 attributes with codes replaced by labels."""
    dataset = Dataset(spark, data_dir)
    movements = dataset["movements"].select(
        "competenciamov", "saldomovimentacao", *ATTRIBUTES
    )
    return dataset.document_dictionary().decode(
        movements, {column: column for column in ATTRIBUTES}
    )


def _parse_dictionary_entries(documents: DataFrame) -> DataFrame:
    return parse_documents(documents).dropna(subset="code_text")
