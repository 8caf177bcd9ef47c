"""Input datasets, which store each table as `<name>.parquet`, and per-run query workspaces."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.layouts import CURRENT, LEGACY, Layout
from jobtide.operators.dictionary import Dictionary
from jobtide.operators.fact import build_coded_fact
from jobtide.operators.movements import union_layouts
from jobtide.operators.series import SeriesSpec
from jobtide.operators.series_set import AnalysisResult, SeriesSet
from jobtide.runtime import new_run_folder
from jobtide.sources.catalog import create_database
from jobtide.sources.files import write_files
from jobtide.sources.storage import Location, SharedPath

log = logging.getLogger(__name__)

SCHEMAS = {
    "movements": CURRENT.bronze_schema,
    "movement_reissues": CURRENT.bronze_schema,
    "legacy_movements": LEGACY.bronze_schema,
    "csv_files": "file_path string, modified_at timestamp, file_bytes binary",
    "landing_files": "file_path string, modified_at timestamp, size_bytes bigint, file_bytes binary",
    "segment_months": "segment_id bigint, data_movimentacao date, admissoes bigint, desligamentos bigint, saldo bigint",
    "history_lines": "line_no bigint, line_text string",
    "code_sheets": "sheet_name string, row_no bigint, code_text string, label_text string",
    "code_workbooks": "file_path string, file_bytes binary",
    "code_documents": "file_path string, json_text string",
}
FACT_VIEW = "movement_fact"

SEGMENTS = SeriesSpec(keys=("segment_id",))
STATES = SeriesSpec(keys=("uf",))
MUNICIPALITIES = SeriesSpec(keys=("localizacao_id",))


class Dataset:
    """Reads the input tables in a folder using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def all_movements(self) -> DataFrame:
        return union_layouts(self["legacy_movements"], self["movements"])

    def fact_view(self) -> str:
        """Register the unlabelled fact table as a temporary view, without persisting it, and return the view name."""
        build_coded_fact(self["movements"]).createOrReplaceTempView(FACT_VIEW)
        return FACT_VIEW

    def raw_files(self, layout: Layout) -> DataFrame:
        """Return the raw files for a layout, with paths relative to that layout's folder."""
        files = self["csv_files"].filter(
            F.col("file_path").startswith(f"{layout.name}/")
        )
        return files.withColumn(
            "file_path", F.substr("file_path", F.lit(len(layout.name) + 2))
        )

    def sheet_dictionary(self, strict: bool = False) -> Dictionary:
        """Load the analysts' workbook. It is a work in progress, so missing sheets yield null labels by default."""
        return Dictionary.from_sheets(self["code_sheets"], strict)

    def document_dictionary(self) -> Dictionary:
        return Dictionary.from_documents(self["code_documents"])

    def segment_series(self) -> SeriesSet:
        return SeriesSet.from_rows(self["segment_months"], SEGMENTS)


class Workspace:
    """A per-run output folder on shared storage. It is not cleaned up, because results are read lazily."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = SharedPath.of(spark, new_run_folder(spark, name))
        log.info("Writing below %s", self.root)

    def __truediv__(self, relative_path: str) -> SharedPath:
        return self.root / relative_path

    def tree(self, name: str, files: DataFrame) -> SharedPath:
        """Write the rows of a file table as individual files, for jobs that read from a folder."""
        write_files(files, self / name)
        return self / name

    def history(self, dataset: Dataset) -> SharedPath:
        """Write the published history as text, for jobs that read it from a file."""
        dataset["history_lines"].select("line_text").write.text((self / "history").uri)
        return self / "history"

    def database(self) -> str:
        """Create a dedicated database for this run so that it never overwrites another run's tables."""
        name = self.root.name.replace("-", "_")
        create_database(self.spark, name, self / "catalog")
        return name


def prepare_national_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[str, SharedPath]:
    """Prepare the inputs for the national jobs and return the fact view name and history path."""
    dataset = Dataset(spark, data_dir)
    return dataset.fact_view(), Workspace(spark, "national").history(dataset)


def write_skipped_series(
    analysis: AnalysisResult, skipped_path: Location | None
) -> DataFrame:
    """Write the skipped series and their reasons to Parquet, then return the analysis results.

    `skipped_path` must be a new folder. If it is None, write under `spark.checkpoint.dir` and log a warning
    with the path.
    """
    output_path = (
        skipped_path or Workspace(analysis.rows.sparkSession, "analysis") / "skipped"
    )
    analysis.skipped.hint("rebalance").write.parquet(str(output_path))
    if skipped_path is None:
        log.warning("Any series that were skipped are listed in %s", output_path)
    return analysis.rows
