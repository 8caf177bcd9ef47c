"""Data quality jobs: crawl and audit raw files, and validate bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs.landing import unpack_archives
from jobtide.layouts import DELIVERY_COLUMNS, SOURCE_PATH, Layout
from jobtide.operators import deliveries, quality, raw_files
from jobtide.operators.columns import cast_columns
from jobtide.runtime import materialize
from jobtide.sources.archives import extracted_path, extracted_text_files
from jobtide.sources.catalog import DEFAULT_DATABASE
from jobtide.sources.delimited import read_blocks, read_records
from jobtide.sources.files import list_files
from jobtide.sources.storage import Location
from jobtide.sources.tables import Table

MAX_CRAWLED_COLUMNS = 10_000
# Replacements for header names that are invalid or reserved as column names.
COLUMN_RENAMES = {"": "_unnamed", SOURCE_PATH: f"_{SOURCE_PATH}"}


def crawl_raw_files(
    spark: SparkSession,
    layout: Layout,
    source: Location,
    target: Location,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Infer the schema of the <year>/<month>/<name> files, register them as `raw_<layout>`, and describe the columns.

    A plain CSV table cannot handle headers that differ between files, so the typed rows are written to `target`
    with their `source_path`. Each crawl overwrites the previous output.
    """
    files = raw_files.filter_delivery_files(list_files(spark, source))
    files = files.withColumns(
        {"encoding": F.lit(layout.encoding), SOURCE_PATH: F.col("file_path")}
    )
    inferred = raw_files.infer_columns(read_blocks(files, source), layout.separator)
    columns = materialize(
        inferred.filter(~F.col("column_name").isin(*DELIVERY_COLUMNS))
    )
    inferred_types = dict(
        columns.select("column_name", "data_type")
        .orderBy("column_name")
        .take(MAX_CRAWLED_COLUMNS + 1)
    )
    if len(inferred_types) > MAX_CRAWLED_COLUMNS:
        raise ValueError(
            f"{source} has over {MAX_CRAWLED_COLUMNS} header names; do its files lack headers?"
        )
    output_types = {
        COLUMN_RENAMES.get(name, name): data_type
        for name, data_type in inferred_types.items()
    }

    def to_column_name(field: str) -> str:
        return COLUMN_RENAMES.get(field.lower(), field.lower())

    records = read_records(
        files,
        source,
        list(output_types),
        to_column_name,
        layout.separator,
        [*DELIVERY_COLUMNS, SOURCE_PATH],
    )
    raw_table = Table.overwrite(
        cast_columns(records, output_types), target, DELIVERY_COLUMNS, clustered=True
    )
    raw_table.register(database, f"raw_{layout.name}")

    partition_columns = (
        spark.tvf.explode(F.lit(list(DELIVERY_COLUMNS)))
        .toDF("column_name")
        .withColumn("data_type", F.lit("string"))
    )
    is_partition = F.col("column_name").isin(*DELIVERY_COLUMNS).alias("is_partition")
    all_columns = columns.unionByName(partition_columns, allowMissingColumns=True)
    return all_columns.select(
        "column_name", "data_type", is_partition, "filled_values", "whole_values"
    )


def audit_raw_files(
    spark: SparkSession, tree: Location, quarantine: Location
) -> DataFrame:
    """Audit the files under `tree`/<layout>, and write lines with too few or too many fields to `quarantine`."""
    audit = raw_files.audit(
        read_blocks(raw_files.filter_layout_files(list_files(spark, tree)), tree)
    )
    Table.overwrite(audit.malformed, quarantine)
    return audit.files


def check_deliveries(spark: SparkSession, tree: Location) -> DataFrame:
    """Find the months under `tree`/<layout> whose delivery is missing, empty or late."""
    files = list_files(spark, tree)
    counts = raw_files.audit(
        read_blocks(raw_files.filter_layout_files(files), tree)
    ).files
    return deliveries.delivery_calendar(files.join(counts, "file_path"))


def audit_archives(
    spark: SparkSession, raw_zone: Location, uncompressed_zone: Location
) -> DataFrame:
    """Extract the archives under `raw_zone`/<layout> and audit every member.

    A member's `status` is 'ok', or 'not_text' if it is not a .txt file and would not be loaded. An unreadable
    archive produces a single 'unreadable' row. Only 'ok' rows have audit counts.
    """
    members = materialize(
        unpack_archives(spark, raw_zone, uncompressed_zone).drop("sha256")
    )
    audit = raw_files.audit(
        read_blocks(
            raw_files.filter_layout_files(extracted_text_files(members)),
            uncompressed_zone,
        )
    )
    audited = members.join(audit.files, extracted_path() == F.col("file_path"), "left")
    status = F.when(
        (F.col("status") == "ok") & F.isnull("file_path"), "not_text"
    ).otherwise(F.col("status"))
    return audited.withColumn("status", status).drop("file_path")


def validate_movements(
    spark: SparkSession, bronze: Location, quarantine: Location
) -> DataFrame:
    """Copy bronze rows that fail validation to `quarantine`, and count them per delivery and rule."""
    movements = Table.open(spark, bronze).read()
    quarantine_table = Table.overwrite(
        quality.find_invalid_movements(movements), quarantine
    )
    return quality.summarize_validation(movements, quarantine_table.read())
