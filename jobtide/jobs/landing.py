"""Copy the publisher's files into the raw zone, and extract archives into the uncompressed zone."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.layouts import CURRENT, DELIVERY_COLUMNS, LEGACY, SOURCE_PATH
from jobtide.runtime import materialize
from jobtide.sources import archives
from jobtide.sources.files import list_files
from jobtide.sources.ledgers import Ledger
from jobtide.sources.storage import Location, SharedPath

log = logging.getLogger(__name__)

# Paths of the publisher's monthly files. Current-layout directories also contain corrections, whose names lack 'MOV'.
LEGACY_PATH_PATTERN = r"\Alegacy/[0-9]{4}/[^/]+\z"
CURRENT_PATH_PATTERN = r"\Acurrent/[0-9]{4}/[^/]+/[^/]*MOV[^/]*\z"
UNKNOWN_MONTH = "00"


def select_source_files(
    manifest: DataFrame,
    legacy_years: range = LEGACY.years,
    current_years: range = CURRENT.years,
) -> DataFrame:
    """Select the monthly movement files for the given years, adding `layout`, year (`ano`) and `file_name`."""
    path = F.col("file_path")
    parts = F.split("file_path", "/")
    files = manifest.withColumns(
        {
            "layout": F.get(parts, 0),
            "ano": F.get(parts, 1).try_cast("int"),
            "file_name": F.element_at(parts, -1),
        }
    )
    return files.filter(
        (path.rlike(LEGACY_PATH_PATTERN) & F.col("ano").isin(list(legacy_years)))
        | (path.rlike(CURRENT_PATH_PATTERN) & F.col("ano").isin(list(current_years)))
    )


def land_source_files(
    spark: SparkSession,
    source: Location,
    raw_zone: Location,
    legacy_years: range = LEGACY.years,
    current_years: range = CURRENT.years,
) -> DataFrame:
    """Copy the monthly files, including corrupt ones, into the raw zone and return metadata for each copy."""
    selected = select_source_files(
        list_files(spark, source), legacy_years, current_years
    )
    copies = _transfer_incrementally(
        selected, archives.copy_files, archives.COPY_RESULT_SCHEMA, source, raw_zone
    )
    return copies.select(
        "file_path", "layout", "ano", "file_name", "size_bytes", "sha256"
    )


def unpack_archives(
    spark: SparkSession, raw_zone: Location, uncompressed_zone: Location
) -> DataFrame:
    """Extract every 7z archive in the raw zone and list the members. Unreadable archives are reported."""
    archive_files = list_files(spark, raw_zone).filter(archives.is_archive())
    members = _transfer_incrementally(
        archive_files,
        archives.extract_archives,
        archives.MEMBER_SCHEMA,
        raw_zone,
        uncompressed_zone,
    )
    members = members.dropna(subset="member_path")
    if unreadable_count := members.filter(F.col("status") != "ok").count():
        log.warning(
            "%d unreadable archives; see %s/_receipts/files",
            unreadable_count,
            uncompressed_zone,
        )
    return members.select(
        F.col("file_path").alias("archive_path"),
        "member_path",
        "status",
        "size_bytes",
        "sha256",
    )


def with_archive_status(archive_files: DataFrame, members: DataFrame) -> DataFrame:
    """Add a `status` of 'unreadable' or 'ok' to each archive, based on its extracted `members`."""
    failed = members.filter(F.col("status") != "ok").select(
        F.col("archive_path").alias("file_path"), "status"
    )
    return archive_files.join(failed, "file_path", "left").fillna({"status": "ok"})


def build_extracted_manifest(members: DataFrame) -> DataFrame:
    """Build the manifest of extracted movement files, taking the source path and delivery from each file's archive."""
    files = archives.extracted_text_files(members).withColumns(
        parse_delivery_columns("archive_path")
    )
    return files.withColumnRenamed("archive_path", SOURCE_PATH)


def parse_delivery_columns(path_column: str) -> dict[str, Column]:
    """Parse the delivery columns from the archive path in `path_column`.

    The year comes from the archive's year directory. The month appears next to that year later in the path: after
    it in a current-layout directory name (yyyyMM), or before it in a legacy file name (MMyyyy).
    """

    def extract_group(pattern: str, group: int) -> Column:
        return F.nullif(
            F.regexp_extract(path_column, r"\A[^/]+/([0-9]{4})/" + pattern, group),
            F.lit(""),
        )

    month = F.coalesce(
        extract_group(r"\1([0-9]{2})/", 2),
        extract_group(r".*?(0[1-9]|1[0-2])\1", 2),
        F.lit(UNKNOWN_MONTH),
    )
    return dict(zip(DELIVERY_COLUMNS, (extract_group("", 1), month)))


def _transfer_incrementally(
    manifest: DataFrame,
    transfer: Callable[..., DataFrame],
    schema: str,
    source: Location,
    zone: Location,
) -> DataFrame:
    """Transfer files that are new or changed according to the zone's ledger, and return the results for all files."""
    spark = manifest.sparkSession
    join_keys = ["file_path", "version"]
    source = SharedPath.of(spark, source)
    zone = SharedPath.of(spark, zone)
    ledger = Ledger(spark, zone / "_receipts/files", f"{schema}, version string")
    version = F.concat_ws("@", "size_bytes", F.unix_micros("modified_at"))
    files = manifest.withColumn("version", version)
    pending = (
        files
        if ledger.is_empty()
        else materialize(files.join(ledger.read(), join_keys, "left_anti"))
    )
    if not pending.isEmpty():
        ledger.record(
            pending.select(*join_keys).join(
                transfer(pending, source, zone), "file_path", "left"
            )
        )
    return files.drop("size_bytes", "modified_at").join(ledger.read(), join_keys)
