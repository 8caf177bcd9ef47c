"""Register existing folders as external catalog tables and query them with SQL."""

import hashlib
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.common import quoted
from jobtide.runtime import temporary_settings
from jobtide.sources.partitions import NULL_FOLDER, Partition, parse_partition_path
from jobtide.sources.storage import Location

if TYPE_CHECKING:
    from jobtide.sources.tables import Table

DEFAULT_DATABASE = "jobtide"
# Table property keys: hash of the table's root URI, hash of its shape, and the latest synced version folder.
ROOT = "jobtide.root"
SHAPE = "jobtide.shape"
VERSION = "jobtide.version"
ANSI_QUOTING_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def create_database(
    spark: SparkSession, database: str, location: Location | None = None
) -> None:
    location_clause = "" if location is None else f"LOCATION {_sql_literal(location)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")


def register_table(table: "Table", database: str, name: str) -> str:
    """Register `table` in the catalog, sync its partitions and return its qualified name.

    Only metadata changes. Each partition switches between complete folders, and a new table is built under a staging
    name and then renamed. Raises ValueError if the name belongs to a table that this library did not create.
    """
    spark = table.spark
    full_name = _qualified_name(database, name)
    fingerprint = {ROOT: _digest(table.root.uri), SHAPE: _digest(table.shape)}
    properties = _get_owned_table_properties(spark, database, name)
    if fingerprint.items() <= properties.items():
        _sync_partitions(table, full_name, properties[VERSION])
        return full_name
    staging_name = _qualified_name(database, f"{name}_{uuid.uuid4().hex[:12]}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
        if table.partition_by
        else ""
    )
    location = table.root if table.partition_by else table.partition_folders()[()]
    spark.sql(
        f"CREATE TABLE {staging_name} ({table.schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {_sql_literal(location)} {_properties_clause(fingerprint | {VERSION: ''})}"
    )
    _sync_partitions(table, staging_name, "")
    spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {full_name}")
    return full_name


def is_registered(table: "Table", database: str, name: str) -> bool:
    """Return whether `table` is registered under this name in the session's catalog."""
    return (
        _get_table_properties(table.spark, _qualified_name(database, name)) or {}
    ).get(ROOT) == _digest(table.root.uri)


def create_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """Create a persistent view and return its qualified name. Only objects created by this library are replaced."""
    full_name = _qualified_name(database, name)
    if SHAPE in _get_owned_table_properties(spark, database, name):
        spark.sql(f"DROP TABLE {full_name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {full_name} {_properties_clause({ROOT: _digest(query)})} AS {query}"
    )
    return full_name


def run_sql(
    spark: SparkSession, database: str, text: str, standard_quotes: bool = False
) -> DataFrame:
    """Run SQL with `database` as the current database, then restore the session's settings.

    With `standard_quotes`, double quotes delimit identifiers, as in most warehouses, instead of string literals.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quoted(database))
    try:
        with temporary_settings(spark, ANSI_QUOTING_CONF if standard_quotes else {}):
            return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _sync_partitions(table: "Table", full_name: str, last_version: str) -> None:
    """Add new partitions, update the location of those newer than `last_version`, and drop removed ones."""

    def alter_table(clause: str) -> None:
        table.spark.sql(f"ALTER TABLE {full_name} {clause}")

    def format_partition_spec(partition: Partition) -> str:
        values = (_sql_literal(value or NULL_FOLDER) for value in partition)
        pairs = (
            f"{quoted(key)} = {value}" for key, value in zip(table.partition_by, values)
        )
        return f"PARTITION ({', '.join(pairs)})" if partition else ""

    folders = table.partition_folders()
    registered = {()}
    versions = {
        part: folder.uri[len(table.root.uri) + 1 :].partition("/")[0]
        for part, folder in folders.items()
    }
    updated = {
        part: version
        for part, version in versions.items()
        if "=" not in version and version > last_version
    }
    if table.partition_by:
        registered = {
            parse_partition_path(row[0])
            for row in table.spark.sql(f"SHOW PARTITIONS {full_name}").collect()
        }
    if added := folders.keys() - registered:
        alter_table(
            "ADD "
            + " ".join(
                f"{format_partition_spec(part)} LOCATION {_sql_literal(folders[part])}"
                for part in added
            )
        )
    for part in updated.keys() & registered:
        alter_table(
            f"{format_partition_spec(part)} SET LOCATION {_sql_literal(folders[part])}"
        )
    if removed := registered - folders.keys():
        alter_table("DROP " + ", ".join(map(format_partition_spec, removed)))
    if updated:
        alter_table("SET " + _properties_clause({VERSION: max(updated.values())}))
    table.spark.catalog.refreshTable(full_name)


def _get_owned_table_properties(
    spark: SparkSession, database: str, name: str
) -> dict[str, str]:
    """Return the table's properties, or {} if it does not exist. Raise if this library did not create it."""
    create_database(spark, database)
    properties = _get_table_properties(spark, _qualified_name(database, name))
    if properties is not None and ROOT not in properties:
        raise ValueError(
            f"The name {_qualified_name(database, name)} is taken by another table."
        )
    return properties or {}


def _get_table_properties(spark: SparkSession, full_name: str) -> dict[str, str] | None:
    if not spark.catalog.tableExists(full_name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())


def _properties_clause(properties: dict[str, str]) -> str:
    return (
        "TBLPROPERTIES ("
        + ", ".join(
            f"'{key}' = {_sql_literal(value)}" for key, value in properties.items()
        )
        + ")"
    )


def _qualified_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _sql_literal(text: Location) -> str:
    return (
        "'"
        + str(text).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
