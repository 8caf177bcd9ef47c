"""Silver layer jobs: build the star schema, register it in the catalog, and merge in later deliveries."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.dates import date_parts
from jobtide.layouts import DELIVERY_COLUMNS
from jobtide.operators import dimensions, fact
from jobtide.operators.dictionary import Dictionary
from jobtide.operators.dimensions import DIMENSIONS, LOCATION, OCCUPATION, Dimension
from jobtide.operators.movements import (
    CONTRACT_TYPE_COLUMNS,
    MONTH_COLUMN,
    union_layouts,
    gather_months,
    is_on_time,
)
from jobtide.operators.quality import split_by_delivery
from jobtide.operators.star import StarSchema
from jobtide.runtime import materialize, run_concurrently
from jobtide.sources.catalog import DEFAULT_DATABASE, create_view
from jobtide.sources.json_dictionaries import read_documents
from jobtide.sources.partitions import Partition
from jobtide.sources.storage import Location, SharedPath
from jobtide.sources.tables import MIN_FILE_BYTES, Table, is_clustered

FACT = "fact"
TABLE_NAMES = (FACT, LOCATION.table_name, OCCUPATION.table_name)


class Silver(NamedTuple):
    """The fact table and the two dimension tables of the star schema."""

    fact: Table
    location: Table
    occupation: Table

    @classmethod
    def open(cls, spark: SparkSession, silver: Location) -> "Silver":
        return cls(
            *(
                Table.open(spark, SharedPath.of(spark, silver) / name)
                for name in TABLE_NAMES
            )
        )

    def read(self) -> StarSchema:
        location_df = dimensions.from_stored_dimension(self.location.read(), LOCATION)
        return StarSchema(
            self.fact.read(),
            location_df,
            dimensions.from_stored_dimension(self.occupation.read(), OCCUPATION),
        )

    def register(self, database: str) -> dict[str, str]:
        """Register the tables in `database` and return the qualified name of each partitioned table."""
        names = (
            register_dimension(table, dimension, database)
            for table, dimension in zip(self[1:], DIMENSIONS)
        )
        return dict(zip(TABLE_NAMES, [self.fact.register(database, FACT), *names]))

    def partition_counts(self) -> DataFrame:
        """Return the row count of each partition of each table."""

        def count_by_partition(name: str, table: Table, df: DataFrame) -> DataFrame:
            partition_values = F.array(*table.partition_by)
            counts_df = df.groupBy(*table.partition_by).agg(
                F.count("*").alias("row_count")
            )
            return counts_df.select(
                F.lit(name).alias("table_name"),
                F.get(partition_values, 0).alias("first_partition"),
                F.get(partition_values, 1).alias("second_partition"),
                "row_count",
            )

        return reduce(
            DataFrame.unionByName,
            map(count_by_partition, TABLE_NAMES, self, self.read()),
        )


def register_dimension(table: Table, dimension: Dimension, database: str) -> str:
    """Register a dimension in the catalog and return the qualified name of its partitioned table, `<name>_stored`.

    Not every label is a valid partition directory name, so the dimension's own name is registered as a view over
    that table, exposing only the key and the original labels.
    """
    table_name = table.register(database, f"{dimension.table_name}_stored")
    columns = ", ".join(dimensions.visible_columns(dimension))
    create_view(
        table.spark,
        database,
        dimension.table_name,
        f"SELECT {columns} FROM {table_name}",
    )
    return table_name


def load_validated_dictionary(spark: SparkSession, mapping: Location) -> Dictionary:
    """Load the effective dictionary from a mapping directory. Raise if any of the 20 code lists is missing."""
    dictionary = Dictionary.from_documents(read_documents(spark, mapping))
    dictionary.require(fact.CODED_COLUMNS)
    return dictionary


def build_star_schema(
    spark: SparkSession, bronze: Location, mapping: Location, silver: Location
) -> DataFrame:
    """Rebuild the fact and both dimensions from the current bronze table, and return row counts per partition."""
    return write_star(
        Table.open(spark, bronze).read(),
        load_validated_dictionary(spark, mapping),
        silver,
    ).partition_counts()


def write_star(
    movements: DataFrame, dictionary: Dictionary, silver: Location
) -> Silver:
    """Overwrite all three tables. Nothing is written unless all 20 code lists are present."""
    dictionary.require(fact.CODED_COLUMNS)
    root = SharedPath.of(movements.sparkSession, silver)
    tasks = [
        partial(write_fact, movements, dictionary, root / FACT),
        *build_dimension_write_tasks(movements, dictionary, root),
    ]
    return Silver(*run_concurrently(movements.sparkSession, tasks))


def build_dimension_write_tasks(
    movements: DataFrame, dictionary: Dictionary, silver: SharedPath
) -> list[Callable[[], Table]]:
    """Return one rebuild task per dimension. The tasks can run concurrently."""
    return [
        partial(write_dimension, movements, dim, dictionary, silver / dim.table_name)
        for dim in DIMENSIONS
    ]


def write_fact(movements: DataFrame, dictionary: Dictionary, target: Location) -> Table:
    fact_df = fact.build_fact(repartition_by_month(movements), dictionary)
    return Table.overwrite(fact_df, target, fact.PARTITION_BY, clustered=True)


def repartition_by_month(movements: DataFrame) -> DataFrame:
    """Cluster stored movements by month for writing, avoiding a full shuffle where possible.

    Bronze is partitioned by delivery, and most rows belong to their delivery's month. If a three-column scan
    confirms that these rows are already clustered, only late-arriving and undated rows are shuffled. Otherwise
    all rows are shuffled.
    """
    if set(DELIVERY_COLUMNS) <= set(movements.columns):
        on_time_df = movements.filter(is_on_time())
        if is_clustered(on_time_df, "competenciamov"):
            return on_time_df.union(gather_months(movements.filter(~is_on_time())))
    return gather_months(movements)


def write_dimension(
    movements: DataFrame, dimension: Dimension, dictionary: Dictionary, target: Location
) -> Table:
    dimension_df = dimensions.to_stored_dimension(
        dimensions.select_canonical_codes(movements, dimension), dimension, dictionary
    )
    return Table.overwrite(dimension_df, target, dimension.partition_by)


def unify_layouts(
    spark: SparkSession,
    legacy_bronze: Location,
    current_bronze: Location,
    target: Location,
) -> DataFrame:
    """Overwrite `target` with the columns common to both layouts, partitioned by year and month, and return its rows."""
    legacy_df = gather_months(
        Table.open(spark, legacy_bronze).read(), "competencia_declarada"
    )
    unified_df = union_layouts(
        legacy_df, gather_months(Table.open(spark, current_bronze).read())
    ).drop(*CONTRACT_TYPE_COLUMNS)
    return Table.overwrite(
        unified_df.withColumns(date_parts(MONTH_COLUMN)),
        target,
        fact.PARTITION_BY,
        clustered=True,
    ).read()


def catalog_silver(
    spark: SparkSession, silver: Location, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Register the silver tables in the catalog and return their partition columns, partition counts and row counts."""
    tables = Silver.open(spark, silver)
    qualified_names = tables.register(database)

    def describe_table(name: str, table: Table) -> DataFrame:
        partition_count = (
            spark.sql(f"SHOW PARTITIONS {qualified_names[name]}")
            .agg(F.count("*"))
            .scalar()
        )
        return (
            spark.table(qualified_names[name])
            .agg(F.count("*").alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(table.partition_by)).alias("partition_columns"),
                partition_count.alias("partitions"),
                "row_count",
            )
        )

    return reduce(DataFrame.unionByName, map(describe_table, TABLE_NAMES, tables))


def merge_reissues(
    spark: SparkSession, reissues: Location, mapping: Location, silver: Location
) -> DataFrame:
    """Merge a table of reissued or new deliveries into the fact and both dimensions.

    Each municipality takes its state from the latest delivery. An occupation can map to several industries, so
    the minimum industry code is kept, as in a full rebuild. Return the row counts per partition after the merge.
    """
    dictionary = load_validated_dictionary(spark, mapping)
    deliveries = Table.open(spark, reissues).read()
    tables = Silver.open(spark, silver)
    upsert_latest_codes(tables.location, deliveries, LOCATION, dictionary)
    upsert_min_codes(tables.occupation, deliveries, OCCUPATION, dictionary)
    apply_reissues(tables.fact, deliveries, dictionary)
    return tables.partition_counts()


def apply_reissues(
    stored_fact: Table, reissues: DataFrame, dictionary: Dictionary
) -> set[Partition]:
    """Replace or insert whole deliveries in the fact table and return the rewritten month partitions."""
    return replace_deliveries(stored_fact, fact.build_fact(reissues, dictionary))


def replace_deliveries(table: Table, incoming_df: DataFrame) -> set[Partition]:
    """Replace all existing rows of the deliveries in `incoming_df` and return the rewritten partitions.

    A delivery includes late-arriving records for earlier months, so the affected partitions are derived from
    both its old and its new rows. The operation is idempotent, and the result matches a full rebuild.

    Retained rows are read partition by partition, so they are copied without a shuffle. Only rows from small
    files are rebalanced with the incoming rows, which prevents small files from accumulating across deliveries.
    """
    replaced_df, retained_df = split_by_delivery(
        table.read("*", "_metadata"), incoming_df
    )
    affected_partitions = table.partitions_of(
        replaced_df.unionByName(incoming_df, allowMissingColumns=True)
    )
    retained_df, is_small_file = (
        retained_df.filter(table.in_partitions(affected_partitions)),
        F.col("_metadata.file_size") < MIN_FILE_BYTES,
    )
    small_files_df, large_files_df = (
        retained_df.filter(condition).drop("_metadata")
        for condition in (is_small_file, ~is_small_file)
    )
    rebalanced_df = small_files_df.unionByName(
        incoming_df, allowMissingColumns=True
    ).hint("rebalance", *table.partition_by)
    table.replace_partitions(
        affected_partitions,
        large_files_df.unionByName(rebalanced_df, allowMissingColumns=True),
        clustered=True,
    )
    return affected_partitions


def upsert_latest_codes(
    table: Table, deliveries: DataFrame, dimension: Dimension, dictionary: Dictionary
) -> DataFrame:
    """Upsert the codes from each key's latest delivery and return its `change_kind`. No keys are deleted."""
    same_attributes = F.struct(*dimension.attributes) == F.struct(
        *(f"codes.{name}" for name in dimension.attributes)
    )
    change_kind = (
        F.when(F.isnull("codes"), "inserted")
        .when(same_attributes, "unchanged")
        .otherwise("updated")
    )
    comparison_df = materialize(
        dimensions.select_latest_codes(deliveries, dimension)
        .join(table.read().select(dimension.key, "codes"), dimension.key, "left")
        .withColumn("change_kind", change_kind)
    )
    updates_df = comparison_df.filter(
        ~F.struct(*dimension.labels).eqNullSafe(F.col("codes"))
    )
    table.upsert(
        dimensions.to_stored_dimension(updates_df, dimension, dictionary),
        [dimension.key],
    )
    return comparison_df.select(dimension.key, "change_kind")


def upsert_min_codes(
    table: Table, movements: DataFrame, dimension: Dimension, dictionary: Dictionary
) -> None:
    """Upsert each key's minimum codes, matching a full rebuild regardless of input order, duplicates or replays."""
    sort_key = dimensions.nulls_last(list(dimension.labels))
    existing_df = (
        table.read()
        .select(dimension.key, "codes.*")
        .select(dimension.key, sort_key.alias("held"))
    )
    candidates_df = dimensions.select_canonical_codes(movements, dimension).join(
        existing_df, dimension.key, "left"
    )
    updates_df = candidates_df.filter(F.isnull("held") | (sort_key < F.col("held")))
    table.upsert(
        dimensions.to_stored_dimension(updates_df, dimension, dictionary),
        [dimension.key],
    )
