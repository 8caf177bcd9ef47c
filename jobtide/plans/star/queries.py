"""Building, cataloguing, querying and maintaining the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs import silver
from jobtide.layouts import DELIVERY_COLUMNS
from jobtide.operators import balances, dimensions, fact, star
from jobtide.operators.dimensions import LOCATION, OCCUPATION
from jobtide.operators.movements import totals
from jobtide.plans.dataset import FACT_VIEW, Dataset, Workspace
from jobtide.sources.catalog import run_sql
from jobtide.sources.json_dictionaries import write_documents

REGIONAL_HIRING_QUERY = """
    SELECT CAST(f.ano AS INT) AS ano, l.regiao, f.graudeinstrucao,
           sum(f.admissoes) AS admissoes,
           sum(f.admissoes) - sum(f.desligamentos) AS saldo,
           count(DISTINCT l.localizacao_id) AS municipalities
    FROM fact AS f LEFT JOIN dim_location AS l ON f.localizacao_id = l.localizacao_id
    GROUP BY ALL
"""

TURNOVER_QUERY = f"""
    SELECT "ano", "mes", count(*) AS "movements", least(sum("admissoes"), sum("desligamentos")) AS "replaced"
    FROM "{FACT_VIEW}"
    GROUP BY "ano", "mes"
"""


def fact_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movement fact table with cleaned numeric values, flags, month columns, dimension keys and 14 labels."""
    dataset = Dataset(spark, data_dir)
    return fact.build_fact(dataset["movements"], dataset.document_dictionary()).drop(
        *DELIVERY_COLUMNS
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one row per municipality, with its name, state and region."""
    dataset = Dataset(spark, data_dir)
    return dimensions.build_dimension(
        dataset["movements"], LOCATION, dataset.document_dictionary()
    )


def dim_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the occupation dimension: one row per occupation, with its name and one industry section and subclass."""
    dataset = Dataset(spark, data_dir)
    return dimensions.build_dimension(
        dataset["movements"], OCCUPATION, dataset.document_dictionary()
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and both dimensions, and return the row count of each written partition."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "build_star_schema")
    write_documents(dataset["code_documents"], workspace / "mapping")
    return silver.build_star_schema(
        spark, dataset.path("movements"), workspace / "mapping", workspace / "silver"
    )


def catalog_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the silver tables, and return each table's partition and row counts via the catalog."""
    workspace = Workspace(spark, "catalog_silver_tables")
    _write_star(Dataset(spark, data_dir), workspace)
    return silver.catalog_silver(spark, workspace / "silver", workspace.database())


def monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly hires minus dismissals with a SQL query against the fact view."""
    return balances.query_monthly_balance(spark, Dataset(spark, data_dir).fact_view())


def sql_query(
    spark: SparkSession, data_dir: str, query: str = TURNOVER_QUERY
) -> DataFrame:
    """Run SQL with ANSI double-quoted identifiers against the fact view, without writing the fact table.

    The default query computes monthly turnover: replacements that neither create nor eliminate a job.
    """
    Dataset(spark, data_dir).fact_view()
    return run_sql(spark, spark.catalog.currentDatabase(), query, standard_quotes=True)


def adhoc_sql_query(
    spark: SparkSession, data_dir: str, query: str = REGIONAL_HIRING_QUERY
) -> DataFrame:
    """Run ad hoc SQL against the `fact`, `dim_location` and `dim_occupation` catalog tables.

    The default query aggregates yearly hiring by region and education level.
    """
    workspace = Workspace(spark, "adhoc_sql_query")
    database = workspace.database()
    _write_star(Dataset(spark, data_dir), workspace).register(database)
    return run_sql(spark, database, query)


def star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly totals and mean salary by region, industry section and sex from the stored star schema."""
    silver_tables = _write_star(
        Dataset(spark, data_dir), Workspace(spark, "star_query")
    )
    return star.aggregate_yearly_measures(
        silver_tables.read(), ["regiao", "secao", "sexo"]
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts with the stored star schema, failing if movements are dropped or duplicated."""
    dataset = Dataset(spark, data_dir)
    return star.reconcile_row_counts(
        dataset["movements"],
        _write_star(dataset, Workspace(spark, "star_reconciliation")).read(),
    )


def fact_apply_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reissued deliveries into the fact table and return monthly totals with a `rewritten` flag."""
    dataset = Dataset(spark, data_dir)
    dictionary = dataset.document_dictionary()
    fact_table = silver.write_fact(
        dataset["movements"],
        dictionary,
        Workspace(spark, "fact_apply_reissues") / "fact",
    )
    rewritten_partitions = silver.apply_reissues(
        fact_table, dataset["movement_reissues"], dictionary
    )
    monthly_df = (
        fact_table.read()
        .groupBy(*fact.PARTITION_BY)
        .agg(*totals(), F.sum("salario").alias("salario_total"))
    )
    return monthly_df.drop("saldo").withColumn(
        "rewritten", fact_table.in_partitions(rewritten_partitions)
    )


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new deliveries into the location dimension and return all of its rows with their `change_kind`."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "dim_location_upsert")
    dictionary = dataset.sheet_dictionary()
    database = workspace.database()
    location_table = silver.write_dimension(
        dataset["movements"], LOCATION, dictionary, workspace / LOCATION.table_name
    )
    silver.register_dimension(location_table, LOCATION, database)
    changes_df = silver.upsert_latest_codes(
        location_table, dataset["movement_reissues"], LOCATION, dictionary
    )
    merged_df = spark.table(f"{database}.{LOCATION.table_name}")
    return merged_df.join(changes_df, LOCATION.key, "left").fillna(
        {"change_kind": "unchanged"}
    )


def unified_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movements of both layouts to one table partitioned by year and month, and read it back."""
    dataset = Dataset(spark, data_dir)
    target_path = Workspace(spark, "unified_movements") / "movements"
    unified_df = silver.unify_layouts(
        spark, dataset.path("legacy_movements"), dataset.path("movements"), target_path
    )
    return unified_df.drop(*fact.PARTITION_BY)


def _write_star(dataset: Dataset, workspace: Workspace) -> silver.Silver:
    return silver.write_star(
        dataset["movements"], dataset.document_dictionary(), workspace / "silver"
    )
