"""Run SQL against a dataset directory with DuckDB."""

import duckdb

from jobtide.plans.dataset import SCHEMAS

# Map DuckDB type names to Spark's where they differ. DuckDB widens integer sums to 128 bits (hugeint).
SPARK_TYPES = {"varchar": "string", "integer": "int", "hugeint": "bigint"}


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL statement and return the result's schema, in Spark's `dtypes` format, and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        types = (
            SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in result.types)
        )
        return list(zip(result.columns, types)), result.fetchall()
