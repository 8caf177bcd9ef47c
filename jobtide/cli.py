"""Command-line interface: `python -m jobtide <command> ...`.

Each command is a function whose first parameter is the SparkSession. The remaining parameters become positional
arguments, or options if they have a default.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobtide.jobs import (
    bronze,
    compaction,
    inspection,
    landing,
    mapping,
    national,
    pipeline,
    silver,
)
from jobtide.layouts import LAYOUTS, Layout
from jobtide.plans import all_queries
from jobtide.sources.catalog import run_sql
from jobtide.streaming import balances, ingestion
from jobtide.streaming.runner import TriggerConfig


def run_query(
    spark: SparkSession, name: str, data_dir: str, skipped_to: str | None = None
) -> DataFrame:
    """Run a predefined query on a dataset directory.

    Queries that skip ineligible series list them in a new directory at `skipped_to`.
    """
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is called {name}. Choose from: {', '.join(sorted(queries))}"
        )
    if skipped_to is None:
        return queries[name](spark, data_dir)
    if "skipped_to" not in inspect.signature(queries[name]).parameters:
        raise SystemExit(f"{name} skips no series.")
    return queries[name](spark, data_dir, skipped_to=skipped_to)


COMMANDS: dict[str, Callable] = {
    "pipeline": pipeline.run_to_forecast,
    "monthly-balance": pipeline.run_to_monthly_balance,
    "sync": pipeline.sync_archives,
    "refresh": pipeline.refresh_lake,
    "land": landing.land_source_files,
    "unpack": landing.unpack_archives,
    "audit": inspection.audit_raw_files,
    "audit-archives": inspection.audit_archives,
    "deliveries": inspection.check_deliveries,
    "crawl": inspection.crawl_raw_files,
    "bronze": bronze.csv_to_bronze,
    "bronze-from-table": bronze.raw_table_to_bronze,
    "validate": inspection.validate_movements,
    "compact": compaction.compact,
    "superseded": compaction.superseded_folders,
    "mapping": mapping.convert_workbooks,
    "star": silver.build_star_schema,
    "reissues": silver.merge_reissues,
    "unify": silver.unify_layouts,
    "catalog": silver.catalog_silver,
    "sql": run_sql,
    "history": national.write_legacy_history,
    "diagnose": national.diagnose_national_balance,
    "forecast": national.forecast_national_balance,
    "stream-csv": ingestion.ingest_csv,
    "stream-archives": ingestion.ingest_archives,
    "stream-balances": balances.maintain_state_balances,
    "query": run_query,
}


def years(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def layout(name: str) -> Layout:
    if name not in LAYOUTS:
        raise ValueError(name)
    return LAYOUTS[name]


# argparse options for each parameter type. Other types are parsed as strings.
ARGUMENT_OPTIONS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": "store_true"},
    range: {"type": years, "metavar": "FIRST-LAST"},
    range | None: {"type": years, "metavar": "FIRST-LAST"},
    Layout: {"type": layout, "help": " or ".join(LAYOUTS)},
    TriggerConfig: {
        "type": TriggerConfig,
        "metavar": "INTERVAL",
        "help": "keep watching, e.g. '10 minutes'",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobtide")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            options = ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **options,
                )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output")
    logging.basicConfig()
    logging.getLogger("jobtide").setLevel(logging.INFO)
    result = COMMANDS[command](
        SparkSession.builder.appName(f"jobtide {command}").getOrCreate(), **arguments
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=False)
