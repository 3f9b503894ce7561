"""Command-line entry points to run one stage, the full pipeline or a query. Every command prints its result as JSON."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from cohortmill import queries
from cohortmill.operators.constraints import ConstraintViolation
from cohortmill.operators.profiling import row_counts
from cohortmill.operators.rows import InvalidInput
from cohortmill.plans import (
    cleaning,
    export,
    fact_index,
    restoring,
    retention,
    staging,
    workflow,
)
from cohortmill.schema import PRIMARY_KEYS, STAR_TABLES
from cohortmill.session import build_session
from cohortmill.sources import counts
from cohortmill.sources.jdbc import Database
from cohortmill.sources.store import MissingOutputError, Store
from cohortmill.sources.tables import Star, open_star

CommandResult = dict[str, Any]


def clean(
    spark: SparkSession,
    workbooks: str,
    output: str,
    workbook_copy: bool = False,
    single_file: bool = False,
) -> CommandResult:
    """Clean a workbook or a directory of workbooks, and write the person-year CSV and its quality report."""
    store = Store(spark, output)
    workflow.run_clean(workbooks, store, workbook_copy, single_file=single_file)
    snapshot = store.snapshot()
    return {
        "quality_report": snapshot.read_json(cleaning.QUALITY_REPORT),
        "rejected_files": snapshot.read(cleaning.REJECTED_WORKBOOKS).count(),
        "outputs": {name: snapshot.path(name) for name in snapshot.folders},
    }


def stage(
    spark: SparkSession,
    csv: str,
    target: str,
    all_or_nothing: bool = False,
    schema: str = "",
) -> CommandResult:
    """Overwrite the staging table from a CSV file, a directory of CSV files, or the output of `clean`."""
    target_store = Store(spark, target, schema)
    source_store = Store(spark, csv)
    if cleaning.PERSON_YEARS in source_store.snapshot():
        workflow.run_stage(source_store, target_store)
        return {"committed": True, "rows": target_store.read(staging.STAGING).count()}
    result = staging.refresh(csv, target_store, all_or_nothing)
    return {
        **asdict(result),
        "verdicts": target_store.snapshot().path(staging.FILE_VALIDATION_RESULTS),
    }


def stage_bulk(
    spark: SparkSession, csv: str, target: str, schema: str = ""
) -> CommandResult:
    """Overwrite the staging table from one CSV file of any size. The file is rejected if any value is invalid."""
    return {"rows": staging.refresh_from_bulk_file(csv, Store(spark, target, schema))}


def model(
    spark: SparkSession,
    source: str,
    target: str,
    reproducible_ids: bool = False,
    schema: str = "",
) -> CommandResult:
    """Rebuild and validate the six dimensions and the fact table from the output of `stage`."""
    store = Store(spark, target, schema)
    workflow.run_model(Store(spark, source), store, reproducible_ids=reproducible_ids)
    return counts.count_table_rows(store.snapshot(), STAR_TABLES)


def export_csv(
    spark: SparkSession,
    source: str,
    output: str,
    separator: str = ",",
    schema: str = "dwh",
    single_files: bool = False,
) -> CommandResult:
    """Export the seven tables and their denormalized view from the output of `model` or a schema at a JDBC URL."""
    store = Store(spark, output)
    if source.startswith("jdbc:"):
        with store.load() as load:
            export.export_database(
                Database(spark, source, schema), load, separator, single_files
            )
    else:
        workflow.run_export(Store(spark, source), store, separator, single_files)
    return _get_export_summary(store)


def fetch(
    spark: SparkSession, source: str, output: str, year: str = "", persons: str = ""
) -> CommandResult:
    """Extract the fact rows for one --year, or for a Parquet table of --persons, from the output of `model`."""
    if bool(year) == bool(persons) or not (persons or year.isdecimal()):
        raise InvalidInput("Name either a year in digits or a table of persons.")
    star = open_star(Store(spark, source).snapshot())
    if year:
        facts_df = fact_index.get_facts_for_year(star, int(year))
    else:
        facts_df = fact_index.get_facts_for_persons(star, spark.read.parquet(persons))
    with Store(spark, output).load() as load:
        row_count = counts.replace_table(load, "facts", facts_df)
    return {"rows": row_count, "path": load.path("facts")}


def purge(
    spark: SparkSession, staged: str, star: str, target: str, keep_from: str
) -> CommandResult:
    """Copy the outputs of `stage` and `model`, excluding people whose last study year is before keep_from."""
    if not keep_from.isdecimal():
        raise InvalidInput(f"{keep_from} is not a year.")
    staging_df = Store(spark, staged).read(staging.STAGING)
    tables = Star(Store(spark, star).snapshot().read)
    with Store(spark, target).load() as load:
        deleted_counts_df = (
            retention.purge(staging_df, tables, load, int(keep_from))
            .groupBy("table_name")
            .count()
        )
    return {
        "deleted": dict(deleted_counts_df.collect()),
        "kept": counts.count_table_rows(load, [staging.STAGING, *STAR_TABLES]),
    }


def count(spark: SparkSession, source: str, schema: str = "dwh") -> CommandResult:
    """Count the rows of each table in an output directory, or push the counts down to the database at a JDBC URL."""
    if not source.startswith("jdbc:"):
        return counts.count_table_rows(
            snapshot := Store(spark, source).snapshot(), snapshot.schemas
        )
    tables = Database(spark, source, schema).catalog_tables()
    return dict(row_counts(tables).collect()) if tables else {}


def restore(
    spark: SparkSession,
    exports: str,
    target: str,
    separator: str = ",",
    schema: str = "",
) -> CommandResult:
    """Overwrite the seven warehouse tables from a directory of CSV exports, preserving their IDs."""
    with Store(spark, target, schema).load() as load:
        return dict(
            row_counts(
                restoring.restore_star(exports, load, separator).tables()
            ).collect()
        )


def run(
    spark: SparkSession,
    source: str,
    output: str,
    separator: str = ",",
    parquet: bool = False,
) -> CommandResult:
    """Run all four stages from a directory of workbooks (resuming an interrupted run) or from --parquet sheet rows."""
    workspace = workflow.Workspace.at(spark, output)
    if parquet:
        workflow.run_from_sheet(spark.read.parquet(source), workspace, separator)
    else:
        workflow.run_from_workbooks(source, workspace, separator)
    return _get_export_summary(workspace.exports)


def to_database(
    spark: SparkSession, source: str, url: str, schema: str
) -> CommandResult:
    """Overwrite the tables in a database schema with the output of `stage` or `model`."""
    snapshot = Store(spark, source).snapshot()
    keys = {table: key for table, key in PRIMARY_KEYS.items() if table in snapshot}
    keys = keys or {staging.STAGING: staging.RANGE_KEY}
    return Database(spark, url, schema).replace_tables(
        {name: snapshot.read(name) for name in keys}, keys
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> CommandResult:
    """Run a named query on a directory of Parquet tables, and save its result and any tables or models it writes."""
    registry = queries.get_queries()
    if name not in registry:
        raise InvalidInput(
            f"There is no query {name}. Choose from: {', '.join(sorted(registry))}"
        )
    output_kwargs = (
        {"output": output}
        if "output" in inspect.signature(registry[name]).parameters
        else {}
    )
    result_df = registry[name](spark, data_dir, **output_kwargs)
    with Store(spark, output).load() as load:
        row_count = counts.replace_table(load, name, result_df)
    other_outputs = {
        other: load.path(other)
        for other, folders in load.folders.items()
        if other != name and len(folders) == 1
    }
    return {"rows": row_count, "path": load.path(name), "outputs": other_outputs}


def _get_export_summary(store: Store) -> CommandResult:
    snapshot = store.snapshot()
    return {
        name: {"rows": row_count, "path": snapshot.path(name)}
        for name, row_count in snapshot.notes["row_counts"].items()
    }


COMMANDS = {
    "clean": clean,
    "stage": stage,
    "stage-bulk": stage_bulk,
    "model": model,
    "export": export_csv,
    "fetch": fetch,
    "purge": purge,
    "count": count,
    "restore": restore,
    "run": run,
    "to-database": to_database,
    "query": query,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures: required parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(
        prog="cohortmill", description="From student spreadsheets to a star schema."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                action = "store_true" if parameter.default is False else "store"
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    action=action,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the input was rejected."""
    args = vars(_build_parser().parse_args(argv))
    command = COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortmill").setLevel(logging.INFO)
    try:
        result = command(build_session(), **args)
    except (InvalidInput, MissingOutputError, ConstraintViolation) as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(result, ensure_ascii=False, indent=2))
    return 0 if result.get("committed", True) else 1
