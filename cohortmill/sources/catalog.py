"""Register stored tables in the session catalog so they can be queried by name in SQL."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortmill.operators.rows import InvalidInput, quoted
from cohortmill.sources.layouts import PUBLISHED_TABLE_MARKER, Layout, column_names


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it does not exist. ``location`` should be empty, so dropping the schema deletes no data."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION :home",
        {"home": location},
    )


def publish(
    spark: SparkSession, schema: str, name: str, columns_ddl: str, paths: Sequence[str]
) -> None:
    """Register a table's current data directories in the catalog under ``name``.

    A single directory is registered as an external table with its partitioning and bucketing; any partition column
    comes last. A table that has been appended to is registered as a view over its directories. The catalog cannot
    replace a table atomically, so the name is briefly unresolvable, but running queries keep reading their files.
    """
    table = f"{quoted(schema)}.{quoted(name)}"
    unregister_table(spark, table)
    if len(paths) == 1:
        layout = Layout.of(spark, paths[0])
        layout.declare(spark, table, columns_ddl, paths[0])
        if layout.partition_by:
            spark.catalog.recoverPartitions(table)
    elif paths:
        non_empty_paths = (
            path
            for path in paths
            if spark.read.schema(columns_ddl).parquet(path).inputFiles()
        )
        selects = (
            f"SELECT {', '.join(column_names(columns_ddl))} FROM parquet.{quoted(path)}"
            for path in non_empty_paths
        )
        spark.sql(f"CREATE VIEW {table} AS {' UNION ALL '.join(selects)}")


def unregister_table(spark: SparkSession, table: str) -> None:
    """Drop a view or published table from the catalog. Raise for any other table, as dropping it may delete data."""
    if spark.catalog.tableExists(table):
        entry = spark.catalog.getTable(table)
        if entry.tableType != "VIEW" and (entry.tableType, entry.description) != (
            "EXTERNAL",
            PUBLISHED_TABLE_MARKER,
        ):
            raise InvalidInput(
                f"The table {table} is in the way, and this library did not publish it."
            )
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {table}")
