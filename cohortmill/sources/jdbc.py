"""Read and replace tables over JDBC in a database that supports transactional DDL, such as PostgreSQL."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from cohortmill.operators.numbering import row_index_in_partition
from cohortmill.operators.rows import quoted as spark_quoted
from cohortmill.operators.rows import unique_column_name
from cohortmill.session import run_concurrently
from cohortmill.sources.scratch import materialize_shuffle

log = logging.getLogger(__name__)

URL_CONFIG_KEY = "spark.cohortmill.jdbc.url"
BATCH_SIZE = 1000

_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"

# An integer or date column, or a composite key of such columns in order of precedence.
Key = str | Sequence[str]


class Database:
    """JDBC client for one database schema. At most ``connections`` tasks write to a table concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.connections = connections
        self.properties = dict(properties or {})

    def table(self, name: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{quote_identifier(self.schema)}.{quote_identifier(name)}"

    def replace_tables(
        self, tables: Mapping[str, DataFrame], keys: Mapping[str, Key] | None = None
    ) -> dict[str, int]:
        """Replace tables atomically, indexing each on its entry in ``keys``. Returns the inserted row counts.

        Executors load staging tables, which are swapped in within a single transaction. A failure leaves the
        existing tables unchanged. Task retries do not insert duplicate rows.
        """
        staging_tables = {name: f"{name}_{uuid4().hex[:8]}" for name in tables}
        with self._transaction() as stmt:
            if self.schema not in _fetch_column_values(
                stmt.getConnection().getMetaData().getSchemas(), "TABLE_SCHEM"
            ):
                stmt.execute(f"CREATE SCHEMA {quote_identifier(self.schema)}")
        try:
            for name, df in tables.items():
                self._create_draft(staging_tables[name], df)
            load_jobs = {
                name: partial(self._fill, staging_tables[name], df)
                for name, df in tables.items()
            }
            row_counts = run_concurrently(self.spark, load_jobs)
            with self._transaction() as stmt:
                for name, df in tables.items():
                    stmt.execute(
                        f"ALTER TABLE {self.table(staging_tables[name])} DROP COLUMN {quote_identifier(_partition_column_name(df))}"
                    )
            self._swap_in(staging_tables, keys or {})
            log.info("Rows inserted into schema %s: %s", self.schema, row_counts)
            return row_counts
        finally:
            with self._transaction() as stmt:
                for staging_table in self._table_names(stmt) & set(
                    staging_tables.values()
                ):
                    stmt.execute(f"DROP TABLE {self.table(staging_table)}")

    def read(
        self,
        name: str,
        key: Key,
        query: str | None = None,
        rows_per_task: int = 1_000_000,
    ) -> DataFrame:
        """Read a table, or a ``query`` over it, in parallel by range partitioning on its indexed ``key``.

        If one value of a key column has too many rows for a task, they are split on the next key column.
        """
        with self._transaction() as stmt:
            (row_count,) = _fetch_first_row(
                stmt, f"SELECT COUNT(*) FROM {self.table(name)}"
            )
            max_rows = min(
                rows_per_task,
                max(int(row_count) * 2 // self.connections, 10 * BATCH_SIZE),
            )
            predicates = list(
                self._ranges(stmt, name, _quote_key_columns(key), "1 = 1", max_rows)
            )
        source = f"({query}) q" if query else self.table(name)
        properties = {"fetchsize": str(BATCH_SIZE), **self.properties}
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def catalog_tables(
        self, names: Sequence[str] | None = None
    ) -> dict[str, DataFrame]:
        """Load the named tables (default: all) through Spark's JDBC catalog, with filter and aggregate pushdown.

        Use these for counts and other aggregates. Each table is read by a single task, so use ``read`` to fetch rows.
        """
        if names is None:
            with self._transaction() as stmt:
                names = sorted(self._table_names(stmt))
        catalog = f"cohortmill_{uuid4().hex}"
        options = {**self.properties, "url": self.url, "pushDownAggregate": "true"}
        settings = {
            f"spark.sql.catalog.{catalog}.{name}": value
            for name, value in options.items()
        }
        # Spark reads these once, when it loads the catalog, so the URL and any password need not stay in the session.
        settings[f"spark.sql.catalog.{catalog}"] = _CATALOG
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            schema = f"{catalog}.{spark_quoted(self.schema)}"
            return {
                name: self.spark.table(f"{schema}.{spark_quoted(name)}")
                for name in names
            }
        finally:
            for key in settings:
                self.spark.conf.unset(key)

    def _create_draft(self, staging_table: str, df: DataFrame) -> None:
        empty_df = df.limit(0).withColumn(
            _partition_column_name(df), lit(None).cast("int")
        )
        empty_df.write.jdbc(
            self.url, self.table(staging_table), properties=self.properties
        )
        with self._transaction() as stmt:
            stmt.execute(
                f"ALTER TABLE {self.table(staging_table)} ADD UNIQUE ({quote_identifier(_partition_column_name(df))})"
            )

    def _fill(self, staging_table: str, df: DataFrame) -> int:
        """Load a staging table using one transaction per partition, and return the row count.

        The first row of each partition stores the partition ID in a marker column with a unique constraint. If a
        task is lost just after committing, its retry violates the constraint and is rolled back, which fails the
        job. The load then resumes with only the partitions that have no committed marker.
        """
        partitioned_df = materialize_shuffle(df.repartition(self.connections))
        partition_id = spark_partition_id()
        marker_column = _partition_column_name(df)
        marked_df = partitioned_df.withColumn(
            marker_column,
            when(
                row_index_in_partition(monotonically_increasing_id()) == 0, partition_id
            ),
        )
        committed_ids: set[int] = set()
        while True:
            writer = marked_df.filter(
                ~partition_id.isin(list(committed_ids))
            ).write.option("batchsize", BATCH_SIZE)
            try:
                writer.jdbc(
                    self.url, self.table(staging_table), "append", self.properties
                )
                break
            except (Py4JJavaError, PySparkException):
                previous_ids, committed_ids = committed_ids, self._committed_parts(
                    staging_table, marker_column
                )
                if committed_ids == previous_ids:
                    raise
                log.warning(
                    "Resuming the load of %s after parts %s",
                    staging_table,
                    sorted(committed_ids),
                )
        with self._transaction() as stmt:
            inserted_count = int(
                _fetch_first_row(
                    stmt, f"SELECT COUNT(*) FROM {self.table(staging_table)}"
                )[0]
            )
        if inserted_count != (expected_count := partitioned_df.count()):
            raise RuntimeError(
                f"{staging_table} got {inserted_count} rows instead of {expected_count}."
            )
        return inserted_count

    def _committed_parts(self, staging_table: str, marker_column: str) -> set[int]:
        with self._transaction() as stmt:
            query = f"SELECT {quote_identifier(marker_column)} FROM {self.table(staging_table)} WHERE {quote_identifier(marker_column)} IS NOT NULL"
            return set(
                map(int, _fetch_column_values(stmt.executeQuery(query), marker_column))
            )

    def _swap_in(
        self, staging_tables: Mapping[str, str], keys: Mapping[str, Key]
    ) -> None:
        rename_template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as stmt:
            existing_tables = self._table_names(stmt)
            for name, key in keys.items():
                index_name, columns = quote_identifier(
                    f"{staging_tables[name]}_key"
                ), ", ".join(_quote_key_columns(key))
                stmt.execute(
                    f"CREATE INDEX {index_name} ON {self.table(staging_tables[name])} ({columns})"
                )
            for name, staging_table in staging_tables.items():
                if name in existing_tables:
                    stmt.execute(f"DROP TABLE {self.table(name)}")
                stmt.execute(
                    rename_template.format(
                        self.table(staging_table), quote_identifier(name)
                    )
                )

    def _ranges(
        self, stmt, name: str, columns: list[str], predicate: str, max_rows: int
    ) -> Iterator[str]:
        """Yield partition predicates by bisecting the key range until each has at most ``max_rows`` or cannot be split.

        Fixed strides would produce skewed partitions on sparse keys.
        """
        column, *remaining_columns = columns
        stats_query = f"SELECT MIN({column}), MAX({column}), COUNT({column}), COUNT(*) FROM {self.table(name)}"
        low, high, non_null_count, row_count = _fetch_first_row(
            stmt, f"{stats_query} WHERE {predicate}"
        )
        split_conditions = []
        if non_null_count not in ("0", row_count):
            split_conditions = ["IS NULL", "IS NOT NULL"]
        elif low != high:
            split_conditions = [
                f"{operator} {_midpoint_literal(low, high)}" for operator in ("<=", ">")
            ]

        if int(row_count) <= max_rows or not (split_conditions or remaining_columns):
            yield predicate
        elif split_conditions:
            for split_condition in split_conditions:
                yield from self._ranges(
                    stmt,
                    name,
                    columns,
                    f"{predicate} AND {column} {split_condition}",
                    max_rows,
                )
        else:
            yield from self._ranges(stmt, name, remaining_columns, predicate, max_rows)

    def _table_names(self, stmt) -> set[str]:
        table_types = self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.String, 1
        )
        table_types[0] = "TABLE"
        return _fetch_column_values(
            stmt.getConnection()
            .getMetaData()
            .getTables(None, self.schema, None, table_types),
            "TABLE_NAME",
        )

    @contextmanager
    def _transaction(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def open_database(
    spark: SparkSession, schema: str, url: str | None = None
) -> Iterator[Database]:
    """Open the database at ``url``, defaulting to the session's ``spark.cohortmill.jdbc.url``.

    If neither is set, create an in-memory Derby database that is dropped when the context exits. It is not visible
    to other processes, so it only works in local mode.
    """
    if url := url or spark.conf.get(URL_CONFIG_KEY, None):
        yield Database(spark, url, schema)
        return
    if not spark.sparkContext._jsc.isLocal():
        raise RuntimeError(
            f"Executors cannot see an in-memory database. Pass a JDBC address or set {URL_CONFIG_KEY}."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:cohortmill{uuid4().hex}"
    spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, schema)
    finally:
        # Derby reports a successful drop with an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def quote_identifier(identifier: str) -> str:
    """Quote an identifier with standard SQL double quotes."""
    return '"' + identifier.replace('"', '""') + '"'


def _partition_column_name(df: DataFrame) -> str:
    return unique_column_name(df, "_part")


def _quote_key_columns(key: Key) -> list[str]:
    return [
        quote_identifier(column) for column in ([key] if isinstance(key, str) else key)
    ]


def _midpoint_literal(low: str, high: str) -> str:
    """Return the midpoint of two integers or two ISO dates as a SQL literal, rounded down."""
    if low.lstrip("-").isdigit():
        return str((int(low) + int(high)) // 2)
    start_date = date.fromisoformat(low)
    end_date = date.fromisoformat(high)
    return f"CAST('{start_date + (end_date - start_date) / 2}' AS DATE)"


def _fetch_first_row(stmt, query: str) -> list[str | None]:
    result_set = stmt.executeQuery(query)
    result_set.next()
    return [
        result_set.getString(i + 1)
        for i in range(result_set.getMetaData().getColumnCount())
    ]


def _fetch_column_values(result_set, column: str) -> set[str]:
    values = set()
    while result_set.next():
        values.add(result_set.getString(column))
    return values
