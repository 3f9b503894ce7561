"""Readers for the Parquet input tables and the star schema."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, shiftright

from cohortmill import schema
from cohortmill.operators.sizing import repartition_if_needed
from cohortmill.sources.layouts import Layout
from cohortmill.sources.store import Snapshot

_DECLARED_TYPES = {
    **schema.STAR_TYPES,
    "ods_etudiants": schema.RECORD_TYPES,
    "workbooks": {"file_id": "bigint", "file_name": "string", "content": "binary"},
    "csv_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "match_labels": {
        "pair_id": "bigint",
        "row_id_a": "bigint",
        "row_id_b": "bigint",
        "same_person": "boolean",
    },
}


class Star:
    """The seven tables of the star schema, each opened lazily through ``read``.

    If facts and students are bucketed identically by ``id_etudiant``, ``in_buckets`` reads them as bucketed tables.
    """

    def __init__(
        self, read: Callable[[str], DataFrame], bucketed_star: "Star | None" = None
    ):
        self.read, self.in_buckets = read, bucketed_star

    def tables(self, names: Sequence[str] = schema.STAR_TABLES) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by table name."""
        return {name: self.read(name) for name in names}

    def student_facts(self, *columns: str) -> DataFrame:
        """Select ``id_etudiant`` and ``columns`` from the fact rows with a non-null student ID."""
        return self.facts.filter(isnotnull("id_etudiant")).select(
            "id_etudiant", *columns
        )

    employments = property(lambda self: self.read(schema.EMPLOYMENTS))
    students = property(lambda self: self.read(schema.STUDENTS))
    schools = property(lambda self: self.read(schema.SCHOOLS))
    subject_lists = property(lambda self: self.read(schema.SUBJECT_LISTS))
    projects = property(lambda self: self.read(schema.PROJECTS))
    internships = property(lambda self: self.read(schema.INTERNSHIPS))
    facts = property(lambda self: self.read(schema.FACTS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using the declared schema, if any, to avoid a schema inference job."""
    reader = (
        spark.read.schema(schema.to_ddl(_DECLARED_TYPES[name]))
        if name in _DECLARED_TYPES
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually entered rows. Adjacent rows are colocated because they usually merge with each other."""
    return repartition_if_needed(
        read_table(spark, data_dir, "sheet_rows"), shiftright("row_id", 8)
    )


def read_delivered_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the archive table of delivered files, either ``workbooks`` or ``csv_files``."""
    return repartition_if_needed(read_table(spark, data_dir, name), "file_id")


def staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed staging table."""
    return read_table(spark, data_dir, "ods_etudiants")


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema written by an earlier load."""
    return Star(lambda name: read_table(spark, data_dir, name))


def open_star(snapshot: Snapshot) -> Star:
    """Open a snapshot's star schema, with bucketed reads if facts and students are still bucketed identically."""
    spark = snapshot.spark
    join_tables = (schema.FACTS, schema.STUDENTS)
    single_folder_tables = [
        table for table in join_tables if len(snapshot.folders.get(table, ())) == 1
    ]
    layouts = {
        table: Layout.of(spark, snapshot.path(table)) for table in single_folder_tables
    }
    bucket_counts = [
        layout.buckets
        for layout in layouts.values()
        if layout.bucket_by == "id_etudiant"
    ]
    if len(bucket_counts) < 2 or bucket_counts[0] != bucket_counts[1]:
        return Star(snapshot.read)

    def read_bucketed_table(table: str) -> DataFrame:
        return layouts[table].read_buckets(
            spark, snapshot.schemas[table], snapshot.path(table)
        )

    return Star(snapshot.read, Star(cache(read_bucketed_table)))
