"""Queries that build, validate and maintain the star schema."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortmill import schema
from cohortmill.operators import constraints
from cohortmill.operators.joins import lookup_distinct
from cohortmill.operators.numbering import add_surrogate_keys_for_write
from cohortmill.operators.profiling import row_counts_to_df, row_counts, create_small_df
from cohortmill.operators.rows import union_all
from cohortmill.plans import (
    dimensions,
    export,
    fact_index,
    rebuilding,
    reconciliation,
    retention,
    warehouse,
    warehouse_updates,
)
from cohortmill.plans.dimensions import number_from_one
from cohortmill.plans.staging import STAGING
from cohortmill.schema import PERSON_KEY
from cohortmill.sources import counts
from cohortmill.sources.scratch import create_scratch_store
from cohortmill.sources.tables import Star, open_star, staging_rows, read_stored_star

_EMPLOYMENT_COLUMNS = ("date_embauche", "entreprise", "pays")
_STUDENT_COLUMNS = (*PERSON_KEY, "nationalite", *_EMPLOYMENT_COLUMNS)


def dim_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employment dimension from staging."""
    return number_from_one(
        schema.EMPLOYMENTS, dimensions.employments(staging_rows(spark, data_dir))
    )


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student dimension, including each member's linked employment."""
    students_df = dimensions.students(
        staging_rows(spark, data_dir), dim_employment(spark, data_dir)
    )
    attributes_df = students_df.withColumnRenamed("pays_entreprise", "pays").select(
        *PERSON_KEY, "nationalite", "id_employe", *_EMPLOYMENT_COLUMNS
    )
    return number_from_one(schema.STUDENTS, attributes_df)


def dim_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the school dimension from staging."""
    return number_from_one(
        schema.SCHOOLS, dimensions.schools(staging_rows(spark, data_dir))
    )


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project dimension, including the "no project" member."""
    return number_from_one(
        schema.PROJECTS, dimensions.projects(staging_rows(spark, data_dir))
    )


def dim_internship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the internship dimension, excluding rows where only the company is populated."""
    return number_from_one(
        schema.INTERNSHIPS, dimensions.internships(staging_rows(spark, data_dir))
    )


def dim_subject_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sorted subject list per student member and year, including the student's columns."""
    staging_df = staging_rows(spark, data_dir)
    students_df = number_from_one(
        schema.STUDENTS, dimensions.student_values(staging_df).toDF(*_STUDENT_COLUMNS)
    )
    return number_from_one(
        schema.SUBJECT_LISTS, dimensions.subject_lists(staging_df, students_df)
    )


def fact_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and return it denormalized with its dimension attributes."""
    tables, facts_df = dimensions.derive_star(staging_rows(spark, data_dir))
    with create_scratch_store(spark, "dwh").load() as load:
        tables[schema.FACTS] = load.replace(
            schema.FACTS, add_surrogate_keys_for_write(facts_df, "id_template")
        )
    lookup_columns = (
        name for table in dimensions.FACT_LOOKUPS for name in export.FLAT_SOURCES[table]
    )
    return export.flat_view_with_employment(Star(tables.get)).select(
        "id_template", "annee", *_STUDENT_COLUMNS, "matieres", *lookup_columns
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and validate the seven warehouse tables, and return the number of rows written to each."""
    with create_scratch_store(spark, "dwh", output).load() as load:
        warehouse.build(staging_rows(spark, data_dir), load)
    return row_counts_to_df(spark, counts.count_table_rows(load, schema.STAR_TABLES))


def rebuild_and_free_old_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads, failing the second, and report visible and on-disk row counts after each successful one."""
    rebuilder = rebuilding.Rebuilder(create_scratch_store(spark, "dwh"))
    df = staging_rows(spark, data_dir)
    results = []
    loads = [
        (df.filter(col("annee") < _get_latest_year(df)),),
        (df, warehouse.stop_after_dimensions),
        (df,),
    ]
    for load_no, rebuild_args in enumerate(loads, 1):
        with suppress(warehouse.SimulatedFailure):
            table_counts = rebuilder.rebuild(*rebuild_args)
            for name, disk_count in rebuilding.rows_on_disk(rebuilder.store).items():
                results.append(
                    (
                        load_no,
                        "staging" if name == STAGING else name,
                        table_counts[name],
                        disk_count,
                    )
                )
    column_types = {
        "load_no": "int",
        "table_name": "string",
        "row_count": "bigint",
        "rows_on_disk": "bigint",
    }
    return create_small_df(spark, results, column_types)


def fetch_facts_by_year_and_student(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Query a bucketed copy of the fact table for the latest year's facts and for all facts of current students."""
    with create_scratch_store(spark, "dwh", output).load() as load:
        fact_index.write_bucketed_copy(read_stored_star(spark, data_dir), load)
    star = open_star(load)
    staging_df = staging_rows(spark, data_dir)
    results = {
        "year": fact_index.get_facts_for_year(
            star, _get_latest_year(read_stored_star(spark, data_dir).facts)
        ),
        "student": fact_index.get_facts_for_persons(
            star, staging_df.filter(col("annee") == _get_latest_year(staging_df))
        ),
    }
    return union_all(
        facts_df.select(lit(request).alias("request"), "*")
        for request, facts_df in results.items()
    )


def _get_latest_year(df: DataFrame) -> int | None:
    return df.agg(F.max("annee")).first()[0]


def purge_former_students(
    spark: SparkSession, data_dir: str, output: str | None = None, keep_from: int = 2019
) -> DataFrame:
    """Purge students who left before ``keep_from`` from staging and warehouse copies, and return the deleted rows."""
    with create_scratch_store(spark, "dwh", output).load() as load:
        return retention.purge(
            staging_rows(spark, data_dir),
            read_stored_star(spark, data_dir),
            load,
            keep_from,
        )


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's foreign keys in the stored dimensions."""
    return warehouse.resolve_foreign_keys(
        staging_rows(spark, data_dir), read_stored_star(spark, data_dir)
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared key constraint and the intended grain."""
    return constraints.check_keys(
        read_stored_star(spark, data_dir).tables(),
        warehouse.DECLARED_KEYS + warehouse.INTENDED_GRAIN,
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys in the stored warehouse."""
    tables = read_stored_star(spark, data_dir).tables()
    return constraints.check_foreign_keys(tables, tables, warehouse.FOREIGN_KEYS)


def add_new_schools(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new schools into a copy of the school dimension and return each school's id before and after."""
    store = create_scratch_store(spark, "dwh", output)
    existing_df = read_stored_star(spark, data_dir).schools
    with store.load() as load:
        load.replace(schema.SCHOOLS, existing_df)
    with store.load() as load:
        warehouse_updates.add_new_schools(staging_rows(spark, data_dir), load)
    before_df = existing_df.select("id_ecole", col("id_ecole").alias("stored_id"))
    return lookup_distinct(load.read(schema.SCHOOLS), before_df, ["id_ecole"]).select(
        "nom_ecole", "stored_id", "id_ecole"
    )


def append_new_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new study years to a warehouse copy and return each table's existing, added and total row counts."""
    store = create_scratch_store(spark, "dwh", output)
    with store.load() as load:
        existing_tables = load.replace_all(read_stored_star(spark, data_dir).tables())
    with store.load() as load:
        warehouse_updates.append_new_years(staging_rows(spark, data_dir), load)
    before_df = row_counts(existing_tables).withColumnRenamed(
        "row_count", "stored_rows"
    )
    counts_df = before_df.join(row_counts(Star(load.read).tables()), "table_name")
    return counts_df.selectExpr(
        "table_name",
        "stored_rows",
        "row_count - stored_rows AS added_rows",
        "row_count AS total_rows",
    )


def restate_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate a copy of the warehouse from staging and report each fact as kept, deleted or inserted."""
    store = create_scratch_store(spark, "dwh", output)
    with store.load() as load:
        load.replace_all(read_stored_star(spark, data_dir).tables())
    with store.load() as load:
        return warehouse_updates.restate(staging_rows(spark, data_dir), load)


def merge_duplicate_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the student dimension to one member per person and return the remaining facts."""
    with create_scratch_store(spark, "dwh", output).load() as load:
        return warehouse_updates.merge_duplicate_students(
            read_stored_star(spark, data_dir), load
        )


def prune_unused_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prune a copy of the dimensions and return the removed members, which no fact references even indirectly."""
    with create_scratch_store(spark, "dwh", output).load() as load:
        return warehouse_updates.prune_unused_members(
            read_stored_star(spark, data_dir), load
        )


def reconcile_staging_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each person-year as added, removed, changed or unchanged since the last warehouse load."""
    return reconciliation.reconcile(
        staging_rows(spark, data_dir), read_stored_star(spark, data_dir)
    )
