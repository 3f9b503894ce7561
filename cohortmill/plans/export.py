"""Export stage: write the seven star schema tables and their denormalised flat view as CSV."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_min,
    col,
    collect_set,
    count_if,
    size,
    when,
)

from cohortmill import schema
from cohortmill.operators.joins import (
    HotKeyProfile,
    LookupSpec,
    lookup,
    lookup_all,
    bucketed_lookup,
)
from cohortmill.operators.rows import select_aliased, sort_rows, union_all
from cohortmill.operators.sizing import is_broadcast_size
from cohortmill.schema import PERSON_KEY, PRIMARY_KEYS, STAR_TYPES
from cohortmill.session import run_concurrently
from cohortmill.sources.csv_tables import (
    read_typed_csv,
    read_raw_csv,
    write_csv,
    write_csv_file,
)
from cohortmill.sources.jdbc import Database, quote_identifier
from cohortmill.sources.scratch import materialize
from cohortmill.sources.store import Load, Snapshot
from cohortmill.sources.tables import Star

FLAT = "dwh_flat"

# Maps the flat view's columns (after the fact id and year) to their source columns in each dimension.
FLAT_SOURCES = {
    schema.STUDENTS: {name: name for name in (*PERSON_KEY, "nationalite")},
    schema.SCHOOLS: {"nom_ecole": "nom_ecole"},
    schema.INTERNSHIPS: {
        "stage_pays": "pays",
        "stage_entreprise": "entreprise",
        "stage_debut": "date_debut",
        "stage_fin": "date_fin",
    },
    schema.PROJECTS: {name: name for name in ("nom_projet", "description", "publier")},
    schema.SUBJECT_LISTS: {"matieres": "nom_matiere"},
}
FLAT_TYPES = {
    "id_template": "bigint",
    "annee": "int",
    **{
        name: STAR_TYPES[table][dim_col]
        for table, sources in FLAT_SOURCES.items()
        for name, dim_col in sources.items()
    },
}
EXPORT_TYPES = {**STAR_TYPES, FLAT: FLAT_TYPES}

# Each join shuffles the columns added before it, so only the small schools table follows the long project descriptions.
_JOIN_ORDER = (
    schema.INTERNSHIPS,
    schema.STUDENTS,
    schema.SUBJECT_LISTS,
    schema.PROJECTS,
    schema.SCHOOLS,
)

# The fact id is a tiebreaker that lets the sort split a skewed student key across tasks.
_FLAT_ORDER = ("matched_student", "annee", "id_template")


def _denormalize_facts(
    star: Star, extra_student_cols: Mapping[str, str], keep_keys: bool = False
) -> DataFrame:
    def build_lookup_spec(table: str, source: Star = star) -> LookupSpec:
        key = PRIMARY_KEYS[table]
        column_map = {
            key: key,
            **FLAT_SOURCES[table],
            **(extra_student_cols if table == schema.STUDENTS else {}),
        }
        return LookupSpec(select_aliased(source.read(table), column_map), [key])

    def join_dimensions(df: DataFrame, tables: Sequence[str]) -> DataFrame:
        profile = HotKeyProfile(star.facts, [[PRIMARY_KEYS[table]] for table in tables])
        for table in tables:
            df = lookup_all(df, build_lookup_spec(table), profile=profile)
            # The salt references every column, so Spark cannot prune join keys that are no longer needed.
            df = df if keep_keys else df.drop(PRIMARY_KEYS[table])
        return df

    if not star.in_buckets or is_broadcast_size(star.students):
        return join_dimensions(star.facts, _JOIN_ORDER)
    # Students must be joined first, while the facts are still bucketed.
    students = build_lookup_spec(schema.STUDENTS, star.in_buckets).table
    with_students = bucketed_lookup(
        star.in_buckets.facts, students, "id_etudiant", star.facts
    )
    return join_dimensions(
        with_students, [table for table in _JOIN_ORDER if table != schema.STUDENTS]
    )


def flat_view(star: Star, keep: Sequence[str] = ()) -> DataFrame:
    """Return one denormalised row per fact, with the ``keep`` columns first. Null and orphaned foreign keys yield nulls."""
    return _denormalize_facts(star, {}).select(*keep, *FLAT_TYPES)


def sorted_flat_view(star: Star) -> DataFrame:
    """Return the flat view sorted by matched student id (unmatched last), then by year."""
    denormalized = _denormalize_facts(star, {"matched_student": "id_etudiant"})
    return sort_rows(denormalized, _FLAT_ORDER).select(*FLAT_TYPES)


def detailed_view(star: Star) -> DataFrame:
    """Return each fact with all its keys, the flat view columns and the student's employment."""
    with_employment = lookup(star.students, star.employments, ["id_employe"])
    enriched_star = Star(
        lambda table: with_employment if table == schema.STUDENTS else star.read(table)
    )
    employment_cols = {name: name for name in STAR_TYPES[schema.EMPLOYMENTS]}
    denormalized = _denormalize_facts(enriched_star, employment_cols, keep_keys=True)
    return denormalized.select(
        *{**STAR_TYPES[schema.FACTS], **FLAT_TYPES, **employment_cols}
    )


def flat_view_with_employment(star: Star) -> DataFrame:
    """Return the flat view plus the student's ``date_embauche``, ``entreprise`` and ``pays``."""
    return detailed_view(star).select(
        *FLAT_TYPES, "date_embauche", "entreprise", "pays"
    )


def write_exports(
    tables: Mapping[str, DataFrame],
    load: Load,
    separator: str = ",",
    single_files: bool = False,
) -> None:
    """Write the tables concurrently, each as a CSV directory or, with ``single_files``, as ``<table>.csv``.

    Each output's record count is stored under its name in the load's ``row_counts`` note.
    """
    writer, suffix = (write_csv_file, ".csv") if single_files else (write_csv, "")
    load.drop(*tables, *(f"{name}.csv" for name in tables))
    outputs = {name + suffix: df for name, df in tables.items()}
    write_tasks = {
        name: partial(writer, df, load.claim(name), separator)
        for name, df in outputs.items()
    }
    load.notes |= {
        "separator": separator,
        "row_counts": run_concurrently(load.spark, write_tasks),
    }


def export_star(
    star: Star, load: Load, separator: str = ",", single_files: bool = False
) -> None:
    """Overwrite all eight exports. With ``single_files``, the seven tables are sorted by primary key."""
    _write_star_exports(
        star.tables(), sorted_flat_view(star), load, separator, single_files
    )


def _write_star_exports(
    tables: Mapping[str, DataFrame],
    flat_df: DataFrame,
    load: Load,
    separator: str,
    single_files: bool,
) -> None:
    if single_files:
        tables = {name: df.orderBy(PRIMARY_KEYS[name]) for name, df in tables.items()}
    write_exports({**tables, FLAT: flat_df}, load, separator, single_files)


def read_export(snapshot: Snapshot, name: str) -> DataFrame:
    """Read an export's CSV files with its schema applied."""
    return read_typed_csv(
        snapshot.spark,
        snapshot.path(name),
        EXPORT_TYPES[name],
        snapshot.notes["separator"],
    )


def compute_export_stats(snapshot: Snapshot) -> DataFrame:
    """Compute ``header``, ``row_count`` and ``empty_fields`` for each ``export_name`` from the written files."""
    separator = snapshot.notes["separator"]

    def read_raw_rows(name: str) -> DataFrame:
        columns = list(EXPORT_TYPES[name])
        # Every export's first column is a numeric id, so only a header row can start with that column's name.
        return read_raw_csv(
            snapshot.spark, snapshot.path(name), columns, separator
        ).selectExpr(
            f"'{name}' AS export_name",
            f"{columns[0]} <=> '{columns[0]}' AS is_header",
            "array(*) AS fields",
        )

    is_header = col("is_header")
    return (
        union_all(map(read_raw_rows, EXPORT_TYPES))
        .groupBy("export_name")
        .agg(
            array_min(
                collect_set(when(is_header, array_join("fields", separator)))
            ).alias("header"),
            count_if(~is_header).alias("row_count"),
            F.sum(size("fields") - size(array_compact("fields"))).alias("empty_fields"),
        )
    )


def flat_view_query(database: Database) -> str:
    """Build the flat view SQL for a star schema in a database, including the matched student id as a sort key."""
    columns = [f'f.{quote_identifier("id_template")}', f'f.{quote_identifier("annee")}']
    columns += [
        f"{table}.{quote_identifier(dim_col)} AS {quote_identifier(name)}"
        for table in FLAT_SOURCES
        for name, dim_col in FLAT_SOURCES[table].items()
    ]
    columns.append(
        f'{schema.STUDENTS}.{quote_identifier("id_etudiant")} AS {quote_identifier("matched_student")}'
    )
    join_keys = {table: quote_identifier(PRIMARY_KEYS[table]) for table in FLAT_SOURCES}
    joins = [
        f"LEFT JOIN {database.table(table)} {table} ON {table}.{key} = f.{key}"
        for table, key in join_keys.items()
    ]
    return f"SELECT {', '.join(columns)} FROM {database.table(schema.FACTS)} f {' '.join(joins)}"


def export_database(
    database: Database, load: Load, separator: str = ",", single_files: bool = False
) -> DataFrame:
    """Overwrite all eight exports from a star schema in a database. Return the unsorted flat view read from it.

    The view is materialised before sorting because a sort scans its input twice.
    """
    tables = {table: database.read(table, key) for table, key in PRIMARY_KEYS.items()}
    flat_df = materialize(
        database.read(schema.FACTS, "id_template", flat_view_query(database))
    )
    _write_star_exports(
        tables,
        sort_rows(flat_df, _FLAT_ORDER).select(*FLAT_TYPES),
        load,
        separator,
        single_files,
    )
    return flat_df.select(*FLAT_TYPES)
