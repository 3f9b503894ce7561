"""Modelling stage: rebuild the star schema from staging and validate it before publishing."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill import schema
from cohortmill.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    KeyRule,
    check_keys,
    dangling_ids,
)
from cohortmill.operators.joins import LookupSpec, lookup_all
from cohortmill.operators.numbering import add_surrogate_keys_for_write
from cohortmill.plans import dimensions, fact_index
from cohortmill.schema import NAME_COLUMNS, PERSON_KEY, PERSON_YEAR_KEY, PRIMARY_KEYS
from cohortmill.session import run_concurrently
from cohortmill.sources import counts
from cohortmill.sources.layouts import PLAIN_LAYOUT
from cohortmill.sources.scratch import temporary_steps
from cohortmill.sources.store import Load
from cohortmill.sources.tables import Star

DECLARED_KEYS = (
    *(
        KeyRule(table, "primary_key", unique=[key], not_null=[key])
        for table, key in PRIMARY_KEYS.items()
    ),
    KeyRule(
        schema.SCHOOLS,
        "unique_name",
        unique=["nom_ecole"],
        exempt_if_null=["nom_ecole"],
    ),
    KeyRule(schema.FACTS, "year_filled", not_null=["annee"]),
)

# The intended grain is not guaranteed, because one person may have several student dimension members.
INTENDED_GRAIN = (
    KeyRule(
        schema.STUDENTS,
        "one_per_person",
        unique=PERSON_KEY,
        exempt_if_null=NAME_COLUMNS,
    ),
    KeyRule(
        schema.FACTS,
        "one_per_student_year",
        unique=["id_etudiant", "annee"],
        exempt_if_null=["id_etudiant"],
    ),
)

FOREIGN_KEYS = tuple(
    ForeignKey(child, PRIMARY_KEYS[parent], parent)
    for child, parents in schema.PARENT_TABLES.items()
    for parent in parents
)

# Called with "dimensions" and then "facts" as each write completes.
ProgressCallback = Callable[[str], None]


class SimulatedFailure(Exception):
    """Raised deliberately during a run to test restart behaviour."""


def stop_after_dimensions(step: str) -> None:
    """Simulate a failure before the facts are written, when used as a ``ProgressCallback``."""
    raise SimulatedFailure(step)


def build(
    staging: DataFrame,
    load: Load,
    on_written: ProgressCallback = lambda step: None,
    reproducible_ids: bool = False,
    buckets: int | None = None,
) -> Star:
    """Overwrite all seven tables with a star schema derived from ``staging``, which should be a stored table.

    A single job per table assigns surrogate keys, counts the rows and writes them; ``counts.count_table_rows``
    reuses that count. Facts and students use the ``fact_index`` layout with the given number of ``buckets``.
    """
    layouts = fact_index.plan_layouts(staging, buckets)
    hot_key_profile = dimensions.build_hot_key_profile(staging)

    def write_table(table: str, df: DataFrame) -> DataFrame:
        layout = layouts.get(table, PLAIN_LAYOUT)
        id_order = dimensions.id_order(table, df, reproducible_ids)
        # If no id order is required, use the file sort order so key assignment and the write share one shuffle.
        use_layout_order = table == schema.FACTS and not id_order
        keyed_df = add_surrogate_keys_for_write(
            df,
            PRIMARY_KEYS[table],
            layout.order(df.columns) if use_layout_order else id_order,
        )
        output_df = keyed_df.select(*schema.STAR_TYPES[table])
        matches_layout = use_layout_order or layout == PLAIN_LAYOUT
        counts.replace_table(
            load,
            table,
            output_df if matches_layout else layout.arrange(output_df),
            layout,
        )
        return keyed_df if table == schema.SUBJECT_LISTS else load.read(table)

    with temporary_steps(load.spark):
        _, facts = dimensions.derive_star(staging, write_table, hot_key_profile)
        on_written("dimensions")
        write_table(schema.FACTS, facts)
    on_written("facts")

    star = Star(load.read)
    enforce_constraints(star.tables())
    return star


def enforce_constraints(tables: Mapping[str, DataFrame]) -> None:
    """Raise if the star schema violates a declared key or foreign key constraint."""
    checks = {
        "keys": lambda: enforce_keys(tables),
        "references": lambda: enforce_references(tables, tables),
    }
    run_concurrently(tables[schema.FACTS].sparkSession, checks)


def enforce_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise if a primary key, unique school name or non-null year constraint is violated."""
    violations = check_keys(tables, DECLARED_KEYS).filter("bad_rows > 0").collect()
    if violations:
        raise ConstraintViolation(
            "; ".join(
                f"{row.table_name} breaks {row.rule} in {row.bad_rows} rows"
                for row in violations
            )
        )


def enforce_references(
    child_tables: Mapping[str, DataFrame], parent_tables: Mapping[str, DataFrame]
) -> None:
    """Raise if a foreign key in ``child_tables`` has no matching row in ``parent_tables``."""
    violations = (
        dangling_ids(child_tables, parent_tables, FOREIGN_KEYS)
        .groupBy("child_table", "fk_column")
        .count()
        .collect()
    )
    if violations:
        raise ConstraintViolation(
            "; ".join(
                f"{table}.{column} dangles with {count} ids"
                for table, column, count in violations
            )
        )


def resolve_foreign_keys(staging: DataFrame, star: Star) -> DataFrame:
    """Return each staging row's person-year key with the lowest matching id from each of five stored dimensions."""
    lookup_specs = [
        dimensions.dimension_lookup_spec(
            table, deduplicate_members(table, star.read(table))
        )
        for table in dimensions.SOURCE_COLUMNS
    ]
    student_lookup = star.students.groupBy(*PERSON_KEY).agg(
        F.min("id_etudiant").alias("id_etudiant"), F.count("*").alias("student_matches")
    )
    lookup_values = dimensions.select_lookup_values(staging, dimensions.SOURCE_COLUMNS)
    resolved = lookup_all(
        lookup_values,
        *lookup_specs,
        LookupSpec(student_lookup, NAME_COLUMNS, ["date_naissance"]),
    )
    foreign_keys = resolved.select(
        *PERSON_YEAR_KEY,
        "id_employe",
        "id_etudiant",
        "student_matches",
        "id_ecole",
        "id_projet",
        "id_stage",
    )
    return foreign_keys.fillna({"student_matches": 0})


def deduplicate_members(table: str, members: DataFrame) -> DataFrame:
    """Deduplicate dimension members by their attributes, keeping the lowest id, to prevent join fan-out."""
    key, *attribute_columns = schema.STAR_TYPES[table]
    return members.groupBy(*attribute_columns).agg(F.min(key).alias(key))
