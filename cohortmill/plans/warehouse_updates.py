"""Incremental warehouse updates that avoid a full rebuild. Existing surrogate keys never change."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cohortmill import schema
from cohortmill.operators.joins import (
    HotKeyProfile,
    LookupSpec,
    lookup,
    lookup_all,
    lookup_distinct,
    with_group_aggregates,
)
from cohortmill.operators.numbering import find_new_members
from cohortmill.operators.rows import distinct_rows, filter_not_null, union_all
from cohortmill.plans import dimensions, export, warehouse
from cohortmill.schema import NAME_COLUMNS, PERSON_KEY, PRIMARY_KEYS
from cohortmill.session import run_concurrently
from cohortmill.sources.scratch import materialize
from cohortmill.sources.store import Load
from cohortmill.sources.tables import Star

# Columns used to compare facts. Identical subject lists have different ids, so their text is compared instead.
_FACT_CONTENT_COLUMNS = (
    "annee",
    "id_etudiant",
    "id_ecole",
    "id_projet",
    "id_stage",
    "nom_matiere",
)

# Unique key of a derived fact. Each derived subject list belongs to a single student and year.
_DERIVED_KEY = ("id_matiere", "id_ecole", "id_projet", "id_stage")


class _StarAppender:
    """Tracks and writes the rows a load adds to the star schema. Members that already exist reuse their stored ids."""

    def __init__(self, load: Load):
        self.load = load
        self.stored = Star(load.read).tables()
        self.highest = _get_high_water_marks(self.stored)
        self.new: dict[str, DataFrame] = {}

    def identify(self, table: str, members: DataFrame) -> DataFrame:
        """Return the members with existing or newly assigned surrogate keys, and record the new rows."""
        key = PRIMARY_KEYS[table]
        assign_ids = partial(dimensions.number_after, self.highest.get(key) or 0, table)
        if table in (schema.SUBJECT_LISTS, schema.FACTS):
            self.new[table] = assign_ids(members)
            return self.new[table]
        # Struct comparison is null-safe, so a single struct key lets the aggregation and join share one shuffle.
        member_struct = struct(*members.columns).alias("member")
        existing_ids = (
            self.stored[table]
            .select(member_struct, key)
            .groupBy("member")
            .agg(F.min(key).alias(key))
        )
        joined = lookup_distinct(
            members.select(member_struct).distinct(), existing_ids, ["member"]
        )
        resolved = materialize(joined.select("member.*", key))
        self.new[table] = assign_ids(resolved.filter(isnull(key)).drop(key))
        return self.new[table].unionByName(resolved.filter(isnotnull(key)))

    def write(
        self,
        on_written: warehouse.ProgressCallback,
        write_facts: Callable[[DataFrame], object],
    ) -> dict[str, DataFrame]:
        """Append new dimension members, write new facts and validate foreign keys. Return each table's new rows."""
        new_rows = {
            table: dimensions.to_storage_schema(table, df)
            for table, df in self.new.items()
        }
        append_tasks = {
            table: partial(self.load.append, table, new_rows[table])
            for table in schema.DIMENSIONS
        }
        new_rows |= run_concurrently(self.load.spark, append_tasks)
        on_written("dimensions")
        write_facts(new_rows[schema.FACTS])
        on_written("facts")
        warehouse.enforce_references(new_rows, Star(self.load.read).tables())
        return new_rows


def add_new_schools(staging: DataFrame, load: Load) -> DataFrame:
    """Append and return the schools that are not yet in the school dimension."""
    new_schools = find_new_members(
        load.read(schema.SCHOOLS), dimensions.schools(staging), "id_ecole"
    )
    return load.append(schema.SCHOOLS, new_schools)


def append_new_years(
    staging: DataFrame,
    load: Load,
    on_written: warehouse.ProgressCallback = lambda step: None,
) -> dict[str, DataFrame]:
    """Append the study years after the latest stored one, reusing existing members. Return each table's new rows.

    The load is atomic and idempotent: an interrupted run adds nothing, and a repeated run finds no new years.
    """
    appender = _StarAppender(load)
    latest_year = appender.highest.get("annee")
    new_rows = staging.filter(
        isnotnull("annee") if latest_year is None else col("annee") > latest_year
    )
    appender.identify(
        schema.FACTS, dimensions.derive_star(new_rows, appender.identify)[1]
    )
    return appender.write(on_written, partial(load.append, schema.FACTS))


def restate(
    staging: DataFrame,
    load: Load,
    on_written: warehouse.ProgressCallback = lambda step: None,
) -> DataFrame:
    """Restate the facts of every person-year in ``staging`` from its current rows, reusing existing members.

    Other person-years and unchanged facts are preserved, so the operation is idempotent.
    Return the denormalized view of the old and new facts, each with its ``action`` (``kept``, ``deleted`` or
    ``inserted``) and its ``stored_id``, which is null for inserted facts.
    """
    appender = _StarAppender(load)
    members, source_facts = dimensions.derive_star(
        staging, appender.identify, dimensions.build_hot_key_profile(staging)
    )
    stored_star = Star(appender.stored.get)
    subject_lists = members[schema.SUBJECT_LISTS]
    subject_texts = subject_lists.select("id_matiere", "nom_matiere")
    derived = materialize(source_facts)
    fact_matches = _match_stored_facts(
        _get_facts_to_restate(stored_star, subject_lists), derived, subject_texts
    )
    deletions = fact_matches.filter("id_matiere IS NULL").select(
        "id_template", lit("deleted").alias("action")
    )
    facts_with_action = materialize(
        lookup_distinct(stored_star.facts, deletions, ["id_template"]).fillna(
            {"action": "kept"}
        )
    )
    matched_keys = distinct_rows(
        fact_matches.filter("id_matiere IS NOT NULL"), _DERIVED_KEY
    )
    inserted_facts = appender.identify(
        schema.FACTS,
        lookup_distinct(derived, matched_keys, null_safe=_DERIVED_KEY, how="anti"),
    )
    appender.new[schema.SUBJECT_LISTS] = subject_texts.join(
        distinct_rows(inserted_facts, ["id_matiere"]), "id_matiere", "semi"
    )

    unchanged_facts = dimensions.to_storage_schema(
        schema.FACTS, facts_with_action.filter("action = 'kept'")
    )
    appender.write(
        on_written,
        lambda new_facts: load.replace(schema.FACTS, unchanged_facts.union(new_facts)),
    )
    facts = facts_with_action.unionByName(
        inserted_facts.withColumn("action", lit("inserted"))
    )
    denormalized = export.flat_view(
        Star(lambda table: facts if table == schema.FACTS else load.read(table)),
        keep=["action"],
    )
    stored_id = when(col("action") != "inserted", col("id_template"))
    return denormalized.withColumn("id_template", stored_id).withColumnRenamed(
        "id_template", "stored_id"
    )


def _get_facts_to_restate(star: Star, person_years: DataFrame) -> DataFrame:
    """Return the id and content columns of the stored facts for the given person-years.

    The join on names runs against the student dimension rather than the larger fact table.
    """
    years_by_person = person_years.groupBy(*PERSON_KEY).agg(
        collect_set("annee").alias("years")
    )
    students = lookup(
        star.students.select("id_etudiant", *PERSON_KEY),
        years_by_person,
        NAME_COLUMNS,
        ["date_naissance"],
        how="inner",
    )
    hot_key_profile = HotKeyProfile(star.facts, [["id_etudiant"], ["id_matiere"]])
    student_lookup = LookupSpec(
        students.select("id_etudiant", "years"), ["id_etudiant"], how="inner"
    )
    facts = (
        lookup_all(star.facts, student_lookup, profile=hot_key_profile)
        .filter("array_contains(years, annee)")
        .drop("years")
    )
    facts_with_subjects = lookup_all(
        facts, LookupSpec(star.subject_lists, ["id_matiere"]), profile=hot_key_profile
    )
    return materialize(
        facts_with_subjects.select("id_template", *_FACT_CONTENT_COLUMNS)
    )


def _match_stored_facts(
    stored: DataFrame, derived: DataFrame, subject_texts: DataFrame
) -> DataFrame:
    """Return each stored fact's id with the matching derived fact's key. ``id_matiere`` is null if unmatched."""
    joined = lookup(
        stored,
        lookup(derived, subject_texts, ["id_matiere"]),
        null_safe=_FACT_CONTENT_COLUMNS,
    )
    return materialize(joined.select("id_template", *_DERIVED_KEY))


def _get_high_water_marks(tables: dict[str, DataFrame]) -> dict[str, int | None]:
    """Return the latest year and the maximum stored or referenced id for each key column.

    Orphaned foreign keys are included so that a new member never reuses an id they still reference.
    """
    tracked_columns = {"annee", *PRIMARY_KEYS.values()}
    unpivoted = union_all(
        df.unpivot([], [c for c in df.columns if c in tracked_columns], "name", "id")
        for df in tables.values()
    )
    return dict(unpivoted.groupBy("name").agg(F.max("id")).collect())


def merge_duplicate_students(star: Star, load: Load) -> DataFrame:
    """Deduplicate students, keeping each person's lowest id, and merge the resulting duplicate facts.

    Overwrite both tables and return the remaining facts, each with its source row count in ``merged_facts``.
    """
    students = star.students
    named_students = filter_not_null(students, NAME_COLUMNS).select(
        "id_etudiant", *PERSON_KEY
    )
    with_survivor_id = with_group_aggregates(
        named_students, PERSON_KEY, F.min("id_etudiant").alias("survivor")
    )
    duplicate_id_map = materialize(
        with_survivor_id.filter("survivor != id_etudiant").select(
            "id_etudiant", "survivor"
        )
    )

    remapped_facts = lookup(star.facts, duplicate_id_map, ["id_etudiant"]).withColumns(
        {
            "id_etudiant": coalesce("survivor", "id_etudiant"),
            "apart": when(isnull("id_etudiant"), col("id_template")),
        }
    )
    deduplicated_facts = remapped_facts.groupBy(
        "annee", "id_etudiant", "id_ecole", "id_stage", "id_projet", "apart"
    ).agg(
        F.min("id_template").alias("id_template"),
        min_by("id_matiere", "id_template").alias("id_matiere"),
        count("*").alias("merged_facts"),
    )
    facts = materialize(
        deduplicated_facts.select(*schema.STAR_TYPES[schema.FACTS], "merged_facts")
    )
    deduplicated_students = lookup_distinct(
        students, duplicate_id_map, ["id_etudiant"], how="anti"
    )
    load.replace_all(
        {
            schema.STUDENTS: deduplicated_students,
            schema.FACTS: facts.drop("merged_facts"),
        }
    )
    return facts


def prune_unused_members(star: Star, load: Load) -> DataFrame:
    """Delete dimension members that no fact references, directly or through another dimension.

    Return the ``table_name`` and ``member_id`` of each deleted member.
    """
    original_tables = star.tables()

    def prune_dimension(table: str, child_df: DataFrame) -> None:
        key = PRIMARY_KEYS[table]
        referenced_df = load.replace(
            table,
            original_tables[table].join(child_df.select(key).distinct(), key, "semi"),
        )
        for parent in schema.PARENT_TABLES.get(table, ()):
            prune_dimension(parent, referenced_df)

    def get_deleted_members(table: str) -> DataFrame:
        key = PRIMARY_KEYS[table]
        deleted_df = original_tables[table].join(load.read(table), key, "anti")
        return deleted_df.select(
            lit(table).alias("table_name"), col(key).alias("member_id")
        )

    run_concurrently(
        load.spark,
        {
            table: partial(prune_dimension, table, original_tables[schema.FACTS])
            for table in schema.PARENT_TABLES[schema.FACTS]
        },
    )
    return union_all(map(get_deleted_members, schema.DIMENSIONS))
