"""Efficient fact lookups by study year and by student.

Facts are partitioned by year. Facts and students are both bucketed by ``id_etudiant``, so a student's facts are
in one file per year, and the two tables can be joined without a shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cohortmill import schema
from cohortmill.operators.joins import lookup, bucketed_lookup
from cohortmill.operators.rows import conform_schema
from cohortmill.schema import NAME_COLUMNS, PERSON_KEY, RECORD_TYPES
from cohortmill.session import run_concurrently, get_shuffle_partitions
from cohortmill.sources import counts, filesystem
from cohortmill.sources.layouts import Layout
from cohortmill.sources.scratch import materialize
from cohortmill.sources.store import Load
from cohortmill.sources.tables import Star

_STUDENT_COLUMNS = ("id_etudiant", *PERSON_KEY, "nationalite")

_INPUT_BYTES_PER_BUCKET = 32 << 20
_MIN_BUCKETS = 2

# Maximum number of student ids to push down as an IN filter, which prunes buckets and row groups.
_NAMED_STUDENTS = 1000


def plan_layouts(source: DataFrame, buckets: int | None = None) -> dict[str, Layout]:
    """Return the storage layouts of the fact and student tables.

    By default the bucket count scales with the size of ``source``, up to the number of shuffle partitions.
    """
    if not buckets:
        max_buckets = get_shuffle_partitions(source.sparkSession)
        estimated_buckets = (
            filesystem.get_input_bytes(source, max_buckets * _INPUT_BYTES_PER_BUCKET)
            / _INPUT_BYTES_PER_BUCKET
        )
        buckets = max(math.ceil(min(estimated_buckets, max_buckets)), _MIN_BUCKETS)
    return {
        schema.FACTS: Layout("annee", "id_etudiant", buckets),
        schema.STUDENTS: Layout(None, "id_etudiant", buckets),
    }


def write_bucketed_copy(
    star: Star, load: Load, buckets: int | None = None
) -> dict[str, int]:
    """Copy the fact and student tables unchanged into the layout a warehouse build uses. Return their row counts."""

    def make_copy_task(table: str, layout: Layout):
        return lambda: counts.replace_table(
            load, table, layout.arrange(star.read(table)), layout
        )

    return run_concurrently(
        load.spark,
        {
            table: make_copy_task(table, layout)
            for table, layout in plan_layouts(star.facts, buckets).items()
        },
    )


def get_facts_for_year(star: Star, year: int | Column | None) -> DataFrame:
    """Return one year's facts left-joined to their students, reading only that year's partition.

    ``year`` may be a scalar subquery, in which case partitions are pruned at runtime.
    """
    year_filter = col("annee") == year
    bucketed_star = star.in_buckets
    facts = star.facts.filter(year_filter)
    if not bucketed_star:
        return lookup(facts, star.students.select(*_STUDENT_COLUMNS), ["id_etudiant"])
    return bucketed_lookup(
        bucketed_star.facts.filter(year_filter),
        bucketed_star.students.select(*_STUDENT_COLUMNS),
        "id_etudiant",
        facts,
    )


def get_facts_for_persons(star: Star, persons: DataFrame) -> DataFrame:
    """Return the facts of all student rows matching ``persons``, joined to those rows. Duplicate persons are ignored.

    Names must be non-null and match exactly; birth dates use null-safe equality. When few students match, only
    their buckets are read.
    """
    person_keys = conform_schema(
        persons, {name: RECORD_TYPES[name] for name in PERSON_KEY}
    ).distinct()
    students = materialize(
        lookup(
            star.students.select(*_STUDENT_COLUMNS),
            person_keys,
            NAME_COLUMNS,
            ["date_naissance"],
            "semi",
        )
    )
    student_ids = [
        student_id
        for (student_id,) in students.select("id_etudiant").take(_NAMED_STUDENTS + 1)
    ]
    facts = star.facts
    if len(student_ids) <= _NAMED_STUDENTS:
        facts = (star.in_buckets or star).facts.filter(
            col("id_etudiant").isin(student_ids)
        )
    return lookup(facts, students, ["id_etudiant"], how="inner")
