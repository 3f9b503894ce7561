"""Audit staging for rows that a warehouse build would drop, fan out or split into duplicate students."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from cohortmill import schema
from cohortmill.functions.lists import has_items
from cohortmill.functions.text import empty_to_null
from cohortmill.operators.joins import lookup, lookup_distinct
from cohortmill.operators.rows import (
    clean_columns,
    distinct_rows,
    filter_not_null,
    filter_present,
)
from cohortmill.plans import dimensions
from cohortmill.plans.cleaning import IDENTITY, with_name_keys
from cohortmill.schema import NAME_COLUMNS, PERSON_KEY, PERSON_YEAR_KEY, RECORD_COLUMNS

# A change in any of these columns starts a new version in ``student_history``.
TRACKED_COLUMNS = ("nationalite", "entreprise", "pays_entreprise", "date_embauche")


def lost_rows(staging: DataFrame) -> DataFrame:
    """Return rows that produce no fact, with the first matching ``reason``: ``no_year``, ``no_name`` or ``no_subject``."""
    reason = (
        when(isnull("annee"), "no_year")
        .when(isnull("nom") | isnull("prenom"), "no_name")
        .when(~has_items(col("matiere")), "no_subject")
    )
    candidates = staging.select(*RECORD_COLUMNS, reason.alias("reason")).filter(
        isnotnull("reason")
    )
    keys_with_subjects = distinct_rows(
        dimensions.filter_valid_person_years(staging).filter(has_items(col("matiere"))),
        PERSON_YEAR_KEY,
    )
    return lookup(
        candidates,
        keys_with_subjects,
        [*NAME_COLUMNS, "annee"],
        ["date_naissance"],
        how="anti",
    )


def student_fan_out(staging: DataFrame) -> DataFrame:
    """Return ``study_years``, ``facts`` and ``surplus_facts`` for each person with multiple student dimension members.

    Facts are counted without being built: each member gets one per distinct year, school, project and internship.
    """
    students = dimensions.student_values(filter_not_null(staging, NAME_COLUMNS))
    member_counts = students.groupBy(*PERSON_KEY).agg(count("*").alias("members"))
    internship = when(
        dimensions.has_internship_match(),
        struct(*dimensions.SOURCE_COLUMNS[schema.INTERNSHIPS].values()),
    )
    combinations = (
        dimensions.nullify_empty_strings(dimensions.filter_valid_person_years(staging))
        .groupBy(
            *PERSON_YEAR_KEY,
            "ecole",
            *dimensions.SOURCE_COLUMNS[schema.PROJECTS].values(),
            internship.alias("internship"),
        )
        .agg(bool_or(has_items(col("matiere"))).alias("studied"))
    )
    yearly_counts = combinations.groupBy(*PERSON_YEAR_KEY).agg(
        count("*").alias("n"), bool_or("studied").alias("studied")
    )
    person_totals = (
        yearly_counts.filter("studied")
        .groupBy(*PERSON_KEY)
        .agg(count("*").alias("study_years"), F.sum("n").alias("each"))
    )
    duplicated_persons = lookup_distinct(
        member_counts.filter("members > 1"),
        person_totals,
        NAME_COLUMNS,
        ["date_naissance"],
    ).fillna(0, ["study_years", "each"])
    return duplicated_persons.selectExpr(
        *PERSON_KEY,
        "members",
        "study_years",
        "members * each AS facts",
        "(members - 1) * each AS surplus_facts",
    )


def spelling_splits(staging: DataFrame) -> DataFrame:
    """Return the name variants of persons with multiple spellings, with the most frequent as the preferred one.

    Rows are aggregated first, so each window partition contains only the case and accent variants of one name.
    """
    spelling_counts = (
        filter_present(staging, NAME_COLUMNS)
        .groupBy(*PERSON_KEY)
        .agg(count("*").alias("staging_rows"))
    )
    identity_window = Window.partitionBy(*IDENTITY)
    preferred = F.min(struct(-col("staging_rows"), *NAME_COLUMNS)).over(identity_window)
    with_preferred = with_name_keys(spelling_counts).select(
        *spelling_counts.columns,
        count("*").over(identity_window).alias("spellings"),
        *(preferred[name].alias(f"preferred_{name}") for name in NAME_COLUMNS),
    )
    return with_preferred.filter("spellings > 1")


def student_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's nationality and employment. The ``valid_to`` year is exclusive.

    Each person-year is first reduced to its minimum state (nulls last), so a window partition has one row per year.
    """
    cleaned = clean_columns(
        dimensions.filter_valid_person_years(staging),
        {
            name: empty_to_null
            for name in TRACKED_COLUMNS
            if name in schema.TEXT_COLUMNS
        },
    )
    nulls_last = struct(
        *(part for name in TRACKED_COLUMNS for part in (isnull(name), col(name)))
    )
    yearly_states = cleaned.groupBy(*PERSON_YEAR_KEY).agg(
        F.min(nulls_last).alias("state")
    )
    person_window = Window.partitionBy(*PERSON_KEY).orderBy("annee")
    changes = yearly_states.withColumn(
        "changed", ~col("state").eqNullSafe(lag("state").over(person_window))
    ).filter("changed")
    return changes.select(
        *PERSON_KEY,
        row_number().over(person_window).alias("version"),
        *(f"state.{name}" for name in TRACKED_COLUMNS),
        col("annee").alias("valid_from"),
        lead("annee").over(person_window).alias("valid_to"),
    )
