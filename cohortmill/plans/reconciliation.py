"""Reconcile the staging table against a stored warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from cohortmill.functions.text import empty_to_null
from cohortmill.operators.joins import LookupSpec, lookup_all
from cohortmill.operators.rows import clean_columns
from cohortmill.plans.dimensions import filter_valid_person_years
from cohortmill.schema import PERSON_KEY, PERSON_YEAR_KEY
from cohortmill.sources.tables import Star

_COMPARED_COLUMNS = ("ecole", "projet", "publie")


def reconcile(staging: DataFrame, star: Star) -> DataFrame:
    """Return the staging row count, fact row count and reconciliation status of each person-year.

    The status is ``staging_only``, ``warehouse_only``, ``same`` or ``changed``. Both sides are unioned and
    aggregated, which compares their sets of (school, project, publication flag) without collecting those sets
    or joining the two sides.
    """
    facts = lookup_all(
        star.student_facts("annee", "id_ecole", "id_projet"),
        LookupSpec(
            star.students.select("id_etudiant", *PERSON_KEY),
            ["id_etudiant"],
            how="inner",
        ),
        LookupSpec(
            star.projects.select("id_projet", "nom_projet", "publier").toDF(
                "id_projet", "projet", "publie"
            ),
            ["id_projet"],
        ),
        LookupSpec(star.schools.withColumnRenamed("nom_ecole", "ecole"), ["id_ecole"]),
    )
    combined = staging.select(
        *PERSON_YEAR_KEY, *_COMPARED_COLUMNS, lit(True).alias("staged")
    ).union(facts.select(*PERSON_YEAR_KEY, *_COMPARED_COLUMNS, lit(False)))
    variant_counts = (
        clean_columns(
            filter_valid_person_years(combined),
            {"ecole": empty_to_null, "projet": empty_to_null},
        )
        .groupBy(*PERSON_YEAR_KEY, *_COMPARED_COLUMNS)
        .agg(
            count_if("staged").alias("in_staging"),
            count_if(~col("staged")).alias("in_facts"),
        )
    )
    staging_rows = F.sum("in_staging")
    fact_rows = F.sum("in_facts")
    status = (
        when(fact_rows == 0, "staging_only")
        .when(staging_rows == 0, "warehouse_only")
        .when(F.min(least("in_staging", "in_facts")) > 0, "same")
        .otherwise("changed")
    )
    return variant_counts.groupBy(*PERSON_YEAR_KEY).agg(
        staging_rows.alias("staging_rows"),
        fact_rows.alias("fact_rows"),
        status.alias("status"),
    )
