"""Enrolment reports built on the stored star schema.

Facts are always deduplicated by key before applying a window function, so a window partition holds at most
one row per year or school, regardless of how many facts a student has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from cohortmill.functions.lists import split_list
from cohortmill.operators.cube import cube_with_distinct_counts
from cohortmill.operators.joins import LookupSpec, lookup, lookup_all
from cohortmill.operators.rows import distinct_rows, filter_not_null
from cohortmill.schema import NAME_COLUMNS, PERSON_KEY, PERSON_YEAR_KEY
from cohortmill.sources.tables import Star


def enrolment_cube(star: Star) -> DataFrame:
    """Count facts, students and internships by year, school and nationality, with all subtotals.

    ``rolled_up`` is a bitmask of the aggregated columns (4, 2 and 1) that distinguishes subtotals from nulls in the data.
    """
    facts = lookup_all(
        star.facts.select("annee", "id_ecole", "id_etudiant", "id_stage"),
        LookupSpec(star.students.select("id_etudiant", "nationalite"), ["id_etudiant"]),
        LookupSpec(star.schools, ["id_ecole"]),
    )
    distinct_cols = {"students": "id_etudiant", "internships": "id_stage"}
    cube = cube_with_distinct_counts(
        facts, ["annee", "nom_ecole", "nationalite"], distinct_cols, star.facts.count()
    )
    return cube.withColumnRenamed("rows", "facts")


def publication_rates(star: Star) -> DataFrame:
    """Count projects by published flag per school and year, with the publication ``rate`` and its rank within the year."""
    named_projects = star.projects.filter(isnotnull("nom_projet")).select(
        "id_projet", "publier"
    )
    specs = LookupSpec(named_projects, ["id_projet"], how="inner"), LookupSpec(
        star.schools, ["id_ecole"], how="inner"
    )
    projects = lookup_all(star.facts.select("annee", "id_ecole", "id_projet"), *specs)
    is_published = col("publier")
    counts = (
        distinct_rows(projects, ["nom_ecole", "annee", "id_projet", "publier"])
        .groupBy("nom_ecole", "annee")
        .agg(
            count("*").alias("projects"),
            count_if(is_published).alias("published"),
            count_if(~is_published).alias("unpublished"),
            count_if(is_published.isNull()).alias("undecided"),
        )
    )
    rates = counts.withColumn(
        "rate", try_divide("published", col("published") + col("unpublished"))
    )
    rank = F.rank().over(Window.partitionBy("annee").orderBy(desc_nulls_last("rate")))
    return rates.withColumn("year_rank", when(isnotnull("rate"), rank))


def cohort_retention(star: Star) -> DataFrame:
    """Compute the enrolled ``persons`` and the retention rate by entry ``cohort`` and ``years_since`` entry."""
    people = filter_not_null(star.students, NAME_COLUMNS).select(
        "id_etudiant", *PERSON_KEY
    )
    person_years = distinct_rows(
        lookup(star.student_facts("annee"), people, ["id_etudiant"], how="inner"),
        PERSON_YEAR_KEY,
    )
    counts = (
        person_years.withColumn(
            "cohort", F.min("annee").over(Window.partitionBy(*PERSON_KEY))
        )
        .groupBy("cohort", (col("annee") - col("cohort")).alias("years_since"))
        .agg(count("*").alias("persons"))
    )
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("persons").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.withColumn("retention", col("persons") / col("cohort_size"))


def school_transfers(star: Star) -> DataFrame:
    """Count transfers (``moves``) between a student's successive study years, by origin and destination school."""
    enrolments = lookup(
        star.student_facts("annee", "id_ecole"), star.schools, ["id_ecole"], how="inner"
    )
    student_years = enrolments.groupBy("id_etudiant", "annee").agg(
        collect_set("nom_ecole").alias("now")
    )
    transitions = student_years.withColumn(
        "next", lead("now").over(Window.partitionBy("id_etudiant").orderBy("annee"))
    )
    transfers = (
        transitions.select(
            "id_etudiant",
            array_except("now", "next").alias("left"),
            array_except("next", "now").alias("joined"),
        )
        .withColumn("from_school", explode("left"))
        .withColumn("to_school", explode("joined"))
    )
    return transfers.groupBy("from_school", "to_school").agg(
        count("*").alias("moves"), count_distinct("id_etudiant").alias("students")
    )


def student_summary(star: Star) -> DataFrame:
    """Summarise study history and employment, with one row per student dimension member."""
    facts = lookup_all(
        star.student_facts("annee", "id_ecole", "id_stage", "id_projet", "id_matiere"),
        LookupSpec(
            star.projects.filter("publier").select(
                "id_projet", col("id_projet").alias("published")
            ),
            ["id_projet"],
        ),
        LookupSpec(star.subject_lists, ["id_matiere"]),
    )
    # Unpivot the counted values to (kind, id or subject) rows so that a single shuffle deduplicates them all.
    distinct_cols = {
        "study_years": "annee",
        "schools": "id_ecole",
        "internships": "id_stage",
        "published_projects": "published",
    }
    ids = array(*(col(column).cast("string") for column in distinct_cols.values()))
    unpivoted = facts.select(
        "id_etudiant",
        posexplode(concat(ids, split_list(col("nom_matiere")))).alias("kind", "value"),
    )
    kind = col("kind")
    deduplicated = (
        unpivoted.filter(isnotnull("value"))
        .withColumn("kind", least(kind, lit(len(distinct_cols))))
        .distinct()
    )
    year = when(kind == 0, col("value").try_cast("int"))
    study_stats = deduplicated.groupBy("id_etudiant").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        *(
            count_if(kind == index).alias(name)
            for index, name in enumerate([*distinct_cols, "subjects"])
        ),
    )
    count_cols = [
        "study_years",
        "schools",
        "internships",
        "subjects",
        "published_projects",
    ]
    with_employment = lookup(
        star.students.select("id_etudiant", *NAME_COLUMNS, "id_employe"),
        star.employments,
        ["id_employe"],
    )
    students = with_employment.join(study_stats, "id_etudiant", "left")
    return students.fillna(0, count_cols).select(
        "id_etudiant",
        *NAME_COLUMNS,
        "entreprise",
        "date_embauche",
        "first_year",
        "last_year",
        *count_cols,
    )
