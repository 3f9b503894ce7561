"""Internship and hiring reports built on the stored star schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
    year,
)

from cohortmill.operators.intervals import monthly_interval_stats, overlapping_pairs
from cohortmill.operators.joins import LookupSpec, lookup, lookup_all
from cohortmill.operators.rows import distinct_rows, filter_not_null
from cohortmill.operators.sizing import materialize_if_large
from cohortmill.sources.tables import Star


def _internships_with_valid_dates(star: Star) -> DataFrame:
    return star.internships.filter(col("date_fin") >= col("date_debut"))


def _placements(star: Star) -> DataFrame:
    return materialize_if_large(
        star.student_facts("id_stage").filter(isnotnull("id_stage")).distinct()
    )


def hiring_outcomes(star: Star) -> DataFrame:
    """Count students, hires, hires within a year and hires abroad by school and final study year."""
    enrolled = lookup(
        star.student_facts("annee", "id_ecole"), star.schools, ["id_ecole"]
    )
    recency_rank = F.rank().over(
        Window.partitionBy("id_etudiant").orderBy(desc("annee"))
    )
    ranked_years = distinct_rows(
        enrolled, ["id_etudiant", "annee", "nom_ecole"]
    ).withColumn("recency", recency_rank)
    student_attrs = star.students.select("id_etudiant", "nationalite", "id_employe")
    students = lookup(
        student_attrs,
        star.employments.withColumn("is_hired", lit(True)),
        ["id_employe"],
    )
    outcomes = (
        ranked_years.filter("recency = 1 AND nom_ecole IS NOT NULL")
        .join(students, "id_etudiant")
        .groupBy("nom_ecole", col("annee").alias("last_year"))
        .agg(
            count("*").alias("students"),
            count("is_hired").alias("hired"),
            count_if(year("date_embauche") - 1 <= col("annee")).alias("hired_soon"),
            count_if(col("pays") != col("nationalite")).alias("hired_abroad"),
        )
    )
    return outcomes.withColumn("hire_rate", col("hired") / col("students"))


def internship_durations(star: Star) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum duration in days by country and start year.

    Quantiles come from a histogram of durations, which avoids sorting the internships in each group.
    """
    group_cols = ["pays", "start_year"]
    days = col("days")
    frequency = col("n")
    histogram = (
        _internships_with_valid_dates(star)
        .groupBy(
            "pays",
            year("date_debut").alias("start_year"),
            (datediff("date_fin", "date_debut") + 1).alias("days"),
        )
        .agg(count("*").alias("n"))
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(frequency).over(window.orderBy(days)),
            "total": F.sum(frequency).over(window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, days))

    return cumulative.groupBy(*group_cols).agg(
        F.sum(frequency).alias("internships"),
        (F.sum(frequency * days) / F.sum(frequency)).alias("mean_days"),
        quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
    )


def top_internship_hosts(star: Star, top_n: int = 5) -> DataFrame:
    """Return each school's ``top_n`` host companies by distinct internship count."""
    companies = star.internships.filter(isnotnull("entreprise")).select(
        "id_stage", "entreprise"
    )
    facts = lookup_all(
        star.facts.select("annee", "id_ecole", "id_stage"),
        LookupSpec(companies, ["id_stage"], how="inner"),
        LookupSpec(star.schools, ["id_ecole"], how="inner"),
    )
    counts = facts.groupBy("nom_ecole", "entreprise").agg(
        count_distinct("id_stage").alias("internships"),
        F.max("annee").alias("last_year"),
    )
    # Spark applies the rank limit in each task before the shuffle, so a large school does not cause skew.
    rank = row_number().over(
        Window.partitionBy("nom_ecole").orderBy(desc("internships"), "entreprise")
    )
    ranked = counts.select(
        "nom_ecole", rank.alias("host_rank"), "entreprise", "internships", "last_year"
    )
    return ranked.filter(col("host_rank") <= top_n)


def internship_to_hire(star: Star) -> DataFrame:
    """Compute each host company's intern count, hires, hire rate and mean days from first internship day to hire."""
    valid_internships = filter_not_null(star.internships, ["entreprise", "date_debut"])
    interns = (
        lookup(
            star.student_facts("id_stage"), valid_internships, ["id_stage"], how="inner"
        )
        .groupBy("id_etudiant", "entreprise")
        .agg(F.min("date_debut").alias("first_day"))
    )
    employers = lookup(
        star.students.select("id_etudiant", "id_employe"),
        star.employments,
        ["id_employe"],
    ).select("id_etudiant", col("entreprise").alias("employer"), "date_embauche")
    elapsed_days = datediff("date_embauche", "first_day")
    days_to_hire = when(
        (col("employer") == col("entreprise")) & (elapsed_days >= 0), elapsed_days
    )
    return (
        lookup(materialize_if_large(interns), employers, ["id_etudiant"], how="inner")
        .groupBy("entreprise")
        .agg(
            count("*").alias("interns"),
            count(days_to_hire).alias("hired"),
            (count(days_to_hire) / count("*")).alias("hire_rate"),
            avg(days_to_hire).alias("mean_days_to_hire"),
        )
    )


def internship_mobility(star: Star) -> DataFrame:
    """Count ``placements`` by nationality and destination country, with their ``share`` of the nationality's total."""
    origins = star.students.filter(isnotnull("nationalite")).select(
        "id_etudiant", "nationalite"
    )
    destinations = star.internships.filter(isnotnull("pays")).select(
        "id_stage", col("pays").alias("stage_pays")
    )
    flows = (
        lookup_all(
            _placements(star),
            LookupSpec(origins, ["id_etudiant"], how="inner"),
            LookupSpec(destinations, ["id_stage"], how="inner"),
        )
        .groupBy("nationalite", "stage_pays")
        .agg(count("*").alias("placements"))
    )
    share = col("placements") / F.sum("placements").over(
        Window.partitionBy("nationalite")
    )
    return flows.withColumns(
        {"share": share, "abroad": col("nationalite") != col("stage_pays")}
    )


def overlapping_internships(star: Star) -> DataFrame:
    """Return each student's pairs of internships that overlap by at least one day."""
    date_ranges = _internships_with_valid_dates(star).select(
        "id_stage", "date_debut", "date_fin"
    )
    intervals = materialize_if_large(
        lookup(_placements(star), date_ranges, ["id_stage"], how="inner")
    )
    return overlapping_pairs(
        intervals, ["id_etudiant"], "id_stage", "date_debut", "date_fin"
    )


def internships_per_month(star: Star) -> DataFrame:
    """Compute active and started internships, intern days and peak daily concurrency by country and month."""
    monthly_stats = monthly_interval_stats(
        _internships_with_valid_dates(star), ["pays"], "date_debut", "date_fin"
    )
    return monthly_stats.withColumnRenamed("days", "intern_days")
