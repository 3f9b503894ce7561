"""Analytical reports over the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.plans import career_reports, enrolment_reports, subject_reports
from cohortmill.sources.tables import read_stored_star


def enrolment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, students and internships by year, school and nationality, with all subtotals."""
    return enrolment_reports.enrolment_cube(read_stored_star(spark, data_dir))


def publication_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by project publication rate within each year."""
    return enrolment_reports.publication_rates(read_stored_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for each entry cohort."""
    return enrolment_reports.cohort_retention(read_stored_star(spark, data_dir))


def school_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between schools across successive study years."""
    return enrolment_reports.school_transfers(read_stored_star(spark, data_dir))


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each student's study and employment history in one row."""
    return enrolment_reports.student_summary(read_stored_star(spark, data_dir))


def subject_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year enrolment for each subject."""
    return subject_reports.subject_enrolment(read_stored_star(spark, data_dir))


def subject_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for subject pairs."""
    return subject_reports.subject_pairs(read_stored_star(spark, data_dir))


def frequent_subject_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent subject itemsets of any size across student-years."""
    return subject_reports.frequent_subject_sets(read_stored_star(spark, data_dir))


def hiring_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hire rate, early hires and hires abroad by school and final study year."""
    return career_reports.hiring_outcomes(read_stored_star(spark, data_dir))


def internship_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute internship duration statistics by country and start year."""
    return career_reports.internship_durations(read_stored_star(spark, data_dir))


def top_internship_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's top five host companies by internship count."""
    return career_reports.top_internship_hosts(read_stored_star(spark, data_dir))


def internship_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's intern-to-hire conversion rate."""
    return career_reports.internship_to_hire(read_stored_star(spark, data_dir))


def internship_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placements by student nationality and internship country."""
    return career_reports.internship_mobility(read_stored_star(spark, data_dir))


def overlapping_internships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of internships with overlapping dates for the same student."""
    return career_reports.overlapping_internships(read_stored_star(spark, data_dir))


def internships_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active internships by country and month."""
    return career_reports.internships_per_month(read_stored_star(spark, data_dir))
