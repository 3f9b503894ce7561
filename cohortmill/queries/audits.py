"""Data-quality audits of the raw sheet and the staging table."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators import profiling
from cohortmill.plans import cleaning, sheet_audits, staging_audits
from cohortmill.schema import RECORD_COLUMNS
from cohortmill.sources.scratch import create_scratch_store
from cohortmill.sources.tables import sheet_rows, staging_rows


def profile_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing values, whitespace padding, cardinality and most frequent value."""
    return profiling.profile_columns(sheet_rows(spark, data_dir), RECORD_COLUMNS)


def sheet_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each categorical column, ranked by frequency."""
    return profiling.ranked_value_counts(
        sheet_rows(spark, data_dir), sheet_audits.CATEGORICAL
    )


def quarantine_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of the unparseable dates, years and flags that cleaning sets to null."""
    with create_scratch_store(spark, "quarantine").load() as load:
        return load.replace(
            "unreadable_cells",
            sheet_audits.unreadable_cells(sheet_rows(spark, data_dir)),
        )


def guess_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a day-first date for each date cell that matches no supported format."""
    return sheet_audits.guess_dates(sheet_rows(spark, data_dir))


def ambiguous_dates_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the schools that appear to use month-first dates."""
    return sheet_audits.date_habits_by_school(sheet_rows(spark, data_dir))


def correct_month_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells from month-first schools that are misparsed as day-first, with their corrected dates."""
    return sheet_audits.month_first_corrections(sheet_rows(spark, data_dir))


def repeated_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate rows, each with the id of its first occurrence."""
    return sheet_audits.repeated_rows(sheet_rows(spark, data_dir))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with conflicting values within a person-year, and the value the merge keeps."""
    return sheet_audits.merge_conflicts(sheet_rows(spark, data_dir))


def person_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned person-years with inconsistent dates, or an employment or internship that cannot be linked."""
    return sheet_audits.anomalies(cleaning.person_years(sheet_rows(spark, data_dir)))


def rows_lost_before_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of the staging rows that produce no fact, with the reason."""
    with create_scratch_store(spark, "quarantine").load() as load:
        return load.replace(
            "lost_rows", staging_audits.lost_rows(staging_rows(spark, data_dir))
        )


def student_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fact fan-out caused by changes in a person's nationality or employment."""
    return staging_audits.student_fan_out(staging_rows(spark, data_dir))


def spelling_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate students whose names differ only in case or accents, with the preferred spelling."""
    return staging_audits.spelling_splits(staging_rows(spark, data_dir))


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nationality and employment history as a Type 2 slowly changing dimension."""
    return staging_audits.student_history(staging_rows(spark, data_dir))
