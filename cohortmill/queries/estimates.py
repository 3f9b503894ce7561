"""Sketch-based and ML queries. Results are approximate, so tests use error bounds instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.plans import estimates, predictions
from cohortmill.sources.scratch import create_scratch_store
from cohortmill.sources.tables import sheet_rows, staging_rows, read_stored_star


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per school and year directly from the raw sheet."""
    return estimates.distinct_persons(sheet_rows(spark, data_dir))


def approx_age_at_hire_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age-at-hire quantiles for each school."""
    return estimates.age_at_hire_quantiles(staging_rows(spark, data_dir))


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent employers in the raw sheet."""
    return estimates.frequent_employers(sheet_rows(spark, data_dir))


def predict_publication(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each project's probability of publication, for imputing missing flags."""
    with create_scratch_store(spark, "models", output).load() as load:
        return predictions.predict_publication(read_stored_star(spark, data_dir), load)


def predict_hiring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each student's probability of employment, for targeting career support."""
    with create_scratch_store(spark, "models", output).load() as load:
        return predictions.predict_hiring(read_stored_star(spark, data_dir), load)


def cluster_subject_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each student to one of eight clusters based on their subjects."""
    with create_scratch_store(spark, "models", output).load() as load:
        return predictions.cluster_subject_profiles(
            read_stored_star(spark, data_dir), load
        )
