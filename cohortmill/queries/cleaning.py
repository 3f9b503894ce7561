"""Queries that ingest and clean workbooks and sheet rows into person-year records."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.rows import clean_columns
from cohortmill.plans import cleaning, date_recovery, incremental, sheet_audits
from cohortmill.schema import DATE_COLUMNS, RECORD_COLUMNS, TEXT_COLUMNS
from cohortmill.sources import deliveries, workbooks
from cohortmill.sources.scratch import create_scratch_store
from cohortmill.sources.tables import read_delivered_files, sheet_rows


def extract_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived workbooks to a new directory and return its path."""
    return deliveries.unpack_archive(
        read_delivered_files(spark, data_dir, "workbooks"), "xlsx"
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first worksheet of every valid workbook as strings, using the record schema's column names."""
    files = deliveries.read_filled_files(spark, extract_workbooks(spark, data_dir))
    return cleaning.extract_workbook_rows(cleaning.decode_workbooks(files)).select(
        "file_id", "sheet_row", *RECORD_COLUMNS
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook is valid and which headers it is missing."""
    decoded = cleaning.decode_workbooks(
        read_delivered_files(spark, data_dir, "workbooks")
    )
    return workbooks.validate(decoded).drop("file_name")


def parse_workbook_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each workbook row's dates, flag and year according to each cell's type."""
    cells = _typed_workbook_rows(spark, data_dir).select(
        "file_id", "sheet_row", *cleaning.VALUE_PARSERS
    )
    return clean_columns(cells, cleaning.VALUE_PARSERS)


def workbook_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date, flag and year cells by cell type, including how many fail to parse."""
    return cleaning.cell_type_counts(_typed_workbook_rows(spark, data_dir))


def _typed_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = cleaning.decode_workbooks(
        read_delivered_files(spark, data_dir, "workbooks")
    )
    return cleaning.extract_workbook_rows(decoded, typed=True)


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in text columns and apply French capitalization rules to names."""
    return clean_columns(sheet_rows(spark, data_dir), cleaning.TEXT_CLEANERS).select(
        "row_id", *TEXT_COLUMNS
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four date columns from mixed formats, preferring day-first."""
    return clean_columns(
        sheet_rows(spark, data_dir).select("row_id", *DATE_COLUMNS),
        cleaning.VALUE_PARSERS,
    )


def parse_flags_and_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parse each row's published flag and study year."""
    return clean_columns(
        sheet_rows(spark, data_dir).select("row_id", "publie", "annee"),
        cleaning.VALUE_PARSERS,
    )


def standardize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row, swap inverted internship dates and default a missing internship host to the employer."""
    return cleaning.standardize(sheet_rows(spark, data_dir)).select(
        "row_id", *RECORD_COLUMNS
    )


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's accent-insensitive match key and the merged record it contributes to."""
    return sheet_audits.trace_rows(sheet_rows(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per person and year, as a lazy plan that writes nothing."""
    return cleaning.person_years(sheet_rows(spark, data_dir))


def clean_person_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job: write the person-year CSV and its quality report, and return the typed rows."""
    with create_scratch_store(spark, "clean", output).load() as load:
        return cleaning.publish(clean_records(spark, data_dir), load)


def clean_with_recovered_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job with inferred and corrected dates, and write a sorted CSV.

    The result includes the number of repaired cells per person-year.
    """
    with create_scratch_store(spark, "clean", output).load() as load:
        return cleaning.publish(
            date_recovery.person_years(sheet_rows(spark, data_dir)), load, ordered=True
        )


def clean_workbooks_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job on workbook files and return the records read back from the output CSV."""
    with create_scratch_store(spark, "clean", output).load() as load:
        cleaning.clean_workbooks(
            extract_workbooks(spark, data_dir), load, allow_empty=True
        )
    return cleaning.read_published_records(load).fillna("")


def person_years_to_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job, write a workbook copy and return its rows, with empty cells as null."""
    with create_scratch_store(spark, "clean", output).load() as load:
        cleaning.publish(clean_records(spark, data_dir), load)
        cleaning.publish_workbook_copy(load)
    files = deliveries.read_filled_files(spark, load.path(cleaning.WORKBOOK_COPY))
    return workbooks.data_rows(
        workbooks.decode(files, RECORD_COLUMNS), RECORD_COLUMNS, null_values=[""]
    ).select(*RECORD_COLUMNS)


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the JSON quality report for the cleaned person-years and return its metrics."""
    with create_scratch_store(spark, "clean", output).load() as load:
        load.write_json(
            cleaning.QUALITY_REPORT,
            cleaning.quality_report(clean_records(spark, data_dir)),
        )
    return cleaning.read_published_metrics(load)


def incremental_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one batch per year of data entry and return the resulting person-year table."""
    store = create_scratch_store(spark, "clean", output)
    incremental.load_batches(sheet_rows(spark, data_dir), store)
    return incremental.read_current_person_years(store)
