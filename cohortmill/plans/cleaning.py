"""Cleaning stage: standardise manually entered rows and merge them into one typed row per person and study year."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from cohortmill.functions.cells import cell_type
from cohortmill.functions.dates import lenient_date
from cohortmill.functions.text import fold_accents, name_case, squeeze_whitespace
from cohortmill.functions.values import lenient_boolean, lenient_integer
from cohortmill.operators import merge
from cohortmill.operators.profiling import null_counts_by_flag, create_small_df
from cohortmill.operators.rows import (
    InvalidInput,
    clean_columns,
    fill_from_fallbacks,
    rename_headers,
    repair_date_range,
    require_columns,
)
from cohortmill.schema import (
    DATE_COLUMNS,
    NAME_COLUMNS,
    RECORD_COLUMNS,
    SHEET_HEADERS,
    TEXT_COLUMNS,
)
from cohortmill.session import run_concurrently
from cohortmill.sources import deliveries, workbooks
from cohortmill.sources.csv_tables import read_typed_csv, write_csv, write_csv_file
from cohortmill.sources.scratch import materialize
from cohortmill.sources.store import Load, Snapshot
from cohortmill.sources.workbook_sink import write_workbooks

PERSON_YEARS = "person_years"
SINGLE_FILE = "person_years.csv"
QUALITY_REPORT = "quality_report.json"
WORKBOOK_COPY = "person_year_workbooks"
REJECTED_WORKBOOKS = "rejected_workbooks"

TEXT_CLEANERS = {
    **dict.fromkeys(TEXT_COLUMNS, squeeze_whitespace),
    **dict.fromkeys(NAME_COLUMNS, name_case),
}
VALUE_PARSERS = {
    **dict.fromkeys(DATE_COLUMNS, lenient_date),
    "publie": lenient_boolean,
    "annee": lenient_integer,
}

IDENTITY = ("nom_key", "prenom_key", "date_naissance")
MATCH_KEY = (*IDENTITY, "annee")

MERGE_RULES = {
    **dict.fromkeys(TEXT_COLUMNS, merge.FIRST_NON_NULL),
    "matiere": merge.distinct_list(),
    "description_projet": merge.LONGEST_TEXT,
    "publie": merge.ANY_TRUE,
    "date_embauche": merge.LATEST,
    "stage_debut": merge.EARLIEST,
    "stage_fin": merge.LATEST,
}


def standardize(df: DataFrame) -> DataFrame:
    """Clean and parse the 17 raw columns and repair the internship fields. Extra and date-typed columns are not parsed.

    The internship host is the only optional input column, since it falls back to the employer.
    """
    if "stage_entreprise" not in df.columns:
        df = df.withColumn("stage_entreprise", lit(None).cast("string"))
    dtypes = dict(require_columns(df, RECORD_COLUMNS).dtypes)
    parsers = {
        name: parser for name, parser in VALUE_PARSERS.items() if dtypes[name] != "date"
    }
    typed_df = clean_columns(df, {**TEXT_CLEANERS, **parsers})
    return fill_from_fallbacks(
        repair_date_range(typed_df, "stage_debut", "stage_fin"),
        "stage_entreprise",
        "entreprise",
    )


def with_name_keys(df: DataFrame) -> DataFrame:
    """Add the case- and accent-insensitive ``nom_key`` and ``prenom_key`` columns."""
    return df.withColumns(
        {f"{name}_key": fold_accents(col(name)) for name in NAME_COLUMNS}
    )


def match_key_text() -> Column:
    """Concatenate the match key columns with ``|``, treating nulls as empty strings."""
    return array_join(array(*(col(name).cast("string") for name in MATCH_KEY)), "|", "")


def sort_by_match_key(merged_df: DataFrame) -> DataFrame:
    """Sort person-years by ``match_key_text`` in ascending code point order and select the 17 record columns."""
    return with_name_keys(merged_df).orderBy(match_key_text()).select(*RECORD_COLUMNS)


def standardize_with_keys(df: DataFrame) -> DataFrame:
    """Standardise rows and add the name keys that complete the match key."""
    return with_name_keys(standardize(df))


def person_years(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Merge raw rows into one record per person and year. On conflict, the first row by ``order_col`` takes precedence."""
    return merge.merge_by_key(
        standardize_with_keys(df), MATCH_KEY, MERGE_RULES, order_col
    ).select(*RECORD_COLUMNS)


def quality_report(merged_df: DataFrame) -> dict[str, Any]:
    """Return the person-year count, the counts by published flag and the null count of each date column."""
    counts_by_flag = sorted(
        null_counts_by_flag(merged_df, "publie", DATE_COLUMNS).collect(),
        key=lambda row: (-row.rows, row.label),
    )
    return {
        "nb_lignes_sortie": sum(row.rows for row in counts_by_flag),
        "compte_publie": {row.label: row.rows for row in counts_by_flag},
        "dates_vides": {
            name: sum(row[name] for row in counts_by_flag) for name in DATE_COLUMNS
        },
    }


def publish(merged_df: DataFrame, load: Load, ordered: bool = False) -> DataFrame:
    """Write the person-year CSV, sorted by match key if ``ordered``, and its quality report. Return the materialised input."""
    materialized_df = materialize(merged_df)
    records = (
        sort_by_match_key(materialized_df)
        if ordered
        else materialized_df.select(*RECORD_COLUMNS)
    )
    load.drop(WORKBOOK_COPY, SINGLE_FILE)
    write_tasks = {
        PERSON_YEARS: lambda: write_csv(
            records, load.claim(PERSON_YEARS), missing_flag="NULL"
        ),
        QUALITY_REPORT: lambda: load.write_json(
            QUALITY_REPORT, quality_report(materialized_df)
        ),
    }
    run_concurrently(load.spark, write_tasks)
    return materialized_df


def publish_single_file(materialized_df: DataFrame, load: Load) -> int:
    """Write materialised person-years to a single CSV file sorted by match key. Return the record count."""
    return write_csv_file(
        sort_by_match_key(materialized_df), load.claim(SINGLE_FILE), missing_flag="NULL"
    )


def read_published_records(snapshot: Snapshot) -> DataFrame:
    """Read the person-year CSV with all columns as strings and empty fields as null."""
    return read_typed_csv(
        snapshot.spark,
        snapshot.path(PERSON_YEARS),
        dict.fromkeys(RECORD_COLUMNS, "string"),
    )


def publish_workbook_copy(load: Load) -> None:
    """Write a copy of the person-year CSV as workbooks."""
    records = read_published_records(load).withColumn("annee", col("annee").cast("int"))
    write_workbooks(records, load.claim(WORKBOOK_COPY), PERSON_YEARS)


def read_published_metrics(snapshot: Snapshot) -> DataFrame:
    """Read the published quality report, flattened to rows of a dotted ``metric`` name and its count ``n``."""
    metrics = []
    for name, value in snapshot.read_json(QUALITY_REPORT).items():
        metrics += (
            [(f"{name}.{subkey}", n) for subkey, n in value.items()]
            if isinstance(value, dict)
            else [(name, value)]
        )
    return create_small_df(snapshot.spark, metrics, {"metric": "string", "n": "bigint"})


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode workbooks and locate the expected column headers."""
    return workbooks.decode(
        files_df, list(SHEET_HEADERS), optional=["Stage_Entreprise"]
    )


def extract_workbook_rows(decoded_df: DataFrame, typed: bool = False) -> DataFrame:
    """Extract raw rows from the valid workbooks and rename their headers to the record column names.

    If ``typed``, the year, flag and date columns are ``VARIANT``, preserving each cell's original type.
    """
    typed_headers = [
        header
        for header, name in SHEET_HEADERS.items()
        if typed and name in VALUE_PARSERS
    ]
    return rename_headers(
        workbooks.data_rows(decoded_df, list(SHEET_HEADERS), typed=typed_headers),
        SHEET_HEADERS,
    )


def cell_type_counts(df: DataFrame) -> DataFrame:
    """Count ``cells`` and parse failures (``unreadable``) by ``cell_type`` for the year, flag and date columns."""

    def profile_cell(name: str) -> Column:
        cell = col(name)
        parse_failed = VALUE_PARSERS[name](col(name)).isNull()
        return struct(
            lit(name).alias("column_name"),
            cell_type(cell).alias("cell_type"),
            parse_failed.alias("lost"),
        )

    cells = df.select(inline(array(*map(profile_cell, VALUE_PARSERS)))).filter(
        "cell_type IS NOT NULL"
    )
    by_type = cells.groupBy("column_name", "cell_type")
    return by_type.agg(count("*").alias("cells"), count_if("lost").alias("unreadable"))


def clean_workbooks(folder: str, load: Load, allow_empty: bool = False) -> DataFrame:
    """Clean a folder of workbooks as one dataset. Invalid files are skipped and recorded with a rejection reason.

    Raises ``InvalidInput`` if no workbook yields rows, unless ``allow_empty`` is set to write empty outputs.
    """
    decoded_df = materialize(
        decode_workbooks(deliveries.read_folder(load.spark, folder))
    )
    raw_df = extract_workbook_rows(decoded_df, typed=True).withColumn(
        "place", deliveries.delivery_sort_key("sheet_row")
    )
    rejected_df = workbooks.validate(decoded_df).filter("status != 'ok'")
    if not allow_empty and raw_df.isEmpty():
        reasons = ", ".join(
            f"{n} {status}"
            for status, n in sorted(rejected_df.groupBy("status").count().collect())
        )
        raise InvalidInput(
            f"{folder} gives no rows, as it holds no usable workbook ({reasons or 'no files'})."
        )
    write_tasks = {
        REJECTED_WORKBOOKS: lambda: load.replace(REJECTED_WORKBOOKS, rejected_df),
        PERSON_YEARS: lambda: publish(person_years(raw_df, "place"), load),
    }
    return run_concurrently(load.spark, write_tasks)[PERSON_YEARS]
