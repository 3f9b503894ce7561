"""Test the workbook queries against generated workbooks, and inferred dates against quarantined cells."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from cohortmill import schema
from cohortmill.queries import audits, cleaning, cleaning_sql, steps
from cohortmill.schema import RECORD_COLUMNS, SHEET_HEADERS
from cohortmill.sources.workbooks import NULL_MARKERS
from tests.support.awkward_tables import TABLE_TYPES
from tests.support.files import build_record_workbook
from tests.support.frames import create_arrow_table, assert_same_rows, connect_duckdb

ROWS_PER_FILE = 100


@pytest.fixture(scope="module")
def cells(tiny_dir):
    return pq.read_table(
        f"{tiny_dir}/sheet_rows.parquet", columns=list(RECORD_COLUMNS)
    ).to_pylist()


def without_markers(row):
    return {name: None if cell in NULL_MARKERS else cell for name, cell in row.items()}


def add_file_positions(rows):
    return [
        (n // ROWS_PER_FILE, n % ROWS_PER_FILE + 2, *row.values())
        for n, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def twin_dir(tmp_path_factory, cells):
    """Write the same rows as workbooks with reversed column order and as a `sheet_rows` table for SQL queries."""
    offsets = range(0, len(cells), ROWS_PER_FILE)
    workbooks = [
        build_record_workbook(
            cells[offset : offset + ROWS_PER_FILE], list(SHEET_HEADERS)[::-1]
        )
        for offset in offsets
    ]
    entered_at = datetime(2024, 1, 1, tzinfo=UTC)
    tables = {
        "workbooks": [
            (n, "sent.xlsx", content)
            for n, content in enumerate([workbooks[0][:99], *workbooks], -1)
        ],
        "sheet_rows": [
            {"row_id": n, "entered_at": entered_at, **without_markers(row)}
            for n, row in enumerate(cells)
        ],
    }
    data_dir = tmp_path_factory.mktemp("twins")
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLE_TYPES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_workbook_ingestion_round_trips_cell_values(spark, twin_dir, cells):
    assert_same_rows(
        cleaning.ingest_workbooks(spark, twin_dir),
        add_file_positions(map(without_markers, cells)),
    )
    rows_with_markers = (
        {name: cell or None for name, cell in row.items()} for row in cells
    )
    assert_same_rows(
        steps.rename_headers(spark, twin_dir), add_file_positions(rows_with_markers)
    )


def test_workbook_validation_results_match_ingested_row_counts(spark, sample_dir):
    validation_df = cleaning.validate_workbooks(spark, sample_dir)
    assert (
        validation_df.count()
        == pq.read_metadata(f"{sample_dir}/workbooks.parquet").num_rows
    )
    row_counts_df = (
        cleaning.ingest_workbooks(spark, sample_dir).groupBy("file_id").count()
    )
    assert_same_rows(
        validation_df.filter("status = 'ok'").select("file_id", "data_rows"),
        row_counts_df,
    )


def test_workbook_cleaning_matches_reference_sql_on_same_rows(spark, twin_dir):
    expected = (
        connect_duckdb(twin_dir).sql(cleaning_sql.PERSON_YEARS_TO_WORKBOOKS).fetchall()
    )
    assert_same_rows(
        cleaning.clean_workbooks_to_csv(spark, twin_dir),
        [[cell or "" for cell in row] for row in expected],
    )


def test_inferred_birth_dates_match_parsed_dates_for_same_person(spark, sample_dir):
    inferred_df = audits.guess_free_form_dates(spark, sample_dir)
    quarantine_df = audits.quarantine_unreadable_cells(spark, sample_dir).filter(
        "column_name NOT IN ('publie', 'annee')"
    )
    assert_same_rows(inferred_df.select(*quarantine_df.columns), quarantine_df)

    keys = {row.row_id: row for row in cleaning.match_keys(spark, sample_dir).collect()}
    persons = {
        (row.nom_key, row.prenom_key, row.date_naissance) for row in keys.values()
    }
    births = inferred_df.filter(
        "column_name = 'date_naissance' AND method IN ('day_first', 'serial_number')"
    ).collect()
    matches = [
        (keys[row.row_id].nom_key, keys[row.row_id].prenom_key, row.guessed_date)
        in persons
        for row in births
    ]
    assert len(matches) > 50 and sum(matches) >= 0.9 * len(matches)
