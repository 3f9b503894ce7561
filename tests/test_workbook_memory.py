"""Tests for a task's Python memory usage when writing or reading a full workbook."""

import tracemalloc

import pyarrow as pa
import pytest

from cohortmill.sources import deliveries, workbook_sink, workbooks, xlsx

ROWS, COLUMNS = 20_000, list("abcdefgh")


@pytest.fixture
def tasks(spark, tmp_path, monkeypatch):
    """Capture the input DataFrame and function of each mapInArrow call in a workbook write/read round trip."""
    df = spark.range(0, ROWS, 1, 1).selectExpr(
        *(f"concat(repeat('œ', 40), id) AS {name}" for name in COLUMNS)
    )
    calls, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: calls.append(args[:2]) or map_in_arrow(*args),
    )
    workbook_sink.write_workbooks(df, str(tmp_path / "copy"), "rows")
    workbooks.decode(
        deliveries.read_filled_files(spark, str(tmp_path / "copy")), COLUMNS
    )
    return calls


@pytest.mark.parametrize(
    ("step", "rows_out"), [(0, 1), (-1, ROWS + 1)], ids=["writing", "reading"]
)
def test_worksheet_is_not_fully_materialized_as_python_objects(tasks, step, rows_out):
    input_df, map_func = tasks[step]
    batches = input_df.toArrow().to_batches()
    tracemalloc.start()
    try:
        assert sum(map(len, map_func(iter(batches)))) == rows_out
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("rows_per_file", "sheet_bytes", "sizes"),
    [(4, 10**6, [4, 4, 2]), (100, 2500, [3, 3, 3, 1])],
)
def test_rolls_over_to_new_workbook_at_row_or_byte_limit(
    rows_per_file, sheet_bytes, sizes
):
    values = [str(digit) * 1000 for digit in range(10)]
    batch = pa.record_batch(
        {"line": [f'<c t="str"><v>{value}</v></c>'.encode() for value in values]}
    )
    encoder = workbook_sink._make_workbook_encoder(
        workbook_sink._build_static_parts("rows"), "", rows_per_file, sheet_bytes
    )
    sheets = [
        list(xlsx.FirstSheetReader(file["content"][0].as_py()).rows())
        for file in encoder(iter([batch[:5], batch[5:]]))
    ]
    assert list(map(len, sheets)) == sizes
    assert [cells[1][0] for sheet in sheets for _, cells in sheet] == values
