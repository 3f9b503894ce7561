"""Tests for parsing columns with mixed cell types. All cell values are synthetic."""

from datetime import date

from pyspark.sql.functions import col, expr

from cohortmill.functions.cells import cell_type
from cohortmill.functions.dates import lenient_date
from cohortmill.functions.values import lenient_boolean, lenient_integer
from cohortmill.queries import cleaning
from tests.support.awkward_tables import write_tables
from tests.support.files import RawCell, build_record_workbook
from tests.support.frames import assert_same_rows

CELL_PARSERS = (cell_type, lenient_boolean, lenient_integer, lenient_date)
SAMPLE_DATE = date(2020, 4, 3)

# Maps each SQL literal to its expected results, in CELL_PARSERS order.
CELL_CASES = {
    "2": ("number", True, 2, None),
    "'2'": ("text", None, 2, None),
    "0.5D": ("number", False, None, None),
    "1.5": ("number", True, None, None),
    "-0.51F": ("number", True, None, None),
    "2020D": ("number", True, 2020, None),
    "20200403D": ("number", True, 20200403, SAMPLE_DATE),
    "20200403.5D": ("number", True, None, None),
    "1E300": ("number", True, None, None),
    "double('NaN')": ("number", None, None, None),
    "true": ("flag", True, None, None),
    "false": ("flag", False, None, None),
    "' oui'": ("text", True, None, None),
    "'3/4/2020'": ("text", None, None, SAMPLE_DATE),
    "DATE '2020-04-03'": ("date", None, None, SAMPLE_DATE),
    "TIMESTAMP_NTZ '2020-04-03 23:59:59.5'": ("date", None, None, SAMPLE_DATE),
    "array(1)": (None, None, None, None),
    "parse_json('null')": (None, None, None, None),
    "string(NULL)": (None, None, None, None),
}


def test_parses_variant_cells_by_type(spark):
    variants_sql = ", ".join(f"CAST({literal} AS variant)" for literal in CELL_CASES)
    cells_df = spark.range(1).selectExpr(
        f"posexplode(array({variants_sql})) AS (place, cell)"
    )
    parsed_df = cells_df.select(
        "place",
        *(parser(col("cell")).alias(parser.__name__) for parser in CELL_PARSERS),
    )
    assert_same_rows(
        parsed_df,
        [
            (position, *expected)
            for position, expected in enumerate(CELL_CASES.values())
        ],
    )


def test_parses_primitive_columns_like_variant_cells(spark):
    literals = ["2", "0.5D", "20200403D", "true", "DATE '2020-04-03'"]
    parsed_df = spark.range(1).select(
        *(parser(expr(literal)) for literal in literals for parser in CELL_PARSERS)
    )
    assert list(parsed_df.first()) == [
        value for literal in literals for value in CELL_CASES[literal]
    ]


def test_plan_for_string_columns_has_no_variant_expressions(spark, tiny_dir, capsys):
    cleaning.standardize_rows(spark, tiny_dir).explain("formatted")
    assert "variant" not in capsys.readouterr().out.lower()


def test_preserves_workbook_cell_types(spark, tmp_path):
    rows = [
        {"publie": 2, "annee": 2020.0, "stage_fin": SAMPLE_DATE},
        {"publie": "2", "annee": 2020.5, "stage_fin": 20200403},
        {"publie": False, "annee": SAMPLE_DATE, "stage_fin": 43924},
        {
            "publie": "N/A",
            "annee": " 2021",
            "stage_fin": RawCell('t="d"><v>2020-04</v>'),
        },
    ]
    data_dir = write_tables(
        tmp_path, {"workbooks": [(1, "a.xlsx", build_record_workbook(rows))]}
    )
    parsed_df = cleaning.parse_workbook_values(spark, data_dir).select(*rows[0])
    assert_same_rows(
        parsed_df,
        [
            (True, 2020, SAMPLE_DATE),
            (None, None, SAMPLE_DATE),
            (False, None, None),
            (None, 2021, None),
        ],
    )
    type_counts = {
        "publie": [("number", 1, 0), ("text", 1, 1), ("flag", 1, 0)],
        "annee": [("number", 2, 1), ("date", 1, 1), ("text", 1, 0)],
        "stage_fin": [("date", 1, 0), ("number", 2, 1), ("text", 1, 1)],
    }
    expected = [
        (column, *counts)
        for column, column_counts in type_counts.items()
        for counts in column_counts
    ]
    assert_same_rows(cleaning.workbook_cell_types(spark, data_dir), expected)
