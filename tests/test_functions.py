"""Test the column cleaning functions on hand-picked and random text. All names and malformed values are synthetic."""

import random
import sys
import unicodedata
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cohortmill.functions import dates, lists, text, values
from tests.support.frames import create_dataframe, records, settings

NBSP = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
THIRD_OF_APRIL = date(2020, 4, 3)

CASES = {
    text.strip: {
        f"\t a  b{NBSP}\x85": "a  b",
        "\x1ca": "\x1ca",
        "à": "à",
        " ": "",
        None: None,
    },
    text.squeeze_whitespace: {
        "  a \t b\n": "a b",
        f"a{NBSP}b": "a b",
        "a\x1c\x1fb\N{IDEOGRAPHIC SPACE}": "a b",
        "a\N{ZERO WIDTH SPACE}b": "a\N{ZERO WIDTH SPACE}b",
        "   ": "",
        "Null": "Null",
        None: None,
    },
    text.name_case: {
        "JEAN-PIERRE": "Jean-Pierre",
        "D'ORVAL-BRUZAC": "d'Orval-Bruzac",
        "o'neil": "O'Neil",
        " DE  LA\tTOUR ": "de la Tour",
        "Des Les": "des les",
        "leduc": "Leduc",
        "anne L.": "Anne l.",
        "de2 _la": "De2 _La",
        f"he{COMBINING_ACUTE}lene": f"He{COMBINING_ACUTE}Lene",
        f"Le{COMBINING_ACUTE}a": f"le{COMBINING_ACUTE}A",
        "ﬁlou": "Filou",
        "ΟΔΟΣ": "Οδος",
        " ": "",
        None: None,
    },
    text.fold_accents: {
        "Éloïse": "eloise",
        "ﬁn": "fin",
        "Œuvre ø ß": "œuvre ø ß",
        "Йод": "иод",
        "İ": "i",
        None: "",
    },
    text.company_key: {
        "Léger S.A.R.L.": "leger",
        "A SA SAS": "a sa",
        "Visa": "visa",
        "SA": "sa",
    },
    text.empty_to_null: {"": None, " ": " ", None: None},
    text.null_word_to_null: {
        "nUlL": None,
        "": None,
        " NULL": " NULL",
        "NULL\n": "NULL\n",
    },
    text.null_sentinels: {
        f" a\n b{NBSP}": "a\n b",
        " Null ": None,
        " ": None,
        "N/A": "N/A",
    },
    text.trim_sentinels: {
        " NULL ": None,
        "null": None,
        "": None,
        "Null": "Null",
        "\ta ": "\ta",
    },
    values.lenient_boolean: {
        **dict.fromkeys([" OUI ", "1", "1.00", "X", "✔", "PUBLIÉ", "True"], True),
        **dict.fromkeys(["0.0", "×", "Non publié", f"NON{NBSP}", "✗"], False),
        **dict.fromkeys(["2", "0.5", "1.", "publie", "non  publié", "", None]),
    },
    values.number_to_boolean: {
        **dict.fromkeys(["2", "1.5", "-0.6", "1e300"], True),
        **dict.fromkeys(["0", "0.5", "-0.5"], False),
        **dict.fromkeys(["NaN", "Infinity", None]),
    },
    values.strict_boolean: {
        " True ": True,
        "False": False,
        "true": None,
        "1": None,
        "NULL": None,
    },
    values.lenient_integer: {
        **dict.fromkeys(
            [
                "2020",
                "2020.0",
                f"+2020.{NBSP}",
                "2.02e3",
                "20200E-1",
                "00000000002020",
                ".202e4",
            ],
            2020,
        ),
        **{"-2147483648": -(2**31), "2147483647": 2**31 - 1, "-0.0": 0, "0e999": 0},
        **dict.fromkeys(
            [
                "2020.5",
                "2020d",
                "2020-2021",
                "?",
                "",
                "2147483648",
                "1e999",
                "1e-999",
                "NaN",
                "0x7e4",
            ]
        ),
        **dict.fromkeys(["2020.00000000000000001", "２０２０", ".", "20 20", None]),
    },
    values.strict_integer: {
        "+2020": 2020,
        "-7": -7,
        "2020.0": None,
        "2147483648": None,
        "2020\n": None,
    },
    dates.lenient_date: {
        **dict.fromkeys(
            [
                "2020-4-3",
                "03/04/2020",
                "3-04-2020",
                "2020/04/03",
                "3.4.2020",
                "20200403",
            ],
            THIRD_OF_APRIL,
        ),
        **dict.fromkeys(
            [f" 3 aPRIL 2020{NBSP}", "2020-04-03 23:5:59", "3/4/2020\n"], THIRD_OF_APRIL
        ),
        **{
            "04/25/2020": date(2020, 4, 25),
            "29/2/2020": date(2020, 2, 29),
            "1582-10-10": date(1582, 10, 10),
        },
        **{"0001-01-01": date.min, "31 December 9999": date.max},
        **dict.fromkeys(
            [
                "31/02/2020",
                "02/30/2020",
                "29/2/1900",
                "04-25-2020",
                "03/04/98",
                "44000",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            [
                "2020-04-03 24:00:00",
                "2020-04-03T10:00:00",
                "3 Apr 2020",
                "31 April 2020",
                "3 avril 2020",
            ]
        ),
        **dict.fromkeys(
            ["2020-04", "2020043", "x3/4/2020", "3/4/2020\nx", "--", "", " ", None]
        ),
    },
    dates.strict_date: {
        "2020-04-03": THIRD_OF_APRIL,
        **dict.fromkeys(["2020-4-3", "2021-02-29", "0000-01-01"]),
    },
    dates.iso_date: {"2020-04-03 10:00:00": "2020-04-03", None: ""},
    lists.split_list: {f"a ; b c;;{NBSP}a\n": ["a", "b c", "a"], " ; ": [], None: []},
    lists.has_items: {";a": True, f" ;{NBSP}": False, None: False},
    lists.item_set: {"é;b;B;b": ["B", "b", "é"]},
}


def apply_to_cells(spark, function, cells):
    df = create_dataframe(
        spark, {"cell": "string"}, [(cell,) for cell in cells]
    ).repartition(2)
    return {
        row["cell"]: row["result"]
        for row in records(df.withColumn("result", function(F.col("cell"))))
    }


def generate_random_texts(alphabet, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_cells(spark, function, CASES[function]) == CASES[function]


def test_name_case_without_particles_is_unicode_title_case(spark):
    cells = generate_random_texts(
        f"aaaBBéÉœßﬁǆΣσЙ中😀1_-'$\\ \t{NBSP}{COMBINING_ACUTE}\U00010428"
    )
    expected = {cell: " ".join(cell.split()).lower().title() for cell in cells}
    assert (
        apply_to_cells(spark, lambda col: text.name_case(col, particles=()), cells)
        == expected
    )


def test_name_case_is_idempotent(spark):
    normalized = apply_to_cells(
        spark, text.name_case, generate_random_texts("dDlLeEasu '-1")
    ).values()
    assert apply_to_cells(spark, text.name_case, normalized) == {
        name: name for name in normalized
    }


def test_fold_accents_matches_unicodedata_for_every_character(spark):
    unassigned = ("Cn", "Co", "Cs")
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in unassigned
    ]
    combining_marks = {
        ord(character): None
        for character in characters
        if unicodedata.combining(character)
    }
    cells = [
        " ".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    expected = {
        cell: unicodedata.normalize("NFKD", cell).translate(combining_marks).lower()
        for cell in cells
    }
    assert apply_to_cells(spark, text.fold_accents, cells) == expected


def test_long_strings_are_cleaned_without_truncation(spark):
    cell = "é" + " " * 200_000 + "x;" * 100_000 + "END"
    assert (
        apply_to_cells(spark, text.name_case, [cell])[cell]
        == "É " + "X;" * 100_000 + "End"
    )
    assert len(apply_to_cells(spark, lists.split_list, [cell])[cell]) == 100_001
    assert apply_to_cells(spark, dates.lenient_date, [cell])[cell] is None


def test_lenient_date_accepts_custom_formats(spark):
    month_first = apply_to_cells(
        spark,
        lambda col: dates.lenient_date(col, ["M/D/Y", "Month D, Y"]),
        ["4/3/2020", "April 3, 2020"],
    )
    assert set(month_first.values()) == {THIRD_OF_APRIL}


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(2020, 12, 31, 23, 30, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        rows = (
            create_dataframe(spark, {"at": "timestamp"}, zip(timestamps))
            .select(dates.utc_date(F.col("at")))
            .collect()
        )
    assert [day for (day,) in rows] == [timestamp.date() for timestamp in timestamps]
