"""Small versions of all input tables, populated mostly with edge cases.

All names and corrupted values are synthetic. Values are sampled from small pools so that
nulls, ties, duplicates and near-duplicates occur together in every combination.
"""

import csv
import random
from datetime import UTC, date, datetime

import pyarrow.parquet as pq

from cohortmill import schema
from tests.support.files import build_csv_text, build_record_workbook
from tests.support.frames import create_arrow_table

TABLE_TYPES = {
    **schema.STAR_TYPES,
    "sheet_rows": schema.SHEET_ROW_TYPES,
    "ods_etudiants": schema.RECORD_TYPES,
    "csv_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "workbooks": {"file_id": "bigint", "file_name": "string", "content": "binary"},
    "match_labels": {
        "pair_id": "bigint",
        "row_id_a": "bigint",
        "row_id_b": "bigint",
        "same_person": "boolean",
    },
}

NULL_LIKE_VALUES = [None, None, "", " ", "NULL", "null", "Null"]
NAMES = [
    "Zoé",
    "Zoé",
    "Zoé",
    "le Vornet",
    "le Vornet",
    "LE  VORNET",
    "le Vornat",
    "ZOE",
    "Zoe\N{COMBINING ACUTE ACCENT}",
]
RARE_NAMES = [None, "", "null", "ﬁl", "Fil", "Йод", "#d'Or|val", "Zo"]
PLACES = [
    "Nord",
    "Nord",
    "Nord",
    "Sud",
    "Sud",
    " Sud ",
    "nord",
    "Nord S.A.",
    "Nord\N{NO-BREAK SPACE}SA",
    'Île, "l\'";',
]
SUBJECTS = [
    "Chimie",
    "Économie;Chimie",
    "chimie ;; Zoologie\t",
    "Physique; Chimie; Chimie; Économie",
    ";",
    "Œuvre",
]
DESCRIPTIONS = ["aa", "bb", "😀😀😀", "abcd", 'two\r\nlines \\" end\\', "long " * 9000]
DATES = [
    None,
    date(2001, 3, 4),
    date(2001, 3, 4),
    date(2001, 4, 3),
    date(2001, 3, 31),
    date(2004, 2, 29),
]
RAW_DATES = [
    *(
        "2001-03-04",
        "4/3/2001",
        "04-03-2001",
        "3/4/2001",
        "03/31/2001",
        "29 FEBRUARY 2004",
        " 20010304\t",
        None,
    ),
    *(
        "2001-3-4 23:59:59",
        "2001-03-04 24:00:00",
        "29/02/2001",
        "4/3/01",
        "4/4/2001",
        "1/1/0000",
        "0001-01-01",
        "",
    ),
]
RAW_YEARS = [
    "2020",
    "2020",
    "2021",
    " 2021.0",
    "2.02e3",
    "2020.5",
    "2020d",
    "99999999999",
    "",
    None,
]
RAW_FLAGS = [
    "oui",
    "True",
    "False",
    " NON\N{NO-BREAK SPACE}",
    "1.00",
    "×",
    "2",
    "",
    None,
]


def _generate_text(rng, column):
    if column in schema.NAME_COLUMNS:
        return rng.choice(NAMES if rng.random() < 0.8 else RARE_NAMES)
    pool = (
        SUBJECTS
        if "matiere" in column
        else DESCRIPTIONS if "description" in column else PLACES
    )
    return rng.choice(pool if rng.random() < 0.7 else NULL_LIKE_VALUES)


def _generate_typed_row(rng, column_types, years):
    pools = {"date": DATES, "int": years, "boolean": [None, True, False]}
    row = {
        name: rng.choice(pools[dtype])
        for name, dtype in column_types.items()
        if dtype in pools
    }
    return row | {
        name: _generate_text(rng, name)
        for name, dtype in column_types.items()
        if dtype == "string"
    }


def _generate_raw_row(rng):
    row = {name: _generate_text(rng, name) for name in schema.TEXT_COLUMNS} | {
        name: rng.choice(RAW_DATES) for name in schema.DATE_COLUMNS
    }
    return row | {"annee": rng.choice(RAW_YEARS), "publie": rng.choice(RAW_FLAGS)}


def _generate_star_tables(rng):
    row_counts = {
        **dict.fromkeys(schema.STAR_TABLES, 60),
        schema.SCHOOLS: 5,
        schema.FACTS: 200,
    }
    ids = {
        schema.PRIMARY_KEYS[table]: rng.sample(range(-5, 400), count)
        for table, count in row_counts.items()
    }
    tables = {}
    for table, column_types in schema.STAR_TYPES.items():
        primary_key, *foreign_keys = (
            name for name in column_types if name.startswith("id_")
        )
        pools = {
            name: [None, 400, 2**40, *ids[name][:1] * 20, *ids[name][:-2]]
            for name in foreign_keys
        }
        tables[table] = [
            {
                primary_key: row_id,
                **{name: rng.choice(pool) for name, pool in pools.items()},
            }
            | _generate_typed_row(rng, column_types, [2017, 2019, 2020])
            for row_id in ids[primary_key]
        ]
    for school, name in zip(
        tables[schema.SCHOOLS], ["Nord", "Sud", "", "Est", "Ouest"]
    ):
        school["nom_ecole"] = name
    return tables


def _generate_csv_contents(rng):
    def generate_rows(count):
        return [
            _generate_typed_row(
                rng, schema.RECORD_TYPES, [None, 2020, 2021, "+2022", " NULL "]
            )
            for _ in range(count)
        ]

    reordered_columns = ["extra", *reversed(schema.RECORD_COLUMNS), "nom"]
    valid_csv = build_csv_text(generate_rows(30), lineterminator="\n")
    return [
        *(
            "",
            "\n\r\n",
            build_csv_text([]),
            valid_csv,
            valid_csv,
            valid_csv.rstrip("\n"),
            f"\n{valid_csv}\n\nshort,record\n \n",
        ),
        build_csv_text(generate_rows(20), reordered_columns, quoting=csv.QUOTE_ALL),
        build_csv_text(generate_rows(3), schema.RECORD_COLUMNS[1:]),
        build_csv_text(generate_rows(3), delimiter=";"),
        build_csv_text(
            [
                *generate_rows(2),
                {"annee": "2020.0"},
                {"stage_fin": "2021-02-29"},
                {"date_naissance": "0000-01-01"},
            ]
        ),
        build_csv_text([])
        + 'a"b,"c"d,,2020'
        + ",x" * 4
        + ",,true"
        + "," * 7
        + ",surplus\n",
    ]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    raw_rows = [_generate_raw_row(rng) for _ in range(300)]
    raw_rows += rng.choices(raw_rows, k=40) + raw_rows[:1] * 150 + [{}, {}]
    raw_rows += [
        {"ecole": "Ouest", "stage_debut": "12/25/2020", "stage_fin": " 1/2/2021"}
    ]
    row_ids = rng.sample(range(-50, 5000), len(raw_rows))
    year_boundary = [
        datetime(2020, 12, 31, 23, 30, tzinfo=UTC),
        datetime(2021, 1, 1, 0, 30, tzinfo=UTC),
    ]
    timestamps = [*year_boundary, datetime(2023, 6, 1, tzinfo=UTC)]
    staging_rows = [
        _generate_typed_row(rng, schema.RECORD_TYPES, [None, 2019, 2020, 2021, 2023])
        for _ in range(200)
    ]
    alumni_rows = [
        {"nom": "Ancien", "prenom": first_name, "annee": year}
        for first_name, year in (("Élève", 2015), ("ELEVE", None))
    ]
    workbook_rows = [
        {name: cell for name, cell in row.items() if name != "description_projet"}
        for row in raw_rows
    ]
    workbooks = [
        build_record_workbook(workbook_rows[:40]),
        build_record_workbook(workbook_rows[30:60]),
        build_record_workbook([]),
        b"",
        b"PK cut off",
    ]
    tables = {
        **_generate_star_tables(rng),
        "sheet_rows": [
            {"row_id": n, "entered_at": rng.choice(timestamps), **row}
            for n, row in zip(row_ids, raw_rows)
        ],
        "ods_etudiants": [
            *staging_rows,
            *rng.choices(staging_rows, k=30),
            *staging_rows[:1] * 100,
            {},
            *alumni_rows,
        ],
        "csv_files": [
            (3 * n - 9, "../same name.csv", text)
            for n, text in enumerate(_generate_csv_contents(rng))
        ],
        "workbooks": [
            (10 - n, "same.xlsx", content) for n, content in enumerate(workbooks)
        ],
        "match_labels": [
            (n, *rng.choices([*row_ids, 9999], k=2), rng.choice([None, True, False]))
            for n in range(40)
        ],
    }
    return write_tables(output_dir, tables)


def write_empty_tables(output_dir):
    return write_tables(output_dir, dict.fromkeys(TABLE_TYPES, []))


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLE_TYPES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
