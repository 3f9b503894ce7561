"""Tests for match key ordering and restoring a warehouse from its exports. All records are synthetic."""

from datetime import date

import pytest

from cohortmill import schema
from cohortmill.operators.rows import InvalidInput
from cohortmill.plans import cleaning, restoring
from tests.support.files import write_files
from tests.support.frames import assert_same_rows, sheet


class TestDates:

    def test_sorts_by_concatenated_match_key(self, spark):
        keys = [
            ("ab", None, "999"),
            ("a", "2001-01-01", "2020"),
            ("a", "2001-01-01", "999"),
            ("a", None, None),
        ]
        df = sheet(
            spark,
            [dict(zip(["nom", "date_naissance", "annee"], key)) for key in keys[::-1]],
        )
        sorted_rows = (
            cleaning.sort_by_match_key(cleaning.person_years(df))
            .select("nom", "annee")
            .collect()
        )
        assert sorted_rows == [("Ab", 999), ("A", 2020), ("A", 999), ("A", None)]


class TestRestore:
    FILES = {
        f"{table}.csv": ",".join(columns) + "\n"
        for table, columns in schema.STAR_TYPES.items()
    }

    def test_preserves_large_ids_and_text_from_external_exports(self, store, tmp_path):
        files = {
            **self.FILES,
            "fait_annee.csv": self.FILES["fait_annee.csv"]
            + f"1,2020,35.0,,{2**63 - 1}.0,-4,{2**53 + 1}\n",
            "dimension_projet.csv": 'publier,description,nom_projet,id_projet\r\nTrue," a,""b""\n",NULL,7\r\n',
        }
        with store.load() as load:
            star = restoring.restore_star(write_files(tmp_path / "in", files), load)
        assert_same_rows(star.facts, [(1, 2020, 35, None, 2**63 - 1, -4, 2**53 + 1)])
        assert_same_rows(star.projects, [(7, "NULL", ' a,"b"\n', True)])
        assert {
            table: dict(df.dtypes) for table, df in star.tables().items()
        } == schema.STAR_TYPES

    @pytest.mark.parametrize(
        ("content", "complaint"),
        [
            (None, "no export dimension_projet"),
            ("id_projet\n", "description, nom_projet"),
            (
                FILES["dimension_projet.csv"] + "1.5,,,\n",
                "id_projet is not a valid bigint: 1.5",
            ),
            (
                FILES["dimension_projet.csv"] + "1,,,yes\n",
                "publier is not a valid boolean",
            ),
            (
                FILES["dimension_projet.csv"] + "1,,\n",
                "Record 1 of dimension_projet.csv does not have 4 fields",
            ),
        ],
    )
    def test_invalid_export_commits_no_tables(
        self, store, tmp_path, content, complaint
    ):
        files = {
            name: text
            for name, text in {**self.FILES, "dimension_projet.csv": content}.items()
            if text
        }
        with pytest.raises(InvalidInput, match=complaint), store.load() as load:
            restoring.restore_star(write_files(tmp_path / "in", files), load)
        assert not store.snapshot().folders
