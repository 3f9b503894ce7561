"""Tests for the outputs, input validation and restarts of the four pipeline stages. All records are synthetic."""

import csv
import json
from datetime import date

import pytest
from pyspark.sql.functions import expr

from cohortmill import cli, schema
from cohortmill.operators.constraints import ConstraintViolation
from cohortmill.operators.profiling import row_counts
from cohortmill.operators.rows import InvalidInput
from cohortmill.plans import cleaning, dimensions, export, staging, warehouse, workflow
from cohortmill.plans.staging import FILE_VALIDATION_RESULTS, STAGING, RefreshResult
from cohortmill.sources import deliveries
from cohortmill.sources.jdbc import open_database
from cohortmill.sources.store import Store
from cohortmill.sources.tables import Star, staging_rows, read_stored_star
from tests.support import scenario
from tests.support.files import (
    build_csv_text,
    write_files,
    local,
    build_record_workbook,
    read_csv_data_lines,
)
from tests.support.frames import assert_same_rows, settings, sheet, staged


@pytest.fixture
def workbook_folder(tmp_path):
    rows_by_file = {"9.xlsx": scenario.ROWS[:1], "10.xlsx": scenario.ROWS[1:]}
    files = {name: build_record_workbook(rows) for name, rows in rows_by_file.items()}
    return write_files(tmp_path / "workbooks", {**files, "11.xlsx": b"not a workbook"})


@pytest.fixture
def workspace(spark, tmp_path):
    return workflow.Workspace.at(spark, str(tmp_path / "work space"))


def read_flat_lines(path):
    return sorted(line.split(",", 1)[1] for line in read_csv_data_lines(path))


class TestClean:
    def test_publishes_csv_and_quality_report(self, spark, store):
        for rows in (scenario.ROWS[:1], scenario.ROWS):
            with store.load() as load:
                cleaning.publish(cleaning.person_years(sheet(spark, rows)), load)
        snapshot = store.snapshot()
        lines = read_csv_data_lines(snapshot.path(cleaning.PERSON_YEARS))
        assert (
            len(lines) == 7 and "Morel,Eva,2002-01-01,,,,Chimie,,,NULL,,,,,,," in lines
        )
        assert any(
            "2020,France,Nord,Chimie; Physique; Économie,P1,bbb,True" in line
            for line in lines
        )
        assert (
            json.loads(local(snapshot.path(cleaning.QUALITY_REPORT)).read_text())
            == scenario.EXPECTED_REPORT
        )

    def test_only_internship_company_column_is_optional(self, spark):
        df = sheet(spark, [{"entreprise": "Acme"}]).drop("stage_entreprise")
        assert cleaning.person_years(df).first().stage_entreprise == "Acme"
        with pytest.raises(InvalidInput, match="annee, ecole"):
            cleaning.person_years(df.drop("ecole", "annee"))

    def test_cleans_rows_before_merging(self, spark):
        rows = [
            {"entreprise": "Acme", "stage_debut": "2020-09-01"},
            {"stage_entreprise": "Lab", "stage_fin": "2020-06-01"},
        ]
        merged_df = cleaning.person_years(sheet(spark, rows)).select(
            "stage_entreprise", "stage_debut", "stage_fin"
        )
        assert_same_rows(merged_df, [("Acme", date(2020, 9, 1), date(2020, 6, 1))])

    def test_boolean_parsing_differs_for_numeric_and_text_cells(self, store, tmp_path):
        cases = [
            (2, True),
            (1.5, True),
            (-1, True),
            (0.5, False),
            (0, False),
            ("2", None),
            ("0.5", None),
            (True, True),
        ]
        rows = [{"annee": year, "publie": cell} for year, (cell, _) in enumerate(cases)]
        required_headers = [
            header for header in schema.SHEET_HEADERS if header != "Stage_Entreprise"
        ]
        files = {
            "a.xlsx": build_record_workbook(rows, required_headers),
            "b.xlsx": build_record_workbook(rows, required_headers[2:]),
            "c.xlsx": b"",
        }
        with store.load() as load:
            merged_df = cleaning.clean_workbooks(
                write_files(tmp_path / "in", files), load
            )
        assert_same_rows(
            merged_df.select("annee", "publie"),
            [(year, flag) for year, (_, flag) in enumerate(cases)],
        )
        rejected_df = store.read(cleaning.REJECTED_WORKBOOKS).select(
            "file_name", "status", "missing_headers"
        )
        assert_same_rows(
            rejected_df,
            [
                ("b.xlsx", "missing_headers", "Nom,Prénom"),
                ("c.xlsx", "unreadable", None),
            ],
        )


class TestStage:
    FILES = {
        "good.csv": build_csv_text(
            [{"nom": " A ", "annee": "+2020", "publie": "true"}] * 2
        ),
        "bad.csv": build_csv_text([{"nom": "B"}, {"nom": "C", "stage_fin": "abc"}]),
        "empty.csv": "",
    }

    def test_loads_valid_files_and_reports_rejected_files(self, store, tmp_path):
        assert staging.refresh(
            write_files(tmp_path / "in", self.FILES), store
        ) == RefreshResult(3, 2, True, 2)
        assert_same_rows(
            store.read(STAGING).select("nom", "annee", "publie"),
            [("A", 2020, None)] * 2,
        )
        status_by_file = dict(
            store.read(FILE_VALIDATION_RESULTS).select("file_name", "status").collect()
        )
        assert status_by_file == {
            "good.csv": "ok",
            "bad.csv": "bad_values",
            "empty.csv": "no_rows",
        }

    def test_each_file_is_parsed_once(self, spark, store, tmp_path):
        files_df = deliveries.read_folder(
            spark, write_files(tmp_path / "in", self.FILES)
        )
        with store.load() as load:
            records_df = staging.ingest_delivery(files_df, load)
        write_files(tmp_path / "in", dict.fromkeys(self.FILES, "overwritten"))
        assert_same_rows(records_df.select("file_name", "nom"), [("good.csv", "A")] * 2)

    def test_rejected_delivery_preserves_existing_rows(self, spark, store, tmp_path):
        with store.load() as load:
            existing_df = load.replace(STAGING, staged(spark, [{"nom": "old"}]))
        with pytest.raises(InvalidInput):
            staging.refresh(str(tmp_path / "absent"), store)
        assert staging.refresh(
            write_files(tmp_path / "none", {}), store
        ) == RefreshResult(0, 0, False, 1)
        assert staging.refresh(
            write_files(tmp_path / "header", {"h.csv": build_csv_text([])}), store
        ) == RefreshResult(1, 1, False, 1)
        mixed_folder = write_files(tmp_path / "in", self.FILES)
        assert staging.refresh(
            mixed_folder, store, all_or_nothing=True
        ) == RefreshResult(3, 2, False, 1)
        assert_same_rows(store.read(STAGING), existing_df)

    def test_bulk_file_load_is_atomic(self, store, tmp_path):
        files = {
            **self.FILES,
            "header.csv": build_csv_text([]),
            "short.csv": build_csv_text([{}], schema.RECORD_COLUMNS[2:]),
        }
        folder = write_files(tmp_path / "in", files)
        assert staging.refresh_from_bulk_file(f"{folder}/good.csv", store) == 2
        for name, expected_error in {
            "bad": "stage_fin is not a valid date",
            "header": "no rows",
            "short": "nom, prenom",
        }.items():
            with pytest.raises(Exception, match=expected_error):
                staging.refresh_from_bulk_file(f"{folder}/{name}.csv", store)
        assert_same_rows(store.read(STAGING).select("nom", "annee"), [("A", 2020)] * 2)


class TestModel:
    def test_reproducible_ids_are_independent_of_row_order(
        self, spark, store, awkward_dir
    ):
        df, builds = staging_rows(spark, awkward_dir), []
        for staging_df in (df, df.repartition(3)):
            with store.load() as load:
                builds.append(warehouse.build(staging_df, load, reproducible_ids=True))
        for name in schema.STAR_TABLES:
            assert_same_rows(*(star.read(name) for star in builds))

    def test_tables_have_expected_schema_and_consecutive_ids(
        self, spark, store, awkward_dir
    ):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ), store.load() as load:
            star = warehouse.build(staging_rows(spark, awkward_dir), load)
        for name, df in star.tables().items():
            assert dict(df.dtypes) == schema.STAR_TYPES[name] and df.columns == list(
                schema.STAR_TYPES[name]
            )
            ids = sorted(row[0] for row in df.collect())
            assert ids == list(range(1, len(ids) + 1))
        subject_list_keys = sorted(
            set(star.facts.select("id_etudiant", "annee", "id_matiere").collect())
        )
        assert [row.id_matiere for row in subject_list_keys] == list(
            range(1, star.subject_lists.count() + 1)
        )

    @pytest.mark.parametrize(
        ("column", "value", "complaint"),
        [
            ("annee", "int(NULL)", "year_filled"),
            ("id_projet", "-1L", "id_projet dangles"),
        ],
    )
    def test_constraint_violation_prevents_publishing(
        self, spark, store, monkeypatch, column, value, complaint
    ):
        build_facts = dimensions.facts
        monkeypatch.setattr(
            dimensions,
            "facts",
            lambda *args: build_facts(*args).withColumn(column, expr(value)),
        )
        with pytest.raises(ConstraintViolation, match=complaint), store.load() as load:
            warehouse.build(
                staged(
                    spark, [{"nom": "A", "prenom": "B", "annee": 2020, "matiere": "C"}]
                ),
                load,
            )
        assert not store.snapshot().folders


def test_flat_export_is_sorted_across_part_files(spark, store, sample_dir):
    star = read_stored_star(spark, sample_dir)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), store.load() as load:
        export.export_star(star, load, ";")
    part_files = sorted(local(load.path(export.FLAT)).glob("part-*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines(True), delimiter=";")
    ]

    student_ids = {row.id_etudiant for row in star.students.collect()}
    student_by_fact = {
        row.id_template: row.id_etudiant
        for row in star.facts.collect()
        if row.id_etudiant in student_ids
    }
    sort_keys = [
        (student_by_fact.get(int(row["id_template"]), float("inf")), int(row["annee"]))
        for row in rows
    ]
    assert (
        len(part_files) > 1
        and sort_keys == sorted(sort_keys)
        and sort_keys[-1][0] == float("inf")
    )


def test_rerun_overwrites_exports_at_fixed_paths(spark, store, tiny_dir, awkward_dir):
    for data_dir in (tiny_dir, awkward_dir):
        with store.load() as load:
            export.export_star(read_stored_star(spark, data_dir), load)
    assert sorted(path.name for path in local(store.root).glob("[!_]*")) == sorted(
        export.EXPORT_TYPES
    )
    assert (
        len(read_csv_data_lines(f"{store.root}/{schema.FACTS}"))
        == read_stored_star(spark, awkward_dir).facts.count()
    )


class TestWorkflow:
    def test_runs_end_to_end_from_sheet_rows(self, spark, workspace):
        workflow.run_from_sheet(sheet(spark, scenario.ROWS), workspace)
        assert (
            workspace.clean.snapshot().read_json(cleaning.QUALITY_REPORT)
            == scenario.EXPECTED_REPORT
        )
        assert (
            dict(row_counts(Star(workspace.warehouse.read).tables()).collect())
            == scenario.EXPECTED_ROW_COUNTS
        )
        assert read_flat_lines(
            workspace.exports.snapshot().path(export.FLAT)
        ) == sorted(scenario.EXPECTED_FLAT_LINES)

    def test_restart_reruns_only_incomplete_or_stale_stages(
        self, workspace, workbook_folder
    ):
        def list_tables_on_disk():
            return sorted(
                marker.parent.name
                for marker in local(workspace.warehouse.root).rglob("_SUCCESS")
            )

        def crash_after_dimensions(step):
            assert list_tables_on_disk() == sorted(schema.DIMENSIONS)
            scenario.stop(step)

        with pytest.raises(scenario.SimulatedCrash):
            workflow.run_from_workbooks(
                workbook_folder, workspace, on_written=crash_after_dimensions
            )
        assert not workspace.warehouse.snapshot().folders

        assert workflow.run_from_workbooks(workbook_folder, workspace) == [
            "model",
            "export",
        ]
        assert list_tables_on_disk() == sorted(schema.STAR_TABLES)
        assert read_flat_lines(
            workspace.exports.snapshot().path(export.FLAT)
        ) == sorted(scenario.EXPECTED_FLAT_LINES)
        assert workflow.run_from_workbooks(workbook_folder, workspace) == []
        assert workflow.run_from_workbooks(
            workbook_folder, workspace, separator=";"
        ) == ["export"]
        write_files(
            local(workbook_folder),
            {"12.xlsx": build_record_workbook([{"nom": "Late"}])},
        )
        assert workflow.run_clean(workbook_folder, workspace.clean)
        assert workflow.run_stage(workspace.clean, workspace.staging)
        assert workspace.staging.read(STAGING).count() == 8

    def test_delivery_without_rows_does_not_truncate_staging_table(
        self, spark, workspace, tmp_path
    ):
        with workspace.staging.load() as load:
            load.replace(STAGING, staged(spark, [{"nom": "old"}]))
        with pytest.raises(InvalidInput, match="no rows"):
            workflow.run_from_workbooks(
                write_files(tmp_path / "in", {"1.xlsx": b"cut off"}), workspace
            )
        assert workspace.staging.read(STAGING).count() == 1


class TestCommandLine:
    @pytest.fixture
    def command(self, spark, capsys, monkeypatch):
        monkeypatch.setattr(cli, "build_session", lambda: spark)

        def run_cli(*args, status=0):
            assert cli.main(list(map(str, args))) == status
            captured = capsys.readouterr()
            return json.loads(captured.out) if captured.out else captured.err

        return run_cli

    def test_runs_each_stage_separately(
        self, spark, command, workbook_folder, tmp_path
    ):
        clean, ods, dwh, out = (
            tmp_path / name for name in ("clean", "ods", "dwh", "out")
        )
        clean_result = command(
            "clean", workbook_folder, clean, "--workbook-copy", "--single-file"
        )
        assert len((clean / "person_years.csv").read_text().splitlines()) == 8
        assert (clean_result["quality_report"], clean_result["rejected_files"]) == (
            scenario.EXPECTED_REPORT,
            1,
        )
        assert (
            local(clean_result["outputs"][cleaning.WORKBOOK_COPY]) / "1.xlsx"
        ).exists()
        assert (
            command("stage", clean_result["outputs"][cleaning.PERSON_YEARS], ods)[
                "rows"
            ]
            == 7
        )
        assert command("stage", clean, ods)["rows"] == 7
        assert command("model", ods, dwh) == scenario.EXPECTED_ROW_COUNTS
        assert read_flat_lines(
            command("export", dwh, out)[export.FLAT]["path"]
        ) == sorted(scenario.EXPECTED_FLAT_LINES)
        single_file = local(
            command("export", dwh, out, "--single-files")[f"{export.FLAT}.csv"]["path"]
        )
        assert len(single_file.read_text().splitlines()) == 1 + len(
            scenario.EXPECTED_FLAT_LINES
        )
        expected_2020_count = sum(
            line.startswith("2020,") for line in scenario.EXPECTED_FLAT_LINES
        )
        assert (
            command("fetch", dwh, tmp_path / "roll", "--year", 2020)["rows"]
            == expected_2020_count
            > 0
        )
        purge_result = command("purge", ods, dwh, tmp_path / "purged", 3000)
        assert (
            purge_result["deleted"][schema.FACTS],
            purge_result["kept"][schema.FACTS],
        ) == (len(scenario.EXPECTED_FLAT_LINES), 0)
        with open_database(spark, "dwh") as database:
            assert (
                command("to-database", dwh, database.url, "dwh")
                == scenario.EXPECTED_ROW_COUNTS
            )
            assert (
                command("count", database.url)
                == command("count", dwh)
                == scenario.EXPECTED_ROW_COUNTS
            )
            assert read_flat_lines(
                command("export", database.url, out)[export.FLAT]["path"]
            ) == sorted(scenario.EXPECTED_FLAT_LINES)
        reported_counts = Store(spark, str(out)).snapshot().notes["row_counts"]
        assert reported_counts == {
            **scenario.EXPECTED_ROW_COUNTS,
            export.FLAT: len(scenario.EXPECTED_FLAT_LINES),
        }
        assert (
            command("restore", out, tmp_path / "restored")
            == scenario.EXPECTED_ROW_COUNTS
        )

    def test_folder_without_valid_workbooks_leaves_outputs_unchanged(
        self, command, workbook_folder, tmp_path
    ):
        def read_outputs():
            return {
                path: path.read_bytes()
                for path in (tmp_path / "out").rglob("*")
                if path.is_file()
            }

        invalid_folder = write_files(
            tmp_path / "unusable",
            {"1.xlsx": b"cut off", "2.xlsx": build_record_workbook([])},
        )
        assert (
            "1 no_rows, 1 unreadable"
            in command("run", invalid_folder, tmp_path / "out", status=1)
            and not read_outputs()
        )
        command("clean", workbook_folder, tmp_path / "out" / "clean")
        original_outputs = read_outputs()
        assert "no files" in command(
            "run", write_files(tmp_path / "none", {}), tmp_path / "out", status=1
        )
        assert "no usable workbook" in command(
            "clean", invalid_folder, tmp_path / "out" / "clean", status=1
        )
        assert (
            read_outputs() == original_outputs
            and len(read_csv_data_lines(f"{tmp_path}/out/clean/person_years")) == 7
        )

    def test_invalid_input_reports_error_and_exits_with_status_one(
        self, command, tmp_path
    ):
        assert "There is no" in command(
            "run", tmp_path / "absent", tmp_path / "out", status=1
        )
        assert "No completed load" in command(
            "model", tmp_path / "absent", tmp_path / "out", status=1
        )
        header_only_file = f"{write_files(tmp_path / 'in', {'header.csv': build_csv_text([])})}/header.csv"
        assert (
            command("stage", header_only_file, tmp_path / "ods", status=1)[
                "rejected_files"
            ]
            == 1
        )
