"""Tests for the connectors and the store. Edge-case and corrupt file contents are synthetic."""

import csv
import io
import random
import tempfile
import zipfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, rand, spark_partition_id

from cohortmill.operators.profiling import row_counts
from cohortmill.operators.rows import InvalidInput
from cohortmill.session import run_concurrently
from cohortmill.sources import (
    csv_records,
    csv_tables,
    deliveries,
    filesystem,
    workbooks,
)
from cohortmill.sources.jdbc import open_database
from cohortmill.sources.keyed_table import KeyedTable
from cohortmill.sources.scratch import materialize, new_scratch_path, temporary_steps
from cohortmill.sources.shipping import ship_library
from cohortmill.sources.store import MissingOutputError, Store
from cohortmill.sources.workbook_sink import write_workbooks
from tests.support import scenario
from tests.support.files import RawCell, write_files, local, workbook
from tests.support.frames import assert_same_rows, create_dataframe

EDGE_CASE_TEXTS = [
    "#a",
    " a ",
    "a\rb",
    "a\r\nb",
    "a\n",
    '"',
    'a"b',
    'a"\x00"b',
    "\\",
    'a\\"',
    "\t",
    "a;b",
    "a,b",
    "é😀",
    "NULL",
    "x" * 70_000,
]


def files(spark, contents):
    types = {"file_id": "bigint", "file_name": "string", "content": "binary"}
    encoded = (
        content.encode() if isinstance(content, str) else content
        for content in contents
    )
    return create_dataframe(
        spark, types, [(n, "same name", content) for n, content in enumerate(encoded)]
    )


def inject_failure(df):
    return df.filter(assert_true(rand() > 2).isNull())


class TestCsvRecords:
    def test_matches_stdlib_parser_on_random_input(self, spark):
        rng = random.Random(2)
        tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\r", "\\"]
        contents = [
            rng.choice(["x,y,z\n", '\n"z",x,q,x\r\n', ""])
            + "".join(rng.choices(tokens, k=25))
            for _ in range(1500)
        ]
        expected = []
        for file_id, content in enumerate(contents):
            header, *rows = [
                row for row in csv.reader(io.StringIO(content, newline="")) if row
            ]
            for record_no, row in enumerate(rows, 1):
                fields = dict(zip(header, row + [""] * len(header)))
                expected.append(
                    (file_id, record_no, *(fields.get(name) or None for name in "xyz"))
                )
        assert_same_rows(
            csv_records.read_records(files(spark, contents), "xyz").drop("file_name"),
            expected,
        )

    def test_large_quoted_field_is_not_truncated(self, spark):
        content = 'x\n"' + 'a""\n' * 200_000 + '"\nlast'
        assert_same_rows(
            csv_records.read_records(files(spark, [content]), "x").select("x"),
            [('a"\n' * 200_000,), ("last",)],
        )

    def test_large_file_is_split_across_partitions(self, spark):
        large_csv = "x,y\n" + "".join(
            f'{n},"{"padding" * 9}\n"\n' for n in range(1, 20_001)
        )
        df = csv_records.read_records(files(spark, [large_csv, "y,x\n,1"]), "x").select(
            "file_id", "record_no", "x"
        )
        assert_same_rows(df, [(1, 1, "1"), *((0, n, str(n)) for n in range(1, 20_001))])
        partition_ids_df = (
            df.filter("file_id = 0").select(spark_partition_id()).distinct()
        )
        assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


class TestCsvTables:
    TYPES = {"text": "string", "id": "bigint", "day": "date", "flag": "boolean"}

    @pytest.mark.parametrize("separator", [",", ";"])
    def test_round_trip_with_minimal_quoting(self, spark, tmp_path, separator):
        rows = [
            (text, 2**40, date(1, 2, 3), n % 2 == 0)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ] + [(None,) * 4]
        folder = tmp_path / "export"
        csv_tables.write_csv(
            create_dataframe(spark, self.TYPES, rows).coalesce(1),
            str(folder),
            separator,
        )

        expected = io.StringIO()
        csv.writer(expected, delimiter=separator, lineterminator="\n").writerows(
            [self.TYPES, *rows]
        )
        assert next(folder.glob("*.csv")).read_bytes().decode() == expected.getvalue()
        assert_same_rows(
            csv_tables.read_typed_csv(spark, str(folder), self.TYPES, separator), rows
        )

    def test_resolves_columns_by_name(self, spark, tmp_path):
        folder = write_files(tmp_path, {"one.csv": 'extra,b,a\r\n1,"x,""y""",z\r\n'})
        assert_same_rows(
            csv_tables.scan_csv(spark, folder, ["a", "b"]), [("z", 'x,"y"')]
        )
        with pytest.raises(InvalidInput, match="c, d"):
            csv_tables.scan_csv(spark, folder, ["a", "c", "d"])


class TestWorkbooks:
    def test_decodes_all_cell_types(self, spark):
        cases = [
            *((text, text) for text in (" padded\t", "Null", " N/A", "<a&b>")),
            *((marker, None) for marker in workbooks.NULL_MARKERS),
            *zip(
                (2020.0, 0.5, 1e-7, 1e21, -0.0),
                ("2020", "0.5", "0.0000001", "1" + "0" * 21, "0"),
            ),
            *zip((True, False, date(2020, 4, 3)), ("True", "False", "2020-04-03")),
            (RawCell('s="2"><v>43924.99</v>'), "2020-04-03"),
            (RawCell('s="1"><v>59</v>'), "1900-02-28"),
            (RawCell('s="1"><v>1e12</v>'), None),
            (RawCell('s="3"><v>45</v>'), "45"),
            (RawCell('t="e"><v>#REF!</v>'), None),
            (RawCell('t="d"><v>2020-04-03T10:00:00</v>'), "2020-04-03"),
            (RawCell('t="str"><f>A1</f><v>result</v>'), "result"),
            (
                RawCell(
                    't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>guide</t></rPh></is>'
                ),
                "rich",
            ),
            ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
        ]
        decoded_df = workbooks.decode(
            files(spark, [workbook([["A"], *([cell] for cell, _ in cases)])]), ["A"]
        )
        expected = [(row_number, text) for row_number, (_, text) in enumerate(cases, 2)]
        assert_same_rows(
            workbooks.data_rows(decoded_df, ["A"]).select("sheet_row", "A"), expected
        )

    def test_validates_workbooks_and_extracts_rows_by_header(self, spark):
        wide_rows = [
            [*[None] * 27, "B", "other", "A", "B"],
            [],
            [*[None] * 27, 1, "x", date(2020, 4, 3), "second"],
            ["aside"],
        ]
        valid_xlsx = workbook(wide_rows, from_1904=True)
        contents = [
            valid_xlsx,
            workbook([["A", "B"], []]),
            workbook([["a", "B "], [1]]),
            workbook([[], ["A", "B"]]),
            valid_xlsx[:-30],
            b"",
        ]
        df = workbooks.decode(files(spark, contents), ["A", "B", "C"], optional=["C"])
        expected = [
            ("ok", "", 2),
            ("no_rows", "", 0),
            *[("missing_headers", "A,B", 1)] * 2,
            *[("unreadable", None, None)] * 2,
        ]
        assert_same_rows(
            workbooks.validate(df).drop("file_name"),
            [(n, *row) for n, row in enumerate(expected)],
        )
        rows_df = workbooks.data_rows(df, ["A", "B", "C"]).select(
            "file_id", "sheet_row", "A", "B", "C"
        )
        assert_same_rows(
            rows_df, [(0, 3, "2020-04-03", "1", None), (0, 4, None, None, None)]
        )

    def test_round_trip_preserves_values(self, spark, tmp_path):
        rows = [
            (text, n)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, "<a&b]]>😀", "\x00\x1b", "_x0041_", "_x0041\r", None]
            )
        ]
        df = create_dataframe(spark, {"a<b": "string", "n": "int"}, rows).coalesce(1)
        write_workbooks(df, str(tmp_path), "tab & name", rows_per_file=8)
        assert sorted(path.name for path in tmp_path.iterdir()) == [
            "1.xlsx",
            "2.xlsx",
            "3.xlsx",
        ]
        decoded_df = workbooks.decode(
            deliveries.read_folder(spark, str(tmp_path)), df.columns
        )
        rows_df = workbooks.data_rows(decoded_df, df.columns, null_values=[""]).select(
            *df.columns
        )
        assert_same_rows(rows_df, [(text, str(n)) for text, n in rows])

    def test_corrupt_files_do_not_fail_job(self, spark):
        rng = random.Random(4)
        valid_xlsx = workbook([["A"], ["x"], [1]])
        offsets = rng.sample(range(len(valid_xlsx)), 600)
        corrupt_files = [
            valid_xlsx[:offset] + rng.randbytes(2) + valid_xlsx[offset + 2 :]
            for offset in offsets
        ]
        results = workbooks.validate(
            workbooks.decode(files(spark, corrupt_files), ["A"])
        ).collect()
        assert len(results) == 600
        assert {(row.status, row.data_rows) for row in results} == {
            ("ok", 2),
            ("unreadable", None),
        }


class TestDeliveries:
    def test_unpacking_preserves_file_contents(self, spark, tmp_path):
        contents = [b"", b"\x00\xff", "é\r\n".encode()]
        folder = deliveries.unpack_archive(
            files(spark, contents), "csv", str(tmp_path / "rentrée 100%")
        )
        assert_same_rows(
            deliveries.read_folder(spark, folder).drop("length"),
            [(n, f"{n}.csv", content) for n, content in enumerate(contents)],
        )

    def test_accepts_arbitrary_file_names_and_ignores_hidden_files(
        self, spark, tmp_path
    ):
        folder = write_files(
            tmp_path,
            {
                "012_été.csv": "a",
                "no+number é%41.csv": "",
                "_SUCCESS": "",
                ".draft": "b",
            },
        )
        assert_same_rows(
            deliveries.read_folder(spark, folder).drop("length"),
            [
                (12, "012_été.csv", b"a"),
                (None, "no+number é%41.csv", b""),
            ],
        )


class TestStore:
    def test_failed_load_leaves_tables_unchanged(self, spark, store):
        with store.load() as load:
            load.replace_all({"a": spark.range(1), "b": spark.range(2)})
        with pytest.raises(Exception, match="USER_RAISED"), store.load() as load:
            load.replace("a", spark.range(5))
            load.replace("b", inject_failure(spark.range(5)))
        assert (store.read("a").count(), store.read("b").count()) == (1, 2)
        assert [path.name for path in local(store.root).glob("_loads/*")] == [
            store.snapshot().load_id
        ]

    @pytest.mark.parametrize("renames_done", [1, 2, 3])
    def test_publishes_report_to_fixed_path_after_crash(
        self, store, monkeypatch, renames_done
    ):
        with store.load() as first_load:
            first_load.write_json("report.json", "old")
            first_load.write_json("dropped.json", "old")
        renames = iter([filesystem.rename] * renames_done)
        with monkeypatch.context() as patch, pytest.raises(
            scenario.SimulatedCrash
        ), store.load() as load:
            patch.setattr(
                filesystem,
                "rename",
                lambda *paths: next(renames, scenario.stop)(*paths),
            )
            load.write_json("report.json", "new")
            load.drop("dropped.json")
        assert store.snapshot().read_json("report.json") == "new"
        store.publish()
        assert {
            path.name: path.read_text() for path in local(store.root).glob("*.json")
        } == {"report.json": '"new"'}
        assert first_load.read_json("report.json") == "old" and store.superseded() == [
            first_load.folder
        ]

    def test_does_not_overwrite_unmanaged_file(self, store):
        write_files(local(store.root), {"report.json": "foreign"})
        with pytest.raises(InvalidInput, match="in the way"), store.load() as load:
            load.write_json("report.json", "new")
        assert (local(store.root) / "report.json").read_text() == "foreign"

    def test_reader_keeps_snapshot_when_table_is_replaced(self, spark, store):
        with store.load() as load:
            original_df = load.replace("a", spark.range(3))
        with store.load() as load:
            load.replace("a", original_df.filter("id = 0"))
        assert (original_df.count(), store.read("a").count()) == (3, 1)

    def test_rejects_second_commit_of_concurrent_loads(self, spark, store):
        with pytest.raises(FileExistsError), store.load() as slow_load:
            slow_load.replace("a", spark.range(1))
            with store.load() as fast_load:
                fast_load.replace("a", spark.range(2))
        assert store.read("a").count() == 2

    def test_rejects_unknown_table_and_schema_mismatch(self, spark, store):
        with pytest.raises(MissingOutputError):
            store.read("a")
        with store.load() as load:
            load.append("a", spark.range(1))
        with pytest.raises(ValueError, match="holds"), store.load() as load:
            load.append("a", spark.range(1).toDF("other"))

    def test_registers_tables_in_catalog(self, spark, tmp_path):
        store = Store(spark, str(tmp_path), catalog_schema="published")
        for _ in range(2):
            with store.load() as load:
                load.append("a", spark.range(2))
        assert spark.table("published.a").count() == 4
        spark.sql("DROP SCHEMA published CASCADE")
        assert store.read("a").count() == 4

    def test_upserts_survive_compaction(self, spark, store):
        table = KeyedTable("t", ["key"], compact_after=2)
        expected = {}
        for step in range(5):
            updates = {None: step, step: step, step + 1: None}
            expected |= updates
            with store.load() as load:
                result_df = table.upsert(
                    load,
                    create_dataframe(
                        spark, {"key": "int", "value": "int"}, updates.items()
                    ),
                )
            assert_same_rows(result_df, updates.items())
            assert_same_rows(table.read(store.snapshot()), expected.items())
            assert len(load.folders["t"]) <= 2


def test_compaction_merges_batches_and_preserves_earlier_snapshots(spark, store):
    snapshot_dfs = []
    for batch in range(1, 6):
        with store.load() as load:
            assert_same_rows(
                load.append_batch("log", spark.range(batch, batch + 1, 1, 1), fan_in=2),
                [(batch,)],
            )
        assert len(store.snapshot().folders["log"]) == (batch + 1) // 2
        snapshot_dfs.append(store.read("log"))
    for batch_count, snapshot_df in enumerate(snapshot_dfs, 1):
        assert_same_rows(snapshot_df, [(n + 1,) for n in range(batch_count)])


def count_rows_on_disk(store):
    return sum(
        pq.read_metadata(path).num_rows
        for path in local(store.root).rglob("part-*.parquet")
    )


def test_compaction_rewrites_only_new_batches_once(spark, store):
    with store.load() as load:
        load.replace("log", spark.range(-100, 0))
    folder_counts = []
    for batch in range(7):
        with store.load() as load:
            load.append_batch("log", spark.range(batch, batch + 1, 1, 1), fan_in=3)
        folder_counts.append(len(store.snapshot().folders["log"]))
    assert folder_counts == [2, 3, 2, 3, 4, 3, 4]
    assert count_rows_on_disk(store) == 100 + 7 + 6
    assert_same_rows(store.read("log"), [(n,) for n in range(-100, 7)])


def test_compaction_excludes_overwritten_batches(spark, store):
    with store.load() as load:
        load.append_batch("log", spark.range(1), fan_in=2)
    with store.load() as load:
        load.replace("log", spark.range(1, 2))
    for batch in (2, 3):
        with store.load() as load:
            load.append_batch("log", spark.range(batch, batch + 1), fan_in=2)
    assert_same_rows(store.read("log"), [(1,), (2,), (3,)])


def test_next_load_retries_failed_compaction(spark, store):
    with store.load() as load:
        load.append_batch("log", spark.range(1), fan_in=2)
    with pytest.raises(ConnectionError), store.load() as load:
        load.append_batch("log", spark.range(1, 2), fan_in=2)
        raise ConnectionError
    with store.load() as load:
        load.append_batch("log", spark.range(2, 3), fan_in=2)
    assert len(load.folders["log"]) == 1
    assert_same_rows(store.read("log"), [(0,), (2,)])


def test_keyed_table_full_compaction_threshold_scales_with_table_size(spark, store):
    table = KeyedTable("t", ["id"], compact_after=2)
    expected = {}

    def upsert(row_count):
        with store.load() as load:
            table.upsert(
                load,
                spark.range(0, row_count, 1, 1).selectExpr(
                    "id", f"{load.version} AS value"
                ),
            )
        expected.update(dict.fromkeys(range(row_count), load.version))

    upsert(1000)
    upsert(1)
    initial_count = count_rows_on_disk(store)
    for _ in range(6):
        upsert(5)
    assert count_rows_on_disk(store) - initial_count == 2 * 6 * 5
    assert_same_rows(table.read(store.snapshot()), expected.items())

    upsert(500)
    upsert(1)
    assert store.read("t").count() == 1000
    assert_same_rows(table.read(store.snapshot()), expected.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_deletes_only_files_created_in_scope(spark):
    retained_files = materialize(spark.range(3)).inputFiles()
    with temporary_steps(spark):
        temp_files = run_concurrently(
            spark, {"step": lambda: materialize(spark.range(3))}
        )["step"].inputFiles()
    assert [local(paths[0]).exists() for paths in (retained_files, temp_files)] == [
        True,
        False,
    ]


def test_ship_library_is_idempotent(spark):
    ship_library(spark)
    ship_library(spark)
    (archive,) = (path for path in spark.sparkContext.listFiles if "/library-" in path)
    assert (
        "cohortmill/sources/shipping.py" in zipfile.ZipFile(local(archive)).namelist()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert new_scratch_path(spark, "step").startswith(f"file:{tempfile.gettempdir()}/")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "step")


class TestDatabase:
    @pytest.fixture
    def database(self, spark):
        with open_database(spark, "ods") as db:
            yield db

    def test_reload_replaces_table_and_preserves_values(self, spark, database):
        types = {"id": "int", "text": "string", "day": "date", "flag": "boolean"}
        rows = [
            (None, text, date(1900, 1, 1), None)
            for text in [*EDGE_CASE_TEXTS, "", None]
        ]
        rows += [(1, "a", date.max, True)] * 2001
        for _ in range(2):
            assert database.replace_tables(
                {"t": create_dataframe(spark, types, rows).coalesce(1)}
            ) == {"t": len(rows)}
        assert_same_rows(database.read("t", "id"), rows)

    def test_failed_load_leaves_tables_unchanged(self, spark, database):
        database.replace_tables({"a": spark.range(1), "b": spark.range(2)})
        with pytest.raises(Exception, match="USER_RAISED"):
            database.replace_tables(
                {"a": spark.range(9), "b": inject_failure(spark.range(9))}
            )
        assert (database.read("a", "id").count(), database.read("b", "id").count()) == (
            1,
            2,
        )

    def test_retries_are_idempotent_and_resend_only_incomplete_partitions(
        self, spark, database, monkeypatch
    ):
        original_jdbc = DataFrameWriter.jdbc
        written_dfs = []

        def write_with_duplicate_tasks(writer, url, table, mode=None, properties=None):
            if mode == "append" and not written_dfs:
                written_dfs.append(
                    partial_df := writer._df.filter(spark_partition_id() < 3)
                )
                for _ in range(2):
                    original_jdbc(partial_df.write, url, table, mode, properties)
            written_dfs.extend([writer._df] * (mode == "append"))
            original_jdbc(writer, url, table, mode, properties)

        monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicate_tasks)
        source_df = spark.range(0, 800, 1, 1).selectExpr("id % 3 AS _part")
        assert database.replace_tables({"t": source_df}) == {"t": 800}
        assert [df.count() for df in written_dfs] == [300, 500]
        assert_same_rows(database.read("t", "_part"), source_df)

    def test_load_without_progress_fails_and_drops_temp_tables(
        self, spark, database, monkeypatch
    ):
        original_jdbc = DataFrameWriter.jdbc

        def fail_on_append(writer, url, table, mode=None, properties=None):
            original_jdbc(
                inject_failure(writer._df).write if mode == "append" else writer,
                url,
                table,
                mode,
                properties,
            )

        monkeypatch.setattr(DataFrameWriter, "jdbc", fail_on_append)
        with pytest.raises(Exception, match="USER_RAISED"):
            database.replace_tables({"t": spark.range(5)})
        assert database.catalog_tables() == {}

    def test_pushes_down_aggregates_and_filters(self, spark, database, capsys):
        database.replace_tables({"Some rows": spark.range(50), "none": spark.range(0)})
        tables = database.catalog_tables()
        (counts_df := row_counts(tables)).explain("formatted")
        (max_id_df := tables["Some rows"].filter("id < 10").agg(F.max("id"))).explain(
            "formatted"
        )
        plans = capsys.readouterr().out
        assert (
            plans.count("SELECT COUNT(*) FROM") == 2
            and 'SELECT MAX("id") FROM' in plans
        )
        assert_same_rows(counts_df, [("Some rows", 50), ("none", 0)])
        assert max_id_df.first()[0] == 9 and not any(
            database.url in value for value in spark.conf.getAll.values()
        )

    def test_reads_sparse_and_null_keys_once_in_balanced_partitions(
        self, spark, database
    ):
        ids = [(n,) for n in (*range(400), -(2**63), 2**63 - 1, 10**12, None)]
        database.replace_tables(
            {"t": create_dataframe(spark, {"id": "bigint"}, ids)}, {"t": "id"}
        )
        df = database.read("t", "id", rows_per_task=100)
        assert_same_rows(df, ids)
        assert (
            max(size for _, size in df.groupBy(spark_partition_id()).count().collect())
            <= 100
        )

    def test_skewed_year_is_split_across_partitions(self, spark, database):
        types = {"year": "int", "born": "date", "hired": "date"}
        rows = [
            (2020, date(1900, 1, 1) if n % 2 else None, date.fromordinal(730_000 + n))
            for n in range(600)
        ]
        database.replace_tables(
            {"t": create_dataframe(spark, types, [*rows, (None,) * 3])},
            {"t": list(types)},
        )
        df = database.read("t", list(types), rows_per_task=100)
        assert_same_rows(df, [*rows, (None,) * 3])
        assert (
            max(size for _, size in df.groupBy(spark_partition_id()).count().collect())
            <= 100
        )
