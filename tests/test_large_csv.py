"""Test parallel reads and writes of single large CSV files. All data is synthetic."""

import csv
import io
import random
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortmill.operators.rows import InvalidInput
from cohortmill.plans import staging
from cohortmill.plans.staging import FILE_VALIDATION_RESULTS, STAGING, RefreshResult
from cohortmill.session import session_with
from cohortmill.sources import csv_ranges, csv_records, deliveries
from cohortmill.streaming.csv_intake import start_csv_ingestion
from tests.support.files import build_csv_text, write_files
from tests.support.frames import assert_same_rows, settings
from tests.support.outages import lost_shuffle_files

FRAGMENTS = ["a", "é😀", " ", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r", "\\"]
HEADERS = ["x,y,z\n", '\n"z",x,"q\n",x\r\n', "y,x\r", "﻿x,y,z\n", ""]


@contextmanager
def ranges_of(size):
    """Split CSV files into ranges of `size` bytes, with many ranges per task."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            csv_ranges,
            "session_with",
            lambda spark, conf: session_with(spark, conf | split_conf),
        )
        patch.setattr(deliveries, "_WHOLE_FILE_BYTES", size)
        yield


def reference_records(contents, separator=","):
    for name, content in contents.items():
        rows = [
            row
            for row in csv.reader(io.StringIO(content, newline=""), delimiter=separator)
            if row
        ]
        for row_number, row in enumerate(rows[1:], 1):
            fields = dict(zip(rows[0], row + [""] * len(rows[0])))
            yield name, row_number, *(fields.get(column) or None for column in "xyz")


def read(spark, input_dir, separator=","):
    chunks = deliveries.read_csv(spark, input_dir, separator, whole_bytes=0)
    return csv_records.read_records(chunks, "xyz", separator).drop("file_id")


class TestRanges:
    @pytest.mark.parametrize(
        ("size", "separator", "edge"), [(1, ",", 1 << 16), (13, "|", 3), (1000, ";", 3)]
    )
    def test_random_files_match_stdlib_csv_reader(
        self, spark, tmp_path, monkeypatch, size, separator, edge
    ):
        monkeypatch.setattr(csv_ranges, "_EDGE_BYTES", edge)
        rng = random.Random(size)
        texts = [
            rng.choice(HEADERS) + "".join(rng.choices(FRAGMENTS, k=25))
            for _ in range(60)
        ]
        texts += ["", "\n\n", "x,y,z", 'x\n"never closed', 'x\n"never closed\n']
        contents = {
            f"{n} [é]%+.csv": text.replace(",", separator)
            for n, text in enumerate(texts)
        }
        with ranges_of(size), settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
        ):
            result_df = read(
                spark, write_files(tmp_path / "in {a}", contents), separator
            )
            assert_same_rows(result_df, reference_records(contents, separator))

    @pytest.mark.parametrize("line_end", ["\r\n", "\r"])
    def test_file_with_multiline_fields_is_split_across_partitions(
        self, spark, tmp_path, line_end
    ):
        lines = [
            "x,y,z",
            *(
                f'{n},"looks{line_end}like,a,record{line_end}""so""",z'
                for n in range(20_000)
            ),
        ]
        lines[7000] = '"' + f"one,long,field{line_end}" * 20_000 + '"'
        contents = {"large.csv": line_end.join(lines)}
        with ranges_of(100_000):
            result_df = read(spark, write_files(tmp_path, contents))
        assert_same_rows(result_df, reference_records(contents))
        assert (
            max(
                size
                for _, size in result_df.groupBy(spark_partition_id()).count().collect()
            )
            < 7000
        )

    def test_read_recovers_from_lost_shuffle_files(self, spark, tmp_path, no_broadcast):
        contents = {
            "large.csv": "x,y\n" + "".join(f'{n},"a\nb\nc"\n' for n in range(500))
        }
        with ranges_of(300), lost_shuffle_files(spark):
            assert_same_rows(
                read(spark, write_files(tmp_path, contents)),
                reference_records(contents),
            )


@pytest.fixture(autouse=True)
def long_fields():
    original_limit = csv.field_size_limit(1 << 24)
    yield
    csv.field_size_limit(original_limit)


class TestStaging:
    ROWS = [
        {"nom": f"N{n}", "annee": 2020, "projet": 'two,\r\n"lines"'} for n in range(200)
    ]
    FILES = {
        "1.csv": build_csv_text(ROWS),
        "2.csv": build_csv_text([*ROWS, {"stage_fin": "2020"}]),
        "3.csv": build_csv_text(ROWS[:1]),
        "4.csv": "",
    }
    VERDICTS = [(1, "ok", 200), (2, "bad_values", 201), (3, "ok", 1), (4, "no_rows", 0)]

    def assert_loaded(self, store, expected_rows):
        assert_same_rows(
            store.read(STAGING).select("nom", "annee", "projet"), expected_rows
        )

    def test_large_file_is_accepted_or_rejected_atomically(
        self, spark, store, tmp_path
    ):
        with ranges_of(1000):
            assert staging.refresh(
                write_files(tmp_path / "in", self.FILES), store
            ) == RefreshResult(4, 2, True, 201)
        self.assert_loaded(store, [*self.ROWS, self.ROWS[0]])
        assert_same_rows(
            store.read(FILE_VALIDATION_RESULTS).select(
                "file_id", "status", "data_rows"
            ),
            self.VERDICTS,
        )

    def test_streaming_ingestion_handles_large_files(self, spark, store, tmp_path):
        with ranges_of(1000):
            start_csv_ingestion(
                write_files(tmp_path / "in", self.FILES), store
            ).awaitTermination()
        self.assert_loaded(store, [*self.ROWS, self.ROWS[0]])
        assert_same_rows(
            store.read(FILE_VALIDATION_RESULTS).select(
                "file_id", "status", "data_rows"
            ),
            self.VERDICTS,
        )

    def test_invalid_last_record_leaves_existing_table_unchanged(
        self, spark, store, tmp_path
    ):
        input_dir = write_files(tmp_path / "in", self.FILES)
        with ranges_of(1000):
            assert staging.refresh_from_bulk_file(f"{input_dir}/1.csv", store) == 200
            with pytest.raises(
                InvalidInput, match="stage_fin is not a valid date in record 201"
            ):
                staging.refresh_from_bulk_file(f"{input_dir}/2.csv", store)
        self.assert_loaded(store, self.ROWS)
