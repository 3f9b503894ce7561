"""Tests for star schema storage: writes, row counts, indexing, cleanup and retention. All records are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from cohortmill import schema
from cohortmill.operators import joins, numbering
from cohortmill.operators.constraints import ConstraintViolation
from cohortmill.operators.rows import InvalidInput
from cohortmill.plans import export, fact_index, rebuilding, retention, warehouse
from cohortmill.plans.staging import STAGING
from cohortmill.sources import counts
from cohortmill.sources.store import Snapshot, Store
from cohortmill.sources.tables import Star, open_star, staging_rows, read_stored_star
from tests.support import scenario
from tests.support.files import write_files, local
from tests.support.frames import (
    assert_same_rows,
    create_dataframe,
    records,
    settings,
    staged,
)
from tests.support.outages import lost_shuffle_files

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df):
    """Return the number of files read by fact table scans, according to Spark's metrics."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if "id_template" in scan.toString()
    ]
    return sum(scan.metrics().apply("numFiles").value() for scan in scans)


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory):
    """Yield a snapshot of a star schema built without materializing surrogate-keyed tables to scratch storage."""
    store = Store(
        spark,
        str(tmp_path_factory.mktemp("dwh") / "d'été 100%"),
        catalog_schema="indexed",
    )
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, NO_COALESCE_CONF
    ), store.load() as load:
        patch.setattr(numbering, "materialize", scenario.stop)
        warehouse.build(staging_rows(spark, sample_dir), load, buckets=4)
    yield store.snapshot()
    spark.sql("DROP SCHEMA indexed CASCADE")


class TestCounts:
    def test_build_reports_row_counts_without_scanning_tables(self, built, monkeypatch):
        expected_counts = {
            name: built.read(name).count() for name in schema.STAR_TABLES
        }
        monkeypatch.setattr(Snapshot, "read", scenario.stop)
        assert counts.count_table_rows(built, schema.STAR_TABLES) == expected_counts

    def test_append_invalidates_stored_row_count(self, spark, store):
        with store.load() as load:
            assert counts.replace_table(load, "t", spark.range(3)) == 3
        with store.load() as load:
            load.append("t", spark.range(2))
        assert counts.count_table_rows(store.snapshot(), ["t"]) == {"t": 5}

    @pytest.mark.parametrize("order", [[], ["few"]])
    def test_ids_and_counts_are_stable_after_shuffle_file_loss(
        self, spark, store, order
    ):
        df = spark.range(50_000).selectExpr("id % 7 AS few", "id AS own").repartition(5)
        with settings(spark, NO_COALESCE_CONF), store.load() as load:
            keyed_df = numbering.add_surrogate_keys_for_write(df, "id", order)
            expected = records(keyed_df)
            with lost_shuffle_files(spark):
                assert [
                    counts.replace_table(load, name, keyed_df) for name in "abc"
                ] == [50_000] * 3
        assert sorted(row["id"] for row in expected) == list(range(1, 50_001))
        assert_same_rows(store.read("c"), expected)


class TestIndexes:
    def test_prunes_year_partitions_by_literal_subquery_and_join(self, spark, built):
        star = open_star(built)
        years_df = spark.range(2010, 2030).selectExpr(
            "int(id) AS annee", "id % 100 AS short"
        )
        year_file_count = len(
            list(local(built.path(schema.FACTS)).glob("annee=2020/*.parquet"))
        )
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            queries = {
                "= 2020": fact_index.get_facts_for_year(star, 2020),
                "subquery": fact_index.get_facts_for_year(
                    star, years_df.filter("short = 20").select("annee").scalar()
                ),
                "dynamicpruning": spark.table("indexed.fait_annee").join(
                    years_df.filter("short = 20"), "annee"
                ),
            }
            for pattern, df in queries.items():
                assert (
                    re.search(
                        rf"PartitionFilters: \[[^\]]*{pattern}", get_executed_plan(df)
                    )
                    and count_scanned_files(df) == year_file_count
                )
        assert 0 < year_file_count < len(star.facts.inputFiles()) / 4

    def test_bucketed_fact_student_join_avoids_shuffle(
        self, spark, built, no_broadcast
    ):
        catalog_df = spark.sql(
            "SELECT * FROM indexed.fait_annee JOIN indexed.dimension_etudiant USING (id_etudiant)"
        )
        for joined_df in (
            catalog_df,
            fact_index.get_facts_for_year(open_star(built), 2020),
        ):
            assert (
                "Exchange" not in get_executed_plan(joined_df)
                and get_executed_plan(joined_df).count("Bucketed: true") == 2
            )
        assert catalog_df.count() == built.read(schema.FACTS).count()
        assert not [
            table
            for table in spark.catalog.listTables("default")
            if table.name.startswith("cohortmill")
        ]

    def test_flat_view_uses_bucketed_join(self, built, no_broadcast):
        bucketed_df = export.flat_view(open_star(built))
        unbucketed_df = export.flat_view(Star(built.read))
        assert "hashpartitioning(id_etudiant" in get_executed_plan(
            unbucketed_df
        ) and "hashpartitioning(id_etudiant" not in get_executed_plan(bucketed_df)
        assert_same_rows(bucketed_df, unbucketed_df)

    @pytest.mark.parametrize("named", [1000, 0])
    def test_single_student_lookup_scans_one_bucket(
        self, spark, built, monkeypatch, named
    ):
        monkeypatch.setattr(fact_index, "_NAMED_STUDENTS", named)
        star = open_star(built)
        person_df = (
            star.students.groupBy(*schema.PERSON_KEY)
            .count()
            .filter("count = 1")
            .dropna()
            .sort(desc("nom"))
            .limit(1)
        )
        facts_df = fact_index.get_facts_for_persons(star, person_df.union(person_df))
        expected_df = star.facts.join(
            star.students.join(person_df, list(schema.PERSON_KEY)), "id_etudiant"
        )
        assert_same_rows(
            facts_df.select("id_template"), expected_df.select("id_template")
        )
        # Spark always prunes the other buckets, but the plan only reports it for a bucketed scan.
        with settings(
            spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
        ):
            assert (
                "SelectedBucketsCount: 1 out of 4" in get_executed_plan(facts_df)
            ) == bool(named) and not facts_df.isEmpty()

    def test_skewed_student_key_is_split_across_tasks(
        self, spark, store, no_broadcast, monkeypatch
    ):
        monkeypatch.setattr(joins, "_SMALLEST_PART_ROWS", 100)
        facts_df = spark.range(9000).selectExpr(
            "id AS id_template", "2020 AS annee", "if(id < 6000, 7, id) id_etudiant"
        )
        students_df = create_dataframe(
            spark,
            schema.STAR_TYPES[schema.STUDENTS],
            [{"id_etudiant": 7, "nom": "Erased"}],
        )
        with settings(spark, NO_COALESCE_CONF), store.load() as load:
            fact_index.write_bucketed_copy(
                Star({schema.FACTS: facts_df, schema.STUDENTS: students_df}.get),
                load,
                4,
            )
        year_df = fact_index.get_facts_for_year(open_star(load), 2020)
        assert_same_rows(
            year_df.groupBy("nom").count(), [("Erased", 6000), (None, 3000)]
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            assert (
                max(
                    size
                    for _, size in year_df.groupBy(spark_partition_id())
                    .count()
                    .collect()
                )
                < 3000
            )

    def test_reads_include_appended_and_partitioned_facts(
        self, spark, tmp_path, tiny_dir
    ):
        store = Store(spark, str(tmp_path), catalog_schema="appended")
        star = read_stored_star(spark, tiny_dir)
        with store.load() as load:
            fact_index.write_bucketed_copy(star, load)
        with store.load() as load:
            load.append(schema.FACTS, star.facts)
        assert not open_star(load).in_buckets
        for facts_df in (store.read(schema.FACTS), spark.table("appended.fait_annee")):
            assert_same_rows(facts_df, star.facts.union(star.facts))

    def test_does_not_overwrite_unowned_catalog_table(self, spark, tmp_path):
        spark.sql("CREATE SCHEMA shared")
        spark.range(2).write.saveAsTable("shared.t")
        with pytest.raises(InvalidInput, match="in the way"), Store(
            spark, str(tmp_path), "shared"
        ).load() as load:
            load.replace("t", spark.range(5))
        assert spark.table("shared.t").count() == 2


def test_rebuild_deletes_only_its_own_superseded_versions(spark, store):
    rows = [
        {"nom": "A", "prenom": "B", "annee": year, "matiere": "C"}
        for year in (2020, 2021)
    ]
    with store.load() as other_load:
        other_load.replace(STAGING, staged(spark, rows * 5))
    write_files(local(store.root), {"notes.txt": "not a table"})
    rebuilder = rebuilding.Rebuilder(store)
    assert [
        rebuilder.rebuild(staged(spark, batch))[schema.FACTS]
        for batch in (rows, rows[:1])
    ] == [2, 1]
    row_counts = rebuilding.rows_on_disk(store)
    assert (row_counts[schema.FACTS], row_counts[STAGING]) == (
        1,
        11,
    ) and store.superseded() == [other_load.folder]
    assert (local(store.root) / "notes.txt").exists()


class TestPurge:
    @pytest.fixture
    def tables(self, spark):
        """Zoé left in 2018. Léo has old facts and a staging row for 2019. Student 4 has no given name."""
        birth_date = date(2000, 1, 1)
        students = [
            (1, "Zoé", "A", None, "", 1),
            (2, "ZOE", "a", None, "", 2),
            (3, "Léo", "A", birth_date, "", 2),
        ]
        rows = {
            schema.STUDENTS: [*students, (4, "Zoé", "", None, "", 99)],
            schema.FACTS: [
                (1, 2018, 1, 1, 1, 1, 1),
                (2, 2016, None, None, 3, 1, 2),
                (3, 2016, 77, None, 4, None, 77),
            ],
        }
        default_rows = {
            table: [{key: n} for n in (1, 2, 3)]
            for table, key in schema.PRIMARY_KEYS.items()
        }
        person_years = [
            ("zoe", None, None),
            ("zoe", None, None),
            ("Leo", birth_date, 2019),
            ("Noa", None, None),
        ]
        staging = [
            dict(zip(["nom", "date_naissance", "annee"], row), prenom="A")
            for row in person_years
        ]
        return staged(spark, staging), Star(
            lambda name: create_dataframe(
                spark, schema.STAR_TYPES[name], (default_rows | rows)[name]
            )
        )

    def test_deletes_only_rows_exclusive_to_expired_persons_and_is_idempotent(
        self, store, tables
    ):
        with store.load() as load:
            deleted_df = retention.purge(*tables, load, 2019)
        exclusive_rows = [
            (table, 1, None)
            for table in (schema.EMPLOYMENTS, schema.INTERNSHIPS, schema.SUBJECT_LISTS)
        ]
        person_rows = [
            *[(STAGING, None, None)] * 2,
            (schema.STUDENTS, 1, None),
            (schema.STUDENTS, 2, None),
        ]
        assert_same_rows(
            deleted_df, [*person_rows, (schema.FACTS, 1, 2018), *exclusive_rows]
        )
        assert_same_rows(
            load.read(schema.FACTS), tables[1].facts.filter("id_template > 1")
        )
        with store.load() as second_load:
            assert retention.purge(
                load.read(STAGING), Star(load.read), second_load, 2019
            ).isEmpty()
        unchanged_counts = {schema.SCHOOLS: 3, schema.PROJECTS: 3}
        assert (
            counts.count_table_rows(second_load, rebuilding.TABLES)
            == dict.fromkeys(rebuilding.TABLES, 2) | unchanged_counts
        )

    def test_does_not_commit_on_foreign_key_violation(self, store, tables, monkeypatch):
        original_marked = retention._marked
        unmarked_facts_df = tables[1].facts.withColumn(
            "_goes", lit(None).cast("boolean")
        )
        monkeypatch.setattr(
            retention,
            "_marked",
            lambda *args: original_marked(*args) | {schema.FACTS: unmarked_facts_df},
        )
        with pytest.raises(ConstraintViolation, match="dangling"), store.load() as load:
            retention.purge(*tables, load, 2019)
        assert not store.snapshot().folders
