"""Test approximate aggregations against exact results, and ML models against held-out labels."""

import json
import random
import shutil
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from cohortmill.operators.joins import join_many_to_many
from cohortmill.plans import predictions
from cohortmill.plans.cleaning import standardize_with_keys
from cohortmill.queries import estimates
from cohortmill.queries.cleaning_sql import KEYED_ROWS
from cohortmill.queries.sql_fragments import items, squeeze
from cohortmill.schema import FACTS, STAR_TYPES, SUBJECT_LISTS
from cohortmill.sources.scratch import materialize
from cohortmill.sources.tables import Star, read_table, sheet_rows
from tests.support.frames import (
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    sheet,
)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def copy_with_replaced_table(data_dir, output_dir, table_name, sql):
    """Copy all tables to `output_dir`, replacing one with the result of a SQL query."""
    for table_path in Path(data_dir).glob("*.parquet"):
        shutil.copyfile(table_path, output_dir / table_path.name)
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"COPY ({sql}) TO '{output_dir}/{table_name}.parquet'")
    return str(output_dir)


def test_approx_distinct_persons_is_within_five_percent(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT ['school_year', 'school', 'year', 'all'][grouping(ecole, annee) + 1], ecole, annee,
            count(*), count(DISTINCT (nom_key, prenom_key, date_naissance))
        FROM ({KEYED_ROWS}) GROUP BY CUBE (ecole, annee)""",
    )
    estimated = {
        row[:4]: row.persons
        for row in estimates.approx_distinct_persons(spark, data_dir).collect()
    }
    assert_same_rows(estimated, [row[:4] for row in exact])
    assert all(
        abs(estimated[row[:4]] - row[4]) <= max(0.05 * row[4], 2) for row in exact
    )


def test_age_quantile_rank_error_is_within_one_percent(spark, data_dir):
    distinct_hires_sql = "SELECT DISTINCT ecole, nom, prenom, date_naissance, date_embauche FROM ods_etudiants"
    sql = f"""SELECT ecole, list(date_embauche - date_naissance) FROM ({distinct_hires_sql})
        WHERE ecole != '' AND date_embauche > date_naissance GROUP BY ecole"""
    ages = {school: np.array(days) for school, days in fetch(data_dir, sql)}
    result = estimates.approx_age_at_hire_quantiles(spark, data_dir).collect()
    expected = [
        (school, percentile, len(days))
        for school, days in ages.items()
        for percentile in (10, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    for school, percentile, _, age in result:
        assert age in ages[school]
        assert (
            100 * np.mean(ages[school] < age) - 1
            <= percentile
            <= 100 * np.mean(ages[school] <= age) + 1
        )


def test_all_frequent_employers_are_found_within_error_bounds(spark, data_dir):
    exact = Counter(
        name
        for (name,) in fetch(
            data_dir, f"SELECT {squeeze('entreprise')} FROM sheet_rows"
        )
        if name
    )
    total = exact.total()
    result = estimates.approx_frequent_employers(spark, data_dir).collect()
    assert {row.entreprise for row in result} >= {
        name for name, count in exact.items() if count >= 0.005 * total
    }
    for name, mentions, total_mentions in result:
        assert (
            exact[name] >= 0.004 * total
            and abs(mentions - exact[name]) <= 0.001 * total
            and total_mentions == total
        )


def test_subject_clusters_have_exact_centroid_distances_and_explain_variance(
    spark, data_dir
):
    subjects = defaultdict(set)
    sql = f"""SELECT id_etudiant, unnest({items("nom_matiere")})
        FROM fait_annee JOIN dimension_matiere USING (id_matiere) WHERE id_etudiant IS NOT NULL"""
    for student, subject in fetch(data_dir, sql):
        subjects[student].add(subject)
    result = estimates.cluster_subject_profiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(student, len(names)) for student, names in subjects.items()],
    )

    vocabulary = set().union(*subjects.values())
    vectors = np.array(
        [
            [subject in subjects[row.id_etudiant] for subject in vocabulary]
            for row in result
        ],
        float,
    )
    profiles = np.array([row.profile for row in result])
    centroids = {
        profile: vectors[profiles == profile].mean(axis=0) for profile in set(profiles)
    }
    distances = ((vectors - [centroids[profile] for profile in profiles]) ** 2).sum(
        axis=1
    )
    assert [row.distance for row in result] == pytest.approx(distances, abs=1e-9)
    assert len(
        {(*vector, profile) for vector, profile in zip(vectors, profiles)}
    ) == len(np.unique(vectors, axis=0))
    if len(result) >= 500:
        assert set(profiles) == set(range(8)) and distances.sum() <= 0.8 * vectors.var(
            axis=0
        ).sum() * len(result)


def test_clustering_writes_cluster_sizes_and_centroids(spark, store):
    rows = [(1, "Chimie; Physique"), (2, "Droit"), (3, "Physique;Chimie;")]
    tables = {
        SUBJECT_LISTS: create_dataframe(spark, STAR_TYPES[SUBJECT_LISTS], rows),
        FACTS: create_dataframe(
            spark,
            STAR_TYPES[FACTS],
            [{"id_etudiant": n, "id_matiere": n} for n, _ in rows],
        ),
    }
    with store.load() as load:
        predictions.cluster_subject_profiles(Star(tables.get), load)
    centroids_df = store.read(predictions.PROFILES).drop("profile")
    assert_same_rows(
        centroids_df, [(2, "Chimie", 1.0), (2, "Physique", 1.0), (1, "Droit", 1.0)]
    )


@pytest.mark.parametrize(
    ("query", "labels", "least_area"),
    [
        (
            estimates.predict_publication,
            "id_projet, publier FROM dimension_projet WHERE nom_projet IS NOT NULL",
            0.65,
        ),
        (
            estimates.predict_hiring,
            "id_etudiant, id_employe IS NOT NULL FROM dimension_etudiant NATURAL JOIN fait_annee",
            0.63,
        ),
    ],
)
def test_predictions_meet_minimum_auc_on_test_set(
    spark, large_dir, tmp_path, query, labels, least_area
):
    y_true = dict(fetch(large_dir, f"SELECT {labels}"))
    result = query(spark, large_dir, str(tmp_path)).collect()
    roles = [
        (key, "unlabelled" if label is None else "train" if key % 5 else "test")
        for key, label in y_true.items()
    ]
    assert_same_rows([(row[0], row.role) for row in result], roles)
    assert all(0 <= row.probability <= 1 for row in result)
    test_rows = [row for row in result if row.role == "test"]
    positives, negatives = (
        [row.probability for row in test_rows if y_true[row[0]] is label]
        for label in (True, False)
    )
    assert (auc := np.greater.outer(positives, negatives).mean()) >= least_area
    (report,) = (
        json.loads(path.read_text()) for path in tmp_path.glob("*_quality.json")
    )
    assert (report["test_rows"], report["area_under_roc"]) == pytest.approx(
        (len(test_rows), auc), abs=0.002
    )


FLIPPED_LABELS_AND_SWAPPED_IDS = """if(pair_id % 5 = 0, NOT same_person, same_person) AS same_person,
    row_id_b AS row_id_a, row_id_a AS row_id_b"""
FLIPPED_FLAGS = "if(id_projet % 5 = 0, NOT publier, publier) AS publier"
FLIPPED_HIRES = (
    "if(id_etudiant % 5 = 0, if(id_employe IS NULL, 1, NULL), id_employe) AS id_employe"
)


def generate_same_name_rows(spark, num_rows):
    """Generate synthetic rows that share a name and school.

    Most have no birth date, and the other columns occasionally match.
    """
    rng = random.Random(num_rows)

    def build_row(n):
        company = rng.choice([None, f"Firm {rng.randrange(num_rows // 4)}"])
        return {
            **{
                "nom": "Vornet",
                "prenom": "Ana",
                "ecole": "Nord",
                "annee": rng.choice(["2015", "2021"]),
            },
            **{
                "nationalite": rng.choice(["France", "Maroc", "Chine"]),
                "entreprise": company,
                "projet": f"P{n // 2}",
            },
            "date_naissance": (
                None if n % 10 else f"{1000 + n}-{1 + n % 12}-{1 + n % 27}"
            ),
        }

    return sheet(spark, list(map(build_row, range(num_rows))))
