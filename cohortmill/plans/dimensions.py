"""Derive the dimension tables and the fact table from staging rows.

The student dimension's grain is person, nationality and employment, but facts join to it on name and
birth date only. Each fact therefore fans out to k rows for a person with k dimension members.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, isnull, when, xxhash64

from cohortmill import schema
from cohortmill.functions.text import empty_to_null, trim_sentinels
from cohortmill.operators.joins import (
    HotKeyProfile,
    LookupSpec,
    join_many_to_many,
    lookup_all,
)
from cohortmill.operators.merge import collated_list
from cohortmill.operators.numbering import add_surrogate_keys
from cohortmill.operators.rows import (
    clean_columns,
    distinct_rows,
    explode_list,
    filter_any_present,
    filter_not_null,
    filter_present,
    filter_required_and_any,
    select_aliased,
)
from cohortmill.operators.sizing import is_broadcast_size, materialize_if_large
from cohortmill.schema import NAME_COLUMNS, PERSON_KEY, PERSON_YEAR_KEY, PRIMARY_KEYS
from cohortmill.session import run_concurrently
from cohortmill.sources.scratch import materialize

# For each simple dimension, maps its columns to their source columns in staging.
SOURCE_COLUMNS = {
    schema.EMPLOYMENTS: {
        "date_embauche": "date_embauche",
        "entreprise": "entreprise",
        "pays": "pays_entreprise",
    },
    schema.SCHOOLS: {"nom_ecole": "ecole"},
    schema.PROJECTS: {
        "nom_projet": "projet",
        "description": "description_projet",
        "publier": "publie",
    },
    schema.INTERNSHIPS: {
        "pays": "stage_pays",
        "entreprise": "stage_entreprise",
        "date_debut": "stage_debut",
        "date_fin": "stage_fin",
    },
}
FACT_LOOKUPS = (schema.SCHOOLS, schema.PROJECTS, schema.INTERNSHIPS)

# For dimensions with wide natural keys, the 64-bit hash column that is shuffled instead of the key.
_HASH_COLUMNS = {schema.PROJECTS: "project_hash", schema.INTERNSHIPS: "internship_hash"}

# A null in these join keys never matches. All other lookup columns use null-safe equality.
_STRICT_KEYS = ("entreprise", "pays_entreprise", "ecole")
_LOOKUP_TEXT_COLUMNS = [
    source
    for sources in SOURCE_COLUMNS.values()
    for source in sources.values()
    if source in schema.TEXT_COLUMNS
]

# Assigns surrogate keys to the distinct rows of the named table.
IdAssigner = Callable[[str, DataFrame], DataFrame]


def number_from_one(table: str, rows: DataFrame) -> DataFrame:
    """Assign surrogate keys starting at 1. Subject lists are ordered by student and year; other tables are unordered."""
    return number_after(0, table, rows)


def number_after(last_id: int, table: str, rows: DataFrame) -> DataFrame:
    """Assign surrogate keys like ``number_from_one``, starting after ``last_id``."""
    return add_surrogate_keys(rows, PRIMARY_KEYS[table], id_order(table, rows), last_id)


def id_order(table: str, rows: DataFrame, deterministic: bool = False) -> list[Column]:
    """Return the sort order for assigning surrogate keys. ``deterministic`` makes them reproducible but requires a sort."""
    columns = (
        ("id_etudiant", "annee")
        if table == schema.SUBJECT_LISTS
        else rows.columns if deterministic else ()
    )
    return list(map(asc_nulls_last, columns))


def nullify_empty_strings(staging: DataFrame) -> DataFrame:
    """Replace ``''`` with null in dimension lookup columns. Names and nationality are left unchanged."""
    return clean_columns(staging, dict.fromkeys(_LOOKUP_TEXT_COLUMNS, empty_to_null))


def select_lookup_values(staging: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Select the person-year key and the join keys for the given simple dimensions."""
    keys = (key for table in tables for key in SOURCE_COLUMNS[table].values())
    return nullify_empty_strings(staging.select(*PERSON_YEAR_KEY, *keys))


def dimension_lookup_spec(table: str, dim_df: DataFrame) -> LookupSpec:
    """Build the lookup that resolves a simple dimension's surrogate key for rows from ``select_lookup_values``."""
    renamed = dim_df.select(
        PRIMARY_KEYS[table],
        *(col(dim_col).alias(key) for dim_col, key in SOURCE_COLUMNS[table].items())
    )
    return LookupSpec(renamed, *_lookup_keys(table))


def build_hot_key_profile(staging: DataFrame) -> HotKeyProfile:
    """Profile hot person, employment, school, project and internship keys for reuse across all lookups in a build."""
    key_sets = [
        (
            [_HASH_COLUMNS[table]]
            if table in _HASH_COLUMNS
            else sum(_lookup_keys(table), [])
        )
        for table in SOURCE_COLUMNS
    ]
    lookup_values = select_lookup_values(
        staging.withColumns(_linked_employment()), SOURCE_COLUMNS
    )
    return HotKeyProfile(_with_hashes(lookup_values), [list(PERSON_KEY), *key_sets])


def employments(staging: DataFrame) -> DataFrame:
    """Return the distinct employments, including partially populated ones."""
    df = select_aliased(
        nullify_empty_strings(staging), SOURCE_COLUMNS[schema.EMPLOYMENTS]
    )
    return filter_any_present(df, df.columns).distinct()


def schools(staging: DataFrame) -> DataFrame:
    """Return the distinct school names."""
    return select_aliased(
        filter_present(staging, ["ecole"]), SOURCE_COLUMNS[schema.SCHOOLS]
    ).distinct()


def projects(staging: DataFrame) -> DataFrame:
    """Return the distinct projects. The all-null row represents "no project"."""
    return select_aliased(
        nullify_empty_strings(staging), SOURCE_COLUMNS[schema.PROJECTS]
    ).distinct()


def internships(staging: DataFrame) -> DataFrame:
    """Return the distinct internships that have a host company and at least one other attribute."""
    df = select_aliased(staging, SOURCE_COLUMNS[schema.INTERNSHIPS])
    trimmed = clean_columns(df, dict.fromkeys(["pays", "entreprise"], trim_sentinels))
    return filter_required_and_any(
        trimmed, ["entreprise"], ["pays", "date_debut", "date_fin"]
    ).distinct()


def has_internship_match() -> Column:
    """Check, without a join, whether a row from ``nullify_empty_strings`` matches a member of ``internships``.

    Members are trimmed but lookup keys are not, so a row matches only if it is valid and trimming leaves it unchanged.
    """
    host = col("stage_entreprise")
    country = col("stage_pays")
    has_details = (
        country.isNotNull() | isnotnull("stage_debut") | isnotnull("stage_fin")
    )
    return (
        (host == trim_sentinels(host))
        & country.eqNullSafe(trim_sentinels(country))
        & has_details
    )


def student_values(staging: DataFrame) -> DataFrame:
    """Return distinct (person, nationality, employment) rows. An employment missing its company or country is nulled."""
    employment_cols = _linked_employment()
    return (
        staging.withColumns(employment_cols)
        .select(*PERSON_KEY, "nationalite", *employment_cols)
        .distinct()
    )


def students(
    staging: DataFrame,
    employment_members: DataFrame,
    profile: HotKeyProfile | None = None,
) -> DataFrame:
    """Return ``student_values`` with the employment foreign key resolved."""
    df = (
        student_values(staging)
        if profile
        else materialize_if_large(student_values(staging))
    )
    return lookup_all(
        df,
        dimension_lookup_spec(schema.EMPLOYMENTS, employment_members),
        profile=profile,
    )


def filter_valid_person_years(staging: DataFrame) -> DataFrame:
    """Keep rows with a non-null first name, last name and year, which every fact requires."""
    return filter_not_null(staging, [*NAME_COLUMNS, "annee"])


def person_year_subjects(staging: DataFrame) -> DataFrame:
    """Aggregate each person-year's distinct subjects into ``nom_matiere``, in dictionary order."""
    subjects = explode_list(
        filter_valid_person_years(staging).select(*PERSON_YEAR_KEY, "matiere"),
        "matiere",
        "subject",
    )
    return collated_list(subjects, PERSON_YEAR_KEY, "subject", "nom_matiere")


def subject_lists(
    staging: DataFrame, student_members: DataFrame, profile: HotKeyProfile | None = None
) -> DataFrame:
    """Return one subject list per student member and year. Lists are aggregated once per person-year, then fanned out."""
    subjects_spec = LookupSpec(
        person_year_subjects(staging), NAME_COLUMNS, ["date_naissance"], how="inner"
    )
    return lookup_all(student_members, subjects_spec, profile=profile)


def resolve_person_year_keys(
    staging: DataFrame,
    dims: Mapping[str, DataFrame],
    profile: HotKeyProfile | None = None,
) -> DataFrame:
    """Resolve and materialise each person-year's distinct combinations of school, project and internship ids.

    ``dims`` must contain every member derived from ``staging``. If the members have no hash collisions, joining on the
    hash is then exact and avoids shuffling long strings. Otherwise the joins fall back to the natural keys.
    """
    df = _with_hashes(
        select_lookup_values(filter_valid_person_years(staging), FACT_LOOKUPS)
    )
    id_cols = [PRIMARY_KEYS[table] for table in FACT_LOOKUPS]
    natural_specs = {
        table: dimension_lookup_spec(table, dims[table]) for table in FACT_LOOKUPS
    }
    hash_specs = {
        table: _hash_lookup_spec(table, natural_specs[table])
        for table in _HASH_COLUMNS
        if not is_broadcast_size(dims[table])
    }
    if not all(map(_has_unique_keys, hash_specs.values())):
        hash_specs, profile = {}, None
    profile = profile or HotKeyProfile(
        df, [spec.keys for spec in (natural_specs | hash_specs).values()]
    )
    df = lookup_all(
        df,
        *(spec for table, spec in natural_specs.items() if table not in hash_specs),
        profile=profile
    )
    df = df.drop(*(key for spec in natural_specs.values() for key in spec.keys))
    for spec in hash_specs.values():
        df = lookup_all(df, spec, profile=profile).drop(*spec.keys)
    return materialize(distinct_rows(df, [*PERSON_YEAR_KEY, *id_cols]))


def facts(keys: DataFrame, subject_list_members: DataFrame) -> DataFrame:
    """Build the distinct combinations of year and five foreign keys from the output of ``resolve_person_year_keys``.

    Rows are deduplicated on their ids before the join to students, so only distinct facts fan out.
    """
    bridge = subject_list_members.select(*PERSON_YEAR_KEY, "id_etudiant", "id_matiere")
    joined = join_many_to_many(
        keys, bridge, [*NAME_COLUMNS, "annee"], ["date_naissance"]
    )
    return joined.select(*list(schema.STAR_TYPES[schema.FACTS])[1:])


def derive_star(
    staging: DataFrame,
    assign_ids: IdAssigner = number_from_one,
    profile: HotKeyProfile | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build all six dimensions with surrogate keys, and the fact rows without their own primary key.

    Employments, students and subject lists are built in dependency order. The other dimensions are built concurrently.
    """

    def build_student_dims() -> dict[str, DataFrame]:
        employment_dim = assign_ids(schema.EMPLOYMENTS, employments(staging))
        students_df = students(staging, employment_dim, profile)
        student_dim = assign_ids(
            schema.STUDENTS,
            students_df.select(*PERSON_KEY, "nationalite", "id_employe"),
        )
        subject_dim = assign_ids(
            schema.SUBJECT_LISTS,
            subject_lists(
                staging, student_dim.select("id_etudiant", *PERSON_KEY), profile
            ),
        )
        return {
            schema.EMPLOYMENTS: employment_dim,
            schema.STUDENTS: student_dim,
            schema.SUBJECT_LISTS: subject_dim,
        }

    def build_lookup_dims_and_keys() -> tuple[dict[str, DataFrame], DataFrame]:
        tasks = {
            schema.SCHOOLS: lambda: assign_ids(schema.SCHOOLS, schools(staging)),
            schema.PROJECTS: lambda: assign_ids(schema.PROJECTS, projects(staging)),
            schema.INTERNSHIPS: lambda: assign_ids(
                schema.INTERNSHIPS, internships(staging)
            ),
        }
        lookup_dims = run_concurrently(staging.sparkSession, tasks)
        return lookup_dims, resolve_person_year_keys(staging, lookup_dims, profile)

    results = run_concurrently(
        staging.sparkSession,
        {"students": build_student_dims, "lookups": build_lookup_dims_and_keys},
    )
    student_dims, (lookup_dims, keys) = results.values()
    return student_dims | lookup_dims, facts(keys, student_dims[schema.SUBJECT_LISTS])


def to_storage_schema(table: str, rows: DataFrame) -> DataFrame:
    """Select exactly the columns in the table's warehouse schema.

    Appended facts are sorted so that Parquet statistics allow data skipping until the next build.
    """
    projected = rows.select(*schema.STAR_TYPES[table])
    return (
        projected.sortWithinPartitions("annee", "id_etudiant")
        if table == schema.FACTS
        else projected
    )


def _lookup_keys(table: str) -> tuple[list[str], list[str]]:
    """Return a simple dimension's strict and null-safe join keys as staging column names."""
    keys = SOURCE_COLUMNS[table].values()
    return [key for key in keys if key in _STRICT_KEYS], [
        key for key in keys if key not in _STRICT_KEYS
    ]


def _hash(table: str) -> Column:
    """Hash a dimension's staging columns. ``xxhash64`` skips nulls, so each column's null indicator is hashed too."""
    keys = SOURCE_COLUMNS[table].values()
    return xxhash64(*keys, *map(isnull, keys))


def _with_hashes(df: DataFrame) -> DataFrame:
    """Add project and internship hashes to rows from ``select_lookup_values``. Unmatched internships get a null hash."""
    internship_hash = when(has_internship_match(), _hash(schema.INTERNSHIPS))
    hashes = {
        schema.PROJECTS: _hash(schema.PROJECTS),
        schema.INTERNSHIPS: internship_hash,
    }
    return df.withColumns(
        {_HASH_COLUMNS[table]: hash_expr for table, hash_expr in hashes.items()}
    )


def _hash_lookup_spec(table: str, natural_spec: LookupSpec) -> LookupSpec:
    return LookupSpec(
        natural_spec.table.select(
            PRIMARY_KEYS[table], _hash(table).alias(_HASH_COLUMNS[table])
        ),
        [_HASH_COLUMNS[table]],
    )


def _has_unique_keys(match: LookupSpec) -> bool:
    return match.table.groupBy(*match.keys).count().filter("count > 1").isEmpty()


def _linked_employment() -> dict[str, Column]:
    has_required_keys = (col("entreprise") != "") & (col("pays_entreprise") != "")
    return {
        name: when(has_required_keys, col(name))
        for name in SOURCE_COLUMNS[schema.EMPLOYMENTS].values()
    }
