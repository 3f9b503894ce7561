"""DuckDB reference queries for the warehouse. Newly generated surrogate keys are arbitrary, so they are omitted."""

from cohortmill import schema
from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.sql_fragments import PERSON, PERSON_YEAR, same
from cohortmill.schema import PRIMARY_KEYS

_EMPLOYMENT_COLUMNS = "date_embauche, entreprise, pays"
_PROJECT_COLUMNS = "nom_projet, description, publier"
_INTERNSHIP_COLUMNS = "pays, entreprise, date_debut, date_fin"

# Join conditions between staging (alias o) and each dimension (alias m).
DIMENSION_JOIN_CONDITIONS = {
    schema.EMPLOYMENTS: """o.entreprise != '' AND o.pays_entreprise != '' AND (m.date_embauche, m.entreprise, m.pays)
        IS NOT DISTINCT FROM (o.date_embauche, o.entreprise, o.pays_entreprise)""",
    schema.STUDENTS: "m.nom = o.nom AND m.prenom = o.prenom AND "
    + same("m", "o", "date_naissance"),
    schema.SCHOOLS: "m.nom_ecole = o.ecole AND o.ecole != ''",
    schema.PROJECTS: """(m.nom_projet, m.description, m.publier)
        IS NOT DISTINCT FROM (nullif(o.projet, ''), nullif(o.description_projet, ''), o.publie)""",
    schema.INTERNSHIPS: """(m.pays, m.entreprise, m.date_debut, m.date_fin)
        IS NOT DISTINCT FROM (nullif(o.stage_pays, ''), nullif(o.stage_entreprise, ''), o.stage_debut, o.stage_fin)""",
}


def build_star_ctes(staging_relation: str) -> str:
    """Build a WITH clause that derives the star schema from a staging relation, without surrogate keys."""
    linked_employment = sql.each(
        _EMPLOYMENT_COLUMNS.split(", "),
        lambda name: f"if(entreprise || pays IS NOT NULL, {name}, NULL)",
    )
    return f"""
WITH staged AS MATERIALIZED (
    SELECT * REPLACE (nullif(entreprise, '') AS entreprise), nullif(pays_entreprise, '') AS pays,
        nullif(ecole, '') AS nom_ecole,
        nullif(projet, '') AS nom_projet, nullif(description_projet, '') AS description, publie AS publier
    FROM {staging_relation}),
employments AS (SELECT DISTINCT {_EMPLOYMENT_COLUMNS} FROM staged WHERE concat({_EMPLOYMENT_COLUMNS}) != ''),
students AS (SELECT DISTINCT {PERSON}, nationalite, {linked_employment} FROM staged),
schools AS (SELECT DISTINCT nom_ecole FROM staged WHERE nom_ecole IS NOT NULL),
projects AS (SELECT DISTINCT {_PROJECT_COLUMNS} FROM staged),
internships AS (
    SELECT DISTINCT * FROM (
        SELECT {sql.trim_sentinels("stage_pays")}, {sql.trim_sentinels("stage_entreprise")}, stage_debut, stage_fin
        FROM staged) AS t({_INTERNSHIP_COLUMNS})
    WHERE entreprise != '' AND concat(pays, date_debut, date_fin) != ''),
year_lists AS (
    SELECT {PERSON_YEAR}, string_agg(subject, '; ' ORDER BY {sql.fold("subject")}, subject) AS nom_matiere
    FROM (SELECT DISTINCT {PERSON_YEAR}, unnest({sql.items("matiere")}) AS subject FROM staged)
    WHERE nom || prenom || annee IS NOT NULL GROUP BY {PERSON_YEAR}),
subject_lists AS (
    SELECT s.*, annee, nom_matiere FROM students s JOIN year_lists y ON {same("s", "y", PERSON)}),
facts AS (
    SELECT DISTINCT l.annee, l.* EXCLUDE (annee, nom_matiere), nom_matiere AS matieres, nom_ecole, {_PROJECT_COLUMNS},
        m.pays AS stage_pays, m.entreprise AS stage_entreprise, date_debut AS stage_debut, date_fin AS stage_fin
    FROM subject_lists l JOIN staged o ON {same("l", "o", PERSON_YEAR)}
    LEFT JOIN internships m ON {DIMENSION_JOIN_CONDITIONS[schema.INTERNSHIPS]})"""


_STAR_CTES = build_star_ctes("ods_etudiants")
_CTE_BY_TABLE = {
    schema.EMPLOYMENTS: "employments",
    schema.STUDENTS: "students",
    schema.SCHOOLS: "schools",
    schema.SUBJECT_LISTS: "subject_lists",
    schema.PROJECTS: "projects",
    schema.INTERNSHIPS: "internships",
    schema.FACTS: "facts",
}

DIM_EMPLOYMENT = f"{_STAR_CTES} SELECT * FROM employments"
DIM_STUDENT = f"{_STAR_CTES} SELECT * FROM students"
DIM_SCHOOL = f"{_STAR_CTES} SELECT * FROM schools"
DIM_PROJECT = f"{_STAR_CTES} SELECT * FROM projects"
DIM_INTERNSHIP = f"{_STAR_CTES} SELECT * FROM internships"
DIM_SUBJECT_LIST = f"{_STAR_CTES} SELECT * FROM subject_lists"
FACT_YEAR = f"{_STAR_CTES} SELECT * FROM facts"

_ROW_COUNTS = " UNION ALL ".join(
    f" SELECT '{table}' AS table_name, count(*) AS row_count FROM {cte}"
    for table, cte in _CTE_BY_TABLE.items()
)
BUILD_WAREHOUSE = _STAR_CTES + _ROW_COUNTS

_EARLIER_YEARS = (
    "(FROM ods_etudiants WHERE annee < (SELECT max(annee) FROM ods_etudiants))"
)

REBUILD_AND_FREE_OLD_TABLES = " UNION ALL ".join(
    f"""SELECT {load_no} AS load_no, *, row_count AS rows_on_disk
    FROM ({build_star_ctes(staging_relation)} {_ROW_COUNTS} UNION ALL SELECT 'staging', count(*) FROM staged)"""
    for load_no, staging_relation in ((1, _EARLIER_YEARS), (3, "ods_etudiants"))
)

_ADDED_ROWS_BY_TABLE = {
    **_CTE_BY_TABLE,
    schema.EMPLOYMENTS: f"(FROM employments EXCEPT SELECT {_EMPLOYMENT_COLUMNS} FROM dimension_employe)",
    schema.SCHOOLS: "(FROM schools EXCEPT SELECT nom_ecole FROM dimension_ecole)",
    schema.PROJECTS: f"(FROM projects EXCEPT SELECT {_PROJECT_COLUMNS} FROM dimension_projet)",
    schema.INTERNSHIPS: f"(FROM internships EXCEPT SELECT {_INTERNSHIP_COLUMNS} FROM dimension_info_stage)",
    schema.STUDENTS: f"""(FROM students EXCEPT
        SELECT {PERSON}, nationalite, {_EMPLOYMENT_COLUMNS}
        FROM dimension_etudiant LEFT JOIN dimension_employe USING (id_employe)
        WHERE id_employe IS NULL OR id_employe IN (
            SELECT min(id_employe) FROM dimension_employe WHERE entreprise IS NOT NULL GROUP BY {_EMPLOYMENT_COLUMNS}))""",
}

_NEW_YEARS = "(FROM ods_etudiants WHERE annee IS NOT NULL AND annee > ALL (SELECT annee FROM fait_annee))"

APPEND_NEW_YEARS = build_star_ctes(_NEW_YEARS) + " UNION ALL ".join(
    f"""SELECT *, stored_rows + added_rows AS total_rows FROM (
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS stored_rows, count(*) AS added_rows
        FROM {added_rows})""" for table, added_rows in _ADDED_ROWS_BY_TABLE.items()
)

ADD_NEW_SCHOOLS = """
SELECT nom_ecole, id_ecole AS stored_id FROM dimension_ecole
FULL JOIN (SELECT DISTINCT ecole AS nom_ecole FROM ods_etudiants WHERE ecole != '') USING (nom_ecole)"""

_MIN_ID_JOINS = " ".join(
    f"""LEFT JOIN (SELECT n, min({PRIMARY_KEYS[table]}) AS {PRIMARY_KEYS[table]}, count(*) AS in_{table}
        FROM numbered o JOIN {table} m ON {condition} GROUP BY n) USING (n)"""
    for table, condition in DIMENSION_JOIN_CONDITIONS.items()
)

RESOLVE_FOREIGN_KEYS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM ods_etudiants)
SELECT {PERSON_YEAR}, id_employe, id_etudiant, coalesce(in_dimension_etudiant, 0) AS student_matches,
    id_ecole, id_projet, id_stage
FROM numbered {_MIN_ID_JOINS}"""

_KEY_RULES = [
    *(
        (table, "primary_key", key, f"{key} IS NULL OR sharing > 1")
        for table, key in PRIMARY_KEYS.items()
    ),
    (
        schema.SCHOOLS,
        "unique_name",
        "nom_ecole",
        "nom_ecole IS NOT NULL AND sharing > 1",
    ),
    (schema.FACTS, "year_filled", "annee", "annee IS NULL"),
    (
        schema.STUDENTS,
        "one_per_person",
        PERSON,
        "nom || prenom IS NOT NULL AND sharing > 1",
    ),
    (
        schema.FACTS,
        "one_per_student_year",
        "id_etudiant, annee",
        "id_etudiant IS NOT NULL AND sharing > 1",
    ),
]

CHECK_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS rows_checked, count(*) FILTER ({violation}) AS bad_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS sharing FROM {table})"""
    for table, rule, key, violation in _KEY_RULES
)

CHECK_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, {PRIMARY_KEYS[child]} AS child_id,
            '{PRIMARY_KEYS[parent]}' AS fk_column, {PRIMARY_KEYS[parent]} AS missing_id
        FROM {child} ANTI JOIN {parent} USING ({PRIMARY_KEYS[parent]}) WHERE missing_id IS NOT NULL"""
    for child, parents in schema.PARENT_TABLES.items()
    for parent in parents
)

MERGE_DUPLICATE_STUDENTS = f"""
WITH survivors AS (
    SELECT id_etudiant, min(id_etudiant) OVER (PARTITION BY {PERSON}) AS survivor
    FROM dimension_etudiant WHERE nom || prenom IS NOT NULL),
repointed AS (
    SELECT f.* REPLACE (coalesce(survivor, id_etudiant) AS id_etudiant)
    FROM fait_annee f LEFT JOIN survivors USING (id_etudiant))
SELECT *, if(id_etudiant IS NULL, 1, count(*) OVER equal) AS merged_facts
FROM repointed WINDOW equal AS (PARTITION BY annee, id_etudiant, id_ecole, id_stage, id_projet)
QUALIFY id_etudiant IS NULL OR id_template = min(id_template) OVER equal"""

_REFERENCING_TABLES = {
    **dict.fromkeys(schema.DIMENSIONS, "fait_annee"),
    schema.EMPLOYMENTS: "(FROM dimension_etudiant SEMI JOIN fait_annee USING (id_etudiant))",
}

PRUNE_UNUSED_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS member_id
        FROM {table} ANTI JOIN {referencing_table} USING ({PRIMARY_KEYS[table]})"""
    for table, referencing_table in _REFERENCING_TABLES.items()
)

RECONCILE_STAGING_WITH_WAREHOUSE = f"""
WITH sides AS (
    SELECT true AS staged, {PERSON_YEAR}, [nullif(ecole, ''), nullif(projet, ''), publie::TEXT] AS content
    FROM ods_etudiants
    UNION ALL
    SELECT false, {PERSON_YEAR}, [nullif(nom_ecole, ''), nullif(nom_projet, ''), publier::TEXT]
    FROM fait_annee JOIN dimension_etudiant USING (id_etudiant)
    LEFT JOIN dimension_ecole USING (id_ecole) LEFT JOIN dimension_projet USING (id_projet))
SELECT {PERSON_YEAR}, count(*) FILTER (staged) AS staging_rows, count(*) FILTER (NOT staged) AS fact_rows,
    CASE WHEN bool_and(staged) THEN 'staging_only' WHEN NOT bool_or(staged) THEN 'warehouse_only'
         WHEN list_sort(list(DISTINCT content) FILTER (staged))
              IS NOT DISTINCT FROM list_sort(list(DISTINCT content) FILTER (NOT staged)) THEN 'same'
         ELSE 'changed' END AS status
FROM sides WHERE nom || prenom || annee IS NOT NULL GROUP BY {PERSON_YEAR}"""


def _existing_id_or_new(table: str, columns: str, required_column: str = "") -> str:
    """Build a SQL text expression for the lowest id of a member m matching the derived fact f, or 'new' if none."""
    key = PRIMARY_KEYS[table]
    aliased_table = f"{table} AS m({key}, {columns})"
    min_id_sql = f"(SELECT coalesce(min(m.{key})::TEXT, 'new') FROM {aliased_table} WHERE {same('m', 'f', columns)})"
    return (
        f"if(f.{required_column} IS NULL, NULL, {min_id_sql})"
        if required_column
        else min_id_sql
    )


_FACT_INTERNSHIP_COLUMNS = "stage_pays, stage_entreprise, stage_debut, stage_fin"
_RESTATED_COLUMNS = f"annee, {PERSON}, nationalite, nom_ecole, {_FACT_INTERNSHIP_COLUMNS}, {_PROJECT_COLUMNS}, matieres"

RESTATE_WAREHOUSE = f"""{_STAR_CTES},
employed AS MATERIALIZED (SELECT *, {_existing_id_or_new(schema.EMPLOYMENTS, _EMPLOYMENT_COLUMNS, "entreprise")} AS job FROM facts f),
derived AS MATERIALIZED (
    SELECT *, [annee::TEXT, matieres,
        (SELECT coalesce(min(id_etudiant)::TEXT, 'new') FROM dimension_etudiant m
         WHERE {same("m", "f", f"{PERSON}, nationalite")} AND m.id_employe::TEXT IS NOT DISTINCT FROM job),
        {_existing_id_or_new(schema.SCHOOLS, "nom_ecole", "nom_ecole")}, {_existing_id_or_new(schema.PROJECTS, _PROJECT_COLUMNS)},
        {_existing_id_or_new(schema.INTERNSHIPS, _FACT_INTERNSHIP_COLUMNS, "stage_entreprise")}] AS content
    FROM employed f),
earlier AS MATERIALIZED (
    SELECT *, [annee::TEXT, matieres, id_etudiant::TEXT, id_ecole::TEXT, id_projet::TEXT, id_stage::TEXT] AS content
    FROM fait_annee LEFT JOIN dimension_etudiant USING (id_etudiant) LEFT JOIN dimension_ecole USING (id_ecole)
    LEFT JOIN dimension_info_stage AS i(id_stage, {_FACT_INTERNSHIP_COLUMNS}) USING (id_stage)
    LEFT JOIN dimension_projet USING (id_projet)
    LEFT JOIN dimension_matiere AS l(id_matiere, matieres) USING (id_matiere))
SELECT if(
        EXISTS (FROM derived d WHERE {same("d", "e", PERSON_YEAR)})
        AND NOT EXISTS (FROM derived d WHERE {same("d", "e", "content")}), 'deleted', 'kept') AS action,
    id_template AS stored_id, {_RESTATED_COLUMNS}
FROM earlier e
UNION ALL SELECT 'inserted', NULL, {_RESTATED_COLUMNS} FROM derived d ANTI JOIN earlier e ON {same("d", "e", "content")}"""

FETCH_FACTS_BY_YEAR_AND_STUDENT = f"""
WITH m AS (SELECT f.*, {PERSON}, nationalite FROM fait_annee f LEFT JOIN dimension_etudiant USING (id_etudiant)),
o AS (FROM ods_etudiants WHERE annee = (SELECT max(annee) FROM ods_etudiants))
SELECT 'year' AS request, * FROM m WHERE annee = (SELECT max(annee) FROM fait_annee)
UNION ALL SELECT 'student', * FROM m SEMI JOIN o ON {DIMENSION_JOIN_CONDITIONS[schema.STUDENTS]}"""

_PERSON_MATCH_KEY = "nom_key, prenom_key, date_naissance"
_SELECT_WITH_MATCH_KEYS = (
    f"SELECT *, {sql.fold('nom')} AS nom_key, {sql.fold('prenom')} AS prenom_key"
)
_ORPHANED_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{parent}', {PRIMARY_KEYS[parent]}, NULL FROM {parent} WHERE {PRIMARY_KEYS[parent]} IN (
        SELECT c.{PRIMARY_KEYS[parent]} FROM {child} c SEMI JOIN gone USING (id_etudiant)
        EXCEPT SELECT c.{PRIMARY_KEYS[parent]} FROM {child} c ANTI JOIN gone USING (id_etudiant))"""
    for child, parents in schema.PARENT_TABLES.items()
    for parent in parents
    if parent not in (schema.SCHOOLS, schema.STUDENTS)
)

PURGE_FORMER_STUDENTS = f"""
WITH o AS ({_SELECT_WITH_MATCH_KEYS} FROM ods_etudiants), m AS ({_SELECT_WITH_MATCH_KEYS} FROM dimension_etudiant),
years AS (
    SELECT {_PERSON_MATCH_KEY}, annee FROM o UNION ALL SELECT {_PERSON_MATCH_KEY}, annee FROM m JOIN fait_annee USING (id_etudiant)),
former AS (
    SELECT {_PERSON_MATCH_KEY} FROM years WHERE nom_key != '' AND prenom_key != '' GROUP BY ALL HAVING max(annee) < 2019),
gone AS (SELECT id_etudiant FROM m SEMI JOIN former ON {same("m", "former", _PERSON_MATCH_KEY)})
SELECT 'ods_etudiants' AS table_name, NULL::BIGINT AS deleted_id, annee
FROM o SEMI JOIN former ON {same("o", "former", _PERSON_MATCH_KEY)}
UNION ALL SELECT 'dimension_etudiant', id_etudiant, NULL FROM gone
UNION ALL SELECT 'fait_annee', id_template, annee FROM fait_annee SEMI JOIN gone USING (id_etudiant)
UNION ALL {_ORPHANED_MEMBERS}"""
