"""DuckDB reference queries for the individual pipeline steps."""

from cohortmill import schema
from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.cleaning_sql import (
    CLEAN_PERSON_YEARS,
    KEYED_ROWS,
    MERGED_GROUPS,
    TYPED_CELLS,
)
from cohortmill.queries.exports_sql import SHEET_TO_FLAT
from cohortmill.queries.sql_fragments import PERSON, PERSON_YEAR, RECORD, each
from cohortmill.queries.staging_sql import ACCEPTED_RECORDS, STRIPPED_RECORDS
from cohortmill.queries.warehouse_sql import DIMENSION_JOIN_CONDITIONS, build_star_ctes
from cohortmill.schema import DATE_COLUMNS, NAME_COLUMNS, TEXT_COLUMNS


def _lookup_member_ids(table: str) -> str:
    return f"""SELECT o.nom, o.prenom, o.date_naissance, o.annee, m.{schema.PRIMARY_KEYS[table]}
        FROM ods_etudiants o LEFT JOIN {table} m ON {DIMENSION_JOIN_CONDITIONS[table]}"""


def _select_merged_columns(columns: str) -> str:
    return f"SELECT {sql.MATCH_KEY}, {columns} FROM ({MERGED_GROUPS})"


EMPTY_TO_NULL = SINK_CSV = (
    f"SELECT * REPLACE ({each(TEXT_COLUMNS, sql.no_empty)}) FROM ods_etudiants"
)
SCAN_CSV = f"""
SELECT {sql.format_boolean("publie")} AS publie, annee::TEXT AS annee, {each(NAME_COLUMNS, sql.no_empty)}
FROM ({CLEAN_PERSON_YEARS})"""
SINK_JSON_REPORT = sql.quality_metrics("ods_etudiants")
ROW_COUNTS = SINK_JDBC = COUNT_IN_DATABASE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in schema.STAR_TABLES
)
SCAN_JDBC = "SELECT * FROM fait_annee"
REPLACE_TABLE = REQUIRE_ROWS = f"SELECT {RECORD} FROM ods_etudiants"

CLEAN_COLUMNS = f"SELECT row_id, {RECORD} FROM ({TYPED_CELLS})"
REQUIRE_COLUMNS = f"SELECT row_id, {RECORD} FROM sheet_rows"
CONFORM_SCHEMA = ACCEPTED_RECORDS
REPAIR_DATE_RANGE = """
SELECT * FROM dimension_info_stage WHERE (date_fin < date_debut) IS NOT TRUE
UNION ALL
SELECT id_stage, pays, entreprise, date_fin, date_debut FROM dimension_info_stage WHERE date_fin < date_debut"""
FILL_FROM = """
SELECT * REPLACE (if(stage_entreprise != '', stage_entreprise, nullif(entreprise, '')) AS stage_entreprise)
FROM ods_etudiants"""
FILTER_ANY_PRESENT = "SELECT * FROM ods_etudiants WHERE concat(date_embauche, entreprise, pays_entreprise) != ''"
FILTER_REQUIRED_AND_ANY = """
SELECT * FROM ods_etudiants WHERE stage_entreprise != '' AND concat(stage_pays, stage_debut, stage_fin) != ''"""
FILTER_PRESENT = "SELECT * FROM ods_etudiants WHERE annee IS NOT NULL AND ecole != '' AND matiere != ''"
SELECT_ALIASED = """
SELECT stage_pays AS pays, stage_entreprise AS entreprise, stage_debut AS date_debut, stage_fin AS date_fin
FROM ods_etudiants"""
EXPLODE_LIST = f"SELECT id_matiere, unnest({sql.items('nom_matiere')}) AS subject FROM dimension_matiere"
SORT_ROWS = (
    "SELECT * FROM fait_annee ORDER BY id_etudiant NULLS LAST, annee, id_template"
)

LOOKUP_EMPLOYMENT = _lookup_member_ids(schema.EMPLOYMENTS)
LOOKUP_SCHOOL = _lookup_member_ids(schema.SCHOOLS)
LOOKUP_PROJECT = _lookup_member_ids(schema.PROJECTS)
LOOKUP_INTERNSHIP = _lookup_member_ids(schema.INTERNSHIPS)
LOOKUP_STUDENT = _lookup_member_ids(schema.STUDENTS)
MATCH_STUDENT = f"SELECT * FROM ({LOOKUP_STUDENT}) WHERE id_etudiant IS NOT NULL"
JOIN_SUBJECT_BRIDGE = f"""
SELECT * FROM ({MATCH_STUDENT})
JOIN (SELECT DISTINCT id_etudiant, annee, id_matiere FROM fait_annee) USING (id_etudiant, annee)"""

CONSOLIDATE = _select_merged_columns(
    ", ".join(
        name
        for name in schema.RECORD_COLUMNS
        if name not in ("date_naissance", "annee")
    )
)
FIRST_NON_NULL = _select_merged_columns("nationalite, ecole, projet")
DATE_EXTREMES = _select_merged_columns("date_embauche, stage_debut, stage_fin")
LONGEST_TEXT = _select_merged_columns("description_projet")
ANY_TRUE = _select_merged_columns("publie")
DISTINCT_LIST = _select_merged_columns("matiere")
COLLATED_LIST = f"{build_star_ctes('ods_etudiants')} SELECT * FROM year_lists"
DISTINCT_ROWS = f"SELECT DISTINCT {RECORD} FROM ods_etudiants"
DEDUPE_FACT_KEYS = "SELECT DISTINCT * EXCLUDE (id_template) FROM fait_annee"
VALUE_COUNTS = "SELECT ecole, count(*) AS n FROM ods_etudiants GROUP BY ecole ORDER BY n DESC, ecole NULLS LAST"
MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS missing FROM ods_etudiants"
    for name in DATE_COLUMNS
)

SURROGATE_KEYS = f"""
SELECT row_number() OVER (ORDER BY {PERSON}) AS id_personne, * FROM (SELECT DISTINCT {PERSON} FROM ods_etudiants)"""
INSERT_IF_ABSENT = f"""{build_star_ctes("ods_etudiants")},
stored AS (SELECT * EXCLUDE (id_employe) FROM dimension_employe)
SELECT * FROM stored UNION ALL (FROM employments EXCEPT FROM stored)"""

SQUEEZE_WHITESPACE = f"SELECT row_id, {each(TEXT_COLUMNS, sql.squeeze)} FROM sheet_rows"
NAME_CASE = f"SELECT row_id, {each(NAME_COLUMNS, sql.name_case)} FROM sheet_rows"
FOLD_ACCENTS = f"SELECT row_id, {each(NAME_COLUMNS, sql.fold)} FROM sheet_rows"
MATCH_KEY = f"""
SELECT row_id, concat(nom_key, '|', prenom_key, '|', date_naissance, '|', annee) AS match_key FROM ({KEYED_ROWS})"""
LENIENT_BOOLEAN = f"SELECT row_id, publie FROM ({TYPED_CELLS})"
LENIENT_DATE = f"SELECT row_id, date_naissance FROM ({TYPED_CELLS})"
LENIENT_INTEGER = f"SELECT row_id, annee FROM ({TYPED_CELLS})"
NULL_SENTINELS = STRIPPED_RECORDS
STRICT_BOOLEAN = f"""
SELECT file_id, record_no, CASE WHEN publie IN ('True', 'False') THEN publie = 'True' END AS publie
FROM ({STRIPPED_RECORDS})"""
TRIM_SENTINELS = f"SELECT {each(['stage_entreprise', 'stage_pays'], sql.trim_sentinels)} FROM ods_etudiants"
BOOLEAN_LABEL = (
    f"SELECT {PERSON_YEAR}, {sql.format_boolean('publie')} AS publie FROM ods_etudiants"
)
ISO_DATE = (
    f"SELECT {each(DATE_COLUMNS, lambda name: f'concat({name})')} FROM ods_etudiants"
)

RAW_TO_FLAT = SHEET_TO_FLAT
