"""DuckDB reference SQL for the staging queries."""

from cohortmill import schema
from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.audits_sql import SPELLING_SPLITS
from cohortmill.queries.cleaning_sql import CLEAN_PERSON_YEARS
from cohortmill.queries.sql_fragments import MATCH_KEY, PERSON_YEAR, RECORD, each, same

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
_QUOTED_FIELD_PATTERN = '(?s)^"((?:[^"]|"")*)"?(.*)'

_PARSED_FILES = f"""
SELECT file_id, [[
        if(field[1] = '"',
           replace(regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"') || regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 2), field)
        FOR field IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)]
    FOR line IN regexp_extract_all(content, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') IF line != ''] AS lines
FROM csv_files"""


def _field_by_header(name: str) -> str:
    return f"nullif(fields[len(header) + 1 - list_position(list_reverse(header), '{name}')], '')"


def _cast_to_record_type(name: str) -> str:
    if name == "publie":
        return "CASE publie WHEN 'True' THEN true WHEN 'False' THEN false END"
    return f"try_cast({name} AS {schema.RECORD_TYPES[name]})"


def _is_invalid_date(name: str) -> str:
    return rf"NOT (regexp_full_match({name}, '\d{{4}}-\d\d-\d\d') AND {sql.date_as(name, '%Y-%m-%d')} IS NOT NULL)"


READ_CSV_FILES = f"""
SELECT file_id, record_no::INT AS record_no, {each(schema.RECORD_COLUMNS, _field_by_header)}
FROM (SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS record_no
      FROM ({_PARSED_FILES}))"""

STRIPPED_RECORDS = f"""
SELECT file_id, record_no, {each(schema.RECORD_COLUMNS, lambda name: sql.no_null_word(sql.strip(name)))}
FROM ({READ_CSV_FILES})"""

VALIDATE_CSV_FILES = rf"""
WITH counts AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (
        annee IS NOT NULL AND NOT (regexp_full_match(annee, '[+-]?\d+') AND try_cast(annee AS INT) IS NOT NULL)
        OR {" OR ".join(f"{name} IS NOT NULL AND {_is_invalid_date(name)}" for name in schema.DATE_COLUMNS)}) AS bad
    FROM ({STRIPPED_RECORDS}) GROUP BY file_id),
files AS (
    SELECT file_id, coalesce(n, 0) AS data_rows, coalesce(bad, 0) AS bad_rows, coalesce(array_to_string(
        [name FOR name IN {sorted(schema.RECORD_COLUMNS)} IF NOT list_contains(coalesce(lines[1], []), name)], ','), '')
        AS missing_columns
    FROM ({_PARSED_FILES}) LEFT JOIN counts USING (file_id))
SELECT file_id,
    CASE WHEN data_rows = 0 THEN 'no_rows' WHEN missing_columns != '' THEN 'missing_columns'
         WHEN bad_rows > 0 THEN 'bad_values' ELSE 'ok' END AS status,
    missing_columns, data_rows, bad_rows
FROM files"""

ACCEPTED_RECORDS = f"""
SELECT file_id, record_no, {each(schema.RECORD_COLUMNS, _cast_to_record_type)} FROM ({STRIPPED_RECORDS})
WHERE file_id IN (SELECT file_id FROM ({VALIDATE_CSV_FILES}) WHERE status = 'ok')"""

LOAD_STAGING = f"SELECT {RECORD} FROM ({ACCEPTED_RECORDS})"

LOAD_STAGING_DATABASE = f"SELECT {RECORD} FROM ods_etudiants"

RELOAD_STAGING_ALL_OR_NOTHING = f"""
WITH totals AS (
    SELECT count(*) AS sent, count(*) FILTER (status = 'ok') AS valid,
        (sum(data_rows) FILTER (status = 'ok'))::BIGINT AS new_rows, (SELECT count(*) FROM ods_etudiants) AS old_rows
    FROM ({VALIDATE_CSV_FILES}))
SELECT attempt, files, files - valid AS rejected_files, valid > 0 AND valid = files AS committed,
    if(valid > 0 AND valid = files, new_rows, old_rows) AS rows_after
FROM (SELECT *, unnest([1, 2, 3]) AS attempt, unnest([sent, valid, valid]) AS files FROM totals)"""

UPSERT_STAGING_FROM_CSV = f"""
WITH changes AS MATERIALIZED (
    SELECT {RECORD} FROM ({ACCEPTED_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY {PERSON_YEAR} ORDER BY file_id DESC, record_no DESC) = 1)
SELECT c.*, 'updated' AS action FROM changes c SEMI JOIN ods_etudiants o ON {same("c", "o", PERSON_YEAR)}
UNION ALL SELECT c.*, 'inserted' FROM changes c ANTI JOIN ods_etudiants o ON {same("c", "o", PERSON_YEAR)}
UNION ALL SELECT o.*, 'kept' FROM ods_etudiants o ANTI JOIN changes c ON {same("c", "o", PERSON_YEAR)}"""

_MERGE_EXPRESSIONS = {
    "publie": "greatest(o.publie, i.publie)",
    "date_embauche": "greatest(o.date_embauche, i.date_embauche)",
    "stage_debut": "least(o.stage_debut, i.stage_debut)",
    "stage_fin": "greatest(o.stage_fin, i.stage_fin)",
    "description_projet": """if(length(i.description_projet) > coalesce(length(o.description_projet), 0),
        i.description_projet, o.description_projet)""",
    "matiere": f"""if(i.nom IS NULL, o.matiere, nullif(array_to_string(list_sort(list_distinct(
        {sql.items("o.matiere")} || {sql.items("i.matiere")})), '; '), ''))""",
}


def _with_match_keys(table: str) -> str:
    return f"""SELECT *, {sql.fold("nom")} AS nom_key, {sql.fold("prenom")} AS prenom_key
        FROM (SELECT * REPLACE ({each(schema.TEXT_COLUMNS, sql.no_null_word)}) FROM {table})"""


MERGE_SHEET_INTO_STAGING = f"""
WITH stored AS ({_with_match_keys("ods_etudiants")}),
incoming AS MATERIALIZED (
    {_with_match_keys(f"({CLEAN_PERSON_YEARS})")} WHERE nom IS NOT NULL AND prenom IS NOT NULL AND annee IS NOT NULL)
SELECT {each(schema.RECORD_COLUMNS, lambda name: _MERGE_EXPRESSIONS.get(name, f"coalesce(o.{name}, i.{name})"))},
    if(i.nom IS NULL, 'kept', 'merged') AS action
FROM stored o LEFT JOIN incoming i ON {same("o", "i", MATCH_KEY)}
UNION ALL SELECT {RECORD}, 'inserted' FROM incoming i ANTI JOIN stored o ON {same("o", "i", MATCH_KEY)}"""

REPLACE_LATEST_YEAR = f"""
WITH latest AS (
    SELECT annee, count(*) AS delivered FROM ({LOAD_STAGING}) WHERE annee IS NOT NULL GROUP BY annee
    QUALIFY annee = max(annee) OVER ())
SELECT annee, coalesce(held, 0) AS rows_before, coalesce(delivered, held) AS rows_after,
    delivered IS NOT NULL AS replaced
FROM (SELECT annee, count(*) AS held FROM ods_etudiants GROUP BY annee) FULL JOIN latest USING (annee)"""

_VOCABULARY_BY_COLUMN = {
    "ecole": "school",
    **dict.fromkeys(["nationalite", "pays_entreprise", "stage_pays"], "country"),
    **dict.fromkeys(["entreprise", "stage_entreprise"], "company"),
}
_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"SELECT n, '{name}', '{vocabulary}', {sql.strip(name)} FROM numbered"
    for name, vocabulary in _VOCABULARY_BY_COLUMN.items()
)
_PREFERRED_SPELLINGS = each(
    _VOCABULARY_BY_COLUMN,
    lambda name: f"any_value(preferred) FILTER (column_name = '{name}')",
)

HARMONISE_STAGING = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM ods_etudiants),
cells AS MATERIALIZED (
    FROM ({_UNPIVOTED_CELLS} UNION ALL SELECT n, 'matiere', 'subject', unnest({sql.items("matiere")}) FROM numbered)
        AS t(n, column_name, pool, spelling)
    WHERE upper(spelling) NOT IN ('', 'NULL')),
variants AS (
    SELECT pool, spelling, count(*) AS uses, {sql.fold("spelling")} AS folded,
        if(pool = 'company', regexp_replace(replace(folded, '.', ''), ' (sa|sas|sarl|scop)$', ''), folded) AS variant
    FROM cells GROUP BY pool, spelling),
respelled AS (
    SELECT n, {_PREFERRED_SPELLINGS},
        string_agg(DISTINCT preferred, '; ' ORDER BY preferred) FILTER (column_name = 'matiere') AS matiere
    FROM cells NATURAL JOIN (
        SELECT *, first(spelling) OVER (PARTITION BY pool, variant ORDER BY uses DESC, spelling) AS preferred
        FROM variants)
    GROUP BY n),
harmonised AS (
    SELECT o.* REPLACE (
        {each(schema.NAME_COLUMNS, lambda name: f"coalesce(preferred_{name}, o.{name})")},
        {each([*_VOCABULARY_BY_COLUMN, "matiere"], lambda name: f"r.{name}")})
    FROM numbered o LEFT JOIN respelled r USING (n) LEFT JOIN ({SPELLING_SPLITS}) s ON {same("o", "s", sql.PERSON)})
SELECT h.* EXCLUDE (n),
    {" + ".join(f"(h.{name} IS DISTINCT FROM o.{name})::INT" for name in schema.RECORD_COLUMNS)} AS changed_cells
FROM harmonised h JOIN numbered o USING (n)"""
