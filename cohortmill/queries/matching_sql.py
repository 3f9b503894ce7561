"""DuckDB reference SQL for the matching queries. These compare all pairs, so they only suit small datasets."""

from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.cleaning_sql import KEYED_ROWS

_IDENTITIES = f"""
SELECT nom_key, prenom_key, date_naissance AS born, min(row_id) AS id, count(*) AS sheet_rows FROM ({KEYED_ROWS})
WHERE nom_key != '' AND prenom_key != '' AND date_naissance IS NOT NULL GROUP BY ALL"""


def _edit_distance_sql(column: str) -> str:
    """Build the Levenshtein distance expression for a column of the tables aliased ``a`` and ``b``.

    DuckDB's levenshtein counts bytes, so each pair is first mapped to single-byte characters.
    """

    def to_single_byte(alias: str) -> str:
        alphabet = (
            f"list_sort(list_distinct(string_split(a.{column} || b.{column}, '')))"
        )
        encoded_chars = f"[chr(list_position({alphabet}, c)) FOR c IN string_split({alias}.{column}, '') IF c != '']"
        return f"coalesce(array_to_string({encoded_chars}, ''), '')"

    return f"levenshtein({to_single_byte('a')}, {to_single_byte('b')})"


_DISTANCE = f"{_edit_distance_sql('nom_key')} + {_edit_distance_sql('prenom_key')}"

_PAIRS = f"""
SELECT * FROM (
    SELECT a.id AS id_a, b.id AS id_b, CASE
        WHEN a.born = b.born AND a.nom_key = b.prenom_key AND a.prenom_key = b.nom_key THEN 'names_exchanged'
        WHEN a.born = b.born AND {_DISTANCE} <= 2 THEN 'typo'
        WHEN a.nom_key = b.nom_key AND a.prenom_key = b.prenom_key THEN 'day_month_exchanged' END AS rule
    FROM identities a JOIN identities b ON a.id < b.id AND year(a.born) = year(b.born)
        AND list_sort([day(a.born), month(a.born)]) = list_sort([day(b.born), month(b.born)]))
WHERE rule IS NOT NULL"""

NEAR_DUPLICATE_PERSONS = f"WITH identities AS MATERIALIZED ({_IDENTITIES}) {_PAIRS}"

PERSON_CLUSTERS = f"""
WITH RECURSIVE identities AS MATERIALIZED ({_IDENTITIES}),
links AS MATERIALIZED (SELECT unnest([id_a, id_b]) AS here, unnest([id_b, id_a]) AS there FROM ({_PAIRS})),
reached AS (SELECT id, id AS here FROM identities UNION SELECT id, there FROM reached JOIN links USING (here))
SELECT id AS identity_id, person_id, count(*) OVER person AS identities,
    (sum(sheet_rows) OVER person)::BIGINT AS person_rows,
    first(id) OVER (person ORDER BY sheet_rows DESC, id) AS best_identity_id
FROM identities JOIN (SELECT id, min(here) AS person_id FROM reached GROUP BY id) USING (id)
WINDOW person AS (PARTITION BY person_id)"""

LINK_SHEET_TO_STUDENTS = f"""
WITH identities AS MATERIALIZED ({_IDENTITIES}),
members AS (
    SELECT id_etudiant, {sql.fold("nom")} AS nom_key, {sql.fold("prenom")} AS prenom_key, date_naissance AS born
    FROM dimension_etudiant WHERE nom || prenom IS NOT NULL),
compared AS (SELECT id, id_etudiant, ({_DISTANCE})::INT AS edits FROM identities a JOIN members b USING (born))
SELECT id AS identity_id, first(id_etudiant ORDER BY edits, id_etudiant) AS id_etudiant, min(edits) AS distance,
    count(edits) AS candidates
FROM identities LEFT JOIN (FROM compared WHERE edits <= 2) USING (id) GROUP BY id"""

CANONICAL_COMPANY_NAMES = f"""
WITH counts AS (
    SELECT spelling, count(*) AS mentions,
        regexp_replace(replace({sql.fold("spelling")}, '.', ''), ' (sa|sas|sarl|scop)$', '') AS company_key
    FROM (SELECT unnest([{sql.squeeze("entreprise")}, {sql.squeeze("stage_entreprise")}]) AS spelling FROM sheet_rows)
    WHERE upper(spelling) NOT IN ('', 'NULL') GROUP BY spelling)
SELECT *, first(spelling) OVER (PARTITION BY company_key ORDER BY mentions DESC, spelling) AS canonical FROM counts"""
