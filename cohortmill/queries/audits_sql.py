"""DuckDB reference SQL for the audit queries."""

from cohortmill import schema
from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.cleaning_sql import CLEAN_PERSON_YEARS, KEYED_ROWS, TYPED_CELLS
from cohortmill.queries.sql_fragments import (
    MATCH_KEY,
    PERSON,
    PERSON_YEAR,
    RECORD,
    same,
)
from cohortmill.queries.warehouse_sql import build_star_ctes

PROFILE_SHEET_COLUMNS = f"""
WITH cells AS (
    SELECT column_name, cell, {sql.strip("cell")} AS core, count(*) OVER (PARTITION BY column_name, cell) AS n
    FROM sheet_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({RECORD})))
SELECT column_name, count(n) - count(cell) AS null_cells, count(*) FILTER (core = '') AS blank_cells,
    count(*) FILTER (core != '' AND core != cell) AS padded_cells, count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(n) FILTER (cell IS NOT NULL) AS top_count
FROM (SELECT unnest({list(schema.RECORD_COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name"""

SHEET_VALUE_COUNTS = """
SELECT column_name, raw_value, count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value NULLS LAST) AS frequency_rank
FROM sheet_rows UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    annee, publie, ecole, matiere, nationalite, entreprise, pays_entreprise, stage_entreprise, stage_pays))
GROUP BY column_name, raw_value"""

QUARANTINE_UNREADABLE_CELLS = f"WITH typed AS MATERIALIZED ({TYPED_CELLS}) " + " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS column_name, s.{name} AS raw_value FROM sheet_rows s JOIN typed t USING (row_id)
        WHERE t.{name} IS NULL AND {sql.strip(f"s.{name}")} != ''"""
    for name in (*schema.DATE_COLUMNS, "publie", "annee")
)

_SLASHED_DATES = rf"""
SELECT row_id, {sql.squeeze("ecole")} AS ecole, column_name, raw_value,
    {sql.date_as(sql.strip("raw_value"), "%d/%m/%Y")} AS dmy, {sql.date_as(sql.strip("raw_value"), "%m/%d/%Y")} AS mdy
FROM sheet_rows UNPIVOT (raw_value FOR column_name IN ({", ".join(schema.DATE_COLUMNS)}))
WHERE regexp_full_match({sql.strip("raw_value")}, '\d\d?/\d\d?/\d{{4}}')"""

AMBIGUOUS_DATES_BY_SCHOOL = f"""
SELECT ecole, count(dmy) FILTER (mdy IS NULL) AS day_first, count(mdy) FILTER (dmy IS NULL) AS month_first,
    count(*) FILTER (dmy != mdy) AS ambiguous, month_first > day_first AS suspect
FROM ({_SLASHED_DATES}) GROUP BY ecole"""

CORRECT_MONTH_FIRST_DATES = f"""
SELECT row_id, ecole, column_name, raw_value, dmy AS read_as, mdy AS meant_as
FROM ({_SLASHED_DATES}) JOIN ({AMBIGUOUS_DATES_BY_SCHOOL}) USING (ecole) WHERE suspect AND ecole != '' AND dmy != mdy"""

REPEATED_SHEET_ROWS = f"""
SELECT row_id, min(row_id) OVER equal AS first_row_id, count(*) OVER equal AS copies
FROM sheet_rows WINDOW equal AS (PARTITION BY {RECORD}) QUALIFY row_id > first_row_id"""

MERGE_CONFLICTS = f"""
WITH cells AS (
    SELECT first_row_id, column_name, cell,
        first(cell) OVER (PARTITION BY first_row_id, column_name ORDER BY row_id) AS kept_value
    FROM (SELECT *, min(row_id) OVER (PARTITION BY {MATCH_KEY}) AS first_row_id FROM ({KEYED_ROWS}))
    UNPIVOT (cell FOR column_name IN (
        nationalite, ecole, projet, entreprise, pays_entreprise, stage_entreprise, stage_pays)))
SELECT first_row_id, column_name, kept_value, count(DISTINCT cell) AS distinct_values,
    count(*) FILTER (cell != kept_value) AS overruled_rows
FROM cells GROUP BY ALL HAVING distinct_values > 1"""

PERSON_YEAR_ANOMALIES = f"""
SELECT * FROM (
    SELECT {PERSON_YEAR}, unnest([
        CASE WHEN stage_fin < stage_debut THEN 'inverted_internship' END,
        CASE WHEN date_embauche <= date_naissance THEN 'hired_before_birth' END,
        CASE WHEN concat(entreprise, pays_entreprise, date_embauche) != ''
              AND '' IN (concat(entreprise), concat(pays_entreprise)) THEN 'unlinked_employment' END,
        CASE WHEN concat(stage_entreprise) = '' AND concat(stage_pays, stage_debut, stage_fin) != ''
             THEN 'internship_without_host' END]) AS rule
    FROM ({CLEAN_PERSON_YEARS}))
WHERE rule IS NOT NULL"""

ROWS_LOST_BEFORE_FACTS = f"""{build_star_ctes("ods_etudiants")}
SELECT {RECORD},
    CASE WHEN annee IS NULL THEN 'no_year' WHEN nom || prenom IS NULL THEN 'no_name' ELSE 'no_subject' END AS reason
FROM ods_etudiants o ANTI JOIN facts f ON {same("o", "f", PERSON_YEAR)}"""

STUDENT_FAN_OUT = f"""{build_star_ctes("ods_etudiants")},
people AS (SELECT {PERSON}, count(*) AS members FROM students WHERE nom || prenom IS NOT NULL GROUP BY ALL)
SELECT p.*, count(DISTINCT annee) AS study_years, count(annee) AS facts,
    count(annee) - count(annee) // members AS surplus_facts
FROM people p LEFT JOIN facts f ON {same("p", "f", PERSON)}
WHERE members > 1 GROUP BY p.nom, p.prenom, p.date_naissance, members"""

SPELLING_SPLITS = f"""
SELECT *, count(*) OVER variants AS spellings,
    first(nom) OVER best_first AS preferred_nom, first(prenom) OVER best_first AS preferred_prenom
FROM (SELECT {PERSON}, count(*) AS staging_rows FROM ods_etudiants WHERE nom != '' AND prenom != '' GROUP BY ALL)
WINDOW variants AS (PARTITION BY {sql.fold("nom")}, {sql.fold("prenom")}, date_naissance),
    best_first AS (variants ORDER BY staging_rows DESC, nom, prenom)
QUALIFY spellings > 1"""

_TRACKED_COLUMNS = "nationalite, entreprise, pays_entreprise, date_embauche"

STUDENT_HISTORY = f"""
WITH years AS (
    SELECT * FROM (
        SELECT {PERSON_YEAR}, {sql.each(_TRACKED_COLUMNS.split(", ")[:3], sql.no_empty)}, date_embauche
        FROM ods_etudiants WHERE nom || prenom || annee IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY {PERSON_YEAR} ORDER BY {_TRACKED_COLUMNS}) = 1),
starts AS (
    SELECT * FROM years
    QUALIFY row({_TRACKED_COLUMNS}) IS DISTINCT FROM lag(row({_TRACKED_COLUMNS})) OVER (PARTITION BY {PERSON} ORDER BY annee))
SELECT {PERSON}, (row_number() OVER timeline)::INT AS version, {_TRACKED_COLUMNS},
    annee AS valid_from, lead(annee) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY {PERSON} ORDER BY annee)"""
