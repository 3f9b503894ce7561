"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.cleaning_sql import KEYED_ROWS, MERGED_GROUPS
from cohortmill.queries.sql_fragments import RECORD, same
from cohortmill.queries.staging_sql import ACCEPTED_RECORDS
from cohortmill.schema import DATE_COLUMNS

STREAM_PERSON_YEARS = f"SELECT {RECORD}, source_rows FROM ({MERGED_GROUPS})"

STREAM_DAILY_QUALITY = f"""
SELECT entry_day, count(*) AS rows_entered, count(*) FILTER (publie) AS publie_true,
    count(*) FILTER (NOT publie) AS publie_false, count(*) - count(publie) AS publie_null,
    {", ".join(f"count(*) - count({name}) AS no_{name}" for name in DATE_COLUMNS)}
FROM ({KEYED_ROWS}) GROUP BY entry_day"""

STREAM_DISTINCT_ROWS = f"SELECT DISTINCT {RECORD} FROM sheet_rows"

STREAM_NEW_EMPLOYMENTS = f"""
WITH shown AS (
    SELECT date_embauche, {sql.no_null_word("entreprise")} AS entreprise, {sql.no_null_word("pays_entreprise")} AS pays
    FROM ({KEYED_ROWS}))
SELECT s.*, count(*) AS source_rows
FROM shown s ANTI JOIN dimension_employe m ON {same("s", "m", "date_embauche, entreprise, pays")}
WHERE concat(date_embauche, entreprise, pays) != '' GROUP BY ALL"""

STREAM_CSV_TO_STAGING = ACCEPTED_RECORDS
