"""DuckDB reference SQL for the cleaning queries."""

from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.sql_fragments import MATCH_KEY, RECORD, each
from cohortmill.schema import DATE_COLUMNS, NAME_COLUMNS, TEXT_COLUMNS

_TEXT_EXPRS = each(
    TEXT_COLUMNS,
    lambda name: sql.name_case(name) if name in NAME_COLUMNS else sql.squeeze(name),
)
_DATE_EXPRS = each(DATE_COLUMNS, sql.lenient_date)
_FLAG_AND_YEAR_EXPRS = f"{sql.lenient_boolean('publie')} AS publie, {sql.parse_lenient_integer('annee')} AS annee"
_FIRST_NON_NULL_COLUMNS = [
    name for name in TEXT_COLUMNS if name not in ("matiere", "description_projet")
]

CLEAN_TEXT_FIELDS = f"SELECT row_id, {_TEXT_EXPRS} FROM sheet_rows"

PARSE_DATES = f"SELECT row_id, {_DATE_EXPRS} FROM sheet_rows"

PARSE_FLAGS_AND_YEARS = f"SELECT row_id, {_FLAG_AND_YEAR_EXPRS} FROM sheet_rows"

TYPED_CELLS = f"""
SELECT row_id, make_timestamp(epoch_us(entered_at))::DATE AS entry_day, {_TEXT_EXPRS}, {_DATE_EXPRS}, {_FLAG_AND_YEAR_EXPRS}
FROM sheet_rows"""

KEYED_ROWS = f"""
SELECT * REPLACE (
        if(stage_fin < stage_debut, stage_fin, stage_debut) AS stage_debut,
        if(stage_fin < stage_debut, stage_debut, stage_fin) AS stage_fin,
        coalesce(nullif(stage_entreprise, ''), nullif(entreprise, '')) AS stage_entreprise),
    {sql.fold("nom")} AS nom_key, {sql.fold("prenom")} AS prenom_key
FROM ({TYPED_CELLS})"""

STANDARDIZE_ROWS = f"SELECT row_id, {RECORD} FROM ({KEYED_ROWS})"

MATCH_KEYS = f"""
SELECT row_id, {MATCH_KEY}, min(row_id) OVER person_year AS first_row_id, count(*) OVER person_year AS group_rows
FROM ({KEYED_ROWS}) WINDOW person_year AS (PARTITION BY {MATCH_KEY})"""

MERGED_GROUPS = f"""
SELECT {MATCH_KEY},
    {each(_FIRST_NON_NULL_COLUMNS, lambda name: f"first({name} ORDER BY row_id) FILTER ({name} IS NOT NULL)")},
    string_agg(DISTINCT matiere, '; ' ORDER BY matiere) FILTER (matiere != '') AS matiere,
    first(description_projet ORDER BY length(description_projet) DESC, row_id)
        FILTER (description_projet != '') AS description_projet,
    bool_or(publie) AS publie, max(date_embauche) AS date_embauche,
    min(stage_debut) AS stage_debut, max(stage_fin) AS stage_fin,
    count(*) AS source_rows, year(min(entry_day))::INT AS first_batch, year(max(entry_day))::INT AS last_batch
FROM ({KEYED_ROWS}) GROUP BY {MATCH_KEY}"""

CLEAN_RECORDS = CLEAN_PERSON_YEARS = f"SELECT {RECORD} FROM ({MERGED_GROUPS})"

PERSON_YEARS_TO_WORKBOOKS = f"""
SELECT {each(RECORD.split(", "), lambda name: sql.no_empty(f"{name}::TEXT"))}
FROM (SELECT * REPLACE ({sql.format_boolean("publie")} AS publie) FROM ({CLEAN_PERSON_YEARS}))"""

QUALITY_REPORT = f"WITH person_years AS MATERIALIZED ({CLEAN_PERSON_YEARS}) {sql.quality_metrics('person_years')}"

INCREMENTAL_CLEAN = (
    f"SELECT {RECORD}, source_rows, first_batch, last_batch FROM ({MERGED_GROUPS})"
)
