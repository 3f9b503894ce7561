"""DuckDB reference SQL for the export queries."""

from cohortmill import schema
from cohortmill.queries import sql_fragments as sql
from cohortmill.queries.cleaning_sql import CLEAN_PERSON_YEARS
from cohortmill.queries.warehouse_sql import build_star_ctes

_FLAT_COLUMNS = (
    "id_template annee nom prenom date_naissance nationalite nom_ecole stage_pays stage_entreprise "
    "stage_debut stage_fin nom_projet description publier matieres"
).split()
_FLAT_TEXT_COLUMNS = "nom prenom nationalite nom_ecole stage_pays stage_entreprise nom_projet description matieres".split()

FLATTEN_STAR = FLATTEN_INDEXED_STAR = EXPORT_FROM_DATABASE = f"""
SELECT {", ".join(_FLAT_COLUMNS)} FROM fait_annee
LEFT JOIN dimension_etudiant USING (id_etudiant)
LEFT JOIN dimension_ecole USING (id_ecole)
LEFT JOIN dimension_info_stage AS i(id_stage, stage_pays, stage_entreprise, stage_debut, stage_fin) USING (id_stage)
LEFT JOIN dimension_projet USING (id_projet)
LEFT JOIN dimension_matiere AS l(id_matiere, matieres) USING (id_matiere)"""

EXPORT_FLAT_VIEW = f"SELECT * REPLACE ({sql.each(_FLAT_TEXT_COLUMNS, sql.no_empty)}) FROM ({FLATTEN_STAR})"


def _export_stats_sql(export_name: str, columns: list[str]) -> str:
    empty_count = " + ".join(
        f"count(*) - count(nullif({column}::TEXT, ''))" for column in columns
    )
    return f"""SELECT '{export_name}' AS export_name, '{",".join(columns)}' AS header, count(*) AS row_count,
        {empty_count} AS empty_fields FROM {export_name}"""


EXPORT_WAREHOUSE = f"WITH dwh_flat AS ({FLATTEN_STAR}) " + " UNION ALL ".join(
    _export_stats_sql(name, list(columns))
    for name, columns in {**schema.STAR_TYPES, "dwh_flat": _FLAT_COLUMNS}.items()
)

SHEET_TO_FLAT = f"""
{build_star_ctes(f"(SELECT * REPLACE ({sql.each(schema.TEXT_COLUMNS, sql.no_null_word)}) FROM ({CLEAN_PERSON_YEARS}))")}
SELECT {", ".join(_FLAT_COLUMNS[1:])} FROM facts"""


def _csv_records_sql(
    export_name: str, source: str, columns: list[str], order_by: str
) -> str:
    def format_field(column: str) -> str:
        boolean_exprs = {
            "publie": sql.format_boolean(column),
            "publier": f"nullif({sql.format_boolean(column)}, 'NULL')",
        }
        text = f"coalesce({boolean_exprs.get(column, column)}::TEXT, '')"
        return rf"""if(regexp_matches({text}, '[,"\r\n]'), '"' || replace({text}, '"', '""') || '"', {text})"""

    return f"""SELECT '{export_name}.csv' AS file_name, row_number() OVER (ORDER BY {order_by}) AS record_no,
        concat_ws(',', {", ".join(map(format_field, columns))}) AS record_text FROM {source}"""


_KEY_TEXT = f"concat({sql.fold('nom')}, '|', {sql.fold('prenom')}, '|', date_naissance, '|', annee)"
_MATCHED_FACTS = "(SELECT id_template, id_etudiant FROM fait_annee SEMI JOIN dimension_etudiant USING (id_etudiant))"

DELIVER_SINGLE_CSV_FILES = " UNION ALL ".join(
    [
        *(
            _csv_records_sql(name, name, list(schema.STAR_TYPES[name]), key)
            for name, key in schema.PRIMARY_KEYS.items()
        ),
        _csv_records_sql(
            "dwh_flat",
            f"({FLATTEN_STAR}) LEFT JOIN {_MATCHED_FACTS} USING (id_template)",
            _FLAT_COLUMNS,
            "id_etudiant NULLS LAST, annee, id_template",
        ),
        _csv_records_sql(
            "person_years",
            f"({CLEAN_PERSON_YEARS})",
            list(schema.RECORD_COLUMNS),
            _KEY_TEXT,
        ),
    ]
)
