"""Schemas for the 17-column student record and the warehouse tables."""

from collections.abc import Mapping

RECORD_TYPES = {
    "nom": "string",
    "prenom": "string",
    "date_naissance": "date",
    "annee": "int",
    "nationalite": "string",
    "ecole": "string",
    "matiere": "string",
    "projet": "string",
    "description_projet": "string",
    "publie": "boolean",
    "entreprise": "string",
    "pays_entreprise": "string",
    "date_embauche": "date",
    "stage_entreprise": "string",
    "stage_pays": "string",
    "stage_debut": "date",
    "stage_fin": "date",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in RECORD_TYPES.items() if dtype == "string")
DATE_COLUMNS = tuple(name for name, dtype in RECORD_TYPES.items() if dtype == "date")
NAME_COLUMNS = ("nom", "prenom")
PERSON_KEY = (*NAME_COLUMNS, "date_naissance")
PERSON_YEAR_KEY = (*PERSON_KEY, "annee")

# Maps each workbook header to its record column.
SHEET_HEADERS = {
    "Nom": "nom",
    "Prénom": "prenom",
    "Date_Naissance": "date_naissance",
    "Année": "annee",
    "Nationalité": "nationalite",
    "École": "ecole",
    "Matière": "matiere",
    "Projet": "projet",
    "Description_Projet": "description_projet",
    "Publié": "publie",
    "Entreprise": "entreprise",
    "Pays_Entreprise": "pays_entreprise",
    "Date_Embauche": "date_embauche",
    "Stage_Entreprise": "stage_entreprise",
    "Stage_Pays": "stage_pays",
    "Stage_Début": "stage_debut",
    "Stage_Fin": "stage_fin",
}

SHEET_ROW_TYPES = {
    "row_id": "bigint",
    "entered_at": "timestamp",
    **dict.fromkeys(RECORD_COLUMNS, "string"),
}

EMPLOYMENTS = "dimension_employe"
STUDENTS = "dimension_etudiant"
SCHOOLS = "dimension_ecole"
SUBJECT_LISTS = "dimension_matiere"
PROJECTS = "dimension_projet"
INTERNSHIPS = "dimension_info_stage"
FACTS = "fait_annee"

# Column types for each warehouse table; the first column is the surrogate key.
STAR_TYPES = {
    EMPLOYMENTS: {
        "id_employe": "bigint",
        "date_embauche": "date",
        "entreprise": "string",
        "pays": "string",
    },
    STUDENTS: {
        "id_etudiant": "bigint",
        "nom": "string",
        "prenom": "string",
        "date_naissance": "date",
        "nationalite": "string",
        "id_employe": "bigint",
    },
    SCHOOLS: {"id_ecole": "bigint", "nom_ecole": "string"},
    SUBJECT_LISTS: {"id_matiere": "bigint", "nom_matiere": "string"},
    PROJECTS: {
        "id_projet": "bigint",
        "nom_projet": "string",
        "description": "string",
        "publier": "boolean",
    },
    INTERNSHIPS: {
        "id_stage": "bigint",
        "pays": "string",
        "entreprise": "string",
        "date_debut": "date",
        "date_fin": "date",
    },
    FACTS: {
        "id_template": "bigint",
        "annee": "int",
        "id_ecole": "bigint",
        "id_stage": "bigint",
        "id_etudiant": "bigint",
        "id_projet": "bigint",
        "id_matiere": "bigint",
    },
}
STAR_TABLES = tuple(STAR_TYPES)
DIMENSIONS = tuple(table for table in STAR_TABLES if table != FACTS)
PRIMARY_KEYS = {table: next(iter(columns)) for table, columns in STAR_TYPES.items()}

# The parent tables that each table references. A foreign key has the same name as its parent's primary key.
PARENT_TABLES = {
    STUDENTS: (EMPLOYMENTS,),
    FACTS: (SCHOOLS, INTERNSHIPS, STUDENTS, PROJECTS, SUBJECT_LISTS),
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
