"""Nine synthetic sheet rows with hand-computed expected results across all four pipeline stages."""

from cohortmill import schema


def _row(last_name, first_name, birth_date, year, **cells):
    return {
        "nom": last_name,
        "prenom": first_name,
        "date_naissance": birth_date,
        "annee": year,
        **cells,
    }


ROWS = [
    _row(
        "LE ROUX",
        "Hélène",
        "14/03/1995",
        "2020",
        nationalite="France",
        matiere="Physique",
    )
    | {
        "projet": "P1",
        "description_projet": "aa",
        "publie": "non",
        "stage_entreprise": "Lab",
        "stage_pays": "Chili",
    }
    | {"stage_debut": "2020-09-01", "stage_fin": "2020-06-01"},
    _row(" le  roux", "helene", "1995-03-14", "2020", ecole="Nord", matiere="Économie")
    | {"projet": "P2", "description_projet": "bbb", "publie": "oui"},
    _row(
        "Le Roux",
        "Hélène",
        "03/14/1995",
        "2020.0",
        matiere="Chimie",
        description_projet="ccc",
    ),
    _row(
        "Martin",
        "Paul",
        None,
        "2020",
        nationalite="France",
        ecole="Nord",
        matiere="Chimie",
    ),
    _row(
        "Martin",
        "Paul",
        None,
        "2021",
        nationalite="Belgique",
        ecole="Sud",
        matiere="Physique;Chimie;",
    ),
    _row("Petit", "Zoé", "2000-01-01", "2020", matiere="Histoire", entreprise="Acme"),
    _row("Durand", "Luc", "2001-02-03", "2020", ecole="Sud")
    | {
        "entreprise": "Beta",
        "pays_entreprise": "Italie",
        "date_embauche": "03/04/2022",
    },
    _row("Morel", "Eva", "2002-01-01", "?", matiere="Chimie"),
    _row(None, "Ana", "2003-01-01", "2020", matiere="Chimie"),
]

EXPECTED_REPORT = {
    "nb_lignes_sortie": 7,
    "compte_publie": {"NULL": 6, "True": 1},
    "dates_vides": {
        "date_naissance": 2,
        "date_embauche": 6,
        "stage_debut": 6,
        "stage_fin": 6,
    },
}

EXPECTED_ROW_COUNTS = {
    schema.EMPLOYMENTS: 2,
    schema.STUDENTS: 7,
    schema.SCHOOLS: 2,
    schema.SUBJECT_LISTS: 6,
    schema.PROJECTS: 2,
    schema.INTERNSHIPS: 1,
    schema.FACTS: 6,
}

# The flat export without its ID columns. Martin has two nationalities, so each of his years appears twice.
EXPECTED_FLAT_LINES = [
    "2020,le Roux,Hélène,1995-03-14,France,Nord,Chili,Lab,2020-06-01,2020-09-01,P1,bbb,True,Chimie; Économie; Physique",
    "2020,Martin,Paul,,France,Nord,,,,,,,,Chimie",
    "2020,Martin,Paul,,Belgique,Nord,,,,,,,,Chimie",
    "2021,Martin,Paul,,France,Sud,,,,,,,,Chimie; Physique",
    "2021,Martin,Paul,,Belgique,Sud,,,,,,,,Chimie; Physique",
    "2020,Petit,Zoé,2000-01-01,,,,,,,,,,Histoire",
]


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def stop(*_):
    raise SimulatedCrash
