"""PII entity types that no single rule can detect, and the weak labelers that vote on their candidates.

Patterns use Java regex syntax. Word lists are lowercase and cover English, French, German and Spanish.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Cues:
    """A labeler's positive and negative cues. The labeler abstains if both or neither match."""

    yes: str = ""
    no: str = ""


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, defined by a high-recall ``candidates`` pattern and three labelers.

    ``regex`` matches the whole candidate, ``gazetteer`` the words within it, and ``context`` the words before it.
    ``numeric`` entity types skip texts that contain no digits.
    """

    name: str
    candidates: str
    regex: Cues
    gazetteer: Cues
    context: Cues
    numeric: bool = True


TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"

# Capitalised words that can precede a name but are not part of it.
OPENERS = "Dear Hi Hello Thanks Contact Call Ask Meet The By From To Cher Chère Liebe Lieber Hola Querido Querida"

GIVEN_NAMES = (
    "ahmed alejandro alice andrew anna antonio barbara camille carlos carmen charles claire daniel david elizabeth "
    "emily emma fatima françois george hans isabel jacques james jane javier jean jennifer jessica john josé joseph "
    "juan julia jürgen karen klaus laura linda lucía luis lukas manuel margaret maria maría marie mary matthew michael "
    "miguel mohamed monika nathalie nicolas olivia pablo patricia paul peter petra philippe pierre priya richard "
    "robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
FAMILY_NAMES = (
    "anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gonzález hernández "
    "hoffmann jackson johnson jones khan lefebvre lópez martin martínez meyer miller moreau müller nguyen patel pérez "
    "rodríguez sánchez schmidt schneider singh smith taylor thompson wagner wang weber williams wilson"
)

# Words that appear in organisation, location and product names.
NON_PERSON_WORDS = (
    "airport avenue bank center centre city college company corporation foundation gmbh group hospital hotel inc "
    "institute island kingdom lake licence license ltd museum park public republic river road school software square "
    "states station street united university version"
)
STREET_WORDS = (
    "allee avenida avenue ave blvd boulevard calle chemin drive gasse impasse lane paseo platz plaza road rue square "
    "strasse straße street terrace weg"
)
MONTHS = "January February March April May June July August September October November December"

# Words that precede non-personal identifiers, such as order or serial numbers.
CATALOGUE_WORDS = "barcode build doi invoice isbn issn model order part patent serial sku ticket tracking version"


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_MONTH = _build_alternation(MONTHS)
_IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?"

KINDS = (
    EntityType(
        "name",
        rf"(?=\p{{Lu}}){_START}(?:(?={_CAPITALISED}[ -]\p{{Lu}})|(?<=\b{_build_alternation(TITLES)}\.? ))"
        rf"(?!{_build_alternation(f'{TITLES} {OPENERS}')}{_END})"
        rf"{_CAPITALISED}(?:(?: \p{{Lu}}\.)?[ -]{_CAPITALISED}){{0,3}}{_END}",
        regex=Cues(r"\S+ \p{Lu}\. \S+", r"(?:\S+ ){3}.*|.*\p{L}{16}.*"),
        gazetteer=Cues(f"{GIVEN_NAMES} {FAMILY_NAMES}", NON_PERSON_WORDS),
        context=Cues(
            f"{TITLES.lower()} dear name named patient regards sincerely cher chère liebe llamo",
            "the at in",
        ),
        numeric=False,
    ),
    EntityType(
        "address",
        rf"(?=[\d\p{{Lu}}]){_START}(?:\d{{1,5}},?(?: (?:rue|avenue|boulevard|chemin)(?: de la| de| du| des)?)?"
        rf"(?: {_CAPITALISED}){{1,3}}"
        rf"|{_CAPITALISED}(?:(?<=straße|strasse|gasse|platz|weg)| {_CAPITALISED}) \d{{1,4}}){_END}",
        regex=Cues(
            r"\p{L}+(?:straße|strasse|gasse|platz|weg) \d+",
            r"(?:19|20)\d\d .*|.* (?:19|20)\d\d",
        ),
        gazetteer=Cues(
            STREET_WORDS, f"{MONTHS.lower()} chapter figure page section table version"
        ),
        context=Cues(
            "address adresse dirección habite live lives resides vive wohne wohnt",
            "chapter page version",
        ),
    ),
    EntityType(
        "local_phone",
        rf"(?=[\d(])(?<![\p{{L}}\p{{N}}.-])(?:\(\d{{2,5}}\) ?|\d{{2,5}}[ .-])\d{{2,4}}(?:[ .-]\d{{2,4}}){{1,3}}{_END}",
        regex=Cues(
            r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|0\d(?:[ .]\d\d){4}",
            r"\d{4}-\d\d-\d\d|\d\d[.-]\d\d[.-]\d{4}|\d{3}-\d\d-\d{4}|\d{1,3}(?:\.\d{1,3}){3}",
        ),
        # Toll-free prefixes, which indicate business numbers.
        gazetteer=Cues(no="800 833 844 855 866 877 888 0800"),
        context=Cues(
            "appelez call cell fax mobile móvil phone portable tel telefon teléfono tél",
            CATALOGUE_WORDS,
        ),
    ),
    EntityType(
        "id_number",
        rf"(?=[A-Z\d]){_START}(?:\d{{3}}-\d\d-\d{{4}}|{_IBAN}|[A-Z]{{0,2}}\d{{7,19}}[A-Z]?){_END}",
        regex=Cues(
            rf"(?!000|666|9)\d{{3}}-\d\d-\d{{4}}|{_IBAN}", r"97[89]\d{10}|\d*00000"
        ),
        # IBAN country code prefixes.
        gazetteer=Cues("at be ch de es fr gb ie it lu nl pt"),
        context=Cues(
            "account ausweis compte cuenta dni iban konto passeport passport pasaporte ssn",
            CATALOGUE_WORDS,
        ),
    ),
    EntityType(
        "birth_date",
        rf"(?=[\dADFJMNOS]){_START}(?<!\d\.)"
        rf"(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?, \d{{4}}){_END}",
        regex=Cues(no=r"(?!.*(?:19|20)\d\d).*"),
        gazetteer=Cues(),
        context=Cues(
            "birth birthday born dob geboren nacida nacido naissance née",
            "due published released updated",
        ),
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?\d)(?=[\w-]*?[A-Za-z])[\w-]++",
        regex=Cues(
            r"AKIA[A-Z\d]{16}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z\d]{32,}",
            r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-.*",
        ),
        # Known API key prefixes are positive cues; placeholder words are negative cues.
        gazetteer=Cues(
            "ghp gho glpat hf sk xoxb xoxp", "dummy example placeholder sample your"
        ),
        context=Cues(
            "apikey bearer key passwd password secret token",
            "checksum commit digest hash md sha uuid",
        ),
    ),
)
