"""Column cleaning rules as DuckDB expressions, implemented independently of the Spark code as a cross-check.

DuckDB supports neither NFKD normalization nor title case. ``fold`` and ``name_case`` are exact for Latin
and Cyrillic names, including the fi and fl ligatures; unit tests cover the other scripts.
"""

from collections.abc import Callable, Iterable

from cohortmill import schema

RECORD = ", ".join(schema.RECORD_COLUMNS)
PERSON = ", ".join(schema.PERSON_KEY)
PERSON_YEAR = ", ".join(schema.PERSON_YEAR_KEY)
MATCH_KEY = "nom_key, prenom_key, date_naissance, annee"

WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"

_DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?", "%Y-%m-%d %H:%M:%S"),
    (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d\d? [A-Za-z]+ \d{4}", "%d %B %Y"),
)


def each(columns: Iterable[str], transform: Callable[[str], str]) -> str:
    """Build a select list that applies ``transform`` to each column, preserving column names."""
    return ", ".join(f"{transform(name)} AS {name}" for name in columns)


def same(left: str, right: str, join_keys: str) -> str:
    """Build a null-safe equality join condition."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in join_keys.split(", ")
    )


def strip(x: str) -> str:
    return (
        f"regexp_replace({x}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"
    )


def squeeze(x: str) -> str:
    return (
        rf"trim(regexp_replace({x}, '[{WHITESPACE_CHARS}\x1c-\x1f]+', ' ', 'g'), ' ')"
    )


def name_case(x: str) -> str:
    capitalized = "CASE run[1] WHEN 'ﬁ' THEN 'Fi' WHEN 'ﬂ' THEN 'Fl' ELSE upper(run[1]) END || run[2:]"
    runs = r"regexp_extract_all(word, '\p{Ll}+|\P{Ll}+')"
    words = rf"regexp_extract_all(lower({squeeze(x)}), '[\pL\pN_]+|[^\pL\pN_]+')"
    return f"""CASE WHEN {x} IS NOT NULL THEN coalesce(array_to_string([
        if(word IN ('d', 'l', 'de', 'du', 'des', 'la', 'le', 'les'), word,
           array_to_string([{capitalized} FOR run IN {runs}], ''))
        FOR word IN {words}], ''), '') END"""


def fold(x: str) -> str:
    space_normalized = rf"regexp_replace(coalesce({x}, ''), '[\xa0\x{{2000}}-\x{{200a}}\x{{202f}}\x{{3000}}]', ' ', 'g')"
    return f"lower(strip_accents(replace(replace({space_normalized}, 'ﬁ', 'fi'), 'ﬂ', 'fl')))"


def date_as(x: str, date_format: str) -> str:
    return f"CASE WHEN year(try_strptime({x}, '{date_format}')) > 0 THEN try_strptime({x}, '{date_format}')::DATE END"


def lenient_date(x: str) -> str:
    parse_attempts = (
        f"CASE WHEN regexp_full_match({strip(x)}, '{pattern}') THEN {date_as(strip(x), date_format)} END"
        for pattern, date_format in _DATE_FORMATS
    )
    return f"coalesce({', '.join(parse_attempts)})"


def lenient_boolean(x: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(lower({strip(x)}), '1(\.0+)?|true|t|yes|y|published|vrai|oui|o|publié|x|✓|✔') THEN true
        WHEN regexp_full_match(lower({strip(x)}), '0(\.0+)?|false|f|no|n|unpublished|faux|non|non publié|✗|×')
        THEN false END"""


def parse_lenient_integer(x: str) -> str:
    number = f"try_cast({strip(x)} AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({strip(x)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_decimal} AND {number} = floor({number}) THEN try_cast({number} AS INT) END"


def no_empty(x: str) -> str:
    return f"nullif({x}, '')"


def no_null_word(x: str) -> str:
    return f"CASE WHEN upper({x}) NOT IN ('', 'NULL') THEN {x} END"


def trim_sentinels(x: str) -> str:
    return (
        f"CASE WHEN trim({x}, ' ') NOT IN ('', 'NULL', 'null') THEN trim({x}, ' ') END"
    )


def items(x: str) -> str:
    return f"[{strip('item')} FOR item IN string_split(coalesce({x}, ''), ';') IF {strip('item')} != '']"


def format_boolean(x: str) -> str:
    return f"CASE {x} WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'NULL' END"


def quality_metrics(table: str) -> str:
    """Build the data quality metrics query for a person-year table."""
    null_count_queries = (
        f"SELECT 'dates_vides.{name}', count(*) - count({name}) FROM {table}"
        for name in schema.DATE_COLUMNS
    )
    return f"""
    SELECT 'nb_lignes_sortie' AS metric, count(*) AS n FROM {table}
    UNION ALL SELECT 'compte_publie.' || {format_boolean("publie")}, count(*) FROM {table} GROUP BY publie
    UNION ALL {" UNION ALL ".join(null_count_queries)}"""
