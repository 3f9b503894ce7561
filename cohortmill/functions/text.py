"""String normalization: whitespace, name casing, accent folding and null sentinels."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    initcap,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Particles that stay lowercase in French names.
FRENCH_PARTICLES = ("d", "l", "de", "du", "des", "la", "le", "les")

# Optional legal-form suffixes of company names.
LEGAL_FORMS = ("sa", "sas", "sarl", "scop")

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_CHARS = r"\p{L}\p{N}_"

# Fast-path check: most cells are already clean, and matching is much cheaper than a no-op regex replace.
_ONLY_PLAIN_SPACES = r"\A[ -~\xa1-\x{167f}]*\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze_whitespace(value: Column) -> Column:
    """Trim and collapse internal whitespace to a single space. Blank strings become ``''``."""
    text = value.cast("string")
    is_normalized = text.rlike(_ONLY_PLAIN_SPACES) & ~text.contains("  ")
    return trim(
        when(is_normalized, text).otherwise(
            regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " ")
        )
    )


def name_case(value: Column, particles: Sequence[str] = FRENCH_PARTICLES) -> Column:
    """Squeeze a name and capitalise each run of letters but the particles: ``d'Orval-Bruzac``.

    ``initcap`` only starts a word after a space. So the gaps of the name hide as tabs, with one more in
    front, while a space marks each letter to capitalise.
    """
    text = value.cast("string")
    tab_delimited = regexp_replace(
        concat(lit(" "), lower(text)), f"{_WHITESPACE_PATTERN}+", "\t"
    )
    particle_pattern = (
        rf"(?:{'|'.join(particles)})(?![{_WORD_CHARS}])" if particles else "(?!)"
    )
    word_boundary = (
        rf"(?![^{_WORD_CHARS}]{particle_pattern})[^{_CASED_CHARS}](?=[{_CASED_CHARS}])"
    )
    capitalized = replace(
        initcap(regexp_replace(tab_delimited, f"(?![a-z]){word_boundary}", "$0 ")),
        lit(" "),
    )

    title_case_word = (
        f"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{{{max(map(len, particles), default=0)},}}"
    )
    is_normalized = text.rlike(rf"\A{title_case_word}(?:[ -]{title_case_word})?\z")
    return when(is_normalized, text).otherwise(
        trim(replace(capitalized, lit("\t"), lit(" ")))
    )


def fold_accents(text: Column) -> Column:
    """Apply NFKD normalization, remove combining marks and lowercase text in any script. Null becomes ``''``.

    Spark has no normalization function, so this calls its bundled ICU library. Use the result
    in a projection, because Spark does not allow ``java_method`` in join conditions or aggregates.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    has_non_ascii = octet_length(text) > length(text)
    return lower(
        coalesce(
            when(
                has_non_ascii,
                regexp_replace(decomposed, _build_combining_mark_pattern(), ""),
            ),
            text,
            lit(""),
        )
    )


@cache
def _build_combining_mark_pattern() -> str:
    """Build a regex for characters with a non-zero combining class. Latin text needs at most two range checks."""
    marks = [
        code_point
        for code_point in range(sys.maxunicode)
        if unicodedata.combining(chr(code_point))
    ]
    runs = [
        [code_point for _, code_point in run]
        for _, run in groupby(enumerate(marks), lambda item: item[1] - item[0])
    ]
    latin_range, *other_ranges = (f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return rf"(?=[{chr(marks[0])}-{chr(marks[-1])}])(?:[{latin_range}]|[{''.join(other_ranges)}])"


def company_key(name: Column, legal_forms: Sequence[str] = LEGAL_FORMS) -> Column:
    """Build a company match key by folding case and accents and removing periods and the legal-form suffix."""
    return regexp_replace(
        replace(fold_accents(name), lit(".")), rf" (?:{'|'.join(legal_forms)})\z", ""
    )


def empty_to_null(text: Column) -> Column:
    """Convert ``''`` to null, without trimming."""
    return nullif(text, lit(""))


def null_word_to_null(text: Column) -> Column:
    """Convert ``''`` and case-insensitive ``NULL`` to null, without trimming."""
    return when(~text.rlike(r"(?i)\A(?:null)?\z"), text)


def null_sentinels(text: Column) -> Column:
    """Strip, then convert ``''`` and case-insensitive ``NULL`` to null. The array wrapper avoids stripping twice."""
    return transform(array(strip(text)), null_word_to_null)[0]


def trim_sentinels(text: Column) -> Column:
    """Trim ASCII spaces, then convert exact matches of ``''``, ``NULL`` and ``null`` to null."""
    trimmed = trim(text)
    return when(~trimmed.isin("", "NULL", "null"), trimmed)
