"""Standardize person, school, country, company and subject spellings to prevent duplicate dimension members.

Spellings are counted first, and only those that need replacing are joined back. These mappings are small
relative to the table, so the staging rows rarely need a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from cohortmill.functions.lists import item_set, join_list, split_list
from cohortmill.functions.text import (
    company_key,
    fold_accents,
    null_sentinels,
    null_word_to_null,
)
from cohortmill.operators.joins import LookupSpec, lookup, lookup_all
from cohortmill.operators.rows import clean_columns
from cohortmill.plans.staging_audits import spelling_splits
from cohortmill.schema import NAME_COLUMNS, PERSON_KEY, RECORD_COLUMNS
from cohortmill.sources.scratch import materialize

# Maps each column to its vocabulary. The items of ``matiere`` form a fourth vocabulary.
VOCABULARIES = {
    "ecole": "school",
    **dict.fromkeys(["nationalite", "pays_entreprise", "stage_pays"], "country"),
    **dict.fromkeys(["entreprise", "stage_entreprise"], "company"),
}
_HARMONISED_COLUMNS = (*NAME_COLUMNS, *VOCABULARIES, "matiere")


def harmonise(staging: DataFrame) -> DataFrame:
    """Replace each value with its most frequent spelling variant, and add a ``changed_cells`` count to every row.

    Variants differ in case and accents, and for companies also in periods and legal form. Ties are broken by
    lowest code point order. Values are trimmed, ``''`` and ``NULL`` become null, and subject lists are
    sorted and deduplicated. The operation is idempotent.
    """
    spelling_map = materialize(_build_spelling_map(staging))
    name_map = spelling_splits(staging).filter(
        "nom != preferred_nom OR prenom != preferred_prenom"
    )

    def get_column_map(vocabulary: str, name: str) -> DataFrame:
        return (
            spelling_map.filter(col("vocabulary") == vocabulary)
            .drop("vocabulary")
            .toDF(name, f"preferred_{name}")
        )

    with_originals = staging.select(
        *RECORD_COLUMNS, struct(*_HARMONISED_COLUMNS).alias("before")
    )
    normalized = clean_columns(
        with_originals,
        {
            **dict.fromkeys(VOCABULARIES, null_sentinels),
            "matiere": _normalize_subject_list,
        },
    )
    joined = lookup_all(
        normalized,
        *(
            LookupSpec(get_column_map(vocabulary, name), [name])
            for name, vocabulary in VOCABULARIES.items()
        ),
        LookupSpec(
            materialize(
                _build_subject_list_map(
                    normalized, get_column_map("subject", "subject")
                )
            ),
            ["matiere"],
        ),
        LookupSpec(
            materialize(
                name_map.select(*PERSON_KEY, "preferred_nom", "preferred_prenom")
            ),
            NAME_COLUMNS,
            ["date_naissance"],
        ),
    )
    harmonised = joined.withColumns(
        {name: coalesce(f"preferred_{name}", name) for name in _HARMONISED_COLUMNS}
    )
    changed_cells = sum(
        (~col(name).eqNullSafe(col("before")[name])).cast("int")
        for name in _HARMONISED_COLUMNS
    )
    return harmonised.select(*RECORD_COLUMNS, changed_cells.alias("changed_cells"))


def _normalize_subject_list(subjects: Column) -> Column:
    return join_list(array_compact(transform(item_set(subjects), null_word_to_null)))


def _build_spelling_map(staging: DataFrame) -> DataFrame:
    """Map each non-preferred ``spelling`` to its ``preferred`` form, per ``vocabulary``.

    Each window partition contains only the variants of one value.
    """

    def to_entry(vocabulary: str, value: Column) -> Column:
        return struct(
            lit(vocabulary).alias("vocabulary"), null_sentinels(value).alias("spelling")
        )

    scalar_entries = array(
        *(to_entry(vocabulary, col(name)) for name, vocabulary in VOCABULARIES.items())
    )
    subject_entries = transform(
        split_list(col("matiere")), lambda item: to_entry("subject", item)
    )
    entries = staging.select(inline(concat(scalar_entries, subject_entries))).filter(
        "spelling IS NOT NULL"
    )
    spelling = col("spelling")
    key = when(col("vocabulary") == "company", company_key(spelling)).otherwise(
        fold_accents(spelling)
    )
    counts = entries.groupBy("vocabulary", "spelling").count().withColumn("key", key)
    preferred = min_by(spelling, struct(-col("count"), spelling)).over(
        Window.partitionBy("vocabulary", "key")
    )
    return counts.select("vocabulary", "spelling", preferred.alias("preferred")).filter(
        "spelling != preferred"
    )


def _build_subject_list_map(normalized: DataFrame, subjects: DataFrame) -> DataFrame:
    """Map ``matiere`` to ``preferred_matiere`` for each distinct subject list that changes."""
    distinct_lists = materialize(normalized.select("matiere").distinct())
    exploded = distinct_lists.withColumn("subject", explode(split_list(col("matiere"))))
    preferred_list = join_list(
        sort_array(collect_set(coalesce("preferred_subject", "subject")))
    )
    list_map = (
        lookup(exploded, subjects, ["subject"])
        .groupBy("matiere")
        .agg(preferred_list.alias("preferred_matiere"))
    )
    return list_map.filter("matiere != preferred_matiere")
