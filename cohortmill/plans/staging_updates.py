"""Update the staging table without a full refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    struct,
    when,
)

from cohortmill.functions.lists import item_set, join_list
from cohortmill.operators.joins import lookup, lookup_distinct
from cohortmill.operators.merge import latest_rows
from cohortmill.operators.rows import distinct_rows, filter_not_null
from cohortmill.plans.cleaning import MATCH_KEY, with_name_keys
from cohortmill.plans.staging import STAGING, stage_typed, ingest_delivery
from cohortmill.schema import PERSON_YEAR_KEY, RECORD_COLUMNS
from cohortmill.sources.deliveries import delivery_sort_key
from cohortmill.sources.scratch import materialize
from cohortmill.sources.store import Load, Store


def upsert_deliveries(stored: DataFrame, files: DataFrame, load: Load) -> DataFrame:
    """Upsert the latest delivered record for each person-year into ``stored``, then write and return the result.

    The ``action`` column indicates whether a row was ``updated``, ``inserted`` or ``kept``.
    """
    records = ingest_delivery(files, load)
    changes = materialize(
        latest_rows(records, PERSON_YEAR_KEY, delivery_sort_key("record_no")).select(
            *RECORD_COLUMNS
        )
    )
    existing_keys = distinct_rows(stored, PERSON_YEAR_KEY).withColumn(
        "action", lit("updated")
    )
    upserts = lookup_distinct(changes, existing_keys, null_safe=PERSON_YEAR_KEY).fillna(
        {"action": "inserted"}
    )
    unchanged = lookup(
        stored.select(*RECORD_COLUMNS),
        changes.select(*PERSON_YEAR_KEY),
        null_safe=PERSON_YEAR_KEY,
        how="anti",
    )
    return write(upserts.unionByName(unchanged.withColumn("action", lit("kept"))), load)


def write(df: DataFrame, load: Load) -> DataFrame:
    """Overwrite the staging table with the 17 record columns, and return the materialized rows with all columns."""
    materialized = materialize(df)
    load.replace(STAGING, materialized.select(*RECORD_COLUMNS))
    return materialized


def _longer_text(stored: Column, incoming: Column) -> Column:
    return when(length(incoming) > length(stored), incoming).otherwise(
        coalesce(stored, incoming)
    )


def _union_items(stored: Column, incoming: Column) -> Column:
    return join_list(item_set(concat_ws(";", stored, incoming)))


_PAIRWISE_MERGE_RULES = {
    **dict.fromkeys(RECORD_COLUMNS, coalesce),
    "matiere": _union_items,
    "description_projet": _longer_text,
    "publie": greatest,
    "date_embauche": greatest,
    "stage_debut": least,
    "stage_fin": greatest,
}


def merge_person_years(stored: DataFrame, cleaned: DataFrame, load: Load) -> DataFrame:
    """Merge newly cleaned person-years into ``stored`` on an accent-insensitive key, then write and return the result.

    The ``action`` column indicates whether a row was ``merged``, ``inserted`` or ``kept``.
    """
    incoming = materialize(
        with_name_keys(
            filter_not_null(stage_typed(cleaned), ["nom", "prenom", "annee"])
        )
    )
    existing = with_name_keys(stage_typed(stored.select(*RECORD_COLUMNS)))
    joined = lookup(
        existing,
        incoming.select(*MATCH_KEY, struct(*RECORD_COLUMNS).alias("incoming")),
        null_safe=MATCH_KEY,
    )

    is_matched = isnotnull("incoming")
    merged_columns = (
        when(is_matched, rule(col(name), col(f"incoming.{name}")))
        .otherwise(col(name))
        .alias(name)
        for name, rule in _PAIRWISE_MERGE_RULES.items()
    )
    merged = joined.select(
        *merged_columns, when(is_matched, "merged").otherwise("kept").alias("action")
    )
    inserts = lookup_distinct(
        incoming, distinct_rows(existing, MATCH_KEY), null_safe=MATCH_KEY, how="anti"
    )
    return write(
        merged.unionByName(
            inserts.select(*RECORD_COLUMNS, lit("inserted").alias("action"))
        ),
        load,
    )


def partition_by_year(df: DataFrame, load: Load) -> None:
    """Overwrite the staging table with ``df``, partitioned by year so that each year can be replaced independently."""
    load.drop(STAGING)
    load.replace_partitions(STAGING, df.select(*RECORD_COLUMNS), "annee")


def replace_latest_year(files: DataFrame, store: Store) -> int | None:
    """Overwrite the staging partition for the latest year in a delivery, and return that year.

    Once the table is partitioned by year, the other partitions are left untouched.
    """
    if not store.snapshot().is_partitioned(STAGING, "annee"):
        with store.load() as load:
            partition_by_year(load.read(STAGING), load)
    with store.load() as load:
        records = ingest_delivery(files, load).select(*RECORD_COLUMNS)
        year = records.agg(F.max("annee")).first()[0]
        if year is not None:
            load.replace_partitions(
                STAGING, records.filter(col("annee") == year), "annee"
            )
    return year
