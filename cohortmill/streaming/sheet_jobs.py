"""Streaming jobs over sheet rows. None uses a watermark, because late rows must never be dropped.

Each job is a streaming aggregation: partial aggregation reduces a micro-batch before the shuffle,
regardless of key skew, and only the keys in that batch are read from state and written out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from cohortmill import schema
from cohortmill.functions.dates import utc_date
from cohortmill.operators import merge
from cohortmill.operators.joins import lookup
from cohortmill.operators.numbering import find_new_members, get_max_key
from cohortmill.operators.rows import filter_any_present, select_aliased
from cohortmill.plans.cleaning import (
    MATCH_KEY,
    MERGE_RULES,
    standardize_with_keys,
    standardize,
)
from cohortmill.plans.dimensions import SOURCE_COLUMNS
from cohortmill.plans.staging import stage_typed
from cohortmill.schema import DATE_COLUMNS, RECORD_COLUMNS
from cohortmill.sources.keyed_table import KeyedTable
from cohortmill.sources.store import Load, Store
from cohortmill.streaming import runner

PERSON_YEARS = KeyedTable("person_years", MATCH_KEY)
EMPLOYMENT_MENTIONS = KeyedTable(
    "employment_mentions", tuple(SOURCE_COLUMNS[schema.EMPLOYMENTS])
)
DAILY_QUALITY = "daily_quality"
DISTINCT_ROWS = "distinct_rows"


def follow_person_years(
    rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the person-years changed by each micro-batch, using the batch job's merge rules."""
    rules = {**MERGE_RULES, "source_rows": merge.TOTAL}
    merged_df = merge.merge_by_key(
        standardize_with_keys(rows).withColumn("source_rows", lit(1)),
        MATCH_KEY,
        rules,
        "row_id",
    )
    return runner.start(
        PERSON_YEARS.name,
        merged_df,
        store,
        lambda batch_df, load: PERSON_YEARS.upsert(load, batch_df),
        every=every,
    )


def read_current_person_years(store: Store) -> DataFrame:
    """Return the current merged records with their ``source_rows`` counts."""
    return PERSON_YEARS.read(store.snapshot()).select(*RECORD_COLUMNS, "source_rows")


def follow_daily_quality(
    rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain data quality counts per entry date. The report has only one row per day, so it is fully overwritten."""
    is_published = col("publie")
    daily_df = (
        standardize(rows)
        .groupBy(utc_date(col("entered_at")).alias("entry_day"))
        .agg(
            count("*").alias("rows_entered"),
            count_if(is_published).alias("publie_true"),
            count_if(~is_published).alias("publie_false"),
            count_if(is_published.isNull()).alias("publie_null"),
            *(count_if(isnull(name)).alias(f"no_{name}") for name in DATE_COLUMNS),
        )
    )
    return runner.start(
        DAILY_QUALITY,
        daily_df,
        store,
        lambda batch_df, load: load.replace(DAILY_QUALITY, batch_df),
        "complete",
        every,
    )


def follow_distinct_rows(
    rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream on its raw values, appending each distinct row when it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Instead, a row is new if its first
    and last occurrences have the same batch timestamp, which Spark preserves when it replays a batch.
    """
    flagged_df = (
        rows.withColumn("seen", current_timestamp())
        .groupBy(*RECORD_COLUMNS)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )
    new_rows_df = flagged_df.filter("is_new").drop("is_new")
    return runner.start(
        DISTINCT_ROWS,
        new_rows_df,
        store,
        lambda batch_df, load: load.append_batch(DISTINCT_ROWS, batch_df),
        every=every,
    )


def follow_employments(
    rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's new employments to the dimension table and count source rows per employment."""
    employments_df = select_aliased(
        stage_typed(standardize(rows)), SOURCE_COLUMNS[schema.EMPLOYMENTS]
    )
    mentions_df = employments_df.groupBy(*employments_df.columns).agg(
        count("*").alias("source_rows")
    )

    def update_dimension(batch_df: DataFrame, load: Load) -> None:
        upserted_df = EMPLOYMENT_MENTIONS.upsert(
            load, filter_any_present(batch_df, employments_df.columns)
        ).drop("source_rows")
        dimension_df = load.read(schema.EMPLOYMENTS)
        # The max key is cached under the table's latest folder, so a write by any other job invalidates it.
        max_key = load.notes.get("last_employment", {}).get(
            load.folders[schema.EMPLOYMENTS][-1]
        )
        max_key = (
            get_max_key(dimension_df, "id_employe") if max_key is None else max_key
        )
        num_added = load.append_batch(
            schema.EMPLOYMENTS,
            find_new_members(dimension_df, upserted_df, "id_employe", max_key),
        ).count()
        load.notes["last_employment"] = {
            load.folders[schema.EMPLOYMENTS][-1]: max_key + num_added
        }

    return runner.start(
        schema.EMPLOYMENTS, mentions_df, store, update_dimension, every=every
    )


def read_employment_mentions(store: Store) -> DataFrame:
    """Return the employment dimension members seen in the stream, with their ``source_rows`` counts."""
    snapshot = store.snapshot()
    mentions_df = EMPLOYMENT_MENTIONS.read(snapshot)
    return lookup(
        snapshot.read(schema.EMPLOYMENTS),
        mentions_df,
        null_safe=EMPLOYMENT_MENTIONS.key,
        how="inner",
    )
