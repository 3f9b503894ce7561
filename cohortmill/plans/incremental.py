"""Load the person-year table incrementally, without reprocessing history.

The table stores intermediate merge states rather than final values: each first-value aggregate keeps its source
row id. A late-arriving row can therefore still take precedence, and batch order does not matter. A ledger of
merged row ids distinguishes late-arriving rows from replayed ones.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from cohortmill.functions.dates import utc_date
from cohortmill.operators import merge
from cohortmill.operators.joins import lookup_distinct
from cohortmill.operators.rows import union_all
from cohortmill.plans.cleaning import MATCH_KEY, MERGE_RULES, standardize_with_keys
from cohortmill.schema import RECORD_COLUMNS
from cohortmill.session import run_concurrently
from cohortmill.sources import filesystem
from cohortmill.sources.keyed_table import KeyedTable
from cohortmill.sources.scratch import materialize, new_scratch_path
from cohortmill.sources.store import Load, Store

STATES = KeyedTable("person_year_states", MATCH_KEY)
LEDGER = "merged_row_ids"

_LINEAGE_RULES = {
    "source_rows": merge.TOTAL,
    "first_batch": merge.EARLIEST,
    "last_batch": merge.LATEST,
}
_RULES = {**MERGE_RULES, **_LINEAGE_RULES}


def load_batches(
    rows: DataFrame, store: Store, on_batch: Callable[[int], None] = lambda year: None
) -> list[int]:
    """Upsert the rows not yet merged, in one batch per UTC year of ``entered_at``, and return those years.

    Each batch is committed atomically with its ledger entries, so an interrupted run can resume, replays are
    idempotent, and late-arriving rows form an additional batch for their year. Previously merged rows are
    compared by id only, and the stored states are looked up once for all batches. ``on_batch`` is called
    after each commit.
    """
    spark, snapshot = store.spark, store.snapshot()
    if LEDGER in snapshot:
        new_ids = materialize(
            lookup_distinct(
                rows.select("row_id"), snapshot.read(LEDGER), ["row_id"], how="anti"
            )
        )
        rows = lookup_distinct(rows, new_ids, ["row_id"], how="semi")
    batch = F.year(utc_date(col("entered_at")))
    rows = rows.withColumns(
        {
            "batch": batch,
            "source_rows": lit(1),
            "first_batch": batch,
            "last_batch": batch,
        }
    )
    states = merge.gather(
        standardize_with_keys(rows), [*MATCH_KEY, "batch"], _RULES, "row_id"
    )
    row_ids = rows.select("row_id", "batch")

    # Clean all pending batches in one pass to avoid scanning the input once per batch.
    pending = run_concurrently(
        spark,
        {
            "states": lambda: _split_into_batches(states),
            "ids": lambda: _split_into_batches(row_ids),
        },
    )
    if not pending["ids"] and STATES.name not in snapshot:
        with store.load() as load:
            STATES.upsert(load, states.drop("batch").limit(0))
    versions = []
    if pending["ids"] and STATES.name in snapshot:
        versions.append(
            materialize(
                STATES.editions(snapshot, union_all(pending["states"].values()))
            )
        )
    for year in sorted(pending["ids"]):
        with store.load() as load:
            versions.append(
                _upsert(pending["states"][year], pending["ids"][year], versions, load)
            )
            load.notes["batches"] = [*load.notes.get("batches", []), year]
        on_batch(year)
    return sorted(pending["ids"])


def _split_into_batches(df: DataFrame) -> dict[int, DataFrame]:
    spark = df.sparkSession
    batch_schema = df.drop("batch").schema
    df.write.partitionBy("batch").parquet(root := new_scratch_path(spark, "batches"))
    partition_paths = filesystem.glob_paths(spark, f"{root}/batch=*")
    return {
        int(path.rsplit("=", 1)[1]): spark.read.schema(batch_schema).parquet(path)
        for path in partition_paths
    }


def _upsert(
    states: DataFrame, row_ids: DataFrame, versions: list[DataFrame], load: Load
) -> DataFrame:
    """Merge a batch with the previous ``versions`` of its keys, and return the new versions."""
    if versions:
        states = _merge_with_versions(
            lookup_distinct(
                union_all(versions), states, null_safe=MATCH_KEY, how="semi"
            ),
            states,
        )
    writes = {
        "states": lambda: STATES.upsert(load, states),
        "ids": lambda: load.append_batch(LEDGER, row_ids),
    }
    return run_concurrently(load.spark, writes)["states"]


def _merge_with_versions(versions: DataFrame, states: DataFrame) -> DataFrame:
    """Merge incoming states with their stored versions.

    Versions are cumulative, so they need no deduplication as long as their source rows are counted only once.
    """
    combined = versions.withColumnRenamed("source_rows", "stored_rows").unionByName(
        states, allowMissingColumns=True
    )
    merged = merge.combine(combined, MATCH_KEY, {**_RULES, "stored_rows": merge.LATEST})
    return merged.withColumn(
        "source_rows", col("source_rows") + zeroifnull("stored_rows")
    ).drop("stored_rows")


def read_current_person_years(store: Store) -> DataFrame:
    """Return the current merged records with their ``source_rows``, ``first_batch`` and ``last_batch`` lineage."""
    return merge.finish(STATES.read(store.snapshot()), _RULES).select(
        *RECORD_COLUMNS, *_LINEAGE_RULES
    )
