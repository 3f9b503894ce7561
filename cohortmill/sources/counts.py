"""Collect row counts during writes, so they can be reported without an extra scan."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if

from cohortmill.sources.layouts import PLAIN_LAYOUT, Layout
from cohortmill.sources.store import Load, Snapshot


def count_during_write(
    rows: DataFrame, write: Callable[[DataFrame], object], **conditions: Column
) -> dict[str, int]:
    """Call ``write`` on ``rows`` and return the total row count and the count matching each condition.

    ``write`` must not shuffle the rows again. Spark counts a final-stage task once even if it is retried, but
    retries in earlier stages and the sampling pass before a sort can inflate the counts.
    """
    observation = Observation()
    count_exprs = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    write(rows.observe(observation, count("*").alias("rows"), *count_exprs))
    return observation.get


def replace_table(
    load: Load, name: str, rows: DataFrame, layout: Layout = PLAIN_LAYOUT
) -> int:
    """Replace a table with ``Load.replace`` and return its row count, which is committed with the data."""
    row_count = count_during_write(
        rows, lambda observed_df: load.replace(name, observed_df, layout)
    )["rows"]
    load.notes[f"{name}_rows"] = {"folders": load.folders[name], "rows": row_count}
    return row_count


def count_table_rows(snapshot: Snapshot, table_names: Iterable[str]) -> dict[str, int]:
    """Return each table's row count, scanning only tables whose recorded count is missing or stale."""

    def get_row_count(name: str) -> int:
        stats = snapshot.notes.get(f"{name}_rows")
        is_current = stats and stats["folders"] == snapshot.folders.get(name)
        return stats["rows"] if is_current else snapshot.read(name).count()

    return {name: get_row_count(name) for name in table_names}
