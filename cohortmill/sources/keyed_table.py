"""A merge-on-read table whose upsert cost is proportional to the number of changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortmill.operators.joins import lookup_distinct
from cohortmill.operators.merge import latest_rows
from cohortmill.sources.store import Load, Snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A table where upserts append row versions and reads keep the latest version per ``key`` (null-safe).

    The table is compacted after at least ``compact_after`` upserts, once it has grown by 50% since the last
    compaction. This keeps the total compaction cost linear in the number of changed rows over the table's lifetime.
    """

    name: str
    key: Sequence[str]
    compact_after: int = 16

    def upsert(self, load: Load, updates_df: DataFrame) -> DataFrame:
        """Insert or replace rows and return them as written. Keys must be unique within ``updates_df``."""
        versioned_df = updates_df.withColumn("_version", lit(load.version))
        note_key = f"{self.name}_growth"
        base_count, appended_count, upsert_count = load.notes.get(note_key, (0, 0, 0))
        if (
            self.name not in load
            or upsert_count + 1 < self.compact_after
            or 2 * appended_count < base_count
        ):
            written_df = load.append_batch(self.name, versioned_df, self.compact_after)
            load.notes[note_key] = (
                base_count,
                appended_count + written_df.count(),
                upsert_count + 1,
            )
            return written_df.drop("_version")
        latest_df = latest_rows(
            load.read(self.name).unionByName(versioned_df), self.key, "_version"
        )
        compacted_df = load.replace(self.name, latest_df)
        load.notes[note_key] = compacted_df.count(), 0, 0
        return compacted_df.filter(col("_version") == load.version).drop("_version")

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        return latest_rows(snapshot.read(self.name), self.key, "_version").drop(
            "_version"
        )

    def editions(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return all stored row versions, current and superseded, for the keys in ``keys_df``."""
        return lookup_distinct(
            snapshot.read(self.name).drop("_version"),
            keys_df,
            null_safe=self.key,
            how="semi",
        )
