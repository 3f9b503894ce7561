"""Rebuild the staging table and star schema repeatedly while retaining only one version in storage."""

from pyspark.sql import DataFrame

from cohortmill.operators.profiling import row_counts
from cohortmill.plans import warehouse
from cohortmill.plans.staging import STAGING
from cohortmill.schema import STAR_TABLES
from cohortmill.sources import counts, filesystem
from cohortmill.sources.layouts import read_folders
from cohortmill.sources.store import Store

TABLES = (STAGING, *STAR_TABLES)


class Rebuilder:
    """Overwrites the staging table and star schema in a store, and deletes the versions it wrote previously.

    Only folders created by this instance are deleted. Those from other runs remain, listed by ``Store.superseded``.
    A query still reading a deleted version fails, so readers should reopen the tables after each rebuild.
    """

    def __init__(self, store: Store):
        self.store = store
        self._own_folders: set[str] = set()

    def rebuild(
        self,
        rows: DataFrame,
        on_written: warehouse.ProgressCallback = lambda step: None,
    ) -> dict[str, int]:
        """Overwrite staging with ``rows``, rebuild the star schema, and return the row counts of all eight tables.

        The old version is deleted only after the new one is committed. A failed load cleans up its partial output.
        """
        with self.store.load() as load:
            self._own_folders.add(load.folder)
            counts.replace_table(load, STAGING, rows)
            warehouse.build(load.read(STAGING), load, on_written)
        for folder in self._own_folders.intersection(self.store.superseded()):
            filesystem.delete_path(self.store.spark, folder)
            self._own_folders.remove(folder)
        return counts.count_table_rows(load, TABLES)


def rows_on_disk(store: Store) -> dict[str, int]:
    """Count each current table's rows across all stored versions, including superseded and uncommitted ones."""
    spark = store.spark
    loads_path = f"{filesystem.literal(store.root)}/_loads"
    all_versions = {
        name: read_folders(
            spark,
            table_schema,
            filesystem.glob_paths(spark, f"{loads_path}/*/{{{name},rewritten/{name}}}"),
        )
        for name, table_schema in store.snapshot().schemas.items()
    }
    return dict(row_counts(all_versions).collect()) if all_versions else {}
