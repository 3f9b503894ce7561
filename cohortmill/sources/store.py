"""A namespace of tables and exports with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones exist. Each load therefore writes
to its own folder, then commits by renaming a small JSON manifest into place that lists the current
folders::

    warehouse/_loads/load-000002-5f3a9c1e/fait_annee/part-*.parquet
    warehouse/_commits/000000002.json

Artifacts (exports, reports and models) are read by tools that need a fixed path. After the commit they move
to ``<root>/<name>``, and the previous version moves back to the folder of the load that wrote it.

A failed load deletes its own folder. Data from earlier loads is never deleted here;
``Store.superseded`` lists the folders that a retention policy may remove.
"""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.rows import InvalidInput
from cohortmill.schema import to_ddl
from cohortmill.session import run_concurrently
from cohortmill.sources import catalog, filesystem
from cohortmill.sources.layouts import PLAIN_LAYOUT, Layout, read_folders

log = logging.getLogger(__name__)


class MissingOutputError(LookupError):
    """No completed load has written the output that was asked for."""


class Snapshot:
    """A store's outputs and job metadata (``notes``) as of a given load."""

    def __init__(self, spark: SparkSession, root: str, commit: Mapping[str, Any]):
        self.spark, self.root = spark, root
        self.version: int = commit.get("version", 0)
        self.load_id: str | None = commit.get("load_id")
        self.folders: dict[str, list[str]] = dict(commit.get("folders", {}))
        self.schemas: dict[str, str] = dict(commit.get("schemas", {}))
        self.notes: dict[str, Any] = dict(commit.get("notes", {}))
        self.displaced: dict[str, str] = dict(commit.get("displaced", {}))

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot. Later loads do not affect the returned DataFrame."""
        if name not in self.schemas:
            raise MissingOutputError(f"No completed load has written a table {name}.")
        return read_folders(self.spark, self.schemas[name], self.folders[name])

    def path(self, name: str) -> str:
        """Return an output's current path. For the published version of an artifact this is ``<root>/<name>``."""
        if name not in self.folders:
            raise MissingOutputError(f"No completed load has written {name}.")
        load_path = self.folders[name][0]
        return (
            load_path
            if name in self.schemas or filesystem.exists(self.spark, load_path)
            else f"{self.root}/{name}"
        )

    def publications(self) -> dict[str, str]:
        """Map each non-table output to its path in the folder of the load that wrote it."""
        return {
            name: folders[0]
            for name, folders in self.folders.items()
            if name not in self.schemas
        }

    def read_json(self, name: str) -> Any:
        """Read a report written by ``Load.write_json``."""
        return json.loads(filesystem.read_text(self.spark, self.path(name)))

    def is_partitioned(self, name: str, column: str) -> bool:
        """Return whether each of the table's folders is a single partition of ``column``."""
        return all(
            f"/{name}/{column}_part=" in folder for folder in self.folders.get(name, [])
        )

    def describe(self) -> dict[str, Any]:
        """Return the commit manifest."""
        return {
            key: getattr(self, key)
            for key in (
                "version",
                "load_id",
                "folders",
                "notes",
                "schemas",
                "displaced",
            )
        }


class Load(Snapshot):
    """A transaction that builds the next snapshot. Uncommitted changes are visible only to the load itself."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.describe())
        self.version += 1
        self.load_id = f"load-{self.version:06d}-{uuid4().hex[:8]}"
        self.folder = f"{self.root}/_loads/{self.load_id}"
        self._published = base.publications()

    def claim(self, name: str) -> str:
        """Register a new version of an export, report or model and return the path to write it to."""
        if name not in self._published and filesystem.exists(
            self.spark, f"{self.root}/{name}"
        ):
            raise InvalidInput(
                f"{self.root}/{name} is in the way, and this store did not write it."
            )
        self.schemas.pop(name, None)
        self.folders[name] = [f"{self.folder}/{name}"]
        return self.folders[name][0]

    def describe(self) -> dict[str, Any]:
        """Return the commit manifest, including the published artifacts that this load replaces or drops."""
        current = self.publications()
        displaced = {
            name: load_path
            for name, load_path in self._published.items()
            if current.get(name) != load_path
        }
        return {**super().describe(), "displaced": displaced}

    def write_json(self, name: str, report: Any) -> None:
        """Write a small UTF-8 JSON report, replacing any previous version."""
        filesystem.write_text(
            self.spark,
            self.claim(name),
            json.dumps(report, ensure_ascii=False, indent=2),
        )
        log.info("%s: %s", name, report)

    def replace(
        self, name: str, df: DataFrame, layout: Layout = PLAIN_LAYOUT
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        layout.write(df, f"{self.folder}/{name}")
        self.folders[name] = [f"{self.folder}/{name}"]
        self.schemas[name] = to_ddl(dict(df.dtypes))
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.replace, name, df) for name, df in tables.items()},
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without modifying existing files and return the written rows."""
        self._require_same_columns(name, df)
        existing_folders = self.folders.get(name, [])
        appended_df = self.replace(name, df)
        self.folders[name] = existing_folders + self.folders[name]
        return appended_df

    def append_batch(self, name: str, df: DataFrame, fan_in: int = 16) -> DataFrame:
        """Append with periodic compaction, for tables that receive many small loads.

        Every ``fan_in`` batches are compacted into one folder that is never recompacted, so a row is written at most twice.
        """
        if fan_in < 2:
            raise ValueError("A merge takes at least two folders.")
        appended_df = self.append(name, df)
        note_key = f"{name}_batches"
        uncompacted = {*self.notes.get(note_key, ()), self.folders[name][-1]}
        self.notes[note_key] = [
            folder for folder in self.folders[name] if folder in uncompacted
        ]
        if len(self.notes[note_key]) >= fan_in:
            batches_df = read_folders(
                self.spark, self.schemas[name], self.notes.pop(note_key)
            )
            batches_df.write.parquet(
                compacted_path := f"{self.folder}/rewritten/{name}"
            )
            self.folders[name] = [
                *(folder for folder in self.folders[name] if folder not in uncompacted),
                compacted_path,
            ]
        return appended_df

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Overwrite only the partitions of ``column`` that are present in ``df`` (dynamic partition overwrite)."""
        self._require_same_columns(name, df)
        if not self.is_partitioned(name, column):
            raise ValueError(f"{name} is not partitioned by {column}.")
        partition_column = f"{column}_part"
        target = f"{self.folder}/{name}"
        df.withColumn(partition_column, df[column]).write.partitionBy(
            partition_column
        ).parquet(target)
        folders = self.folders.get(name, []) + filesystem.glob_paths(
            self.spark, f"{target}/{partition_column}=*"
        )
        self.folders[name] = list(
            {folder.rsplit("/", 1)[1]: folder for folder in folders}.values()
        )
        self.schemas[name] = to_ddl(dict(df.dtypes))

    def drop(self, *names: str) -> None:
        """Remove outputs from the snapshot without deleting their files."""
        for name in names:
            self.folders.pop(name, None)
            self.schemas.pop(name, None)

    def _require_same_columns(self, name: str, df: DataFrame) -> None:
        schema_ddl = to_ddl(dict(df.dtypes))
        if self.schemas.get(name, schema_ddl) != schema_ddl:
            raise ValueError(f"{name} holds {self.schemas[name]}, not {schema_ddl}.")


class Store:
    """A namespace at ``root``, created by its first load. Supports only one writer at a time.

    If ``catalog_schema`` is set, every load also publishes the tables to that schema in the session's catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_schema: str | None = None
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.catalog_schema = catalog_schema

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        commit = filesystem.find_last_path(self.spark, f"{self.root}/_commits/*.json")
        return Snapshot(
            self.spark,
            self.root,
            json.loads(filesystem.read_text(self.spark, commit)) if commit else {},
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Start a load that commits atomically if the block exits normally and rolls back otherwise."""
        self.publish()
        load = Load(self.snapshot())
        try:
            yield load
            temp_commit_path = f"{load.folder}/_commit.json"
            filesystem.write_text(
                self.spark, temp_commit_path, json.dumps(load.describe(), indent=1)
            )
            filesystem.make_folder(self.spark, f"{self.root}/_commits")
            filesystem.rename(
                self.spark,
                temp_commit_path,
                f"{self.root}/_commits/{load.version:09d}.json",
            )
        except BaseException:
            if self.snapshot().load_id != load.load_id:
                filesystem.delete_path(self.spark, load.folder)
            raise
        log.info("Committed %s", load.folder)
        self.publish()
        if self.catalog_schema:
            catalog.create_schema(
                self.spark,
                self.catalog_schema,
                f"{self.root}/_catalog/{self.catalog_schema}",
            )
            for name, schema_ddl in load.schemas.items():
                catalog.publish(
                    self.spark,
                    self.catalog_schema,
                    name,
                    schema_ddl,
                    load.folders[name],
                )

    def publish(self) -> None:
        """Sync the published artifacts with the latest commit. This also completes an interrupted publish."""
        snapshot = self.snapshot()
        exists = partial(filesystem.exists, self.spark)
        artifacts = snapshot.publications()
        pending = {
            name: load_path
            for name, load_path in artifacts.items()
            if exists(load_path)
        }
        for name, load_path in snapshot.displaced.items():
            if (
                (name in pending or name not in artifacts)
                and exists(f"{self.root}/{name}")
                and not exists(load_path)
            ):
                filesystem.make_folder(self.spark, load_path.removesuffix(f"/{name}"))
                filesystem.rename(self.spark, f"{self.root}/{name}", load_path)
        for name, load_path in pending.items():
            filesystem.rename(self.spark, load_path, f"{self.root}/{name}")

    def superseded(self) -> list[str]:
        """List load folders that the current snapshot does not reference, left by replaced loads or killed processes."""
        referenced = [
            folder for folders in self.snapshot().folders.values() for folder in folders
        ]
        load_folders = filesystem.glob_paths(self.spark, f"{self.root}/_loads/load-*")
        return [
            path
            for path in load_folders
            if not any(folder.startswith(f"{path}/") for folder in referenced)
        ]
