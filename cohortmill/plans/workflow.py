"""Orchestration of the four pipeline stages: clean, stage, model, export.

Each stage reads only the previous stage's stored output and records which version of it was used.
A restart skips the stages whose output is up to date with their input.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from cohortmill.operators.profiling import row_counts
from cohortmill.operators.rows import require_rows
from cohortmill.plans import cleaning, export, staging, warehouse
from cohortmill.schema import RECORD_COLUMNS
from cohortmill.session import run_concurrently
from cohortmill.sources import deliveries, filesystem
from cohortmill.sources.csv_tables import read_typed_csv, scan_csv
from cohortmill.sources.store import Load, Store
from cohortmill.sources.tables import Star, open_star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """The output stores of the four pipeline stages."""

    clean: Store
    staging: Store
    warehouse: Store
    exports: Store

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Workspace":
        """Create a workspace with the standard directory layout under ``root``."""
        return cls(
            *(
                Store(spark, f"{root}/{name}")
                for name in ("clean", "ods", "dwh", "exports")
            )
        )


def run_clean(
    workbook_dir: str,
    target: Store,
    workbook_copy: bool = False,
    allow_empty: bool = False,
    single_file: bool = False,
) -> bool:
    """Clean the workbooks into the person-year CSV and its quality report. Return whether the stage ran."""

    def clean_and_publish(load: Load) -> None:
        person_years = cleaning.clean_workbooks(workbook_dir, load, allow_empty)
        if workbook_copy:
            cleaning.publish_workbook_copy(load)
        if single_file:
            cleaning.publish_single_file(person_years, load)

    input_version = f"{deliveries.fingerprint(target.spark, workbook_dir)} {workbook_copy} {single_file}"
    return _run_if_stale(target, input_version, clean_and_publish)


def run_stage(source: Store, target: Store) -> bool:
    """Load the person-year CSV into the staging table. Return whether the stage ran.

    An empty CSV never overwrites an earlier load. Cleaned text has no line breaks, so the files are splittable.
    """
    snapshot = source.snapshot()

    def load_staging(load: Load) -> None:
        records = scan_csv(
            load.spark,
            snapshot.path(cleaning.PERSON_YEARS),
            RECORD_COLUMNS,
            multi_line=False,
        )
        if staging.STAGING in load:
            require_rows(records)
        load.replace(staging.STAGING, staging.cast_records(records))

    return _run_if_stale(target, f"{snapshot.load_id}", load_staging)


def run_model(
    source: Store,
    target: Store,
    on_written: warehouse.ProgressCallback = lambda step: None,
    reproducible_ids: bool = False,
) -> bool:
    """Build and validate the star schema from the staging table. Return whether the stage ran."""
    snapshot = source.snapshot()
    staging_df = snapshot.read(staging.STAGING)
    input_version = f"{snapshot.load_id} {reproducible_ids}"
    return _run_if_stale(
        target,
        input_version,
        lambda load: warehouse.build(staging_df, load, on_written, reproducible_ids),
    )


def run_export(
    source: Store, target: Store, separator: str = ",", single_files: bool = False
) -> bool:
    """Export the star schema as eight CSV directories or eight single files. Return whether the stage ran."""
    snapshot = source.snapshot()

    def write_exports(load: Load) -> None:
        export.export_star(open_star(snapshot), load, separator, single_files)

    return _run_if_stale(
        target, f"{snapshot.load_id} {separator} {single_files}", write_exports
    )


def _run_if_stale(
    target: Store, input_version: str, stage_fn: Callable[[Load], object]
) -> bool:
    """Run ``stage_fn`` unless ``target`` is up to date with ``input_version``. Return whether it ran.

    The ``built_from`` metadata includes its own load id, so a store since modified by another job counts as stale.
    """
    snapshot = target.snapshot()
    if snapshot.notes.get("built_from") == {snapshot.load_id: input_version}:
        log.info("%s is up to date", target.root)
        target.publish()
        return False
    with target.load() as load:
        stage_fn(load)
        load.notes["built_from"] = {load.load_id: input_version}
    return True


def run_from_workbooks(
    workbook_dir: str,
    workspace: Workspace,
    separator: str = ",",
    on_written: warehouse.ProgressCallback = lambda step: None,
    allow_empty: bool = False,
) -> list[str]:
    """Bring all four stages up to date, and return the names of those that ran.

    A directory with no valid workbook raises ``InvalidInput`` and changes nothing, unless ``allow_empty`` is set.
    """
    stage_results = {
        "clean": run_clean(workbook_dir, workspace.clean, allow_empty=allow_empty),
        "stage": run_stage(workspace.clean, workspace.staging),
        "model": run_model(workspace.staging, workspace.warehouse, on_written),
        "export": run_export(workspace.warehouse, workspace.exports, separator),
    }
    return [stage for stage, did_run in stage_results.items() if did_run]


def run_from_sheet(
    sheet_df: DataFrame, workspace: Workspace, separator: str = ","
) -> None:
    """Run all four stages from a table of sheet rows. Person-years stay typed, so no intermediate CSV is needed."""
    with workspace.staging.load() as load:
        staging_df = load.replace(
            staging.STAGING, staging.stage_typed(cleaning.person_years(sheet_df))
        )

    def write_quality_report() -> None:
        with workspace.clean.load() as load:
            load.drop(
                cleaning.PERSON_YEARS,
                cleaning.SINGLE_FILE,
                cleaning.WORKBOOK_COPY,
                cleaning.REJECTED_WORKBOOKS,
            )
            load.write_json(
                cleaning.QUALITY_REPORT, cleaning.quality_report(staging_df)
            )

    build_warehouse = partial(run_model, workspace.staging, workspace.warehouse)
    run_concurrently(
        sheet_df.sparkSession,
        {"report": write_quality_report, "model": build_warehouse},
    )
    run_export(workspace.warehouse, workspace.exports, separator)


def account(workspace: Workspace) -> DataFrame:
    """Return ``stage``, ``output_name`` and ``row_count`` for every stored output of a run from workbooks."""
    star = Star(workspace.warehouse.snapshot().read)
    exports = workspace.exports.snapshot()
    outputs = {
        "clean/person_years": cleaning.read_published_records(
            workspace.clean.snapshot()
        ),
        "stage/staging": workspace.staging.read(staging.STAGING),
        **{f"model/{name}": df for name, df in star.tables().items()},
        **{
            f"export/{name}": export.read_export(exports, name)
            for name in export.EXPORT_TYPES
        },
    }
    name_parts = split("table_name", "/")
    return row_counts(outputs).select(
        name_parts[0].alias("stage"), name_parts[1].alias("output_name"), "row_count"
    )


def count_published_records(
    workspace: Workspace, separator: str = ","
) -> dict[str, int]:
    """Count the records in the cleaned CSV and each export, reading the fixed paths that downstream tools use."""
    spark = workspace.exports.spark
    outputs = {
        name: (workspace.exports, columns)
        for name, columns in export.EXPORT_TYPES.items()
    }
    outputs[cleaning.PERSON_YEARS] = workspace.clean, RECORD_COLUMNS
    published_dfs = {
        name: read_typed_csv(
            spark, f"{store.root}/{name}", dict.fromkeys(columns, "string"), separator
        )
        for name, (store, columns) in outputs.items()
        if filesystem.exists(spark, f"{store.root}/{name}")
    }
    return dict.fromkeys(outputs, 0) | dict(
        row_counts(published_dfs).collect() if published_dfs else ()
    )
