"""Staging layer: validate delivered CSV files, cast their columns and load them into one table."""

import logging
import operator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

from cohortmill.functions.dates import strict_date
from cohortmill.functions.text import null_sentinels, null_word_to_null
from cohortmill.functions.values import strict_boolean, strict_integer
from cohortmill.operators.joins import lookup
from cohortmill.operators.rows import (
    InvalidInput,
    clean_columns,
    conform_schema,
    refusing_bad_rows,
)
from cohortmill.operators.sizing import materialize_if_large
from cohortmill.schema import DATE_COLUMNS, RECORD_COLUMNS, RECORD_TYPES, TEXT_COLUMNS
from cohortmill.sources import counts, csv_records, deliveries
from cohortmill.sources.deliveries import FILE_KEY
from cohortmill.sources.scratch import materialize, temporary_steps
from cohortmill.sources.store import Load, Store

log = logging.getLogger(__name__)

STAGING = "ods_etudiants"
FILE_VALIDATION_RESULTS = "file_verdicts"

# The table has no primary key, so parallel database reads are partitioned on these columns.
RANGE_KEY = ("annee", *DATE_COLUMNS)

_STRICT_PARSERS = {"annee": strict_integer, **dict.fromkeys(DATE_COLUMNS, strict_date)}


class EmptyDeliveryError(InvalidInput):
    """Raised when a delivery has no records. An empty delivery never overwrites a table."""


@dataclass(frozen=True)
class RefreshResult:
    """The result of loading a delivery. ``rows`` is the final staging row count, whether or not it was overwritten."""

    files: int
    rejected_files: int
    committed: bool
    rows: int


def parse_and_flag_records(files: DataFrame) -> DataFrame:
    """Return the typed rows of ``csv_records.parse_files``. ``is_bad`` flags an unparseable year or date."""
    fields = _nullify_sentinels(csv_records.parse_files(files, RECORD_COLUMNS))
    parse_failures = (
        isnotnull(name) & parser(col(name)).isNull()
        for name, parser in _STRICT_PARSERS.items()
    )
    return clean_columns(
        fields.withColumn("is_bad", reduce(operator.or_, parse_failures)),
        _STRICT_PARSERS,
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each CSV file's validation ``status``, ``missing_columns``, ``data_rows`` and ``bad_rows``."""
    return validate_parsed_files(parse_and_flag_records(files))


def validate_parsed_files(parsed: DataFrame) -> DataFrame:
    """Validate files already parsed by ``parse_and_flag_records``. See ``validate_files`` for the output."""
    file_counts = parsed.groupBy(*FILE_KEY, "missing_columns").agg(
        count("record_no").alias("data_rows"), count_if("is_bad").alias("bad_rows")
    )
    status = (
        when(col("data_rows") == 0, "no_rows")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("bad_rows") > 0, "bad_values")
        .otherwise("ok")
    )
    return file_counts.select(
        *FILE_KEY, status.alias("status"), "missing_columns", "data_rows", "bad_rows"
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Cast string fields to the 17 typed record columns. An invalid year or date fails the job."""
    return conform_schema(_nullify_sentinels(records), RECORD_TYPES)


def _nullify_sentinels(records: DataFrame) -> DataFrame:
    return clean_columns(
        records,
        {**dict.fromkeys(RECORD_COLUMNS, null_sentinels), "publie": strict_boolean},
    )


def stage_typed(df: DataFrame) -> DataFrame:
    """Convert empty strings and the literal ``NULL`` to null in typed rows, as a CSV round trip would."""
    return clean_columns(df, dict.fromkeys(TEXT_COLUMNS, null_word_to_null))


def filter_accepted_records(
    parsed: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the typed records of valid files, with file key and ``record_no``. Both inputs should be materialized."""
    invalid_files = materialize_if_large(
        validation_results.filter("status = 'bad_values'").select(*FILE_KEY)
    )
    complete_records = parsed.filter(
        "missing_columns = '' AND record_no IS NOT NULL"
    ).select(*FILE_KEY, "record_no", *RECORD_COLUMNS)
    return lookup(complete_records, invalid_files, null_safe=FILE_KEY, how="anti")


def ingest_delivery(files: DataFrame, load: Load) -> DataFrame:
    """Parse each file once, write its validation result, and return the output of ``filter_accepted_records``.

    Records the total (``rows``) and ``rejected`` file counts in ``load.notes["delivery"]``.
    """
    parsed = materialize(parse_and_flag_records(files))
    write_results = partial(load.replace, FILE_VALIDATION_RESULTS)
    is_rejected = col("status") != "ok"
    load.notes["delivery"] = counts.count_during_write(
        validate_parsed_files(parsed), write_results, rejected=is_rejected
    )
    return filter_accepted_records(parsed, load.read(FILE_VALIDATION_RESULTS))


def refresh(folder: str, store: Store, all_or_nothing: bool = False) -> RefreshResult:
    """Overwrite the staging table with a folder's valid files, of any size, and write each file's validation result.

    The table is left unchanged if no file is valid or, with ``all_or_nothing``, if any file is invalid.
    """
    with temporary_steps(store.spark):
        files = deliveries.read_csv(store.spark, folder)
        with store.load() as load:
            records = ingest_delivery(files, load)
            file_count = load.notes["delivery"]["rows"]
            rejected_count = load.notes["delivery"]["rejected"]
            should_commit = file_count > rejected_count and not (
                all_or_nothing and rejected_count
            )
            if should_commit or STAGING not in load:
                counts.replace_table(
                    load,
                    STAGING,
                    records.select(*RECORD_COLUMNS).filter(lit(should_commit)),
                )
    result = RefreshResult(
        file_count,
        rejected_count,
        should_commit,
        counts.count_table_rows(load, [STAGING])[STAGING],
    )
    log.info("Delivery %s: %s", folder, result)
    return result


def refresh_from_bulk_file(path: str, store: Store) -> int:
    """Overwrite the staging table with one CSV file of any size in a single write, and return the row count.

    The whole file is rejected if it is missing a column, has no rows or contains an invalid value.
    """
    with temporary_steps(store.spark):
        return overwrite_staging(read_bulk_records(store.spark, path), store)


def read_bulk_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in byte ranges as ``record_no`` plus the typed columns. An invalid year or date fails the job."""

    def parse_or_raise(name: str) -> Column:
        error_message = format_string(
            f"{name} is not a valid {RECORD_TYPES[name]} in record %s", "record_no"
        )
        return coalesce(
            _STRICT_PARSERS[name](col(name)),
            when(isnotnull(name), raise_error(error_message)),
        )

    fields = _nullify_sentinels(
        csv_records.require_records(
            deliveries.read_csv(spark, path, whole_bytes=0), RECORD_COLUMNS
        )
    )
    return fields.withColumns(
        {name: parse_or_raise(name) for name in _STRICT_PARSERS}
    ).select("record_no", *RECORD_COLUMNS)


def overwrite_staging(records: DataFrame, store: Store) -> int:
    """Overwrite staging with the output of ``read_bulk_records``, or raise ``InvalidInput`` and leave it unchanged."""
    with refusing_bad_rows(), store.load() as load:
        if not (
            row_count := counts.replace_table(
                load, STAGING, records.select(*RECORD_COLUMNS)
            )
        ):
            raise EmptyDeliveryError("The input has no rows.")
    log.info("Loaded %d rows into %s", row_count, STAGING)
    return row_count
