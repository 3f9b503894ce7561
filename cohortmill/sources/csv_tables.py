"""Read and write tables as UTF-8 CSV, either as a single file or as a folder of part files, each with a header."""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortmill.functions.values import boolean_label
from cohortmill.operators.rows import conform_schema, require_columns
from cohortmill.schema import to_ddl
from cohortmill.sources import counts, csv_records, deliveries, filesystem, single_file

# Extensions of the files that Spark decompresses on read.
_COMPRESSION_EXTENSIONS = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = ",",
    missing_flag: str | None = None,
    header: bool = True,
) -> int:
    """Write CSV to a new folder with minimal quoting, ISO dates, ``True``/``False`` booleans and nulls as empty fields.

    Returns the number of records written.
    """

    def format_column(name: str, dtype: str) -> Column:
        value = col(f"`{name}`")
        return (
            boolean_label(value, missing_flag)
            if dtype == "boolean"
            else value.cast("string")
        ).alias(name)

    def write(formatted_df: DataFrame) -> None:
        # By default Spark trims fields, writes '' as "", escapes with backslashes and quotes a leading '#'.
        formatted_df.write.option("comment", '"').csv(
            path,
            header=header,
            sep=separator,
            lineSep="\n",
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            compression="none",
        )

    return counts.count_during_write(
        df.select(*(format_column(*column) for column in df.dtypes)), write
    )["rows"]


def write_csv_file(
    df: DataFrame, path: str, separator: str = ",", missing_flag: str | None = None
) -> int:
    """Like ``write_csv``, but write a single new file with one header, in parallel and preserving row order."""
    header = io.StringIO()
    csv.writer(header, delimiter=separator, lineterminator="\n").writerow(df.columns)

    def write_parts(folder: str) -> int:
        return write_csv(df, folder, separator, missing_flag, header=False)

    return single_file.write_file(
        df.sparkSession, path, header.getvalue().encode(), write_parts
    )


def read_raw_csv(
    spark: SparkSession, path: str, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Read ``write_csv`` output as strings, including the header row of each part file."""
    return _read_csv(spark, path, columns, separator, header=False)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    separator: str = ",",
) -> DataFrame:
    """Read ``write_csv`` output as typed rows. All values round-trip except empty strings, which become null."""
    return conform_schema(
        _read_csv(spark, path, list(column_types), separator, header=True), column_types
    )


def _read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], separator: str, header: bool
) -> DataFrame:
    # An explicit lineSep stops the parser from normalising line breaks inside quotes. Without
    # charToEscapeQuoteEscaping, the parser drops a NUL that precedes a quote.
    reader = spark.read.schema(to_ddl(dict.fromkeys(columns, "string"))).option(
        "charToEscapeQuoteEscaping", '"'
    )
    return reader.csv(
        path,
        header=header,
        sep=separator,
        lineSep="\n",
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    separator: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read ``columns`` as strings, by header name, from CSV files of any size. Other columns are ignored.

    Large files are split across tasks even if quoted fields contain line breaks, which requires two passes. Disable
    ``multi_line`` if all files share a schema and have no such fields. A compressed file is read by a single task.
    """
    compressed_glob = (
        f"{filesystem.literal(path)}/*.{{{','.join(_COMPRESSION_EXTENSIONS)}}}"
    )
    if (
        multi_line
        and path.rpartition(".")[2] not in _COMPRESSION_EXTENSIONS
        and not filesystem.find_last_path(spark, compressed_glob)
    ):
        df = csv_records.require_records(
            deliveries.read_csv(spark, path, separator), columns, separator
        )
    else:
        df = spark.read.csv(
            path,
            header=True,
            sep=separator,
            escape='"',
            multiLine=multi_line,
            enforceSchema=False,
        )
    return require_columns(df, columns).select(*columns)
