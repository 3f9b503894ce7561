"""Parse multiple CSV files, each with its own header.

Spark's CSV reader applies one schema to all files by position, so it cannot read a folder whose files
order their columns differently. This module splits each file into records and fields in the JVM and
resolves its columns by name.

``files_df`` is either an archive table with each file's full ``content`` or the chunks from ``deliveries.read_csv``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    octet_length,
    posexplode,
    posexplode_outer,
    raise_error,
    reverse,
    size,
    sort_array,
    transform,
    when,
)

from cohortmill.operators.rows import InvalidInput
from cohortmill.sources.csv_dialect import Dialect
from cohortmill.sources.deliveries import FILE_KEY

_SMALL_FILE_BYTES = 1 << 20


def parse_files(
    files_df: DataFrame, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Parse files into rows of file key, ``missing_columns``, 1-based ``record_no`` and ``columns`` as strings.

    Missing and empty fields are null. If a column name is duplicated, the last occurrence is used. A file or chunk
    with no records produces one row with a null ``record_no``.
    """
    records_df = _split(files_df, columns, Dialect(separator))
    return records_df.selectExpr(
        *FILE_KEY, "missing_columns", "record_no", *_build_field_expressions(columns)
    )


def read_records(
    files_df: DataFrame, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Return one row per CSV record, without validation."""
    return (
        parse_files(files_df, columns, separator)
        .filter(isnotnull("record_no"))
        .drop("missing_columns")
    )


def require_records(
    files_df: DataFrame,
    columns: Sequence[str],
    separator: str = ",",
    exact_width: bool = False,
) -> DataFrame:
    """Like ``read_records``, but require every file to contain ``columns``.

    With ``exact_width``, every record must also have as many fields as its header. The first file's header is
    validated eagerly. Any other violation fails the job that encounters it.
    """
    records_df = _split(files_df, columns, Dialect(separator))
    first_row = records_df.select("missing_columns").first()
    if missing := first_row.missing_columns if first_row else ",".join(sorted(columns)):
        raise InvalidInput(f"Missing columns: {missing.replace(',', ', ')}")
    error = when(
        col("missing_columns") != "",
        format_string("%s lacks %s", "file_name", "missing_columns"),
    )
    if exact_width:
        width_error = format_string(
            "Record %s of %s does not have %s fields", "record_no", "file_name", "width"
        )
        error = error.when(size("fields") != col("width"), width_error)
    is_record = (
        when(isnull("record_no"), False)
        .when(error.isNull(), True)
        .otherwise(raise_error(error))
    )
    return records_df.filter(is_record).selectExpr(
        *FILE_KEY, "record_no", *_build_field_expressions(columns)
    )


def extract_record_texts(chunks_df: DataFrame, separator: str = ",") -> DataFrame:
    """Return each record's ``record_no`` and raw ``record_text``, without the line terminator."""
    records = Dialect(separator).records(col("content").cast("string"))
    exploded_df = chunks_df.select(
        *FILE_KEY, "records_before", posexplode(records).alias("place", "record_text")
    )
    return exploded_df.filter("place > 0").selectExpr(
        *FILE_KEY, "records_before + place AS record_no", "record_text"
    )


def _build_field_expressions(columns: Sequence[str]) -> list[str]:
    return [
        f"nullif(get(fields, places[{i}]), '') AS `{name}`"
        for i, name in enumerate(columns)
    ]


def _split(files_df: DataFrame, columns: Sequence[str], dialect: Dialect) -> DataFrame:
    """Split each record into ``fields``, with the positions of the requested columns in its file (``places``)."""
    if "records_before" in files_df.columns:
        records_df = _parse_records(files_df, columns, dialect)
    else:
        records_df = _parse_records_balanced(
            files_df.withColumn("records_before", lit(0)), columns, dialect
        )
    record_no = col("records_before") + col("index") + 1
    return records_df.withColumns(
        {"fields": dialect.fields(col("record")), "record_no": record_no}
    )


def _parse_records_balanced(
    files_df: DataFrame, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Parse archived files. To limit skew, repartition the records of files larger than the average bytes per core."""
    file_size = (
        col("length") if "length" in files_df.columns else octet_length("content")
    )
    total_bytes, max_file_bytes = (
        files_df.filter(file_size > 0)
        .agg(F.sum(file_size), F.max(file_size))
        .fillna(0)
        .first()
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    skew_threshold = max(total_bytes // parallelism, _SMALL_FILE_BYTES)
    if max_file_bytes <= skew_threshold:
        return _parse_records(files_df, columns, dialect)
    repartitioned_df = _parse_records(
        files_df.filter(file_size > skew_threshold), columns, dialect
    ).repartition(parallelism, "file_name", "index")
    return _parse_records(
        files_df.filter(file_size <= skew_threshold), columns, dialect
    ).union(repartitioned_df)


def _parse_records(
    files_df: DataFrame, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    records = dialect.records(col("content").cast("string"))
    with_header_df = files_df.select(
        *FILE_KEY, "records_before", records.alias("records")
    ).withColumn("header", dialect.fields(coalesce(get("records", 0), lit(""))))
    requested_columns = lit(list(columns))
    header = col("header")
    positions = transform(
        requested_columns,
        lambda name: size(header) - nullifzero(array_position(reverse(header), name)),
    )
    resolved_df = with_header_df.select(
        *FILE_KEY,
        "records_before",
        array_join(sort_array(array_except(requested_columns, header)), ",").alias(
            "missing_columns"
        ),
        positions.cast("array<int>").alias("places"),
        size(header).alias("width"),
        F.slice("records", 2, size("records")).alias("body"),
    )
    return resolved_df.select(
        "*", posexplode_outer("body").alias("index", "record")
    ).drop("body")
