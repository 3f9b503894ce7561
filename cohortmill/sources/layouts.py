"""Partitioning and bucketing layouts for stored tables.

Partitioning writes one folder per column value, so filters and joins on that column can prune partitions. Bucketing
hashes each key to a known file in each folder, so lookups skip the other files and identically bucketed tables join
without a shuffle. Spark only gets bucket metadata from the catalog, so the layout is also saved in a sidecar file
that lets any later session register the table again.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import StructType

from cohortmill.operators.rows import quoted, union_all
from cohortmill.session import session_with
from cohortmill.sources import filesystem

# Table comment that marks catalog entries as created by this library, and therefore safe to replace.
PUBLISHED_TABLE_MARKER = "Published by cohortmill"

# The tables are mostly text, which zstd compresses much better than the default, Snappy.
COMPRESSION = "zstd"

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """A table's optional partitioning and bucketing. Buckets are sorted by ``bucket_by``."""

    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Layout":
        """Return the layout that ``folder`` was written with."""
        path = f"{folder}/{_LAYOUT_FILE}"
        return (
            cls(**json.loads(filesystem.read_text(spark, path)))
            if filesystem.exists(spark, path)
            else cls()
        )

    def order(self, columns: Sequence[str]) -> list[Column]:
        """Return sort keys that cluster rows by output file. The other ``columns`` split skewed keys across tasks."""
        partition_keys = [col(self.partition_by)] if self.partition_by else []
        bucket_keys = (
            [pmod(F.hash(self.bucket_by), self.buckets), col(self.bucket_by)]
            if self.bucket_by
            else []
        )
        return [
            *partition_keys,
            *bucket_keys,
            *(
                col(name)
                for name in columns
                if name not in (self.partition_by, self.bucket_by)
            ),
        ]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition evenly so that each task writes a few files rather than one per bucket per partition.

        A table bucketed by its first column (its ID) has no key skew and does not need range partitioning.
        """
        if self.bucket_by == df.columns[0] and not self.partition_by:
            return df.repartition(self.buckets, self.bucket_by)
        return df.repartitionByRange(*self.order(df.columns))

    def write(self, df: DataFrame, folder: str) -> None:
        """Write an already repartitioned DataFrame to a new folder using this layout."""
        writer = df.write.format("parquet").options(
            path=folder, compression=COMPRESSION
        )
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        if self.bucket_by:
            with _temporary_catalog_table(df.sparkSession) as table:
                writer.bucketBy(self.buckets, self.bucket_by).sortBy(
                    self.bucket_by
                ).saveAsTable(table)
        else:
            writer.save()
        if self != PLAIN_LAYOUT:
            filesystem.write_text(
                df.sparkSession, f"{folder}/{_LAYOUT_FILE}", json.dumps(asdict(self))
            )

    def declare(
        self, spark: SparkSession, table: str, schema_ddl: str, folder: str
    ) -> None:
        """Register a folder in the catalog as an external table. Dropping the table does not delete the files."""
        clauses = (
            [f"PARTITIONED BY ({quoted(self.partition_by)})"]
            if self.partition_by
            else []
        )
        if key := self.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {self.buckets} BUCKETS"
            )
        definition = f"({schema_ddl}) USING parquet {' '.join(clauses)} COMMENT '{PUBLISHED_TABLE_MARKER}' LOCATION :folder"
        spark.sql(f"CREATE TABLE {table} {definition}", {"folder": folder})

    def read_buckets(
        self, spark: SparkSession, schema_ddl: str, folder: str
    ) -> DataFrame:
        """Read a folder as a bucketed table without leaving an entry in the catalog."""
        # With partitions discovered from the file system, the catalog entry can be dropped once the table is resolved.
        discovery_session = session_with(
            spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        )
        with _temporary_catalog_table(spark) as table:
            self.declare(discovery_session, table, schema_ddl, folder)
            return spark.table(table).select(*column_names(schema_ddl))


PLAIN_LAYOUT = Layout()


def read_folders(
    spark: SparkSession, schema_ddl: str, folders: Sequence[str]
) -> DataFrame:
    """Read a table's folders, some of which may be partitioned, into one DataFrame."""
    reader = spark.read.schema(schema_ddl)
    partitioned = [
        folder for folder in folders if Layout.of(spark, folder).partition_by
    ]
    if not partitioned:
        return reader.parquet(*folders)
    groups = [
        *([folder] for folder in partitioned),
        [folder for folder in folders if folder not in partitioned],
    ]
    return union_all(reader.parquet(*group) for group in groups if group).select(
        *column_names(schema_ddl)
    )


def column_names(schema_ddl: str) -> list[str]:
    """Return the quoted column names in schema order. Spark would otherwise move a partition column to the end."""
    return list(map(quoted, StructType.fromDDL(schema_ddl).names))


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table = f"spark_catalog.default.cohortmill_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
