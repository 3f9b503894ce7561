"""Read and write web pages as WARC archives, deduplicating identical payloads."""

import string
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    ifnull,
    isnotnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from cohortmill.llm.http_bodies import MAX_BODY_BYTES
from cohortmill.llm.selection import anti_join_keys
from cohortmill.llm.warc_source import READABLE_SCHEMA, SCHEMA, WarcDataSource
from cohortmill.operators.joins import lookup
from cohortmill.operators.sizing import get_conf_bytes
from cohortmill.sources import filesystem
from cohortmill.sources.scratch import materialize
from cohortmill.sources.shipping import ship_library

# The standard WARC profile for a revisit with an identical payload, and our custom page id header.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "Page-ID"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable predicate pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read(
    spark: SparkSession,
    path: str,
    predicate: Column | str = "true",
    columns: Sequence[str] = SCHEMA.names,
    max_body_bytes: int = MAX_BODY_BYTES,
) -> DataFrame:
    """Read the records that match ``predicate`` from the archives at ``path``.

    Predicates on header columns are pushed down, so the blocks of non-matching records are skipped. Without
    ``payload``, ``http_head`` or ``body`` in ``columns``, no block is decoded. Select ``body`` to get the
    payload with HTTP chunking and compression decoded, and ``body_problem`` for the reason a body is null,
    such as a decompressed size above ``max_body_bytes``. A corrupt archive raises an error unless
    the session sets ``spark.sql.files.ignoreCorruptFiles``.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        StructType([READABLE_SCHEMA[name] for name in columns])
    )
    reader = reader.option(
        "ignoreCorruptFiles", spark.conf.get("spark.sql.files.ignoreCorruptFiles")
    )
    reader = reader.option("maxBodyBytes", max_body_bytes)
    partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    scan = reader.load(
        filesystem.qualify_path(spark, path),
        partitionBytes=partition_bytes,
        pushDown=True,
    )
    # The always-true filter blocks pushdown of later predicates, so every use of the result pushes the same filters.
    return scan.filter(predicate).filter(spark_partition_id() >= 0)


def write_pages(
    pages: DataFrame,
    directory: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Append a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to the archives in ``directory``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among identical payloads of at least
    ``min_revisit_bytes``, the lowest id is written as a response and the others as revisits of it. Duplicate
    rows produce duplicate records, a row with a null id is always a response, a null URL omits its header,
    and other columns are ignored. Duplicate payloads are detected by digest, so unique payloads are
    written without a shuffle. Pages are never truncated, and empty input writes no records.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        "page_id", "url", ifnull("html", lit("")).cast("binary").alias("payload")
    )
    # Archives record SHA-1, but it is vulnerable to collision attacks, so deduplicate on SHA-256.
    content_hash = unhex(sha2("payload", 256))
    metadata_columns = (
        length("payload").alias("size"),
        F.sha1("payload").alias("sha1"),
        content_hash.alias("content"),
    )
    candidates = materialize(
        payloads.select("page_id", "url", *metadata_columns)
    ).filter(col("size") >= min_revisit_bytes)
    id_ranges = candidates.groupBy("content").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    duplicate_groups = materialize(id_ranges.filter("first < last").drop("last"))
    revisits = materialize(
        lookup(candidates, duplicate_groups, ["content"], how="inner").filter(
            "page_id > first"
        )
    )
    responses = anti_join_keys(
        payloads, revisits, "page_id", content=content_hash
    ).select("*", *metadata_columns[:2])

    is_revisit = isnotnull("first")
    headers = {
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        lit(
            (fetched_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        ).alias("date"),
        col("url").alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), sha1_to_base32(col("sha1"))).alias("payload_digest"),
        when(is_revisit, _build_record_id("first")).alias("refers_to"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(_HTTP_HEAD), "size").alias("http_head"),
        "payload",
    )
    register(spark)
    records.write.format("warc").mode("append").save(
        filesystem.qualify_path(spark, directory)
    )


def read_inventory(spark: SparkSession, directory: str) -> DataFrame:
    """Return each archived page's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are computed from the stored payload. A revisit uses the payload of the response whose
    page id is in ``refers_to``. All three are null if that response is not in the directory.
    """
    page_id = (
        col("headers")[_PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id")
    )
    response_records = read(
        spark,
        directory,
        "record_type = 'response'",
        ["record_type", "record_id", "headers", "payload"],
    )
    size = length("payload").cast("bigint")
    digest = sha1_to_base32(F.sha1("payload"))
    responses = materialize(
        response_records.select(
            page_id,
            size.alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisit_records = read(
        spark,
        directory,
        "record_type = 'revisit'",
        ["record_type", "refers_to", "headers"],
    )
    revisit_records = materialize(
        revisit_records.select(
            page_id, "record_type", col("refers_to").alias("record_id")
        )
    )
    targets = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    revisits = lookup(revisit_records, targets, ["record_id"])
    return responses.unionByName(revisits, allowMissingColumns=True).drop("record_id")


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 base32, encoding each 40-bit group as eight characters."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    letters = string.ascii_uppercase
    return translate(concat(*groups), string.digits + letters[:22], letters + "234567")


def _build_record_id(id_column: str) -> Column:
    """Build a deterministic record id from the page id and payload digest, so task retries write the same id."""
    hex_digest = md5(concat_ws("/", col(id_column).cast("string"), "sha1"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
