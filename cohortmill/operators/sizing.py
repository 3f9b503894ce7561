"""Broadcast, materialization and repartitioning decisions based on a DataFrame's input file size."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cohortmill.sources.filesystem import get_input_bytes, get_input_files
from cohortmill.sources.scratch import materialize

# Below this size, the cost of a shuffle outweighs the gain in parallelism over a single task.
_MIN_REPARTITION_BYTES = 1 << 20


def is_broadcast_size(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is known to be within the session's broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return threshold > 0 and get_input_bytes(df, threshold) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a derived table unless it is broadcast-sized, since a join with hot-key detection reads it twice."""
    return df if is_broadcast_size(df) else materialize(df)


def repartition_if_needed(df: DataFrame, partition_col: Column | str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it would leave most of them idle.

    Each Parquet row group is read by one task, so a moderately sized file may get no parallelism. Input
    with enough row groups is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    full_parallelism_bytes = cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    input_bytes = (
        get_input_bytes(df, full_parallelism_bytes)
        if len(get_input_files(df)) < cores
        else full_parallelism_bytes
    )
    if not _MIN_REPARTITION_BYTES < input_bytes < full_parallelism_bytes:
        return df
    non_empty_partitions = math.ceil(
        input_bytes / max(get_conf_bytes(spark, "spark.sql.files.openCostInBytes"), 1)
    )
    if non_empty_partitions * 2 > cores:
        non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(cores, partition_col)
        if non_empty_partitions * 2 <= cores
        else df
    )


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Parse a Spark size setting, such as ``128m``, into bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
