"""Cube aggregation with exact distinct counts that avoids expanding rows before the shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    when,
)

# Target number of rows that one task aggregates in memory after the fan-out.
_ROWS_PER_TASK = 1_000_000


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct_cols: Mapping[str, str],
    input_rows: int | None = None,
) -> DataFrame:
    """Return ``rolled_up`` (the grouping ID), ``rows`` and distinct counts for every subset of ``dimensions``.

    ``distinct_cols`` maps each output column to the source column whose distinct non-null values it counts.
    The source columns must have the same type. With three dimensions and two counts, ``cube`` would shuffle
    16 rows per input row. Here rows are pre-aggregated at the finest grain and partitioned by value before
    being expanded into grouping sets. By then each value has at most one row per cell, however frequent it is.

    Spark would size those partitions by their input, before the expansion. The partition count is derived
    from ``input_rows`` instead, which defaults to ``df.count()``.
    """
    expanded_row_count = (
        (df.count() if input_rows is None else input_rows)
        * len(distinct_cols)
        * 2 ** len(dimensions)
    )
    num_partitions = max(
        math.ceil(expanded_row_count / _ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    unpivoted = df.select(
        *dimensions, posexplode(array(*distinct_cols.values())).alias("_kind", "_value")
    )
    base_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .repartition(num_partitions, "_kind", "_value")
    )

    grouping_sets = base_counts.withColumn(
        "rolled_up", explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
    )
    grouping_bits = {
        dim: getbit("rolled_up", lit(bit))
        for bit, dim in enumerate(reversed(dimensions))
    }
    rolled_up = grouping_sets.withColumns(
        {dim: when(bit == 0, col(dim)) for dim, bit in grouping_bits.items()}
    )
    value_counts = rolled_up.groupBy("_kind", "_value", "rolled_up", *dimensions).agg(
        F.sum("count").alias("count")
    )

    measure_index = col("_kind")
    return value_counts.groupBy("rolled_up", *dimensions).agg(
        F.sum(when(measure_index == 0, col("count"))).alias("rows"),
        *(
            count(when(measure_index == index, col("_value"))).alias(name)
            for index, name in enumerate(distinct_cols)
        ),
    )
