"""Overlap detection and concurrency statistics for date intervals with inclusive bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    last_day,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from cohortmill.operators.joins import join_many_to_many

_SLOT_DAYS = 32


def overlapping_pairs(
    df: DataFrame, group: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Return overlapping pairs per group: ``<key>_a`` < ``<key>_b``, ``overlap_start`` and ``overlap_days``.

    Two intervals overlap if and only if one starts inside the other, so each pair is joined only in the
    month-sized bin of the later start. Cost scales with the number of overlaps, not quadratically with group size.
    """

    def date_bin(date_col: str) -> Column:
        return floor(unix_date(date_col) / _SLOT_DAYS)

    interval = struct(
        col(start).alias("first"), col(key).alias("id"), col(end).alias("last")
    )
    covered_bins = df.select(
        *group,
        interval.alias("earlier"),
        explode(sequence(date_bin(start), date_bin(end))).alias("slot"),
    )
    start_bins = df.select(
        *group, interval.alias("later"), date_bin(start).alias("slot")
    )
    overlaps = join_many_to_many(covered_bins, start_bins, [*group, "slot"]).filter(
        "earlier < later AND later.first <= earlier.last"
    )
    return overlaps.select(
        *group,
        least("earlier.id", "later.id").alias(f"{key}_a"),
        greatest("earlier.id", "later.id").alias(f"{key}_b"),
        col("later.first").alias("overlap_start"),
        (datediff(least("earlier.last", "later.last"), "later.first") + 1).alias(
            "overlap_days"
        ),
    )


def monthly_interval_stats(
    df: DataFrame, group: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return ``running`` and ``started`` counts, total ``days`` and ``peak`` concurrency per group and ``month_start``.

    Intervals are pre-aggregated into daily start and end counts, so the running sum processes at most one
    row per calendar day, however many intervals a group has.
    """
    events = df.selectExpr(
        *group,
        f"stack(2, `{start}`, 1, 0, date_add(`{end}`, 1), 0, 1) AS (day, opened, closed)",
    )
    daily_counts = events.groupBy(*group, "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    day_window = Window.partitionBy(*group).orderBy("day")
    active_segments = daily_counts.withColumns(
        {
            "level": F.sum(col("opened") - col("closed")).over(day_window),
            "until": date_sub(lead("day").over(day_window), 1),
        }
    ).filter("level > 0")

    day = col("day")
    month = col("month_start")
    concurrency = col("level")
    max_month_offset = months_between(
        trunc("until", "month"), trunc(day, "month")
    ).cast("int")
    by_month = active_segments.withColumn(
        "step", explode(sequence(lit(0), max_month_offset))
    )
    by_month = by_month.withColumn(
        "month_start", add_months(trunc(day, "month"), col("step"))
    )
    started = when(day >= month, col("opened")).otherwise(0)
    return by_month.groupBy(*group, "month_start").agg(
        F.sum(when(day <= month, concurrency).otherwise(started)).alias("running"),
        F.sum(started).alias("started"),
        F.sum(
            concurrency
            * (datediff(least("until", last_day(month)), greatest(day, month)) + 1)
        ).alias("days"),
        F.max(concurrency).alias("peak"),
    )
