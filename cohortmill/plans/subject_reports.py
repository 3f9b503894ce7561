"""Reports on the individual subjects in the warehouse's subject lists."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from cohortmill.functions.lists import has_items, item_set, split_list
from cohortmill.operators.joins import lookup
from cohortmill.operators.sizing import repartition_if_needed
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.scratch import materialize
from cohortmill.sources.tables import Star


def subjects_taken(star: Star) -> DataFrame:
    """Return ``id_etudiant``, ``annee`` and a ``subjects`` array for each fact with a student and a subject list."""
    joined = lookup(
        star.student_facts("annee", "id_matiere"),
        star.subject_lists,
        ["id_matiere"],
        how="inner",
    )
    return joined.select(
        "id_etudiant", "annee", split_list(col("nom_matiere")).alias("subjects")
    )


def subject_enrolment(star: Star) -> DataFrame:
    """Count ``students`` per subject and year, with the previous year's count and the share of the year's total."""
    # A null subject stands for "any subject", so the same aggregation also computes the yearly totals.
    subjects_with_total = when(
        size("subjects") > 0, array_append("subjects", lit(None))
    )
    enrolments = subjects_taken(star).select(
        explode(subjects_with_total).alias("subject"), "annee", "id_etudiant"
    )
    counts = materialize(
        enrolments.groupBy("subject", "annee").agg(
            count_distinct("id_etudiant").alias("students")
        )
    )
    year_totals = counts.filter(isnull("subject")).select(
        "annee", col("students").alias("year_students")
    )
    previous_year_window = (
        Window.partitionBy("subject")
        .orderBy(col("annee").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return lookup(counts.filter(isnotnull("subject")), year_totals, ["annee"]).select(
        *counts.columns,
        coalesce(F.max("students").over(previous_year_window), lit(0)).alias(
            "previous_students"
        ),
        (col("students") / col("year_students")).alias("year_share"),
    )


def _baskets(star: Star) -> DataFrame:
    subjects = col("nom_matiere")
    return (
        repartition_if_needed(star.subject_lists, "id_matiere")
        .filter(has_items(subjects))
        .select(item_set(subjects).alias("items"))
    )


def subject_pairs(star: Star) -> DataFrame:
    """Count the ``baskets`` (subject lists) containing each pair of subjects and compute the pair's ``lift``."""
    weighted_baskets = materialize(
        _baskets(star).groupBy("items").agg(count("*").alias("weight"))
    )
    total_baskets = weighted_baskets.agg(F.sum("weight")).scalar()
    exploded = weighted_baskets.select(
        "*", posexplode("items").alias("place", "subject_a")
    )
    subject_counts = exploded.groupBy("subject_a").agg(F.sum("weight"))
    pair_counts = (
        exploded.withColumn(
            "subject_b", explode(F.slice("items", col("place") + 2, size("items")))
        )
        .groupBy("subject_a", "subject_b")
        .agg(F.sum("weight").alias("baskets"))
    )
    joined = pair_counts
    for side in "ab":
        joined = joined.join(
            subject_counts.toDF(f"subject_{side}", f"with_{side}"), f"subject_{side}"
        )
    lift = (
        col("baskets").cast("double")
        * total_baskets
        / (col("with_a").cast("double") * col("with_b"))
    )
    return joined.select(*pair_counts.columns, lift.alias("lift"))


def frequent_subject_sets(
    star: Star, support_denominator: int = 200, min_count: int = 5
) -> DataFrame:
    """Mine frequent subject sets with parallel FP-growth.

    A set must have a support of at least ``1 / support_denominator`` and appear in at least ``min_count`` lists.
    """
    baskets = materialize(_baskets(star))
    spark = baskets.sparkSession
    total_baskets = baskets.count()
    required_count = max(math.ceil(total_baskets / support_denominator), min_count)
    if required_count > total_baskets:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FP-growth rounds its count threshold up; subtract 0.5 so floating-point error cannot raise it by one.
        fp_growth = FPGrowth(
            minSupport=(required_count - 0.5) / total_baskets,
            numPartitions=get_shuffle_partitions(spark),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    subjects = array_join(sort_array("items"), "; ")
    return itemsets.select(
        subjects.alias("subjects"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
    )
