"""Fast approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from cohortmill.functions.text import squeeze_whitespace
from cohortmill.operators.rows import distinct_rows, filter_present
from cohortmill.plans.cleaning import IDENTITY, standardize_with_keys
from cohortmill.schema import PERSON_KEY
from cohortmill.session import get_shuffle_partitions

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with this many counters has a count error below 0.03% of the total item count.
_MAX_TRACKED_ITEMS = 10_000


def distinct_persons(df: DataFrame) -> DataFrame:
    """Estimate distinct persons by school and year. Totals union the groups' HLL sketches to avoid double counting."""
    sketches = (
        standardize_with_keys(df)
        .groupBy("ecole", "annee")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64(*IDENTITY), _REGISTER_BITS).alias("sketch"),
        )
    )
    grain = get(
        lit(["school_year", "school", "year", "all"]), grouping_id().cast("int")
    )
    cube = sketches.cube("ecole", "annee").agg(
        grain.alias("grain"),
        F.sum("n").alias("source_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("persons"),
    )
    return cube.select("grain", "ecole", "annee", "source_rows", "persons")


def age_at_hire_quantiles(
    staging: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of age at hire, in days, per school. The rank error is well below one percentage point."""
    hired = filter_present(staging, ["ecole"]).filter(
        col("date_embauche") > col("date_naissance")
    )
    age_quantiles = percentile_approx(
        datediff("date_embauche", "date_naissance"),
        [p / 100 for p in percentiles],
        2000,
    )
    school_stats = (
        distinct_rows(hired, ["ecole", *PERSON_KEY, "date_embauche"])
        .groupBy("ecole")
        .agg(
            count("*").alias("hires"),
            map_from_arrays(lit(list(percentiles)), age_quantiles).alias("ages"),
        )
    )
    exploded = school_stats.select(
        "ecole", "hires", explode("ages").alias("percentile", "age_days")
    )
    return exploded.select("ecole", "percentile", "hires", "age_days")


def frequent_employers(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find employers with at least ``min_share`` of all mentions, in a single pass that shuffles only sketches.

    The threshold is 10% below ``min_share`` so that undercounting cannot cause false negatives.
    """
    spark = df.sparkSession
    threshold = min_share * 0.9
    employers = df.select(
        squeeze_whitespace(col("entreprise")).alias("entreprise")
    ).filter("entreprise != ''")
    top_k = expr(
        f"approx_top_k(entreprise, {int(1 / threshold) * 2}, {_MAX_TRACKED_ITEMS})"
    )
    coalesced = employers.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
    sketch = coalesced.agg(top_k.alias("top"), count("*").alias("total_mentions"))
    candidates = sketch.select(
        inline("top").alias("entreprise", "mentions"), "total_mentions"
    )
    return candidates.filter(col("mentions") >= col("total_mentions") * threshold)
