"""URL filtering with rules and a character-level likelihood ratio, using only Spark SQL functions.

Two variable-order Markov models are trained, one on allowed and one on blocked URLs. Each predicts
a character from the longest observed context, interpolated with shorter contexts (Witten and
Bell, 1991). A URL's score is the mean per-character log-likelihood ratio, which is calibrated to a
probability on held-out examples.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    ifnull,
    isnull,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from cohortmill.operators.joins import LookupSpec, lookup, lookup_all
from cohortmill.operators.rows import unique_column_name
from cohortmill.session import get_shuffle_partitions
from cohortmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Sentinel characters that pad each URL, and the uniform base probability for unseen characters.
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256

# One fold of the labelled URLs is held out from training to calibrate the score.
_CALIBRATION_FOLDS = 5

# Lower bound on the score variance, to avoid overconfident probabilities on small samples.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """The ``verdict`` for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Materialized counts for both models, and the linear calibration from score to log odds of acceptance.

    ``grams`` holds the count per verdict of each ``gram`` of up to ``order + 1`` characters.
    ``contexts`` holds the total and distinct counts of the characters that follow each ``context``.
    """

    grams: DataFrame
    contexts: DataFrame
    order: int
    slope: float = 1.0
    midpoint: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add or overwrite ``host``, ``path``, and the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; only ASCII letters are lowercased.
    A null URL, or one without ``://``, has an empty host and path. If no rule matches, the rule and the
    verdict are null. Ties between rules of equal length go to the first one listed.
    """
    host, path = (
        regexp_extract(ifnull(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        matched_rule = matched_rule.when(is_match, struct(*rule_fields))
    parsed = pages.withColumns({"host": lowercase_host, "path": path})
    return parsed.withColumns(
        {"rule": matched_rule["rule"], "verdict": matched_rule["verdict"]}
    )


def train(
    examples: DataFrame, url: str = "url", verdict: str = "verdict", order: int = 4
) -> UrlModel:
    """Train both models on the distinct URLs labelled allow or block, with up to ``order`` characters of context.

    A fifth of the URLs is held out for calibration, which assumes normally distributed scores with a
    shared variance and equal class priors. If the holdout set is missing a class or does not score allowed
    URLs higher on average, the raw score is used as the log odds.
    """
    labelled = examples.select(
        ifnull(url, lit("")).alias("url"), col(verdict).alias("verdict")
    )
    labelled = materialize(
        _deduplicate_and_repartition(labelled.filter(col("verdict").isin(ALLOW, BLOCK)))
    )
    is_holdout = pmod(xxhash64("url"), _CALIBRATION_FOLDS) == 0

    max_order_grams = (
        labelled.filter(~is_holdout)
        .select("verdict", _explode_ngrams(order))
        .groupBy("gram")
    )
    max_order_grams = max_order_grams.agg(
        *(count_if(col("verdict") == label).alias(label) for label in (ALLOW, BLOCK))
    )
    suffixes = max_order_grams.withColumn("gram", explode(_ngram_suffixes(order)))
    grams = materialize(
        suffixes.groupBy("gram").agg(
            *(F.sum(label).alias(label) for label in (ALLOW, BLOCK))
        )
    )
    totals = [F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)]
    distinct_counts = [
        count_if(col(label) > 0).alias(f"{label}_kinds") for label in (ALLOW, BLOCK)
    ]
    model = UrlModel(
        grams,
        materialize(grams.groupBy(_ngram_context()).agg(*totals, *distinct_counts)),
        order,
    )

    holdout_stats = (
        score(labelled.filter(is_holdout), model)
        .groupBy("verdict")
        .agg(avg("score"), var_pop("score"))
    )
    moments = {
        label: (mean, variance) for label, mean, variance in holdout_stats.collect()
    }
    if len(moments) < 2 or moments[ALLOW][0] <= moments[BLOCK][0]:
        return model
    (allow_mean, allow_variance), (block_mean, block_variance) = (
        moments[ALLOW],
        moments[BLOCK],
    )
    slope = (allow_mean - block_mean) / max(
        (allow_variance + block_variance) / 2, _MIN_VARIANCE
    )
    return UrlModel(
        model.grams, model.contexts, order, slope, (allow_mean + block_mean) / 2
    )


def score(
    pages: DataFrame, model: UrlModel, url: str = "url", broadcast_grams: int = 500_000
) -> DataFrame:
    """Add ``score`` and ``acceptance``, the probability that the URL is in the allow class, to every row.

    Existing columns with these names are overwritten, and a null URL is scored as an empty string. Each
    distinct URL is scored once, without truncation. Log ratios are broadcast for n-grams that account for
    at least ``1 / broadcast_grams`` of all occurrences. This caps the broadcast at ``broadcast_grams`` rows
    and covers every hot key; the remaining rare n-grams use a shuffle join.
    """
    key = unique_column_name(pages)
    keyed = pages.withColumn(key, unhex(md5(ifnull(url, lit("")))))
    urls = materialize(
        _deduplicate_and_repartition(
            keyed.select(key, ifnull(url, lit("")).alias("url"))
        )
    )
    url_grams = urls.select(key, _explode_ngrams(model.order))
    ratios = materialize(
        _add_log_ratios(
            materialize(url_grams.groupBy("gram").agg(count("*").alias("uses"))), model
        )
    )
    min_frequency = (ratios.agg(F.sum("uses")).first()[0] or 0) / broadcast_grams
    frequent_ratios = ratios.filter(col("uses") >= min_frequency).select(
        "gram", "ratio"
    )

    rare_gram = when(isnull("ratio"), col("gram")).alias("gram")
    partial_sums = url_grams.join(broadcast(frequent_ratios), "gram", "left").groupBy(
        key, rare_gram
    )
    partial_sums = materialize(
        partial_sums.agg(count("*").alias("length"), F.sum("ratio").alias("total"))
    )
    rare_sums = (
        partial_sums.filter("gram IS NOT NULL")
        .join(ratios, "gram")
        .selectExpr(key, "length", "length * ratio AS total")
    )
    sums_by_url = (
        partial_sums.filter("gram IS NULL").drop("gram").union(rare_sums).groupBy(key)
    )
    scores = materialize(
        sums_by_url.agg(expr("round(sum(total) / sum(length), 9) AS score"))
    )
    acceptance = 1 / (1 + exp(-model.slope * (col("score") - model.midpoint)))
    return (
        lookup(keyed.drop("score"), scores, [key])
        .drop(key)
        .withColumn("acceptance", acceptance)
    )


def classify(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    url: str = "url",
) -> DataFrame:
    """Add the columns of ``apply_rules`` and ``score``, falling back to the model's ``verdict`` if no rule matches.

    If no ``model`` is given, one is trained on the URLs labelled by the rules, generalizing them to similar
    URLs. The model blocks when acceptance is below 0.5, so a tie or an empty training set allows the URL.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    model = model or train(apply_rules(pages.select(col(url).alias("url")), rules))
    prediction = when(col("acceptance") >= 0.5, ALLOW).otherwise(BLOCK)
    return apply_rules(score(pages, model, url), rules, url).withColumn(
        "verdict", coalesce("verdict", prediction)
    )


def _deduplicate_and_repartition(urls: DataFrame) -> DataFrame:
    """Deduplicate with an explicit partition count, so Spark does not coalesce partitions before the explode."""
    return urls.repartition(get_shuffle_partitions(urls.sparkSession), "url").distinct()


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into one n-gram per character and one for the end marker, each with ``order`` characters of context."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    ).alias("gram")


def _ngram_suffixes(order: int) -> Column:
    return array(*(right("gram", lit(length)) for length in range(1, order + 2)))


def _ngram_context() -> Column:
    return expr("left(gram, length(gram) - 1)").alias("context")


def _add_log_ratios(wanted: DataFrame, model: UrlModel) -> DataFrame:
    """Add the allow-to-block log-likelihood ratio of the last character of each ``gram``."""
    suffixes = wanted.select(
        col("gram").alias("whole"),
        "uses",
        posexplode(_ngram_suffixes(model.order)).alias("k", "gram"),
    )
    suffixes = suffixes.select("*", _ngram_context())
    with_counts = lookup_all(
        suffixes,
        LookupSpec(model.grams, ["gram"]),
        LookupSpec(model.contexts, ["context"]),
    )
    counts = struct("k", *model.grams.columns[1:], *model.contexts.columns[1:])
    suffix_chains = with_counts.groupBy("whole", "uses").agg(
        sort_array(collect_list(counts)).alias("chain")
    )

    def estimate_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            num_distinct = stats[f"{label}_kinds"]
            smoothed = (zeroifnull(stats[label]) + num_distinct * lower_order_prob) / (
                stats[f"{label}_total"] + num_distinct
            )
            return when(num_distinct > 0, smoothed).otherwise(lower_order_prob)

        return aggregate("chain", lit(_UNSEEN_PROBABILITY), interpolate)

    ratio = log(estimate_probability(ALLOW) / estimate_probability(BLOCK))
    return suffix_chains.select(
        col("whole").alias("gram"), "uses", ratio.alias("ratio")
    )
