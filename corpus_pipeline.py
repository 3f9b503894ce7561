"""Turn raw documents into training tokens: filter by language and toxicity, deduplicate, decontaminate, tokenize.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage accepts
empty input, processes texts of any length without truncation, and passes through unused columns regardless
of their names. Identical rows are either all kept or all dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from cohortmill.llm import decontamination, jaccard, language, queries, toxicity
from cohortmill.session import build_session
from cohortmill.sources.scratch import new_scratch_path, temporary_steps
from cohortmill.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents for which one of the corpus's labelled languages is more probable than all others combined.

    Ties, null texts, texts without letters and texts with no known features are dropped. If no document is
    labelled, the result is empty.
    """
    return language.filter_identified(docs, language.train(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon trained on ``labels``. Null and empty texts are kept."""
    lexicon = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return (
        toxicity.score(_nest_row(docs), lexicon).filter("score < 0.5").select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Texts without words are never duplicates."""
    return jaccard.deduplicate(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match ``benchmark`` and drop documents that consist mostly of them.

    ``n_chars`` is recomputed from the remaining text.
    """
    cleaned_df = decontamination.remove(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with packed token IDs and checksums of the IDs and decoded text. Treat null as empty."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(
                stage_dir := new_scratch_path(spark, name)
            )
        docs = spark.read.parquet(stage_dir)
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so operator output cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
