"""Query entry points that run each corpus operator as ``(spark, data_dir)`` over a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    ifnull,
    lit,
    sha2,
    size,
    transform,
    when,
)

from cohortmill.llm import (
    alignment,
    bpe,
    decontamination,
    embeddings,
    jaccard,
    language,
    licences,
    pii,
    toxicity,
    urls,
    warc,
)
from cohortmill.operators.rows import unique_column_name
from cohortmill.operators.sizing import repartition_if_needed
from cohortmill.sources.scratch import new_scratch_path
from cohortmill.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard.similarity_join(documents(spark, data_dir))


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return tokenize_documents(
        documents(spark, data_dir).select("doc_id", "text"), tokenizer
    ).drop("tokens")


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = language.identify(docs, language.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def detect_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and its highest-ranked notice."""
    docs = documents(spark, data_dir)
    scanned = licences.scan(docs, licences.train(docs))
    best_notice = expr(
        "array_max(transform(notices, n -> (n.confirmed, n.similarity, n.probability, n.family)))"
    )
    return scanned.select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        size("notices").alias("n_notices"),
        ifnull(best_notice["family"], lit(licences.UNKNOWN)).alias("family"),
        best_notice["probability"].alias("probability"),
        best_notice["similarity"].alias("similarity"),
        ifnull(best_notice["confirmed"], lit(False)).alias("confirmed"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the ``held_out`` fifth."""
    docs = documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    lexicon = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return an inventory of their contents."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_inventory(spark, archive_dir)


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on the rule-labelled URLs."""
    classified = urls.classify(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "acceptance"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component of near duplicates and its number of direct matches."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))


def compute_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a checksum of the matched item ids."""
    return decontamination.find(
        documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the spans in ``pii.BASE_KINDS``."""
    docs = documents(spark, data_dir).select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find(docs, pii.train(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def compute_token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' tokens in each document and score the aligned pairs by corpus frequency.

    ``tokenizer_dir`` contains the ``ALIGNED_FILES`` and defaults to ``$TOKENIZER_DIR``.
    """
    model_dir = tokenizer_dir or _get_tokenizer_dir()
    tokenizers = alignment.load_tokenizers(
        spark, *(f"{model_dir}/{name}" for name in ALIGNED_FILES)
    )
    checksum = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    scores = alignment.index(
        documents(spark, data_dir), tokenizers, keep={"groups_sha256": checksum}
    ).scores()
    return scores.select(
        "doc_id", *alignment.COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace ``text`` with packed ``tokens``, a token count, and checksums of the token ids and decoded text.

    ``tokenizer`` is the path to a tokenizer JSON file and defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or f"{_get_tokenizer_dir()}/{TOKENIZER_FILE}"
    digests = {
        "n_tokens": expr("octet_length(tokens) DIV 4"),
        "ids_sha256": sha2("tokens", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    tmp_col = unique_column_name(docs)
    tokenized = bpe.round_trip(
        docs.withColumnRenamed("decoded", tmp_col),
        bpe.load_vocabulary(docs.sparkSession, path),
    )
    return (
        tokenized.withColumns(digests)
        .drop("decoded")
        .withColumnRenamed(tmp_col, "decoded")
    )


def _get_tokenizer_dir() -> str:
    return f"file:{Path(os.environ['TOKENIZER_DIR']).absolute()}"


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
