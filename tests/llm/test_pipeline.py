"""Test the corpus pipeline on the sample tables and on a synthetic corpus with one case for each stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cohortmill.llm import decontamination, jaccard, queries
from cohortmill.sources.scratch import materialize
from cohortmill.sources.tables import read_table
from tests.llm.support import generate_text
from tests.support.frames import assert_same_rows, create_dataframe, records

TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_ITEM = "one two three four five six seven eight nine ten"


@pytest.fixture
def data_dir(spark, tmp_path):
    tables = {
        "documents": create_dataframe(spark, TYPES, []),
        "labels": create_dataframe(spark, {"doc_id": "bigint", "toxic": "int"}, []),
        "benchmark": create_dataframe(
            spark, {"item_id": "bigint", "text": "string"}, [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def run_stages(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, data_dir)))


def test_each_stage_removes_only_its_target_rows(spark, data_dir):
    clean_texts = [generate_text(1, 200), generate_text(2, 100_000)]
    cases = [
        None,
        "",
        "12 34",
        f"{generate_text(3, 20)} 1d10t, moron",
        f"{clean_texts[0]} ka",
        BENCHMARK_ITEM,
        f"{generate_text(4, 50)} {BENCHMARK_ITEM}",
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "xx" if n else None}
        for n, text in enumerate([*clean_texts, *cases])
    ]
    extra_columns = ["score", "lang_pred", "rate", "row", "kept", "spans", "decoded"]
    docs = create_dataframe(spark, TYPES, [*rows, rows[0]]).withColumns(
        dict.fromkeys(extra_columns, lit("own"))
    )
    *filtered_dfs, tokens_df = run_stages(spark, docs, data_dir)
    expected_ids = [
        [0, 0, 1, 5, 6, 7, 8],
        [0, 0, 1, 6, 7, 8],
        [0, 0, 1, 7, 8],
        [0, 0, 1, 8],
    ]
    assert [
        sorted(row["doc_id"] for row in records(df)) for df in filtered_dfs
    ] == expected_ids
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    expected_texts = [*clean_texts, clean_texts[0], f"{generate_text(4, 50)} "]
    assert_same_rows(
        filtered_dfs[-1].select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )
    assert_same_rows(
        tokens_df.filter("n_tokens * 4 = length(tokens) AND n_tokens > 50").select(
            extra_columns
        ),
        [["own"] * 7] * 4,
    )


def test_sample_corpus_is_deduplicated_and_decontaminated(spark, sample_dir):
    docs = queries.documents(spark, sample_dir)
    identified_df, non_toxic_df, deduplicated_df, decontaminated_df, tokens_df = (
        run_stages(spark, docs, sample_dir)
    )
    assert (
        0.99 * docs.count()
        <= identified_df.count()
        > non_toxic_df.count()
        > deduplicated_df.count()
        > 0.75 * docs.count()
    )
    assert jaccard.similarity_join(deduplicated_df).filter("n_links > 0").isEmpty()
    assert (
        decontamination.find(
            decontaminated_df, read_table(spark, sample_dir, "benchmark")
        )
        .filter("n_hit > 0")
        .isEmpty()
    )
    assert_same_rows(tokens_df.select("doc_id"), decontaminated_df.select("doc_id"))


def test_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
