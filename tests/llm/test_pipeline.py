from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from bronzemill.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows, random_text, split_words
from tests.support import assert_rows_equal

# Synthetic benchmark item used only for testing.
BENCHMARK_ITEM = random_text(700, 25)


def test_each_stage_processes_previous_stage_output(spark, frame, documents, tmp_path):
    frame("item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    clean_rows = make_doc_rows(
        [f"{random_text(n, 200)}\nBack to the top" for n in range(10)]
    )
    bad_rows = make_doc_rows(
        [
            "too short",
            "spam " * 50,
            f"{random_text(3, 200)} more",
            f"{random_text(50, 90)} {BENCHMARK_ITEM}",
        ],
        100,
    )
    docs_df = documents(clean_rows + bad_rows + EDGE_CASE_DOCS).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []

    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())

    filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter(
        [*range(10), 102, 103, None, None, -4, -4, -5, -5, 2**63 - 1]
    )
    assert filtered - deduplicated == Counter(
        [102, -4]
    ) and deduplicated - decontaminated == Counter([103])
    assert mixed.keys() <= decontaminated.keys() and tokenized == mixed
    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in stage_outputs[2:4]
    )
    assert abs(n_words_after - 1.5 * n_words_before) <= 2
    for row in stage_outputs[3]:
        assert (
            "Back" not in row.text
            and row.n_chars == len(row.text)
            and row.kept == row.row == "mine"
        )


def test_pipeline_handles_empty_corpus(spark, frame, documents, tmp_path):
    frame("item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    documents().write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
