"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus
tables. All but the last preserve the input columns and pass extra columns through unchanged,
regardless of name. Empty input produces empty output, and long texts are not truncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from bronzemill.llm import drop_near_duplicates, judge_quality, mark_contaminated
from bronzemill.llm.frames import checkpoint_to_storage
from bronzemill.llm.queries import (
    export_tokens,
    read_documents,
    read_table,
    build_training_mix,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop documents that are short, repetitive or lose too much text.

    Null and empty texts are dropped. A null source forms its own group, and duplicate rows get the same result.
    """
    aliased_df = _alias_passthrough_columns(docs)
    filtered_df = (
        judge_quality(aliased_df, host="source")
        .where("kept")
        .withColumn("text", col("clean_text"))
    )
    return _refresh_char_count(
        filtered_df.select(aliased_df.columns).toDF(*docs.columns)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% similarity of five-word shingles.

    The document with the smallest id is kept, with nulls ordered last. Duplicate rows are reduced
    to one, and a text without words never matches another document.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Null texts are kept; duplicate rows get the same result."""
    aliased_df = _alias_passthrough_columns(docs)
    marked_df = mark_contaminated(aliased_df, read_table(spark, sf_dir, "benchmark"))
    return (
        marked_df.where(~col("contaminated"))
        .select(aliased_df.columns)
        .toDF(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting a document once per pass that samples it.

    If a pass samples only some of a document's blocks, the row contains only their words. Texts without
    words are dropped, a null source forms its own group, and duplicate rows are counted separately.
    """
    return _refresh_char_count(build_training_mix(docs).documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write ORC token files, and return each row's position and checksum as read back from them.

    A document repeated by the mix is written once per occurrence. A null text encodes to just the
    end-of-text token, and null ids are ordered last.
    """
    return export_tokens(docs).drop("ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position to avoid name collisions with operator output columns."""
    input_columns = ("doc_id", "text", "source")
    return docs.toDF(
        *(
            name if name in input_columns else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, since the text may have been shortened."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
