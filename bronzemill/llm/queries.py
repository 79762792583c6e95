"""Jobs that run the corpus operators. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    crc32,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    transform,
)

from bronzemill.llm.chat import format_conversations
from bronzemill.llm.decontamination import mark_contaminated
from bronzemill.llm.expressions import array_sum, text_or_empty
from bronzemill.llm.frames import rebalance_files
from bronzemill.llm.language_id import fit_language_classifier, identify_languages
from bronzemill.llm.language_model import fit_language_model, score_documents
from bronzemill.llm.mixing import Mixture, mix_sources
from bronzemill.llm.near_duplicates import mark_near_duplicates
from bronzemill.llm.quality import METRIC_COLUMNS, judge_quality
from bronzemill.llm.repeated_spans import remove_repeated_spans
from bronzemill.llm.token_files import read_token_files, write_token_files
from bronzemill.llm.url_filter import judge_urls, rule_table
from bronzemill.scratch import scratch_folder
from bronzemill.storage import join_path

SOURCE_WEIGHTS = (5, 2, 1)
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus's Parquet tables by name."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return rebalance_files(read_table(spark, data_dir, "documents"))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing substrings of 200 bytes or more that repeat in the corpus."""
    docs = remove_repeated_spans(read_documents(spark, data_dir), min_bytes=200)
    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        array_sum(
            transform("removed_spans", lambda span: span["end"] - span["start"])
        ).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    classifier = fit_language_classifier(docs.where(~held_out))
    return identify_languages(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    docs = mark_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )
    return docs.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mixture samples from each document."""
    return build_training_mix(read_documents(spark, data_dir)).usage()


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked by a rule matching its URL or an alias."""
    pages = judge_urls(
        read_table(spark, data_dir, "pages"),
        rule_table(spark, ALLOWED_URLS, BLOCKED_URLS),
    )
    return pages.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "alias_rule"
    )


def quality_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    docs = judge_quality(read_documents(spark, data_dir), host="source")
    return docs.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with valid roles."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs = mark_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return docs.select(
        "doc_id", "contaminated", "item_ids", "overlap_tokens", "reparameterised"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a tenth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the corpus token files and a checksum of its token ids."""
    return export_tokens(read_documents(spark, data_dir)).drop("ids")


def build_training_mix(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the size of the corpus, sampling each word at most twice.

    ``SOURCE_WEIGHTS`` are assigned round-robin to sources sorted by code point, with nulls last.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return mix_sources(docs, weight, volume=1.5, max_repeats=2)


def export_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back, adding ``ids_crc32``, the CRC-32 of the ids as little-endian uint32.

    ``path`` defaults to a new shared scratch directory. ``tokenizer_dir`` is a local directory and
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    @arrow_udf("long")
    def compute_checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            pa.int64(),
        )

    spark = docs.sparkSession
    path = path or scratch_folder(spark, "tokens").path
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    ).absolute()
    write_token_files(docs, path, f"file:{tokenizer_file}", EOS_TOKEN_ID)
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", compute_checksum("ids").alias("ids_crc32"), "ids"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
