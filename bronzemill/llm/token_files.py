"""Read and write a tokenised corpus as ORC files sorted by ascending ``doc_id``.

Token ids are stored as integers, which ORC run-length encodes. Each file consists of stripes that
Spark reads in parallel. Row indexes and Bloom filters on ``doc_id`` let predicate pushdown skip files,
stripes and row groups. Data is stored in ``tokens``, and the sibling ``manifest`` directory records
each file's global token offset. The manifest is written last, so a readable corpus is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8, xxhash64

from bronzemill.llm.arrays import bounded_batches
from bronzemill.llm.expressions import text_or_empty
from bronzemill.llm.tokenizing import get_encoder
from bronzemill.shipping import ship_package
from bronzemill.storage import escape_glob, join_path, read_text

_BATCH_BYTES = 4 << 20
_TOKENS, _MANIFEST = "tokens", "manifest"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenise each ``text`` in full, append ``end_id``, and write to ``path``, which must not exist.

    ``tokenizer_file`` is a ``tokenizers`` JSON file at any location Spark can read. The tokenizer adds
    no special tokens and encodes special-token strings in the input as ordinary text. Texts are
    range-partitioned by ``doc_id`` in a single shuffle and encoded during the write.

    Null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Null
    ``doc_id`` values sort last. Rows with a duplicate ``doc_id`` are all written, ordered by text hash.
    Empty input produces an empty corpus. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(read_text(spark, tokenizer_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = get_encoder(tokenizer_broadcast.value).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    schema = (
        texts.drop("text").schema.toDDL()
        + ", part int, offset long, n_tokens long, ids array<int>"
    )
    options = {
        "compression": "zstd",
        # Format version 0.12 uses RLEv2, the more compact integer run-length encoding.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, schema)
    )
    encoded.write.options(**options).orc(join_path(path, _TOKENS))

    # There is only one row per file, so the unpartitioned window is small.
    token_counts = (
        _read_orc(spark, path, _TOKENS)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    first_token = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    token_counts.withColumn("first_token", first_token).write.orc(
        join_path(path, _MANIFEST)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is pruned if unused.
    """
    joined = _read_orc(spark, path, _TOKENS).join(
        _read_orc(spark, path, _MANIFEST), "part"
    )
    return joined.select(
        "doc_id", (col("first_token") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_orc(spark: SparkSession, path: str, folder: str) -> DataFrame:
    return spark.read.orc(escape_glob(join_path(path, folder)))
