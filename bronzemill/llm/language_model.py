"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, lower-cased (A to Z only) and terminated with an end token.
N-grams are hashed to 64-bit keys, which are range-partitioned into *shards*. Each task counts its n-grams
and shuffles the packed partial counts by shard. Each shard builds a filter sized for its own counts, so
no n-gram is pruned and the error rate is independent of the corpus. Shards also store exact token counts
for a unigram baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from bronzemill.functions.columns import union_all
from bronzemill.llm import bloom
from bronzemill.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_batches,
    bounded_slices,
    flatten_bytes,
    mix64,
    run_start_mask,
    iter_run_slices,
    unpack_arrays,
    hash_words,
)
from bronzemill.llm.expressions import row_key, text_or_empty
from bronzemill.llm.frames import (
    checkpoint_to_storage,
    unique_column_name,
    enrich_by_key,
)
from bronzemill.scratch import scratch_folder
from bronzemill.shipping import broadcast_file, ship_package

_COUNTING_BYTES = 8 << 20
_SCORING_BYTES = 2 << 20
_TEXT_BYTES_PER_SHARD = 16 << 20
_MIN_SHARDS = 64
_SCORING_WAVES = 3
# Unigram keys are odd; all other keys are even.
_END, _START = np.uint64(1), np.uint64(2)
_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_SCORES_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items()
)

# Maps sorted distinct keys to their quantised counts (filter levels) and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A stored table of ``n_shards`` Bloom filters, fitted on ``n_tokens`` tokens with vocabulary size ``n_types``."""

    shards: DataFrame
    order: int
    n_shards: int
    n_tokens: int
    n_types: int
    n_bytes: int

    @cached_property
    def on_executors(self) -> _BroadcastShards:
        """Stream the shards, one partition at a time, into a broadcast file shared by each executor's workers."""
        extents = np.zeros((self.n_shards, len(_Shard._fields), 2), np.int64)

        def iter_buffers() -> Iterator[bytes]:
            offset = 0
            for shard_id, *buffers in self.shards.select(
                "shard", *_Shard._fields
            ).toLocalIterator():
                for field_index, buffer in enumerate(buffers):
                    extents[shard_id, field_index] = offset, offset + len(buffer)
                    offset += len(buffer)
                    yield buffer

        return _BroadcastShards(
            broadcast_file(self.shards.sparkSession, iter_buffers()), extents
        )


def fit_language_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 12
) -> LanguageModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in each full ``text``.

    Twelve bits per entry give a false positive rate of about 1%. A null or empty text contributes only
    its end token. Rows are not deduplicated, and empty input produces an empty model.
    """
    if min(order, bits_per_entry) < 1:
        raise ValueError("order and bits_per_entry must be positive")
    spark = docs.sparkSession
    texts = docs.select("text")
    ship_package(spark)
    n_shards = max(
        _MIN_SHARDS, order * _count_text_bytes(texts) // _TEXT_BYTES_PER_SHARD
    )
    count_partition = partial(_count_ngrams, order=order, n_shards=n_shards)
    partial_counts = texts.mapInArrow(
        count_partition, "shard long, keys binary, counts binary"
    )
    empty_shards = spark.range(n_shards).select("id", lit(b""), lit(b""))
    shards = checkpoint_to_storage(
        partial_counts.union(empty_shards)
        .groupBy("shard")
        .applyInArrow(
            lambda counts: _build_shard(counts, bits_per_entry),
            "shard long, filter binary, tokens binary, counts binary, n_tokens long, n_types long, n_bytes long",
        )
    )
    totals = shards.agg(F.sum("n_tokens"), F.sum("n_types"), F.sum("n_bytes")).first()
    return LanguageModel(shards, order, n_shards, *totals)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    pseudo_count: float = 0.1,
    backoff: float = 4.0,
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and a unigram baseline.

    Unigram probabilities use additive smoothing with ``pseudo_count``. Each higher order interpolates
    its counts with the lower-order estimate, as in Witten-Bell smoothing. That estimate has weight
    ``backoff * count ** 0.75``, a Heaps' law approximation of the context's distinct continuations.
    All these counts are read from the Bloom filter. ``n_tokens``, ``n_known`` (tokens seen in training)
    and ``base_score`` (unigram log10 probability) are exact.

    A model of up to ``max_broadcast_bytes`` is broadcast, which avoids a shuffle. For a larger model,
    batched lookup requests are shuffled to its shards instead. Both paths produce the same scores.

    A null or empty text is scored as just its end token. Rows are scored independently, so ids may be
    null or duplicated. Empty input returns no rows. Existing columns with the same names are overwritten.
    """
    if min(pseudo_count, backoff) <= 0:
        raise ValueError("pseudo_count and backoff must be positive")
    ship_package(docs.sparkSession)
    scorer = _Scorer(model.order, model.n_tokens, model.n_types, pseudo_count, backoff)

    def build_columns(scores: Column) -> dict[str, Column]:
        return {name: scores[name] for name in _SCORE_TYPES}

    if model.n_bytes > max_broadcast_bytes:
        return enrich_by_key(
            docs, row_key(), _score_at_shards(docs, model, scorer), build_columns
        )

    look_up = model.on_executors.look_up

    @arrow_udf(_SCORES_DDL)
    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            scorer.score(texts[chunk], look_up)
            for chunk in bounded_slices(texts, _SCORING_BYTES)
        ]
        return pa.concat_batches(chunk_scores).to_struct_array()

    temp_name = unique_column_name(docs, "_scores")
    return (
        docs.withColumn(temp_name, score_batch("text"))
        .withColumns(build_columns(col(temp_name)))
        .drop(temp_name)
    )


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0


def _score_at_shards(
    docs: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    """Compute scores by row ``key``, deduplicating lookups within each batch to limit skew from hot n-grams.

    Texts and lookups together take over four times the corpus size, so batches are processed in
    sequential waves, each of which frees its temporary storage before the next starts.
    """
    n_shards = model.n_shards
    n_batches = _count_text_bytes(docs) // _COUNTING_BYTES + 1

    def build_requests(texts: pa.Table) -> pa.Table:
        keys = np.sort(_ngram_keys(texts["text"], scorer.order)[0])
        keys = keys[run_start_mask(keys)]
        requests = pa.table(_pack_by_shard(keys, n_shards))
        return requests.append_column(
            "batch", pa.repeat(texts["batch"][0], len(requests))
        )

    def probe_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = _Shard(*(shard_table[name][0].as_py() for name in _Shard._fields))
        levels, counts = shard.look_up(unpack_arrays(requests["keys"], np.uint64))
        offsets = flatten_bytes(requests["keys"])[1] // 8
        request_slices = list(map(slice, offsets, offsets[1:]))
        results = {
            "levels": _pack_slices(levels, request_slices),
            "counts": _pack_slices(counts, request_slices),
        }
        return pa.table(
            {"batch": requests["batch"], "shard": requests["shard"], **results}
        )

    def score_batch(texts: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        results = unpack_arrays(responses["levels"], np.uint8), unpack_arrays(
            responses["counts"], np.int64
        )
        return pa.table(scorer.score(texts["text"], lambda _: results)).add_column(
            0, "key", texts["key"]
        )

    def score_wave(texts: DataFrame) -> DataFrame:
        batches = texts.dropDuplicates(["key"]).groupBy("batch")
        requests = batches.applyInArrow(
            build_requests, "shard long, keys binary, batch long"
        ).groupBy("shard")
        responses = requests.cogroup(model.shards.groupBy("shard")).applyInArrow(
            probe_shard, "batch long, shard long, levels binary, counts binary"
        )
        with scratch_folder(docs.sparkSession, "answers") as folder:
            cogrouped = batches.cogroup(
                checkpoint_to_storage(responses, folder).groupBy("batch")
            )
            return checkpoint_to_storage(
                cogrouped.applyInArrow(score_batch, f"key binary, {_SCORES_DDL}")
            )

    batch_id = pmod(xxhash64("key"), lit(n_batches))
    n_waves = min(n_batches, _SCORING_WAVES)
    keyed = docs.select(row_key().alias("key"), "text").withColumn("batch", batch_id)
    return union_all(
        score_wave(keyed.where(col("batch") % n_waves == wave))
        for wave in range(n_waves)
    )


def _ngram_keys(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys and per-text token offsets.

    Keys are grouped by n-gram length, with one n-gram ending at each token, followed by one start key per text.
    """
    words, word_offsets = hash_words(texts)
    tokens = np.insert(words | 1, word_offsets[1:], _END)
    offsets = word_offsets + np.arange(len(word_offsets))
    ngrams = [tokens]
    for length in range(2, order + 1):
        ngrams.append(
            mix64(
                (_lag_within_text(ngrams[-1], offsets, _START) + length)
                * GOLDEN_RATIO_64
                + tokens
            )
            << 1
        )
    return np.concatenate([*ngrams, np.full(len(texts), _START)]), offsets


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def _pack_slices(values: np.ndarray, slices: list[slice]) -> pa.Array:
    return pa.array([values[span].tobytes() for span in slices], pa.binary())


def _pack_by_shard(
    keys: np.ndarray, n_shards: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their associated values into one row per shard."""
    shard_ids = _get_shard_ids(keys, n_shards)
    slices = list(iter_run_slices(shard_ids))
    packed = {
        name: _pack_slices(column, slices)
        for name, column in {"keys": keys, **values}.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[[span.start for span in slices]], **packed}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text", _COUNTING_BYTES):
        keys, counts = np.unique(
            _ngram_keys(batch["text"], order)[0], return_counts=True
        )
        yield _pack_by_shard(keys, n_shards, counts=counts.astype(np.uint32))


def _build_shard(partial_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    keys, inverse = np.unique(
        unpack_arrays(partial_counts["keys"], np.uint64), return_inverse=True
    )
    counts = np.bincount(
        inverse, unpack_arrays(partial_counts["counts"], np.uint32)
    ).astype(np.int64)
    is_unigram = keys & 1 == 1
    bloom_filter = bloom.build_filter(keys, counts, bits_per_entry)
    row = {
        "filter": bloom_filter.tobytes(),
        "tokens": keys[is_unigram].tobytes(),
        "counts": counts[is_unigram].tobytes(),
    }
    stats = {
        "n_tokens": counts[is_unigram].sum(),
        "n_types": is_unigram.sum(),
        "n_bytes": sum(map(len, row.values())),
    }
    return pa.Table.from_pylist(
        [{"shard": partial_counts["shard"][0].as_py(), **row, **stats}]
    )


class _Shard(NamedTuple):
    """A shard's packed arrays: the Bloom filter, sorted unigram keys and their exact counts."""

    filter: bytes
    tokens: bytes
    counts: bytes

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.frombuffer(self.tokens, np.uint64)
        exact_counts = np.zeros(len(keys), np.int64)
        if len(tokens):
            unigram_indices = np.flatnonzero(keys & 1)
            positions = np.searchsorted(tokens, keys[unigram_indices]).clip(
                max=len(tokens) - 1
            )
            exact_counts[unigram_indices] = np.frombuffer(self.counts, np.int64)[
                positions
            ] * (tokens[positions] == keys[unigram_indices])
        return (
            bloom.probe_levels(np.frombuffer(self.filter, np.uint64), keys),
            exact_counts,
        )


@dataclass(frozen=True)
class _BroadcastShards:
    """All shards in one file on each executor. ``extents`` holds the byte range of each field of each shard."""

    file_name: str
    extents: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buffer = memoryview(np.memmap(SparkFiles.get(self.file_name), mode="r"))
        shards = [
            _Shard(*(buffer[start:end] for start, end in byte_ranges))
            for byte_ranges in self.extents
        ]
        shard_ids = _get_shard_ids(keys, len(shards))
        levels, counts = zip(
            *(
                shards[shard_ids[span.start]].look_up(keys[span])
                for span in iter_run_slices(shard_ids)
            )
        )
        return np.concatenate(levels), np.concatenate(counts)


@dataclass(frozen=True)
class _Scorer:
    order: int
    n_tokens: int
    n_types: int
    pseudo_count: float
    backoff: float

    def score(
        self, texts: pa.Array | pa.ChunkedArray, look_up: Lookup
    ) -> pa.RecordBatch:
        keys, offsets = _ngram_keys(texts, self.order)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        levels, counts = look_up(distinct_keys)
        levels_by_order = levels[inverse[: self.order * offsets[-1]]].reshape(
            self.order, -1
        )
        exact_counts = counts[inverse[: offsets[-1]]]
        per_token = {
            "n_known": (exact_counts > 0).astype(np.int64),
            "base_score": np.log10(self._additive(exact_counts)),
            "score": np.log10(
                self._interpolated(
                    levels_by_order, offsets, start_level=levels[inverse[-1]]
                )
            ),
        }
        sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in per_token.items()
        }
        return pa.record_batch({"n_tokens": np.diff(offsets), **sums})

    def _additive(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.pseudo_count) / (
            self.n_tokens + self.pseudo_count * (self.n_types + 1)
        )

    def _interpolated(
        self, levels_by_order: np.ndarray, offsets: np.ndarray, start_level: np.uint8
    ) -> np.ndarray:
        level = levels_by_order[0]
        probability = self._additive(
            np.minimum(bloom.dequantize_levels(level), self.n_tokens)
        )
        for probed_level in levels_by_order[1:]:
            context_level = _lag_within_text(level, offsets, start_level)
            # An n-gram cannot be more frequent than its prefix or suffix, so capping removes many false positives.
            level = np.minimum(probed_level, np.minimum(level, context_level))
            context_count = bloom.dequantize_levels(context_level)
            weight = self.backoff * np.maximum(context_count, 1) ** 0.75
            probability = (bloom.dequantize_levels(level) + weight * probability) / (
                context_count + weight
            )
        return probability
