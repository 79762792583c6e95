"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is the substring of ``min_bytes`` bytes starting at a given position in a text.

1. Compute each window's *anchor* (minimizer): the minimum hash of its fixed-length substrings. Equal
   windows share an anchor, so windows whose anchor occurs once in the corpus are pruned. The
   remaining candidates are coalesced into contiguous byte ranges called *stretches*.
2. Partition the stretches into size-bounded shards, co-locating likely duplicates. Each shard's suffix
   array and longest common prefix (LCP) array identify all duplicate windows within the shard.
3. For anchors that also occur in other shards, write one representative per group of equal windows
   to a sorted run, as a 128-bit fingerprint. Range-partition the runs and merge each key range by
   binary search. Adjacent equal fingerprints are cross-shard duplicates.

Shards are never compared pairwise, so the work scales linearly with corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from bronzemill.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_batches,
    read_uint64_windows,
    flatten_bytes,
    mix64,
    concat_ranges,
    run_start_mask,
    iter_run_slices,
)
from bronzemill.llm.expressions import let, row_key, text_or_empty
from bronzemill.llm.frames import checkpoint_to_storage, aggregate_by_key, enrich_by_key
from bronzemill.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from bronzemill.scratch import scratch_folder
from bronzemill.session import get_shuffle_partitions
from bronzemill.shipping import ship_package

_MAX_WINDOW_BYTES = 1 << 15
_SCAN_WINDOWS = 1 << 15
_BATCH_BYTES = 8 << 20
_HOT_ANCHOR_THRESHOLD = 64
_WINDOWS_PER_TASK = 32 << 20
_WINDOWS_PER_MERGE = 2 << 20
_KNOWN_DUPLICATE = -1
_RECORD_DTYPE = np.dtype([("fingerprint", "S16"), ("stretch", "<i4"), ("start", "<i4")])
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_SEGMENTS_TYPE = "array<struct<start:int,end:int,anchor:long,total:long>>"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may be in the same document and may overlap, but never
    cross document boundaries. All occurrences are removed, including the first. Adds these columns:

    - ``removed_spans``: the maximal removed spans, as ``start`` and exclusive ``end`` byte offsets;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining bytes as text, with U+FFFD replacing partially removed characters.

    Null text is treated as empty. Duplicate rows count as repeats, and null or duplicate ids have no
    effect. Texts longer than a shard and copies of a very frequent passage are split across shards.
    Empty input returns no rows. Existing columns with the same names are overwritten.
    """
    if not 8 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 8 and {_MAX_WINDOW_BYTES}")
    if not min_bytes <= shard_bytes <= MAX_SHARD_BYTES // 2:
        raise ValueError(
            f"shard_bytes must be between min_bytes and {MAX_SHARD_BYTES // 2}"
        )
    ship_package(docs.sparkSession)
    data = text_or_empty().cast("binary")
    repeated_spans = _find_repeated_spans(
        docs.select(row_key().alias("key"), data.alias("data")), min_bytes, shard_bytes
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = coalesce(match["spans"], array().cast(_SPANS_TYPE))
        remaining = let(data, lambda content: _remove_spans(content, spans))
        return {
            "removed_spans": spans,
            "kept_bytes": remaining.cast("binary"),
            "kept_text": make_valid_utf8(remaining),
        }

    return enrich_by_key(docs, row_key(), repeated_spans, build_output_columns)


def _find_repeated_spans(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return ``key`` and ``spans`` for each text that contains a duplicate window."""
    spark = texts.sparkSession
    with scratch_folder(spark, "segments") as segment_folder, scratch_folder(
        spark, "shards"
    ) as shard_folder:
        with scratch_folder(spark, "anchors") as anchor_folder:
            schema = "key binary, start int, end int, anchor long"
            anchors = checkpoint_to_storage(
                texts.mapInArrow(partial(_anchor_segments, width=width), schema),
                anchor_folder,
            )
            candidates = checkpoint_to_storage(
                _segments_with_shared_anchor(anchors), segment_folder
            )
        n_windows = candidates.agg(F.sum("n_windows")).first()[0] or 0
        n_tasks = max(get_shuffle_partitions(spark), n_windows // _WINDOWS_PER_TASK)
        n_ranges = max(get_shuffle_partitions(spark), n_windows // _WINDOWS_PER_MERGE)

        stretches = texts.join(candidates.drop("n_windows"), "key").mapInArrow(
            partial(_coalesce_segments, width=width, max_windows=shard_bytes // 4),
            f"key binary, data binary, segments {_SEGMENTS_TYPE}, home long, copies long",
        )
        salt = pmod(
            xxhash64("key", col("segments")[0]),
            ceil(col("copies") / _HOT_ANCHOR_THRESHOLD),
        )
        partitioned = stretches.repartition(
            n_tasks, col("home"), salt
        ).sortWithinPartitions("home")
        indexed = partitioned.mapInArrow(
            partial(
                _index_shards, width=width, shard_bytes=shard_bytes, n_ranges=n_ranges
            ),
            f"shard long, stretch int, key binary, spans {_SPANS_TYPE}, key_range int, run binary",
        )
        return checkpoint_to_storage(
            _merge_shards(checkpoint_to_storage(indexed, shard_folder), width)
        )


def _segments_with_shared_anchor(anchors: DataFrame) -> DataFrame:
    anchor_counts = aggregate_by_key(
        anchors, "anchor", count("*").alias("total")
    ).where(col("total") > 1)
    return (
        anchors.join(anchor_counts, "anchor")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("start", "end", "anchor", "total"))).alias(
                "segments"
            ),
            F.sum(col("end") - col("start")).alias("n_windows"),
        )
    )


def _merge_shards(shards: DataFrame, width: int) -> DataFrame:
    """Combine within-shard duplicates with the cross-shard duplicates found by merging sorted runs."""
    stretches = shards.where(col("stretch").isNotNull())
    cross_shard_spans = (
        shards.where(col("key_range").isNotNull())
        .select("key_range", "shard", "run")
        .groupBy("key_range")
        .applyInArrow(
            lambda runs: _merge_range(runs, width),
            "shard long, stretch int, start int, end int",
        )
        .join(stretches.select("shard", "stretch", "key"), ["shard", "stretch"])
    )
    spans = stretches.select("key", inline("spans")).unionByName(
        cross_shard_spans.select("key", "start", "end")
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return (
        spans.groupBy("key")
        .agg(sorted_spans.alias("spans"))
        .mapInArrow(_merge_span_batches, f"key binary, spans {_SPANS_TYPE}")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, without UTF-8 validation."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    pieces = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(pieces, "")


def _anchor_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, a range ``[start, end)`` of consecutive windows that share an anchor."""
    for batch in bounded_batches(batches, "data", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        n_windows = len(data) - width + 1
        if n_windows < 1:
            continue
        blocks = [
            _scan_anchors(data, block_start, width)
            for block_start in range(0, n_windows, _SCAN_WINDOWS)
        ]
        starts, anchor_positions, anchors = map(np.concatenate, zip(*blocks))
        is_new_anchor = run_start_mask(anchor_positions)
        starts = starts[is_new_anchor]
        anchors = anchors[is_new_anchor]
        text_idx = (
            np.searchsorted(offsets, anchor_positions[is_new_anchor], "right") - 1
        )
        ends = (
            np.minimum(
                np.append(starts[1:], n_windows), offsets[text_idx + 1] - width + 1
            )
            - offsets[text_idx]
        )
        starts = np.maximum(starts - offsets[text_idx], 0)
        segments = {
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "anchor": anchors.view(np.int64),
        }
        yield pa.record_batch({"key": batch["key"].take(text_idx), **segments}).filter(
            pa.array(starts < ends)
        )


def _scan_anchors(
    data: np.ndarray, block_start: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offset, anchor position and anchor hash at each anchor change in a block."""
    hashes = mix64(
        read_uint64_windows(
            data[block_start : block_start + _SCAN_WINDOWS + width - 1]
        )[:-7].copy()
    )
    hashed_bytes = 8
    while 4 * hashed_bytes <= width:
        hashes = mix64(hashes[:-hashed_bytes] * GOLDEN_RATIO_64 + hashes[hashed_bytes:])
        hashed_bytes *= 2
    # Pack the position into the low bits so the sliding minimum breaks ties by leftmost position.
    window_min = (hashes >> 33 << 32).view(np.int64) | np.arange(len(hashes))
    n_covered = 1
    hashes_per_window = width - hashed_bytes + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        n_covered = n_covered + step
    change_offsets = np.flatnonzero(run_start_mask(window_min))
    anchor_positions = window_min[change_offsets] & 0xFFFFFFFF
    return (
        block_start + change_offsets,
        block_start + anchor_positions,
        hashes[anchor_positions],
    )


def _fields(struct_lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    row_idx = np.repeat(
        np.arange(len(struct_lists)), struct_lists.value_lengths().to_numpy()
    )
    return [row_idx, *(field.to_numpy() for field in struct_lists.flatten().flatten())]


def _coalesce_segments(
    batches: Iterator[pa.RecordBatch], width: int, max_windows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce adjacent segments into stretches, each with its bytes and partition key.

    The partition key ``home`` is the minimum anchor in the stretch's majority class (hot or not).
    This co-locates copies of a document even if they contain a very frequent passage.
    """
    for batch in bounded_batches(batches, "data", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        text_idx, starts, ends, anchors, anchor_counts = _fields(batch["segments"])
        is_stretch_start = run_start_mask(text_idx) | (starts != np.roll(ends, 1))
        is_stretch_start |= run_start_mask(
            (starts - starts[is_stretch_start][np.cumsum(is_stretch_start) - 1])
            // max_windows
        )
        first_segments = np.flatnonzero(is_stretch_start)
        stretch_ids = np.cumsum(is_stretch_start) - 1
        bounds = np.append(first_segments, len(is_stretch_start))

        is_hot = anchor_counts > _HOT_ANCHOR_THRESHOLD
        is_mostly_hot = 2 * np.bincount(stretch_ids, is_hot) > np.diff(bounds)
        partition_anchor_idx = np.lexsort(
            (anchors, is_hot != is_mostly_hot[stretch_ids], stretch_ids)
        )[first_segments]
        text_offsets = offsets[text_idx[first_segments]]
        byte_ranges = zip(
            text_offsets + starts[first_segments],
            text_offsets + ends[bounds[1:] - 1] + width - 1,
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[first_segments]),
                "data": pa.array(
                    [data[start:end].tobytes() for start, end in byte_ranges]
                ),
                "segments": pa.ListArray.from_arrays(
                    bounds, batch["segments"].flatten()
                ),
                "home": anchors[partition_anchor_idx],
                "copies": anchor_counts[partition_anchor_idx],
            }
        )


def _index_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard, emitting a row of duplicate spans per stretch and a sorted-run row per key range."""
    for shard_idx, shard in enumerate(bounded_batches(batches, "data", shard_bytes)):
        spans, run = _index_shard(shard, width)
        leading_bits = (
            np.ascontiguousarray(run["fingerprint"]).view(">u4")[::4].astype(np.int64)
        )
        key_ranges = (leading_bits * n_ranges >> 32).astype(np.int32)
        nonempty_ranges = key_ranges[run_start_mask(key_ranges)]
        range_runs = pa.array(
            [run[range_slice].tobytes() for range_slice in iter_run_slices(key_ranges)],
            pa.binary(),
        )
        stretches = pa.table(
            {
                "stretch": np.arange(len(shard), dtype=np.int32),
                "key": shard["key"],
                "spans": spans,
            }
        )
        rows = pa.concat_tables(
            [stretches, pa.table({"key_range": nonempty_ranges, "run": range_runs})],
            promote_options="default",
        )
        shard_id = TaskContext.get().partitionId() << 32 | shard_idx
        yield from rows.add_column(
            0, "shard", pa.repeat(shard_id, len(rows))
        ).to_batches()


def _index_shard(shard: pa.RecordBatch, width: int) -> tuple[pa.ListArray, np.ndarray]:
    """Return each stretch's within-shard duplicate spans and the shard's sorted run of fingerprints."""
    data, offsets = flatten_bytes(shard["data"])
    segment_stretch_ids, starts, ends, anchors, global_counts = _fields(
        shard["segments"]
    )
    stretch_ids = np.repeat(segment_stretch_ids, ends - starts)
    window_starts = concat_ranges(starts, ends - starts)
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)

    suffix_array = build_suffix_array(data, width)
    group_by_position = np.empty(len(data), np.int64)
    group_by_position[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array, width) < width
    )
    group_ids = group_by_position[positions]
    is_duplicate = np.bincount(group_ids)[group_ids] > 1

    _, anchor_idx, local_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    cross_shard_candidates = np.flatnonzero(
        np.repeat(local_counts[anchor_idx] < global_counts, ends - starts)
    )
    representative_by_group = np.full(len(data) + 1, -1)
    representative_by_group[group_ids[cross_shard_candidates]] = cross_shard_candidates
    representatives = representative_by_group[representative_by_group >= 0]
    fingerprints = _compute_fingerprints(data, positions[representatives], width)
    run = np.rec.fromarrays(
        [
            fingerprints,
            np.where(
                is_duplicate[representatives],
                _KNOWN_DUPLICATE,
                stretch_ids[representatives],
            ),
            window_starts[representatives],
        ],
        _RECORD_DTYPE,
    )
    spans = _merge_overlapping_spans(
        stretch_ids[is_duplicate],
        window_starts[is_duplicate],
        window_starts[is_duplicate] + width,
    )
    return (
        _build_span_lists(len(shard), *spans),
        np.asarray(run)[np.argsort(fingerprints)],
    )


def _compute_fingerprints(
    data: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    chunks = read_uint64_windows(data)
    hash1 = np.zeros(len(positions), np.uint64)
    hash2 = np.full(len(positions), GOLDEN_RATIO_64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        chunk = chunks[positions + offset]
        hash1 = mix64(hash1 + GOLDEN_RATIO_64 + chunk)
        hash2 = mix64(hash2 ^ chunk)
    return np.column_stack([hash1, hash2]).view("S16").ravel()


def _merge_range(runs: pa.Table, width: int) -> pa.Table:
    """Merge one key range's runs and return the duplicate spans not already found within a shard."""
    content, offsets = flatten_bytes(runs["run"])
    records = content.view(_RECORD_DTYPE)
    bounds = offsets // _RECORD_DTYPE.itemsize
    entries = np.empty(len(records), [("fingerprint", "S16"), ("record", "i8")])
    entries["fingerprint"], entries["record"] = records["fingerprint"], np.arange(
        len(records)
    )
    merged = merge_runs(np.split(entries, bounds[1:-1]), "fingerprint")
    is_group_start = run_start_mask(merged["fingerprint"])
    duplicate_idx = merged["record"][
        ~(is_group_start & np.append(is_group_start[1:], True))
    ]
    duplicate_idx = np.sort(
        duplicate_idx[records["stretch"][duplicate_idx] != _KNOWN_DUPLICATE]
    )
    shard_ids = runs["shard"].take(np.searchsorted(bounds, duplicate_idx, "right") - 1)
    starts = records["start"][duplicate_idx]
    return pa.table(
        {
            "shard": shard_ids,
            "stretch": records["stretch"][duplicate_idx],
            "start": starts,
            "end": starts + width,
        }
    )


def _merge_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = _build_span_lists(
            len(batch), *_merge_overlapping_spans(*_fields(batch["spans"]))
        )
        yield pa.record_batch({"key": batch["key"], "spans": spans})


def _merge_overlapping_spans(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. Input must be sorted by row and start."""
    running_max_end = np.maximum.accumulate(row_idx << 32 | ends)
    group_starts = np.flatnonzero(
        (row_idx << 32 | starts) > np.append(-1, running_max_end[:-1])
    )
    return (
        row_idx[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def _build_span_lists(
    n_rows: int, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)), spans
    )
