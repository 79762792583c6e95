"""Near-duplicate detection using HyperMinHash LSH, with matches verified on full shingle sets.

1. Deduplicate documents with identical shingle sets into a single *node*.
2. Assign nodes that match on a band of registers to the same LSH *bucket*.
3. Compare every bucket member with the bucket's most central node, its *hub*. This takes linear
   time and connects a large group of near-duplicates through their common base text.
4. Prune *crowded* buckets, which have many members outside their largest component (such as templated
   pages). Count their shingles, also in linear time, and drop members with too many unshared shingles.
5. In buckets that still span multiple components, compare the members outside the largest component
   with all members of other components.

A candidate is skipped only if it is already connected or provably has no match in the bucket.
Comparisons run in *tiles*, each a left and a right block of bounded size. A tile is prefiltered on
sketches, fetches text only for the remaining candidates, and returns only edges that merge two components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from bronzemill.llm import hyperminhash
from bronzemill.llm.arrays import (
    bounded_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_run_slices,
    unpack_arrays,
)
from bronzemill.llm.components import connected_components
from bronzemill.llm.expressions import row_key
from bronzemill.llm.frames import (
    checkpoint_to_storage,
    aggregate_by_key,
    unique_column_name,
    enrich_by_key,
)
from bronzemill.scratch import scratch_folder
from bronzemill.session import get_shuffle_partitions
from bronzemill.shipping import ship_package

_BATCH_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 4096
_STANDARD_ERRORS = 5
_MAX_BLOCK_NODES = 400
# A hub's tile collects members from all of its buckets, so each bucket contributes a smaller block.
_HUB_BLOCKS_PER_BLOCK = 32
# Up to this many blocks, comparing a bucket's sketches costs less than counting its shingles.
_SMALL_BUCKET_MAX_BLOCKS = 4
_TILE_MEMBER_COLUMNS = ("tile", "bucket", "node", "component", "on_left", "on_right")


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. Adds ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` in the connected component) and ``kept`` (whether the document has that
    id). Every match is verified on the full sets of 64-bit shingle hashes. ``miss_rate`` is the probability
    that a pair exactly at the threshold shares no band; ``block_shingles`` bounds memory per task.

    Text shorter than a shingle counts as one shingle. Text that is null or has no words has no shingles
    and matches nothing. Rows are grouped by text regardless of id, so duplicate rows get identical
    results. ``component_id`` is null only if every id in the component is null. Empty input returns no
    rows, and the added columns overwrite existing columns of the same name.
    """
    groups = _find_duplicate_groups(
        docs, _MinHashMatcher.of(shingle_words, threshold, miss_rate), block_shingles
    )

    def build_output_columns(group: Column) -> dict[str, Column]:
        is_kept = col("doc_id").eqNullSafe(group["component_id"])
        return {
            "n_shingles": group["n_shingles"],
            "component_id": group["component_id"],
            "kept": is_kept,
        }

    return enrich_by_key(docs, row_key(), groups, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return exactly one row per group found by ``mark_near_duplicates``, with its columns unchanged.

    Keeps the row with the smallest id. If rows are duplicated or share that id, only one is kept.
    """
    groups = _find_duplicate_groups(
        docs, _MinHashMatcher.of(shingle_words, threshold, miss_rate), block_shingles
    )
    key_col = unique_column_name(docs, "_key")
    canonical_keys = groups.where("is_leader").select(col("key").alias(key_col))
    return (
        docs.withColumn(key_col, row_key())
        .join(canonical_keys, key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _find_duplicate_groups(
    docs: DataFrame, matcher: _MinHashMatcher, block_shingles: int
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``is_leader`` for each distinct row ``key``."""
    spark = docs.sparkSession
    ship_package(spark)
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            return checkpoint_to_storage(
                rows, stack.enter_context(scratch_folder(spark, "sketches"))
            )

        texts = docs.select(row_key().alias("key"), "doc_id", "text")
        schema = (
            texts.drop("text").schema.toDDL()
            + ", n_shingles long, digest binary, registers binary"
        )
        sketches = checkpoint(texts.mapInArrow(matcher.sketch, schema))
        nodes = checkpoint(_deduplicate_shingle_sets(sketches, matcher))
        members = checkpoint(
            _assign_hubs(checkpoint(_find_shared_buckets(nodes, block_shingles)))
        )
        candidates = checkpoint(
            nodes.join(
                members.select(explode(array("hub", "node")).alias("node")).distinct(),
                "node",
            )
            .select("node", "n_shingles", "registers", "leader.key")
            .join(texts.drop("doc_id"), "key")
            .dropDuplicates(["key"])
        )

        components = connected_components(
            _links_in(_build_hub_tiles(members), candidates, matcher)
        )
        labeled_members = _with_component(
            members.select("bucket", "node", "load"), components
        )
        unresolved_buckets = checkpoint(_find_multi_component_buckets(labeled_members))
        crowded_buckets = unresolved_buckets.where(
            col("outer_blocks") > _SMALL_BUCKET_MAX_BLOCKS
        ).select("bucket")
        if not crowded_buckets.isEmpty():
            crowded_members, other_members = (
                labeled_members.join(crowded_buckets, "bucket", how)
                for how in ("left_semi", "left_anti")
            )
            labeled_members = checkpoint(
                other_members.unionByName(
                    _filter_link_candidates(
                        checkpoint(crowded_members), candidates, matcher, checkpoint
                    )
                )
            )
            unresolved_buckets = _find_multi_component_buckets(labeled_members)
        tile_members = checkpoint(
            _build_remaining_tiles(labeled_members, unresolved_buckets)
        )
        if not tile_members.isEmpty():
            components = connected_components(
                components.union(_links_in(tile_members, candidates, matcher))
            )
        return checkpoint_to_storage(
            _assign_component_ids(sketches, _with_component(nodes, components))
        )


def _deduplicate_shingle_sets(
    sketches: DataFrame, matcher: _MinHashMatcher
) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its id, bands and canonical row (``leader``)."""

    @arrow_udf("array<long>")
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        keys = hyperminhash.band_keys(_unpack_registers(registers), matcher.band_width)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    precedence = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    shingle_sets = (
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min(precedence).alias("leader"), first("registers").alias("registers"))
    )
    return shingle_sets.withColumns(
        {"node": monotonically_increasing_id(), "bands": compute_band_keys("registers")}
    )


def _find_shared_buckets(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Return the members of buckets with multiple nodes. ``load`` is the fraction of a block a member uses."""
    block_fraction = greatest(
        col("n_shingles") / block_shingles, lit(1 / _MAX_BLOCK_NODES)
    )
    load = least(block_fraction, lit(1)).cast("float").alias("load")
    members = nodes.select("node", load, explode("bands").alias("bucket"))
    buckets = aggregate_by_key(
        members, "bucket", count("*").alias("size"), _total_load().alias("bucket_load")
    )
    return members.join(buckets.where(col("size") > 1).drop("size"), "bucket")


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Add each bucket's ``hub``, the node with the highest total bucket load, and drop the hub's own row."""
    with_centrality = members.withColumn(
        "centrality", F.sum("bucket_load").over(Window.partitionBy("node"))
    )
    hubs = aggregate_by_key(
        with_centrality,
        "bucket",
        F.max(struct("centrality", "node"))["node"].alias("hub"),
    )
    return members.join(hubs, "bucket").where(col("node") != col("hub"))


def _total_load() -> Column:
    """Sum ``load`` as a decimal so that block counts are deterministic across task retries."""
    return F.sum(col("load").cast("decimal(5,4)"))


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with a hub on the left and a block of nodes from its buckets on the right."""
    pairs = members.groupBy("hub", "node").agg(F.max("bucket_load").alias("load"))
    block = pmod(
        xxhash64("node"), ceil(col("load") * _HUB_BLOCKS_PER_BLOCK).cast("long")
    )
    tile_members = pairs.select(
        array("hub", block).alias("tile"), explode(array("hub", "node")).alias("node")
    )
    is_hub = col("node") == col("tile")[0]
    return tile_members.distinct().withColumns(
        {
            "bucket": lit(None).cast("long"),
            "component": col("node"),
            "on_left": is_hub,
            "on_right": ~is_hub,
        }
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their largest (``main``) component and block counts inside and outside it."""
    component_loads = members.groupBy("bucket", "component").agg(
        _total_load().alias("load")
    )
    return aggregate_by_key(
        component_loads,
        "bucket",
        F.max(struct("load", "component"))["component"].alias("main"),
        ceil(F.max("load")).cast("long").alias("inner_blocks"),
        ceil(F.sum("load") - F.max("load")).cast("long").alias("outer_blocks"),
        (F.sum("load") <= 1).alias("fits_one_block"),
    ).where(col("outer_blocks") > 0)


def _filter_link_candidates(
    members: DataFrame,
    candidates: DataFrame,
    matcher: _MinHashMatcher,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep members whose Jaccard upper bound allows a match with another component in their bucket.

    A shingle is *common* if it occurs in multiple components of ``members``, and *private* otherwise.
    A pair's intersection is at most one node's common shingle count. Its union is at least that node's
    total count plus the other node's private count, which is bounded below by the bucket's minimum.
    """
    texts = candidates.select("node", "n_shingles", "text").join(
        members.select("node", "component").distinct(), "node"
    )
    # Repartition explicitly: each text explodes into many rows, so Spark must not size tasks by their input.
    shingle_sets = texts.repartition(
        get_shuffle_partitions(members.sparkSession), "node"
    ).mapInArrow(
        matcher.shingle, texts.drop("text").schema.toDDL() + ", shingles array<long>"
    )
    shingles = shingle_sets.select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = checkpoint(
        shingles.groupBy("shingle").agg(is_common).where("is_common").select("shingle")
    )
    by_node = shingles.join(common_shingles, "shingle", "left_semi").groupBy(
        "node", "n_shingles"
    )
    with_counts = members.join(
        checkpoint(by_node.agg(count("*").alias("n_common"))), "node"
    )

    min_private = aggregate_by_key(
        with_counts,
        "bucket",
        F.min(col("n_shingles") - col("n_common")).alias("fewest_private"),
    )
    can_match = matcher.reaches(
        col("n_common"), col("n_shingles") + col("fewest_private")
    )
    return (
        with_counts.join(min_private, "bucket").where(can_match).select(members.columns)
    )


def _build_remaining_tiles(
    members: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Build tiles covering every pair in a bucket with at least one node outside the main component.

    Blocks outside the main component are numbered first and paired with every block. Blocks inside it
    are paired only with those outside.
    """
    n_outer = col("outer_blocks")
    n_inner = when(col("fits_one_block"), 0).otherwise(col("inner_blocks"))
    is_inner = (col("component") == col("main")) & (n_inner > 0)
    own_block = when(is_inner, n_outer + pmod(xxhash64("node"), n_inner)).otherwise(
        pmod(xxhash64("node"), n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tile_members = members.join(unresolved_buckets, "bucket").select(
        "*", own_block.alias("own"), explode(paired_blocks).alias("other")
    )
    return tile_members.withColumns(
        {
            "tile": array("bucket", least("own", "other"), greatest("own", "other")),
            "on_left": col("own") <= col("other"),
            "on_right": col("own") >= col("other"),
        }
    ).select(*_TILE_MEMBER_COLUMNS)


def _links_in(
    seats: DataFrame, candidates: DataFrame, matcher: _MinHashMatcher
) -> DataFrame:
    """Return verified edges between components that share a tile. ``seats`` has one row per tile member."""
    seats = seats.select(*_TILE_MEMBER_COLUMNS)
    with_sketches = seats.join(candidates.drop("key", "text"), "node")
    prefiltered = with_sketches.groupBy("tile").applyInArrow(
        lambda tile: matcher.screen(tile), seats.schema
    )
    with_texts = prefiltered.join(candidates.drop("key"), "node")
    return with_texts.groupBy("tile").applyInArrow(
        lambda tile: matcher.confirm(tile), "one long, other long"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _assign_component_ids(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    canonical_rows = aggregate_by_key(
        nodes, "component", F.min("leader").alias("leader")
    )
    canonical_by_digest = nodes.select("digest", "component").join(
        canonical_rows, "component"
    )
    is_unmatched = col("leader").isNull()
    return (
        sketches.join(canonical_by_digest, "digest", "left")
        .select(
            "key",
            "n_shingles",
            when(is_unmatched, col("doc_id"))
            .otherwise(col("leader.doc_id"))
            .alias("component_id"),
            (is_unmatched | (col("key") == col("leader.key"))).alias("is_leader"),
        )
        .distinct()
    )


def _unpack_registers(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_arrays(blobs, np.uint16).reshape(-1, hyperminhash.N_BUCKETS)


@dataclass(frozen=True)
class _MinHashMatcher:
    """Executor-side logic for sketching text and for prefiltering and verifying the pairs in a tile."""

    shingle_words: int
    threshold: Fraction
    band_width: int

    @classmethod
    def of(
        cls, shingle_words: int, threshold: float, miss_rate: float
    ) -> _MinHashMatcher:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        width = hyperminhash.band_width(threshold, miss_rate)
        return cls(shingle_words, Fraction(threshold).limit_denominator(), width)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            hashes, offsets = hyperminhash.shingle_sets(
                batch["text"], self.shingle_words
            )
            digests = [
                hashlib.sha256(doc_hashes).digest()[:16]
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ]
            registers = [
                row.tobytes() for row in hyperminhash.build_sketches(hashes, offsets)
            ]
            sketch_columns = {
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "registers": registers,
            }
            yield pa.record_batch(
                {"key": batch["key"], "doc_id": batch["doc_id"], **sketch_columns}
            )

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            hashes, offsets = hyperminhash.shingle_sets(
                batch["text"], self.shingle_words
            )
            shingle_sets = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile members that appear in at least one candidate pair."""
        return tile.select(_TILE_MEMBER_COLUMNS).take(
            np.union1d(*self._promising_pairs(tile))
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify the tile's candidate pairs and return a spanning forest of the edges between components."""
        left_indices, right_indices = self._promising_pairs(tile)
        hashes, offsets = hyperminhash.shingle_sets(tile["text"], self.shingle_words)
        sizes = np.diff(offsets)
        components = tile["component"].to_numpy().copy()
        edges = []
        for run in iter_run_slices(left_indices):
            left = left_indices[run.start]
            candidates = right_indices[run]
            candidates = candidates[components[candidates] != components[left]]
            left_hashes = hashes[offsets[left] : offsets[left + 1]]
            right_hashes = hashes[concat_ranges(offsets[candidates], sizes[candidates])]
            is_shared = (
                left_hashes.take(
                    np.searchsorted(left_hashes, right_hashes), mode="clip"
                )
                == right_hashes
            )
            n_shared = np.diff(
                lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
            )
            matches = candidates[
                self.reaches(n_shared, sizes[left] + sizes[candidates] - n_shared)
            ]
            for component in set(components[matches].tolist()):
                edges.append((components[left], component))
                components[components == component] = components[left]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    def reaches(
        self, part: np.ndarray | Column, total: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether ``part / total`` meets the threshold, using exact integer arithmetic."""
        return part * self.threshold.denominator >= total * self.threshold.numerator

    def _promising_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of unconnected pairs that pass the size and estimated Jaccard filters."""
        sizes = tile["n_shingles"].to_numpy()
        components = tile["component"].to_numpy()
        on_left = tile["on_left"].to_numpy()
        registers = _unpack_registers(tile["registers"])
        a = np.flatnonzero(on_left)[:, None]
        b = np.flatnonzero(tile["on_right"].to_numpy())
        passes_size_filter = self.reaches(
            np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        )
        rows, columns = np.nonzero(
            passes_size_filter
            & (components[a] != components[b])
            & (~on_left[b] | (a < b))
        )
        left_indices = a[rows, 0]
        right_indices = b[columns]

        threshold = float(self.threshold)
        bucket = tile["bucket"][0].as_py()
        bands = None
        is_candidate = np.zeros(len(left_indices), bool)
        for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
            a = left_indices[start : start + _PAIR_BATCH_SIZE]
            b = right_indices[start : start + _PAIR_BATCH_SIZE]
            estimate, n_used = hyperminhash.estimate_jaccard(
                registers[a], registers[b], sizes[a], sizes[b]
            )
            error_margin = (
                _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_used)
                + 1 / n_used
            )
            selected = np.flatnonzero(estimate >= threshold - error_margin)
            if bucket is not None and len(selected):
                # A pair that shares multiple buckets is verified only in the first one.
                bands = (
                    hyperminhash.band_keys(registers, self.band_width)
                    if bands is None
                    else bands
                )
                first_shared_band = (bands[a[selected]] == bands[b[selected]]).argmax(
                    axis=1
                )
                selected = selected[bands[a[selected], first_shared_band] == bucket]
            is_candidate[start + selected] = True
        return left_indices[is_candidate], right_indices[is_candidate]
