"""Mix sources according to target weights, sampling fixed-size blocks of words.

1. Concatenate each source's documents in a seeded random order and split that stream into blocks.
2. Sample a source for every slot of an output shard, giving each shard multinomial source counts.
   Each source is capped at its quota, and the final shard makes up any sampling shortfall.
3. Number each source's draws across shards and map them through a pseudorandom permutation of its
   blocks. Each epoch uses a new permutation, so no block repeats until all others have been used.
4. Join slots to blocks by index.

Planning uses only arithmetic on counts, with built-in functions. Text is shuffled only when requested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from bronzemill.llm.expressions import (
    SPACE,
    WORD,
    let,
    extract_matches,
    row_key,
    integer_divide,
    text_or_empty,
)
from bronzemill.llm.frames import checkpoint_to_storage, unique_column_name
from bronzemill.session import get_shuffle_partitions

_SHUFFLE_PASSES = 48
_LOOKUP_CELLS = 4096
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing the sources in ``docs``.

    ``targets`` holds the ``source_size`` and ``target`` of each ``source``. ``spans`` maps document
    ranges to each ``shard`` and ``slot``: ``n_words`` words, starting at ``first_word`` in the
    document and at ``position`` in the slot.
    """

    docs: DataFrame
    targets: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and sampled word count (``taken``)."""
        sampled_counts = self.spans.groupBy("key", "start").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.placed.join(sampled_counts, ["key", "start"], "left").join(
            self.targets, "stream"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the ``words``, ``source`` and ``doc_ids`` for each ``shard`` and ``slot``."""
        span_list = collect_list(
            struct("shard", "slot", "position", "first_word", "n_words")
        ).alias("spans")
        texts = self.docs.select(
            row_key("source").alias("key"), "doc_id", "source", "text"
        )
        # Duplicate rows have distinct start offsets, so each collected list is bounded by one document.
        joined = texts.dropDuplicates(["key"]).join(
            self.spans.groupBy("key", "start").agg(span_list), "key"
        )

        def attach_span_words(words: Column) -> Column:
            return transform(
                "spans", lambda span: span.withField("words", _slice_words(words, span))
            )

        segments = joined.select(
            "doc_id",
            "source",
            inline(let(extract_matches(col("text"), WORD), attach_span_words)),
        )
        sorted_segments = sort_array(
            collect_list(struct("position", "doc_id", "words"))
        )
        return segments.groupBy("shard", "slot", "source").agg(
            sorted_segments["doc_id"].alias("doc_ids"),
            flatten(sorted_segments["words"]).alias("words"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per sampled document per epoch.

        Fully sampled documents are unchanged. Otherwise, ``text`` contains only the sampled words.
        """
        key_col = unique_column_name(self.docs, "_key")
        spans_col = unique_column_name(self.docs, "_share")
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        epoch_spans = self.spans.groupBy(
            col("key").alias(key_col), "start", "size", "epoch"
        ).agg(when(F.sum("n_words") < col("size"), spans).alias(spans_col))

        def build_excerpt(words: Column) -> Column:
            return array_join(
                flatten(transform(spans_col, lambda span: _slice_words(words, span))),
                "",
            )

        spaced_words = extract_matches(col("text"), f"{WORD}{SPACE}*")
        text = when(col(spans_col).isNull(), col("text")).otherwise(
            let(spaced_words, build_excerpt)
        )
        unique_docs = self.docs.withColumn(key_col, row_key("source")).dropDuplicates(
            [key_col]
        )
        return (
            unique_docs.join(epoch_spans.select(key_col, spans_col), key_col)
            .withColumn("text", text)
            .drop(key_col, spans_col)
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_repeats: float = 2.0,
    block_words: int = 1024,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``volume`` times the corpus word count, allocated across ``source`` values.

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``F.sqrt("source_size")``.
    It is evaluated on one row per source, in a single task. Each target is capped at ``max_repeats``
    times the source size, and the excess is redistributed by weight. Targets are met to the nearest
    word, so the last block of an epoch or quota may be partial. The plan is deterministic for the
    given rows and seed.

    A null source is treated as a separate source. Sources with a null or non-positive weight are not
    sampled. Null or empty text has size 0, and long text spans multiple blocks. Duplicate rows are
    counted separately, and ids may be null or non-unique. Empty input produces an empty mixture.
    Other columns are never read.
    """
    if min(block_words, blocks_per_shard) < 1 or min(volume, max_repeats) < 0:
        raise ValueError(
            "block and shard sizes must be positive, and volume and max_repeats not negative"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    id_columns = [
        row_key("source").alias("key"),
        "doc_id",
        "source",
        xxhash64("source").alias("stream"),
    ]
    doc_sizes = checkpoint_to_storage(
        docs.select(*id_columns, word_count.alias("size"))
    )
    targets = checkpoint_to_storage(
        _compute_source_targets(doc_sizes, weight, volume, max_repeats)
    )
    doc_offsets = checkpoint_to_storage(
        _assign_stream_offsets(doc_sizes.drop("source"), seed)
    )
    slots = _assign_blocks(
        _draw_sources(targets, block_words, blocks_per_shard, seed), block_words, seed
    )
    return Mixture(
        docs, targets, doc_offsets, _fill_slots(slots, doc_offsets, block_words)
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Pseudorandomly permute an index in ``[0, size)`` using the swap-or-not shuffle (Hoang et al., 2012)."""

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - value, size)
        return when(
            xxhash64(key, step, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_PASSES)), index, swap_or_not)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, span["first_word"] + 1, span["n_words"])


def _exclusive_running_sum(name: str, order: list[str], *partition_cols: str) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(name).over(preceding_rows))


def _n_slices(df: DataFrame) -> int:
    return _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def _with_offset(
    sliced: DataFrame, offset_col: str, value_col: str, order: list[str]
) -> DataFrame:
    """Add ``offset_col``, the exclusive running sum of ``value_col`` per stream, by ``slice`` and ``order``.

    The window is partitioned by slice, so a skewed source is distributed across all tasks.
    """
    slice_totals = sliced.groupBy("stream", "slice").agg(
        F.sum(value_col).alias(value_col)
    )
    slice_offsets = slice_totals.select(
        "stream",
        "slice",
        _exclusive_running_sum(value_col, ["slice"], "stream").alias("base"),
    )
    row_offset = col("base") + _exclusive_running_sum(
        value_col, order, "stream", "slice"
    )
    return (
        sliced.join(slice_offsets, ["stream", "slice"])
        .withColumn(offset_col, row_offset)
        .drop("slice", "base")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, volume: float, max_repeats: float
) -> DataFrame:
    """Allocate the word budget by weight, subject to each source's cap (water-filling).

    Sources saturate in order of cap divided by weight. For each source, assuming all earlier ones are
    saturated gives a candidate level, in words per unit of weight, for the rest. The maximum candidate
    is the correct level.
    """
    sources = doc_sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    cap = when(col("weight") > 0, col("source_size") * float(max_repeats)).otherwise(
        0.0
    )
    with_caps = weighted.withColumns(
        {"ceiling": cap, "full_at": try_divide(cap, col("weight"))}
    )

    global_window = Window.partitionBy()
    order = ["full_at", "stream"]
    remaining_words = volume * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("ceiling", order)
    remaining_weight = F.sum("weight").over(Window.orderBy(*map(desc, order)))
    levels = with_caps.withColumn(
        "level", zeroifnull(try_divide(remaining_words, remaining_weight))
    )
    target = least("ceiling", col("weight") * F.max("level").over(global_window))
    return levels.select("stream", "source", "source_size", target.alias("target"))


def _assign_stream_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset in its source's randomly ordered stream."""
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "key"), 2)
    sliced = doc_sizes.withColumns(
        {
            "lot": sort_key,
            "slice": integer_divide(sort_key, 2**62 // _n_slices(doc_sizes)),
        }
    )
    return _with_offset(sliced, "start", "size", ["lot", "key"]).select(
        "key", "doc_id", "stream", "size", "start"
    )


def _draw_sources(
    targets: DataFrame, block_words: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample sources and return the ``first_draw`` and ``last_draw`` indices for each shard and source."""
    size, quota = col("source_size"), col("quota")
    n_draws = integer_divide(quota, size) * ceil(size / block_words) + ceil(
        quota % size / block_words
    )
    quotas = targets.select(
        "stream", "source_size", F.round("target").cast("long").alias("quota")
    )
    quotas = quotas.where(quota > 0).withColumn("n_draws", n_draws)
    n_slots = quotas.agg(F.sum("n_draws")).first()[0] or 1

    # Each source covers a range of n_draws sample values. Binning turns the range lookup into an equi-join.
    bin_size = n_slots // _LOOKUP_CELLS + 1
    low = col("first_ticket")
    high = col("first_ticket") + col("n_draws") - 1
    bins = sequence(integer_divide(low, bin_size), integer_divide(high, bin_size))
    source_ranges = quotas.withColumn(
        "first_ticket", _exclusive_running_sum("n_draws", ["stream"])
    ).withColumn("cell", explode(bins))
    sample = pmod(xxhash64(lit(seed), "id"), lit(n_slots))
    slots = targets.sparkSession.range(n_slots).withColumn(
        "cell", integer_divide(sample, bin_size)
    )
    shard = integer_divide(col("id"), blocks_per_shard).alias("shard")
    counts = (
        slots.join(source_ranges, "cell")
        .where(sample.between(low, high))
        .groupBy(shard, "stream")
        .count()
    )

    last_shard = n_slots // blocks_per_shard
    top_up_counts = quotas.select(lit(last_shard), "stream", "n_draws")
    by_shard = (
        counts.union(top_up_counts)
        .groupBy("shard", "stream")
        .agg(F.sum("count").alias("count"))
    )
    sliced = by_shard.withColumn(
        "slice", integer_divide(col("shard"), last_shard // _n_slices(targets) + 1)
    )
    draw_offsets = _with_offset(sliced, "first_draw", "count", ["shard"]).join(
        quotas, "stream"
    )
    last_draw = least(col("first_draw") + col("count"), "n_draws") - 1
    return draw_offsets.withColumn("last_draw", last_draw).where(
        col("first_draw") <= col("last_draw")
    )


def _assign_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per slot, with its ``block`` index and the number of words to take (``length``)."""
    size, draw = col("source_size"), col("draw")
    blocks_per_epoch = ceil(size / block_words)
    n_full_blocks = integer_divide(size, block_words)
    # Repartition explicitly: explode multiplies the row count, so Spark must not size tasks by their input.
    by_shard = draws.repartition(get_shuffle_partitions(draws.sparkSession), "shard")
    exploded = by_shard.withColumn("draw", explode(sequence("first_draw", "last_draw")))
    with_epochs = exploded.withColumns(
        {
            "epoch": integer_divide(draw, blocks_per_epoch),
            "index": draw % blocks_per_epoch,
            "n_full": n_full_blocks,
        }
    )

    index = col("index")
    epoch_key = xxhash64(lit(seed), "stream", "epoch")
    permuted_index = let(
        epoch_key, lambda key: permute_index(index, col("n_full"), key)
    )
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "stream", draw), "stream", draw
    )
    return with_epochs.select(
        "shard",
        (row_number().over(slot_window) - 1).alias("slot"),
        "stream",
        "epoch",
        # The stream's trailing partial block stays last in every epoch.
        when(index < col("n_full"), permuted_index).otherwise(index).alias("block"),
        least(
            lit(block_words), col("quota") - col("epoch") * size - index * block_words
        ).alias("length"),
    )


def _fill_slots(
    slots: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    start = col("start")
    end = col("start") + col("size")
    block_start = col("block") * block_words
    overlapping_blocks = sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    segments = doc_offsets.where(col("size") > 0).withColumn(
        "block", explode(overlapping_blocks)
    )
    low = greatest(start, block_start)
    high = least(end, block_start + col("length"))
    span_columns = {
        "position": low - block_start,
        "first_word": low - start,
        "n_words": high - low,
    }
    # Force a sort-merge join. Both sides scale with the corpus, but Spark underestimates explode and might broadcast one.
    spans = slots.hint("merge").join(segments, ["stream", "block"]).where(low < high)
    return spans.withColumns(
        {name: value.cast("int") for name, value in span_columns.items()}
    ).drop("length")
