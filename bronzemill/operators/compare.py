"""Compare two copies of a table at row or partition level.

Comparisons are null-safe and sensitive to nested values and array order. Row-level comparisons
other than ``row_changes`` require unique keys on both sides. Full tables are compared by
fingerprint to keep strings and arrays out of the shuffle; the probability that a hash collision
hides a changed value is 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from bronzemill.functions.columns import (
    all_not_null,
    column,
    quote_identifiers,
    union_all,
)
from bronzemill.functions.fingerprints import column_fingerprint, row_fingerprint
from bronzemill.operators.keys import compute_key_stats
from bronzemill.operators.schema import to_storage_type
from bronzemill.operators.upsert import semi_join
from bronzemill.operators.watermark import Watermark, watermark_predicate

_MOVEMENT_TYPES = ("inserted", "updated", "moved_in", "moved_out")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with its ``change_kind`` and, for updates, ``changed_columns``."""
    joined_df = _join_digests(old, new, keys, _column_digests(old), "full")
    return _describe_changes(joined_df.where(_digests_differ()), keys, old.columns)


def row_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two tables like ``snapshot_diff``, allowing null and duplicate keys.

    Identical rows are excluded by multiset difference. Each key's remaining rows are paired one to one
    as updates, and unpaired rows are deletes or inserts. Rows with a null key column are never paired.
    """
    sides = ((old, -1), (new.to(to_storage_type(old.schema)), 1))
    signed_df = union_all(
        df.select(
            *quote_identifiers(keys),
            _column_digests(old).alias("_digest"),
            lit(sign).alias("_sign"),
        )
        for df, sign in sides
    )
    net_count = col("_surplus")
    digest = col("_digest")
    diff_df = (
        signed_df.groupBy(*quote_identifiers(keys), digest)
        .agg(F.sum("_sign").alias("_surplus"))
        .where(net_count != 0)
    )
    exploded_df = diff_df.withColumn(
        "_copy", explode(sequence(lit(1), F.abs(net_count)))
    )

    side_digests = {
        "_old": when(net_count < 0, digest),
        "_new": when(net_count > 0, digest),
    }
    row_number = F.row_number().over(
        Window.partitionBy(*quote_identifiers(keys), net_count > 0).orderBy(digest)
    )
    ranked_df = (
        exploded_df.where(all_not_null(keys))
        .repartition(*quote_identifiers(keys))
        .withColumn("_place", row_number)
    )
    paired_df = ranked_df.groupBy(*quote_identifiers(keys), "_place").agg(
        *(F.max(expr).alias(name) for name, expr in side_digests.items())
    )
    null_key_df = exploded_df.where(~all_not_null(keys)).withColumns(side_digests)
    return _describe_changes(
        paired_df.unionByName(null_key_df, allowMissingColumns=True), keys, old.columns
    )


def reconcile(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    shown: str,
    *,
    merged: Column | None = None,
) -> DataFrame:
    """Return one row per key that differs between target and source, with each side's ``shown`` column.

    If ``merged`` is given, source rows matching that predicate are treated as already upserted.
    They would match the target afterwards, so they are excluded without running the upsert.
    """
    digest = struct(column(shown).alias("shown"), *row_fingerprint(target.schema))
    is_merged = lit(False) if merged is None else merged
    return (
        _join_digests(
            target, source, keys, digest, "full", is_merged.alias("_is_merged")
        )
        .where(_digests_differ() & ~col("_is_merged").eqNullSafe(True))
        .select(
            *quote_identifiers(keys),
            _label_by_presence("missing_in_target", "deleted_at_source", "stale").alias(
                "issue"
            ),
            col("_old.shown").alias(f"target_{shown}"),
            col("_new.shown").alias(f"source_{shown}"),
        )
    )


def lookback_coverage(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    watermark: Watermark,
    hours: Sequence[int],
) -> DataFrame:
    """Report the read cost and change coverage of each lookback window for the next incremental load.

    Returns one row per ``lookback_hours`` with counts of source rows read and of new or changed
    rows captured and missed. All windows are evaluated in a single comparison.
    """
    read_predicates = [
        watermark_predicate(source, watermark, lookback=timedelta(hours=n)).eqNullSafe(
            True
        )
        for n in hours
    ]
    digest = struct(*row_fingerprint(target.schema))
    joined_df = _join_digests(
        target, source, keys, digest, "right", array(*read_predicates).alias("_reads")
    )

    def build_coverage_stats(index: int) -> Column:
        is_read = col("_reads")[index]
        return struct(
            lit(hours[index]).alias("lookback_hours"),
            count_if(is_read).alias("n_read"),
            count_if(is_read & _digests_differ()).alias("n_caught"),
            count_if(~is_read & _digests_differ()).alias("n_missed"),
        )

    coverage_stats = array(*map(build_coverage_stats, range(len(hours))))
    return joined_df.agg(coverage_stats.alias("lines")).select(inline("lines"))


def merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str], shown: str
) -> DataFrame:
    """Preview the merge action for each source row, with the old and new values of the ``shown`` column.

    The target is first pruned by the source's keys, so only candidate matches are hashed.
    """
    target = compute_key_stats(source, keys).candidates(target)
    digest = struct(column(shown).alias("shown"), *row_fingerprint(target.schema))
    action = (
        when(col("_old").isNull(), "insert")
        .when(_digests_differ(), "update")
        .otherwise("unchanged")
    )
    return _join_digests(target, source, keys, digest, "right").select(
        *quote_identifiers(keys),
        action.alias("merge_action"),
        col("_old.shown").alias(f"old_{shown}"),
        col("_new.shown").alias(f"new_{shown}"),
    )


def partition_movements(
    before: DataFrame,
    source: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    partition_columns: Sequence[str],
) -> DataFrame:
    """Count each partition's rows before and after a merge, along with its inserts, updates and moves."""
    partition = struct(*quote_identifiers(partition_columns))
    origin = col("origin")
    destination = col("destination")
    moves_df = source.select(
        *quote_identifiers(keys), partition.alias("destination")
    ).join(
        semi_join(before, source, keys).select(
            *quote_identifiers(keys), partition.alias("origin")
        ),
        list(keys),
        "left",
    )

    def build_movement(partition_value: Column, kind: Column) -> Column:
        return struct(partition_value.alias("partition"), kind.alias("kind"))

    destination_kind = when(origin.isNull(), "inserted").when(
        origin == destination, "updated"
    )
    movements = array(
        build_movement(destination, destination_kind.otherwise("moved_in")),
        build_movement(origin, when(origin != destination, "moved_out")),
    )
    audit_df = union_all(
        [
            before.select(partition.alias("partition"), lit("before").alias("kind")),
            moves_df.select(inline(movements)).dropna(subset="kind"),
            after.select(partition.alias("partition"), lit("after").alias("kind")),
        ]
    )
    kind = col("kind")
    group_columns = [col("partition")[name].alias(name) for name in partition_columns]
    return audit_df.groupBy(*group_columns).agg(
        *[
            count_if(kind == name).alias(f"n_{name}")
            for name in ("before", *_MOVEMENT_TYPES, "after")
        ],
        bool_or(kind.isin(*_MOVEMENT_TYPES)).alias("touched"),
    )


def control_totals(
    target: DataFrame,
    source: DataFrame,
    group_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return each side's row count and sums per group, and whether all columns are ``in_sync``.

    The sum of 128-bit row fingerprints is an order-independent checksum that accounts for
    duplicates, so each side is scanned once and only partial aggregates are shuffled.
    """
    selected_columns = quote_identifiers(dict.fromkeys([*group_by, *summed]))
    hash_parts = dict(zip(("_low", "_high"), row_fingerprint(target.schema)))
    signed_df = union_all(
        df.select(
            *selected_columns,
            lit(sign).alias("_sign"),
            *[h.alias(name) for name, h in hash_parts.items()],
        )
        for df, sign in ((target, 1), (source.to(to_storage_type(target.schema)), -1))
    )
    sign = col("_sign")
    low_diff, high_diff = (
        F.sum(col(part).cast("decimal(20,0)") * sign) for part in hash_parts
    )
    side_predicates = {"target": sign > 0, "source": sign < 0}
    return signed_df.groupBy(*quote_identifiers(group_by)).agg(
        *[
            count_if(predicate).alias(f"{side}_rows")
            for side, predicate in side_predicates.items()
        ],
        *[
            F.sum(when(predicate, column(name))).alias(f"{side}_{name}")
            for name in summed
            for side, predicate in side_predicates.items()
        ],
        ((F.sum(sign) == 0) & (low_diff == 0) & (high_diff == 0)).alias("in_sync"),
    )


def _column_digests(df: DataFrame) -> Column:
    return struct(*[column_fingerprint(field).alias(field.name) for field in df.schema])


def _describe_changes(
    paired_df: DataFrame, keys: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    old_digest = col("_old")
    new_digest = col("_new")
    is_update = old_digest.isNotNull() & new_digest.isNotNull()
    changed_columns = [
        when(is_update & ~old_digest[name].eqNullSafe(new_digest[name]), lit(name))
        for name in column_names
    ]
    return paired_df.select(
        *quote_identifiers(keys),
        _label_by_presence("insert", "delete", "update").alias("change_kind"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
    )


def _join_digests(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    digest: Column,
    how: str,
    *extra_new_columns: Column,
) -> DataFrame:
    """Join on ``keys``, returning each side's ``digest`` as ``_old`` and ``_new`` (null for a missing side)."""
    old_digests = old.select(*quote_identifiers(keys), digest.alias("_old"))
    new_digests = new.to(to_storage_type(old.schema)).select(
        *quote_identifiers(keys), digest.alias("_new"), *extra_new_columns
    )
    # Force a sort-merge join: Spark underestimates digest size from the compressed files and would broadcast large tables.
    return old_digests.hint("merge").join(new_digests, list(keys), how)


def _digests_differ() -> Column:
    return ~col("_old").eqNullSafe(col("_new"))


def _label_by_presence(
    new_only_label: str, old_only_label: str, matched_label: str
) -> Column:
    label = when(col("_old").isNull(), new_only_label).when(
        col("_new").isNull(), old_only_label
    )
    return label.otherwise(matched_label)
