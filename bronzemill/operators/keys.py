"""Merge key utilities: deduplication, duplicate key detection and source key statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    octet_length,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType, TimestampNTZType

from bronzemill.functions.columns import (
    all_of,
    all_not_null,
    column,
    quote_identifiers,
    get_column_type,
    union_all,
)
from bronzemill.operators.upsert import semi_join, anti_join
from bronzemill.session import broadcast_limit, get_shuffle_partitions

# Types that round-trip losslessly through strings, since key ranges are collected as strings.
_RANGED_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType)
# Conservative size estimate for each key field in a hash table, and for the per-entry overhead.
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SourceKeyStats:
    """A source's key columns and their statistics, prepared for a join with a large table.

    ``rows`` has a broadcast hint if and only if its size is within the session's broadcast threshold.
    ``in_range`` is true for every row that could match, and lets a Parquet scan skip row groups.
    """

    rows: DataFrame
    n_rows: int
    n_null: int
    is_broadcast: bool
    in_range: Column

    def candidates(self, target: DataFrame) -> DataFrame:
        """Prune the target to rows that may match these keys, as far as possible without a shuffle."""
        in_range_df = target.where(self.in_range)
        return (
            semi_join(in_range_df, self.rows, self.rows.columns)
            if self.is_broadcast
            else in_range_df
        )


def compute_key_stats(source: DataFrame, keys: Sequence[str]) -> SourceKeyStats:
    """Compute key counts, estimated size and min/max ranges in one scan of the key columns."""
    key_types = {key: get_column_type(source, key) for key in keys}
    range_keys = [key for key in keys if isinstance(key_types[key], _RANGED_TYPES)]
    key_text = concat_ws(
        "", *[column(key).cast("string") for key in keys if key not in range_keys]
    )
    n_rows, n_non_null, n_text_bytes, *ranges = source.agg(
        count("*"),
        count_if(all_not_null(keys)),
        zeroifnull(F.sum(octet_length(key_text))),
        *[
            array(F.min(key), F.max(key)).cast("array<string>")
            for key in quote_identifiers(range_keys)
        ],
    ).first()
    in_range = all_of(
        column(key).between(*[lit(bound).cast(key_types[key]) for bound in bounds])
        for key, bounds in zip(range_keys, ranges)
    )
    n_bytes = n_text_bytes + n_rows * _BYTES_PER_FIELD * (len(keys) + 1)
    is_broadcast = n_bytes <= broadcast_limit(source.sparkSession)
    keys_df = source.select(*quote_identifiers(keys))
    keys_df = broadcast(keys_df) if is_broadcast else keys_df
    return SourceKeyStats(keys_df, n_rows, n_rows - n_non_null, is_broadcast, in_range)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls rank lowest.

    Rows with a null key column are dropped. ``aggregations`` adds aggregates over all of a key's
    rows, reading only the columns they need. Spark keeps each task's latest row per key before the only
    shuffle of full rows, so hot keys do not cause skew.
    """
    keyed_df = df.where(all_not_null(keys))
    latest_first = [desc_nulls_last(name) for name in quote_identifiers(order_by)]
    latest_df = _filter_top_ranked(
        keyed_df,
        row_number(),
        Window.partitionBy(*quote_identifiers(keys)).orderBy(*latest_first),
    )
    if not aggregations:
        return latest_df
    aggregated_df = keyed_df.groupBy(*quote_identifiers(keys)).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return latest_df.join(aggregated_df, list(keys)).select(
        *quote_identifiers([*df.columns, *aggregations])
    )


def deduplicate_keeping_null_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, but keep every row with a null key column.

    One window handles null and non-null keys, so the source is read once. Null-key rows all tie at
    rank 1 and are grouped by input partition, which limits each group to one task's input.
    """
    has_key = all_not_null(keys)
    tagged_df = df.withColumns(
        {
            "_keyless_group": when(~has_key, spark_partition_id()),
            "_version_order": when(
                has_key,
                struct(*quote_identifiers(order_by), monotonically_increasing_id()),
            ),
        }
    )
    window = Window.partitionBy(*quote_identifiers(keys), "_keyless_group").orderBy(
        desc("_version_order")
    )
    return _filter_top_ranked(tagged_df, rank(), window).select(
        *quote_identifiers(df.columns)
    )


def find_duplicate_keys(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the duplicate source keys with ``n_rows``, any ``aggregations``, and ``blocks_merge``.

    A duplicate key blocks a merge if it exists in the target, because the update would be ambiguous.
    """
    agg_exprs = [expr.alias(name) for name, expr in (aggregations or {}).items()]
    duplicate_keys = (
        source.where(all_not_null(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(count("*").alias("n_rows"), *agg_exprs)
        .where("n_rows > 1")
    )
    target_keys = (
        target.select(*quote_identifiers(keys))
        .distinct()
        .withColumn("blocks_merge", lit(True))
    )
    return duplicate_keys.join(target_keys, list(keys), "left").fillna(
        {"blocks_merge": False}
    )


def split_ambiguous(
    source: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the source into rows whose key blocks a merge, per ``find_duplicate_keys``, and all other rows.

    Null keys and hot keys are never shuffled. A key is hot if it has more than one task's share of the
    duplicate rows, so there are fewer hot keys than tasks and they can be broadcast.
    """
    hot_key_threshold = duplicate_keys.agg(
        F.sum("n_rows") / get_shuffle_partitions(source.sparkSession)
    ).scalar()
    hot_keys = duplicate_keys.where(col("n_rows") > hot_key_threshold)
    blocking_keys = duplicate_keys.where("blocks_merge")
    non_hot_df = anti_join(source.where(all_not_null(keys)), broadcast(hot_keys), keys)

    def filter_hot_rows(condition: str) -> DataFrame:
        return semi_join(source, broadcast(hot_keys.where(condition)), keys)

    unambiguous_dfs = [
        anti_join(non_hot_df, blocking_keys, keys),
        filter_hot_rows("NOT blocks_merge"),
        source.where(~all_not_null(keys)),
    ]
    return union_all(
        [semi_join(non_hot_df, blocking_keys, keys), filter_hot_rows("blocks_merge")]
    ), union_all(unambiguous_dfs)


def _filter_top_ranked(
    df: DataFrame, rank_expr: Column, window: WindowSpec
) -> DataFrame:
    """Keep rank-1 rows, using a filter that lets Spark drop each task's other rows before the shuffle."""
    ranked_df = df.withColumn("_version_place", rank_expr.over(window))
    return ranked_df.where("_version_place = 1").drop("_version_place")
