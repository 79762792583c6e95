"""Ordered window operations that spread skewed groups across tasks.

A regular window sorts each group in a single task, so one account with a third of all rows
bottlenecks the whole job. ``slice_skewed_groups`` splits such groups into consecutive slices. The
window then runs within each slice, and values from neighbouring slices come from an aggregate
with one row per slice. All other groups use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bronzemill.functions.columns import quote_identifiers
from bronzemill.scratch import materialize
from bronzemill.session import get_shuffle_partitions

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order_by``. Null is a valid grouping key."""

    sliced: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, values: Mapping[str, Column]) -> OrderedGroups:
        """Add a running sum of each value, including the current row. Nulls count as 0."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        carry_sums = [
            F.sum(F.sum(value)).over(prior_slices).alias(name)
            for name, value in values.items()
        ]
        running_sums = {
            name: zeroifnull(F.sum(value).over(running_window))
            + zeroifnull(col(_CARRY_COLUMN)[name])
            for name, value in values.items()
        }
        return self._with_columns(running_sums, carry=struct(*carry_sums))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's value (lag), or null for the first row of a group."""
        value_struct = struct(value.alias("value"))
        last_in_slice = max_by(value_struct, struct(*quote_identifiers(self.order_by)))
        previous_value = coalesce(
            lag(value_struct).over(self._within_slice()), _CARRY_COLUMN
        )["value"]
        return self._with_columns(
            {name: previous_value}, carry=lag(last_in_slice).over(self._across_slices())
        )

    def with_last_present(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null value up to and including the current row (forward fill)."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        last_in_slice = max_by(
            value, when(value.isNotNull(), struct(*quote_identifiers(self.order_by)))
        )
        last_non_null = coalesce(
            last(value, ignorenulls=True).over(running_window), _CARRY_COLUMN
        )
        return self._with_columns(
            {name: last_non_null},
            carry=last(last_in_slice, ignorenulls=True).over(prior_slices),
        )

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's value (lead), or null for the last row of a group."""
        value_struct = struct(value.alias("value"))
        first_in_slice = min_by(value_struct, struct(*quote_identifiers(self.order_by)))
        next_value = coalesce(
            lead(value_struct).over(self._within_slice()), _CARRY_COLUMN
        )["value"]
        return self._with_columns(
            {name: next_value}, carry=lead(first_in_slice).over(self._across_slices())
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*quote_identifiers(self.keys), _SLICE_COLUMN).orderBy(
            *quote_identifiers(self.order_by)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*quote_identifiers(self.keys)).orderBy(_SLICE_COLUMN)

    def _with_columns(
        self, new_columns: Mapping[str, Column], carry: Column
    ) -> OrderedGroups:
        """Add columns that may reference ``_CARRY_COLUMN``, a per-slice aggregate of a skewed group.

        The carry rows are broadcast. With n shuffle partitions there are fewer than 2n of them:
        fewer than n groups can be skewed, and n - 1 range boundaries split them.
        """
        slice_key = struct(*quote_identifiers(self.keys), _SLICE_COLUMN)
        carry_df = (
            self.sliced.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*quote_identifiers(self.keys), _SLICE_COLUMN)
            .agg(carry.alias(_CARRY_COLUMN))
            .select(slice_key.alias("_place"), _CARRY_COLUMN)
        )
        joined_df = self.sliced.join(
            broadcast(carry_df), slice_key == col("_place"), "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(dict(new_columns)).drop(
                "_place", _CARRY_COLUMN
            ),
        )


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Split each group larger than the average shuffle partition into ranges of ``order_by``."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    group_hash = xxhash64(*quote_identifiers(keys))
    group_counts_df = df.groupBy(group_hash.alias("group")).count()
    skew_threshold = group_counts_df.agg(F.sum("count") / n_partitions).scalar()
    skewed_hashes = [
        row.group
        for row in group_counts_df.where(col("count") > skew_threshold).collect()
    ]
    non_skewed_df = df.where(~group_hash.isin(skewed_hashes)).withColumn(
        _SLICE_COLUMN, lit(None).cast("int")
    )
    if not skewed_hashes:
        return OrderedGroups(non_skewed_df, keys, order_by)
    # Range boundaries come from a random sample, so materialize the slices before reusing them.
    skewed_df = df.where(group_hash.isin(skewed_hashes)).repartitionByRange(
        n_partitions, *quote_identifiers([*keys, *order_by])
    )
    sliced_df = materialize(skewed_df.withColumn(_SLICE_COLUMN, spark_partition_id()))
    return OrderedGroups(non_skewed_df.unionByName(sliced_df), keys, order_by)
