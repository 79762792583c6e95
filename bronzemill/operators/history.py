"""SCD Type 2 history and point-in-time joins over the record versions that an upsert overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from bronzemill.functions.columns import all_not_null, column, quote_identifiers
from bronzemill.operators.keys import latest_per_key
from bronzemill.operators.ordered import slice_skewed_groups
from bronzemill.scratch import materialize


def build_scd2_history(
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tracked_columns: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Return one row per key and validity period in which its ``tracked_columns`` are unchanged.

    ``valid_to`` is the next period's ``valid_from``, or null for the current period. Timestamp ties
    resolve to the greatest ``tie_break``. Versions with a null key or timestamp are ignored.
    """
    projected_df = versions.select(
        *quote_identifiers([*keys, time_column, *tracked_columns, *tie_break])
    )
    timeline_df = materialize(
        latest_per_key(projected_df, [*keys, time_column], tie_break).drop(*tie_break)
    )
    state = struct(*quote_identifiers(tracked_columns))
    periods = (
        slice_skewed_groups(timeline_df, keys, [time_column])
        .with_previous("_previous", state)
        .where(~state.eqNullSafe(col("_previous")))
        .with_next("valid_to", column(time_column))
    )
    valid_from = column(time_column).alias("valid_from")
    return periods.rows().select(
        *quote_identifiers(keys),
        valid_from,
        "valid_to",
        *quote_identifiers(tracked_columns),
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the ``value_columns`` of its key's latest version at or before the event time.

    Both sides must have ``keys`` and ``time_column``. Timestamp ties resolve to the greatest
    ``tie_break``, with nulls ranked lowest. The values are null if no version matches.
    A union and forward fill avoids joining each event to every version of its key, and hot keys are
    split into slices to limit skew. Events with a null key or timestamp bypass the shuffle.
    """
    join_columns = quote_identifiers([*keys, time_column])
    is_joinable = all_not_null([*keys, time_column])
    tagged_versions = versions.where(is_joinable).select(
        *join_columns,
        lit(False).alias("_is_event"),
        *quote_identifiers(tie_break),
        struct(*quote_identifiers(value_columns)).alias("_version"),
    )
    tagged_events = events.where(is_joinable).select(
        *join_columns,
        lit(True).alias("_is_event"),
        struct(*quote_identifiers(events.columns)).alias("_event"),
    )
    timeline_df = tagged_versions.unionByName(tagged_events, allowMissingColumns=True)
    sliced_groups = slice_skewed_groups(
        timeline_df, keys, [time_column, "_is_event", *tie_break]
    )
    joined_df = (
        sliced_groups.with_last_present("_current", col("_version"))
        .rows()
        .where("_is_event")
    )
    return joined_df.select("_event.*", "_current.*").unionByName(
        events.where(~is_joinable), allowMissingColumns=True
    )
