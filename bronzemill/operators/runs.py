"""Per-run watermarks, incremental filters and ingestion lag for a feed with multiple runs.

A run only replaces rows with rows at or after its watermark, so the resulting watermark is the
latest timestamp seen so far. Each run's watermark is therefore a running maximum, and any number
of runs can be computed together instead of merged sequentially. With a clock guard the watermark
can decrease, so the watermarks are computed one run at a time, using only keys and timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    shiftright,
    sort_array,
    str_to_map,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from bronzemill.functions.columns import all_not_null, column, quote_identifiers
from bronzemill.functions.timestamps import as_utc, seconds_between, utc_time
from bronzemill.operators.upsert import semi_join, anti_join
from bronzemill.operators.watermark import Watermark, normalize_watermark_column
from bronzemill.scratch import materialize_lookup, materialize, scratch_folder

_WATERMARK_COLUMN = "_watermark"
# Lags are ranked in two stages: within bands of 2**18 seconds (about three days), then across bands.
_BAND_BITS = 18


@dataclass(frozen=True)
class RunWatermark:
    """A run's read time and watermark in UTC, and whether the previous read time capped the watermark."""

    read_at: datetime
    watermark: datetime | None
    lowered: bool


def filter_by_run_watermark(
    feed: DataFrame, initial_watermark: Watermark, run_column: str
) -> DataFrame:
    """Return the rows that meet their run's watermark, using ``initial_watermark`` for the first run."""
    watermarked_df = _with_run_watermark(feed, initial_watermark, run_column)
    return watermarked_df.where(_meets_watermark(feed, initial_watermark)).select(
        *quote_identifiers(feed.columns)
    )


def compute_run_watermarks(
    feed: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    time_column: str,
    run_column: str,
    last_read_at: datetime,
) -> list[RunWatermark]:
    """Compute each run's watermark: the target's max timestamp before it, capped at the previous read time.

    The target is scanned once. Each run then takes one pass over the timestamp history of the
    feed's keys, without shuffling rows.
    """
    incoming_df = feed.where(column(run_column).isNotNull()).select(
        *quote_identifiers(keys),
        utc_time(feed, run_column).alias("_run"),
        utc_time(feed, time_column).alias("_time"),
    )
    existing_df = target.select(
        *quote_identifiers(keys), utc_time(target, time_column).alias("_time")
    )
    version = struct("_run", "_time")
    # Null keys never match in a merge, so each row with a null key gets a separate history.
    history_df = (
        incoming_df.unionByName(
            semi_join(existing_df, incoming_df, keys), allowMissingColumns=True
        )
        .groupBy(*quote_identifiers(keys), when(~all_not_null(keys), version))
        .agg(sort_array(collect_set(version)).alias("versions"))
        .select("versions")
    )
    unmatched_max = _collect_timestamps(
        anti_join(existing_df, incoming_df, keys).agg(F.max("_time"))
    )

    runs: list[RunWatermark] = []
    with scratch_folder(feed.sparkSession, "histories") as folder:
        history_df, upper_bound = materialize(history_df, folder), as_utc(last_read_at)
        for read_at in sorted(
            _collect_timestamps(incoming_df.select("_run").distinct())
        ):
            applied_versions = F.filter(
                "versions",
                lambda row: row["_run"].isNull()
                | _meets_run_watermark(runs, row["_run"], row["_time"]),
            )
            history_max = _collect_timestamps(
                history_df.agg(
                    F.max(try_element_at(applied_versions, lit(-1))["_time"])
                )
            )
            max_timestamp = max([*unmatched_max, *history_max], default=None)
            is_capped = max_timestamp is not None and upper_bound < max_timestamp
            runs.append(
                RunWatermark(
                    read_at, upper_bound if is_capped else max_timestamp, is_capped
                )
            )
            upper_bound = read_at
    return runs


def filter_rows_for_runs(
    feed: DataFrame, runs: Sequence[RunWatermark], time_column: str, run_column: str
) -> DataFrame:
    """For each of ``runs``, return its rows at or after its watermark, or all its rows if it has none."""
    return feed.where(
        _meets_run_watermark(
            runs, utc_time(feed, run_column), utc_time(feed, time_column)
        )
    )


def build_run_log(
    feed: DataFrame,
    target: DataFrame,
    initial_watermark: Watermark,
    keys: Sequence[str],
    run_column: str,
) -> DataFrame:
    """Return one row per run with its watermark and its skipped, updated and inserted document counts.

    Rows with the same key in one run are duplicates of one document. A document counts as inserted
    in the first run that accepts it, unless it already exists in the target.
    """
    run = column(run_column)
    is_accepted = _meets_watermark(feed, initial_watermark)
    projected_df = feed.select(
        *quote_identifiers([run_column, *keys, initial_watermark.column])
    )
    documents_df = _with_run_watermark(
        projected_df, initial_watermark, run_column
    ).distinct()
    first_accepted_df = (
        documents_df.where(is_accepted)
        .groupBy(*quote_identifiers(keys))
        .agg(F.min(run).alias(run_column))
    )
    insert_counts_df = (
        anti_join(first_accepted_df, target, keys)
        .groupBy(run)
        .agg(count("*").alias("n_new"))
    )
    run_counts_df = documents_df.groupBy(run, _WATERMARK_COLUMN).agg(
        count("*").alias("n_docs"), count_if(is_accepted).alias("n_taken")
    )
    return run_counts_df.join(insert_counts_df, [run_column], "left").select(
        run,
        col(_WATERMARK_COLUMN).alias("watermark"),
        "n_docs",
        (col("n_docs") - col("n_taken")).alias("n_skipped"),
        (col("n_taken") - zeroifnull("n_new")).alias("n_updated"),
        zeroifnull("n_new").alias("n_inserted"),
    )


def ingestion_lag_report(
    feed: DataFrame, keys: Sequence[str], time_column: str, run_column: str
) -> DataFrame:
    """Return one row per run with row and document counts and exact lag quantiles in seconds.

    Lag is the run time minus the document's timestamp, rounded down, and is negative for future timestamps.
    Quantiles come from a cumulative histogram computed per band, so no single task holds a whole run.
    """
    run = column(run_column)
    lag = col("lag")
    n_docs = col("n")
    lag_seconds = seconds_between(
        utc_time(feed, time_column), utc_time(feed, run_column)
    )
    documents_df = feed.groupBy(run, *quote_identifiers(keys)).agg(
        F.max(lag_seconds).alias("lag"), count("*").alias("n_rows")
    )
    histogram_df = materialize(
        documents_df.groupBy(run, "lag").agg(
            count("*").alias("n"), F.sum("n_rows").alias("n_rows")
        )
    )
    banded_df = histogram_df.withColumns(
        {
            "band": zeroifnull(shiftright(lag, _BAND_BITS)),
            "n_dated": when(lag.isNotNull(), n_docs).otherwise(0),
        }
    )
    run_window = Window.partitionBy(run)
    band_count = F.sum("n_dated")
    band_offsets_df = banded_df.groupBy(run, "band").agg(
        (F.sum(band_count).over(run_window.orderBy("band")) - band_count).alias(
            "n_before_band"
        ),
        F.sum(band_count).over(run_window).alias("n_in_run"),
    )
    rank_in_band = F.sum("n_dated").over(Window.partitionBy(run, "band").orderBy(lag))
    ranked_df = banded_df.join(band_offsets_df, [run_column, "band"]).withColumn(
        "rank", col("n_before_band") + rank_in_band
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("n_in_run") * percent, lag))

    return ranked_df.groupBy(run).agg(
        F.sum("n_rows").alias("n_delivered"),
        F.sum(n_docs).alias("n_docs"),
        F.sum(n_docs - col("n_dated")).alias("n_undated"),
        F.sum(when(lag < 0, n_docs).otherwise(0)).alias("n_future"),
        percentile(50).alias("median_lag_s"),
        percentile(99).alias("p99_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def _with_run_watermark(
    feed: DataFrame, initial_watermark: Watermark, run_column: str
) -> DataFrame:
    run = column(run_column)
    prior_runs = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max(
        F.max(normalize_watermark_column(feed, initial_watermark.column))
    ).over(prior_runs)
    watermarks_df = feed.groupBy(run).agg(
        greatest(initial_watermark.literal, prior_max).alias(_WATERMARK_COLUMN)
    )
    return feed.join(materialize_lookup(watermarks_df), [run_column])


def _meets_watermark(feed: DataFrame, initial_watermark: Watermark) -> Column:
    return col(_WATERMARK_COLUMN).isNull() | (
        normalize_watermark_column(feed, initial_watermark.column)
        >= col(_WATERMARK_COLUMN)
    )


def _meets_run_watermark(
    runs: Sequence[RunWatermark], run_time: Column, timestamp: Column
) -> Column:
    if not runs:
        return lit(False)
    serialized_pairs = ",".join(f"{run.read_at}={run.watermark or ''}" for run in runs)
    string_map = str_to_map(lit(serialized_pairs), lit(","), lit("="))
    timestamp_arrays = (
        strings.try_cast("array<timestamp_ntz>")
        for strings in (map_keys(string_map), map_values(string_map))
    )
    watermarks_by_run = map_from_arrays(*timestamp_arrays)
    watermark = try_element_at(watermarks_by_run, run_time)
    return array_contains(map_keys(watermarks_by_run), run_time) & (
        watermark.isNull() | (timestamp >= watermark)
    )


def _collect_timestamps(df: DataFrame) -> list[datetime]:
    """Collect a small column's non-null timestamps, via strings to avoid local time zone conversion."""
    rows = df.toDF("time").select(col("time").cast("string")).collect()
    return [datetime.fromisoformat(text) for (text,) in rows if text]
