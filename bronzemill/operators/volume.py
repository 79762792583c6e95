"""Row volume monitoring to detect gaps and duplicate loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    dayofweek,
    explode,
    hour,
    lead,
    sequence,
    sqrt,
    timestamp_add,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from bronzemill.functions.columns import column, quote_identifiers
from bronzemill.functions.timestamps import utc_time


def hourly_counts(
    df: DataFrame, time_column: str, group_by: Sequence[str], run_column: str
) -> DataFrame:
    """Count rows per hour and group, with the first and last contributing run. Supports streaming."""
    timestamp = utc_time(df, time_column)
    run = column(run_column)
    hour_start = timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
    return df.groupBy(hour_start.alias("hour_start"), *quote_identifiers(group_by)).agg(
        count("*").alias("n_delivered"),
        F.min(run).alias(f"first_{run_column}"),
        F.max(run).alias(f"last_{run_column}"),
    )


def daily_anomalies(
    df: DataFrame, time_column: str, tolerance: float = 3.0
) -> DataFrame:
    """Return actual and expected row counts and an anomaly flag for every ``day`` in the data's range.

    Expected counts come from a least-squares fit with a shared trend and an intercept per weekday. A day is
    anomalous if its absolute residual exceeds both one row and ``tolerance`` times the root mean square error.
    Only the initial count scales with table size; the fit runs on one row per calendar day.
    """
    day, n_rows = col("day"), col("n_rows")
    counts_df = (
        df.groupBy(utc_time(df, time_column).cast("date").alias("first_day"))
        .count()
        .dropna(subset="first_day")
    )
    next_observed_day = lead("first_day").over(Window.orderBy("first_day"))
    date_ranges_df = counts_df.withColumn(
        "last_day", coalesce(date_sub(next_observed_day, 1), "first_day")
    )
    daily_df = date_ranges_df.withColumn(
        "day", explode(sequence("first_day", "last_day"))
    ).select(
        day, when(day == col("first_day"), col("count")).otherwise(0).alias("n_rows")
    )

    # Centring on the per-weekday means reduces the fit to a regression through the origin.
    weekday_window = Window.partitionBy(dayofweek(day))
    global_window = Window.partitionBy()
    epoch_day = unix_date(day)
    x = col("x")
    weekday_mean = col("level")
    centred_df = daily_df.withColumns(
        {
            "x": epoch_day - avg(epoch_day).over(weekday_window),
            "level": avg(n_rows).over(weekday_window),
        }
    )
    slope = try_divide(
        F.sum(x * (n_rows - weekday_mean)).over(global_window),
        F.sum(x * x).over(global_window),
    )
    fitted_df = centred_df.select(
        day, n_rows, (weekday_mean + zeroifnull(slope) * x).alias("expected_rows")
    )

    abs_residual = F.abs(n_rows - col("expected_rows"))
    rmse = sqrt(avg(abs_residual * abs_residual).over(global_window))
    return fitted_df.withColumn(
        "is_anomaly", (abs_residual > 1) & (abs_residual > tolerance * rmse)
    )
