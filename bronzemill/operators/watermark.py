"""High watermarks for incremental loads: find a table's latest change time and select newer rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, date_sub, lit, when
from pyspark.sql.types import DataType, StringType, TimestampType

from bronzemill.functions.columns import column, get_column_type
from bronzemill.functions.timestamps import from_utc_time, time_literal, utc_time

# A timestamp's local date in any time zone is never this far behind its UTC or session time zone date.
_ZONE_MARGIN_DAYS = 2


@dataclass(frozen=True)
class Watermark:
    """A column's maximum value; ``text`` is None if the column has no non-null values.

    The value is stored as a string because a Python datetime would undergo local time zone conversion.
    """

    column: str
    data_type: DataType
    text: str | None

    @property
    def literal(self) -> Column:
        return lit(self.text).cast(self.data_type)


def compute_high_watermark(
    df: DataFrame, name: str, upper_bound: datetime | None = None
) -> Watermark:
    """Compute the high watermark of column ``name``, capped at ``upper_bound`` if given.

    The value is collected to the driver because predicate pushdown to a database requires a literal.
    """
    watermark_df = df.agg(F.max(normalize_watermark_column(df, name)).alias("mark"))
    max_value = col("mark")
    data_type = watermark_df.schema["mark"].dataType
    if upper_bound:
        max_allowed = from_utc_time(time_literal(upper_bound), data_type)
        watermark_df = watermark_df.withColumn(
            "mark", when(max_value > max_allowed, max_allowed).otherwise(max_value)
        )
    if isinstance(data_type, TimestampType):
        text = concat(utc_time(watermark_df, "mark").cast("string"), lit("Z"))
    else:
        text = max_value.cast("string")
    return Watermark(name, data_type, watermark_df.select(text).first()[0])


def normalize_watermark_column(df: DataFrame, name: str) -> Column:
    """Return the watermark column, parsing strings so they compare chronologically, not lexicographically."""
    return (
        utc_time(df, name)
        if isinstance(get_column_type(df, name), StringType)
        else column(name)
    )


def watermark_predicate(
    source: DataFrame,
    watermark: Watermark,
    *,
    inclusive: bool = True,
    lookback: timedelta | int | None = None,
) -> Column:
    """Build a predicate matching source rows from the watermark onward, or all rows if it is empty.

    ``inclusive`` re-reads rows at the watermark, since more may have been written with the same
    timestamp. ``lookback`` moves the lower bound back by that amount to catch late-arriving rows.
    """
    if watermark.text is None:
        return lit(True)
    lower_bound = watermark.literal
    if lookback:
        lower_bound = (lower_bound - lit(lookback)).cast(watermark.data_type)
    value = normalize_watermark_column(source, watermark.column)
    exact_predicate = value >= lower_bound if inclusive else value > lower_bound
    if not isinstance(get_column_type(source, watermark.column), StringType):
        return exact_predicate
    # Timestamp parsing cannot be pushed down to the source, but a comparison on the date prefix can.
    min_date = date_sub(lower_bound.cast("date"), _ZONE_MARGIN_DAYS).cast("string")
    return (column(watermark.column) >= min_date) & exact_predicate


def filter_since_watermark(
    source: DataFrame, watermark: Watermark, **predicate_options: Any
) -> DataFrame:
    """Select incremental rows with a pushdown filter. ``predicate_options`` are passed to ``watermark_predicate``."""
    return source.where(watermark_predicate(source, watermark, **predicate_options))


def find_unloaded_rows(
    source: DataFrame,
    target: DataFrame,
    watermark: Watermark,
    lookback: timedelta | int | None = None,
) -> DataFrame:
    """Return the rows of a keyless log that have not been loaded yet.

    Rows after the watermark are new. Rows at the watermark, within the lookback or with a null timestamp
    are re-read, and those already in ``target`` are subtracted with ``exceptAll`` to preserve duplicate
    counts. The source is queried separately for the two sets.
    """
    if watermark.text is None:
        return source.exceptAll(target)
    is_new = watermark_predicate(source, watermark, inclusive=False)
    has_null_timestamp = normalize_watermark_column(source, watermark.column).isNull()
    should_reread = has_null_timestamp | (
        watermark_predicate(source, watermark, lookback=lookback) & ~is_new
    )
    late_df = source.where(should_reread).exceptAll(target.where(should_reread))
    return source.where(is_new).unionByName(late_df)


def watermark_summary(df: DataFrame, name: str) -> DataFrame:
    """Return one row with the watermark and counts of all rows, rows at the watermark and nulls.

    Rows with a null timestamp never satisfy a watermark comparison.
    """
    values_df = df.select(normalize_watermark_column(df, name).alias("value"))
    value = col("value")
    watermark = values_df.agg(F.max("value")).scalar()
    return values_df.agg(
        F.max(value).alias("watermark"),
        count("*").alias("n_rows"),
        count_if(value == watermark).alias("n_at_watermark"),
        count_if(value.isNull()).alias("n_undated"),
    )
