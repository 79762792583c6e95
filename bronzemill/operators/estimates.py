"""Single-pass estimates from fixed-size sketches, for planning the load of a very large table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from bronzemill.functions.columns import column, quote_identifiers

# Sketch sizes, for typical errors of 0.8% in distinct counts and 0.1% in ranks.
_DISTINCT_LOG_BUCKETS = 14
_MEDIAN_ACCURACY = 1000
_QUANTILE_ITEMS = 2000
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total row count.
_COUNTERS_PER_HEAVY_HITTER = 32


def group_profile(
    df: DataFrame,
    group_by: Sequence[str],
    distinct: Mapping[str, str],
    medians: Mapping[str, str],
) -> DataFrame:
    """Return each group's exact ``n_rows``, with approximate distinct counts and medians.

    ``distinct`` and ``medians`` map output metric names to input columns.
    """

    def estimate_distinct_count(name: str) -> Column:
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _DISTINCT_LOG_BUCKETS))

    return df.groupBy(*quote_identifiers(group_by)).agg(
        count("*").alias("n_rows"),
        *[
            estimate_distinct_count(name).alias(metric)
            for metric, name in distinct.items()
        ],
        *[
            percentile_approx(column(name), 0.5, _MEDIAN_ACCURACY).alias(metric)
            for metric, name in medians.items()
        ],
    )


def estimate_partition_bounds(
    df: DataFrame, split_columns: Sequence[str], num_ranges: int
) -> DataFrame:
    """Estimate the bounds that split each integer column into ``num_ranges`` ranges of equal row count.

    The KLL sketch preserves 64-bit integers exactly; ``percentile_approx`` would round them.
    """
    ranks = array(*[lit(i / num_ranges) for i in range(1, num_ranges)])

    def estimate_column_bounds(name: str) -> Column:
        sketch = kll_sketch_agg_bigint(column(name), _QUANTILE_ITEMS)
        bounds = kll_sketch_get_quantile_bigint(sketch, ranks.cast("array<double>"))
        n_values = count(column(name))
        return struct(
            lit(name).alias("split_column"),
            when(n_values > 0, bounds).alias("bounds"),
            n_values.alias("n_values"),
        )

    bounds_df = df.agg(
        array(*map(estimate_column_bounds, split_columns)).alias("plans")
    ).select(inline("plans"))
    return bounds_df.select(
        "*", posexplode("bounds").alias("index", "bound_value")
    ).select(
        "split_column", (col("index") + 1).alias("bound_no"), "bound_value", "n_values"
    )


def find_heavy_hitters(
    df: DataFrame, column_names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find non-null values that would cause skew in columns of the same type, with approximate counts.

    Includes every value with a relative frequency of at least ``min_share``, and none below half of that.
    """
    top_k = math.ceil(2 / min_share) + 1
    n_counters = math.ceil(_COUNTERS_PER_HEAVY_HITTER / min_share)

    def estimate_top_values(name: str) -> Column:
        top_values = call_function(
            "approx_top_k", column(name), lit(top_k), lit(n_counters)
        )
        return struct(lit(name).alias("column_name"), top_values.alias("top"))

    return (
        df.agg(
            count("*").alias("n_rows"),
            array(*map(estimate_top_values, column_names)).alias("found"),
        )
        .select("n_rows", inline("found"))
        .select(
            "n_rows", "column_name", inline("top").alias("key_value", "approx_rows")
        )
        .where(col("approx_rows") >= col("n_rows") * (0.75 * min_share))
        .dropna(subset="key_value")
        .drop("n_rows")
    )
