"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, struct

from bronzemill.scratch import materialize
from bronzemill.session import temporary_setting
from bronzemill.storage import UniqueFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_storage(
    df: DataFrame, folder: UniqueFolder | None = None
) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, folder)


def rebalance_files(df: DataFrame) -> DataFrame:
    """Rewrite a stored table as one file per core if reading it would leave at least half the cores idle.

    Spark assigns each row group to a single task regardless of size, and text processing costs far more
    than a rewrite. Counting the non-empty splits does not read any columns.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.select(spark_partition_id()).distinct().count()
    return (
        checkpoint_to_storage(df.repartition(n_cores))
        if 0 < 2 * n_splits <= n_cores
        else df
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` without preventing AQE skew handling in a later join on that key.

    AQE splits a skewed join only if both sides come directly from a shuffle. After a plain
    ``groupBy(key)``, the join would reuse that partitioning and skewed partitions would not be split.
    """
    grouped = df.groupBy(struct(key).alias(key)).agg(*aggregates)
    return grouped.withColumn(key, col(key)[key])


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def enrich_by_key(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to ``df`` by left-joining ``lookup_df``, which must have at most one row per ``key``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match. The
    columns it returns overwrite those of the same name in ``df``; no other names can collide.
    """
    key_name = unique_column_name(df, "_key")
    struct_name = unique_column_name(df, "_finding")
    fields = struct(*lookup_df.drop("key").columns)
    packed = lookup_df.select(col("key").alias(key_name), fields.alias(struct_name))
    joined = df.withColumn(key_name, key).join(packed, key_name, "left")
    return joined.withColumns(dict(build_columns(col(struct_name)))).drop(
        key_name, struct_name
    )
