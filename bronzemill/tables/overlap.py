"""Locate source keys in a target table with a single scan of the key columns.

If the measured size of the source keys is within the session's broadcast threshold, they are
broadcast to avoid shuffling the target. Otherwise the keys of both sides are counted in one
aggregation, which partially aggregates hot keys before the shuffle, and the matches are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, lit

from bronzemill.functions.columns import all_not_null, column, quote_identifiers
from bronzemill.operators.keys import SourceKeyStats
from bronzemill.operators.upsert import semi_join
from bronzemill.scratch import materialize
from bronzemill.storage import UniqueFolder
from bronzemill.tables.files import FileSet, folder_id, collect_folders


@dataclass(frozen=True)
class KeyOverlap:
    """Key match summary: ``n_keys`` source keys replace rows in the target's ``folders``.

    A target row is replaced if it joins with ``keys``. ``n_ambiguous`` counts the matched keys with
    multiple source rows, and ``repeated_in_target`` is true if any key has multiple target rows.
    ``stale`` holds the ``n_stale`` keys for which the target has an equal or newer version.
    """

    keys: DataFrame
    folders: frozenset[str] = frozenset()
    n_keys: int = 0
    n_ambiguous: int = 0
    repeated_in_target: bool = False
    stale: DataFrame | None = None
    n_stale: int = 0


def find_key_overlap(
    target_files: FileSet,
    source_df: DataFrame,
    key_stats: SourceKeyStats,
    version_column: str | None,
    temp_folder: UniqueFolder,
) -> KeyOverlap:
    """Match source and target keys, collecting at most two rows per data folder to the driver.

    ``temp_folder`` must outlive the result.
    """
    if key_stats.n_rows == key_stats.n_null or not target_files.folders:
        return KeyOverlap(key_stats.rows.where(lit(False)))

    keys = key_stats.rows.columns
    target_df = key_stats.candidates(target_files.read_with_origin())
    matched_keys_df = _find_matched_keys(target_df, source_df, keys, version_column)
    update_keys_df = key_stats.rows
    stale_keys_df = None
    if version_column or not key_stats.is_broadcast:
        matched_keys_df = materialize(matched_keys_df, temp_folder)
        update_keys_df = matched_keys_df.where("_wins")
        stale_keys_df = matched_keys_df.where("NOT _wins")
        if key_stats.is_broadcast:
            update_keys_df = broadcast(update_keys_df)
            stale_keys_df = broadcast(stale_keys_df)

    folder_stats = (
        matched_keys_df.groupBy("_folder_id", "_wins")
        .agg(
            count("*").alias("n_keys"),
            count_if(col("_n_source") > 1).alias("n_ambiguous"),
            bool_or(col("_n_target") > 1).alias("has_repeats"),
        )
        .collect()
    )
    update_stats = [row for row in folder_stats if row["_wins"]]
    has_target_duplicates = any(row.has_repeats for row in update_stats)
    if has_target_duplicates:
        # The aggregation records only one folder per key, so rescan to find those of its duplicates.
        folders = collect_folders(semi_join(target_df, update_keys_df, keys))
    else:
        folders = target_files.with_ids(row["_folder_id"] for row in update_stats)
    return KeyOverlap(
        update_keys_df,
        folders,
        n_keys=sum(row.n_keys for row in update_stats),
        n_ambiguous=sum(row.n_ambiguous for row in folder_stats),
        repeated_in_target=has_target_duplicates,
        stale=stale_keys_df,
        n_stale=sum(row.n_keys for row in folder_stats if not row["_wins"]),
    )


def _find_matched_keys(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version_column: str | None,
) -> DataFrame:
    """Return one row per matched key with its row count per side, one target folder, and whether to update it."""
    target_columns = [folder_id().alias("_folder_id")]
    source_columns = []
    should_update = lit(True)
    if version_column:
        target_columns.append(column(version_column).alias("_old"))
        source_columns.append(column(version_column).alias("_new"))
        should_update = F.max("_old").isNull() | (
            F.max("_new") > F.max("_old")
        ).eqNullSafe(True)
    target_count = count("_folder_id")
    return (
        target_df.select(*quote_identifiers(keys), *target_columns)
        .unionByName(
            source_df.select(*quote_identifiers(keys), *source_columns),
            allowMissingColumns=True,
        )
        .where(all_not_null(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(
            target_count.alias("_n_target"),
            (count("*") - target_count).alias("_n_source"),
            F.min("_folder_id").alias("_folder_id"),
            should_update.alias("_wins"),
        )
        .where("_n_target > 0 AND _n_source > 0")
    )
