"""Upsert as a DataFrame expression: update every column on a match, insert otherwise.

Join keys use standard equality, so a null key never matches; two structs match if their fields
are equal or both null. Unmatched target rows are retained, so source deletes are not propagated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bronzemill.functions.columns import quote_identifiers


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``source`` merged in. Keys that match the target must be unique in the source."""
    unchanged_df = anti_join(target, source, keys)
    return unchanged_df.unionByName(
        build_upserted_rows(target, source, keys), allowMissingColumns=True
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    unmatched_df = left.join(
        right.select(*quote_identifiers(keys)), list(keys), "left_anti"
    )
    return unmatched_df.select(*quote_identifiers(left.columns))


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``."""
    matched_df = left.join(
        right.select(*quote_identifiers(keys)), list(keys), "left_semi"
    )
    return matched_df.select(*quote_identifiers(left.columns))


def build_upserted_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updated and inserted rows.

    Every matched target row is updated, even if the target has duplicate keys, and keeps its
    existing values in columns missing from the source.
    """
    source_columns = {name.lower() for name in source.columns}
    target_only_columns = [
        name for name in target.columns if name.lower() not in source_columns
    ]
    updated_df = target.select(*quote_identifiers([*keys, *target_only_columns])).join(
        source, list(keys)
    )
    inserted_df = anti_join(
        source, target.select(*quote_identifiers(keys)).distinct(), keys
    )
    return updated_df.unionByName(inserted_df, allowMissingColumns=True)
