"""Referential integrity checks between tables loaded from separate sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from bronzemill.functions.columns import column, union_all
from bronzemill.operators.upsert import anti_join


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: each value of the child column should occur in the parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key and non-null id missing from its parent, with the child row count.

    Child rows are aggregated by id before the join, and each parent is joined once.
    """
    counts_by_parent: dict[tuple[str, str], list[DataFrame]] = {}
    for foreign_key in foreign_keys:
        counts_df = (
            tables[foreign_key.child_table]
            .select(
                lit(foreign_key.child_table).alias("child_table"),
                lit(foreign_key.child_column).alias("child_column"),
                column(foreign_key.child_column).alias("missing_id"),
            )
            .where(col("missing_id").isNotNull())
            .groupBy("child_table", "child_column", "missing_id")
            .agg(count("*").alias("n_rows"))
        )
        counts_by_parent.setdefault(
            (foreign_key.parent_table, foreign_key.parent_column), []
        ).append(counts_df)
    return union_all(
        anti_join(
            union_all(child_counts),
            tables[parent_table].select(column(parent_column).alias("missing_id")),
            ["missing_id"],
        )
        for (parent_table, parent_column), child_counts in counts_by_parent.items()
    )
