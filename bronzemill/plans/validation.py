"""Validation of exported documents before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bronzemill.operators.documents import DocumentSchema, split_lines_materialized
from bronzemill.plans.reporting import log
from bronzemill.tables.layout import Layout
from bronzemill.tables.table import BronzeTable


def load_with_quarantine(
    lines_df: DataFrame,
    text_column: str,
    schema: DocumentSchema,
    table: BronzeTable,
    quarantine: BronzeTable,
    layout: Layout = Layout(),
) -> dict[str, int]:
    """Overwrite ``table`` with the valid documents and ``quarantine`` with the rejected lines.

    Returns the number of rejected lines for each reason.
    """
    with split_lines_materialized(lines_df, text_column, schema) as (
        valid_df,
        rejected_df,
    ):
        quarantine_version = quarantine.overwrite(rejected_df.hint("rebalance"))
        table.overwrite(valid_df, layout)
    counts_by_reason = dict(
        quarantine_version.read().groupBy("reason").count().collect()
    )
    for reason, n_lines in sorted(counts_by_reason.items()):
        log.info("%s holds %d lines that are %s", quarantine.path, n_lines, reason)
    return counts_by_reason
