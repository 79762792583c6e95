"""Helpers for reading metrics from executed query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )
