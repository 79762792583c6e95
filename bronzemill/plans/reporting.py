"""Logging helpers for load jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql.types import StructType

from bronzemill.tables.merge import MergeResult

log = logging.getLogger("bronzemill")


def log_read_summary(
    label: str, schema: StructType, sample: Sequence[str], n_skipped: int
) -> None:
    """Log the schema, sample rows and number of skipped source lines for a read."""
    log.info("%s has the schema\n%s", label, schema.treeString())
    log.info("%s begins with\n%s", label, "\n".join(sample) or "(no rows)")
    level = logging.WARNING if n_skipped else logging.INFO
    log.log(level, "%s: %d source lines left out", label, n_skipped)


def log_merge(path: str, merge_result: MergeResult) -> None:
    """Log the metrics of a merge."""
    log.info(
        "%s (version %d): of %d rows, %d updated and %d inserted, %d of them with a null key;"
        " %d folders rewritten",
        path,
        merge_result.version.number,
        merge_result.n_source_rows,
        merge_result.n_updated,
        merge_result.n_inserted,
        merge_result.n_null_keys,
        merge_result.n_folders_rewritten,
    )
