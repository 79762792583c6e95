"""Full load of a collection that is receiving concurrent writes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql.functions import count, lit

from bronzemill.functions.columns import quote_identifiers
from bronzemill.functions.timestamps import in_period
from bronzemill.operators.keys import latest_per_key
from bronzemill.operators.upsert import semi_join
from bronzemill.plans.reporting import log_merge
from bronzemill.scratch import materialize, scratch_folder
from bronzemill.sources.base import Source
from bronzemill.tables.layout import Layout
from bronzemill.tables.merge import MergeResult, merge_into
from bronzemill.tables.table import BronzeTable


def load_live_collection(
    source: Source,
    table: BronzeTable,
    keys: Sequence[str],
    updated_at_column: str,
    layout: Layout = Layout(),
    *,
    replica_lag: timedelta = timedelta(minutes=5),
    started_at: datetime | None = None,
    **options: Any,
) -> MergeResult:
    """Overwrite the table with the collection, deduplicated and at least as recent as the scan.

    A long scan has no snapshot isolation: it misses writes behind the cursor, and reads a document
    twice if a write moves it ahead of the cursor. A catch-up read therefore fetches all documents whose
    ``updated_at_column`` is at or after the scan start minus ``replica_lag``. Those documents and
    the latest copy of each duplicate are merged into the scan before a single commit.
    ``options`` are passed to ``BronzeTable.replacement``.
    """
    layout.require_stored([*keys, updated_at_column])
    spark = table.spark
    catchup_start = (started_at or datetime.now(timezone.utc)) - replica_lag
    scan_df = source.extract(spark).rows
    scan_version = table.replacement(scan_df, layout, **options)

    rescan_df = source.extract(spark, scan_df.schema).rows
    catchup_df = rescan_df.where(
        in_period(rescan_df, updated_at_column, catchup_start, datetime.max)
    )
    with scratch_folder(spark, "doubled-keys") as folder:
        key_counts_df = (
            scan_version.read()
            .groupBy(*quote_identifiers(keys))
            .agg(count("*").alias("_n_copies"))
        )
        duplicate_keys_df = materialize(key_counts_df.where("_n_copies > 1"), folder)
        candidates_df = semi_join(
            scan_version.read(), duplicate_keys_df, keys
        ).withColumn("_read", lit(1))
        candidates_df = candidates_df.unionByName(
            layout.apply(catchup_df).withColumn("_read", lit(2))
        )
        latest_df = latest_per_key(candidates_df, keys, ["_read", updated_at_column])
        merge_result = merge_into(
            table, latest_df, keys, base=scan_version, collapse_matches=True
        )
    log_merge(table.path, merge_result)
    return merge_result
