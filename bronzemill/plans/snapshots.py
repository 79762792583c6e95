"""Snapshot merges: upsert an entire source without watermark filtering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructField, StructType

from bronzemill.functions.columns import column
from bronzemill.operators.keys import (
    deduplicate_keeping_null_keys,
    find_duplicate_keys,
    split_ambiguous,
)
from bronzemill.operators.schema import merged_schema
from bronzemill.plans.reporting import log, log_merge, log_read_summary
from bronzemill.scratch import materialize, scratch_folder
from bronzemill.sources.base import Source, extract
from bronzemill.tables.layout import Layout
from bronzemill.tables.merge import MergeResult, merge_into
from bronzemill.tables.table import BronzeTable


@dataclass(frozen=True)
class DeletionReport:
    """A merge result and the total count of soft-deleted rows, including those from earlier runs."""

    merge: MergeResult
    n_marked_deleted: int


def merge_snapshot(
    source: Source | DataFrame,
    table: BronzeTable,
    keys: Sequence[str],
    *,
    newest_by: Sequence[str] = (),
    layout: Layout | None = None,
    evolve_schema: bool = False,
    num_files: int | None = None,
    stable_source: bool = False,
) -> MergeResult:
    """Upsert every source row, including changes that a watermark would miss.

    If the source can have several versions of a key, ``newest_by`` orders them. Given a ``layout``
    (which includes the table format), the first run creates the table and later runs require it to match.
    See ``merge_into`` for the other options.
    """
    current = table.latest() if layout else table.version()
    extracted = extract(
        table.spark,
        source,
        current.source_schema if current and not evolve_schema else None,
    )
    source_df = (
        deduplicate_keeping_null_keys(extracted.rows, keys, newest_by)
        if newest_by
        else extracted.rows
    )
    base = table.open(source_df, layout) if layout else current
    merge_result = merge_into(
        table,
        source_df,
        keys,
        base=base,
        evolve_schema=evolve_schema,
        num_files=num_files,
        stable_source=stable_source,
    )
    log_read_summary(
        f"the source of {table.path}",
        source_df.schema,
        merge_result.sample,
        extracted.count_left_out(),
    )
    log_merge(table.path, merge_result)
    return merge_result


def merge_marking_deleted(
    source: Source | DataFrame,
    table: BronzeTable,
    keys: Sequence[str],
    flag: str = "is_deleted",
) -> DeletionReport:
    """Upsert every source row, and soft-delete rows missing from the source by setting ``flag``.

    Soft-deleted rows keep their values. The flag column is added if the table does not have it.
    """
    base = table.version()
    fallback_schema = base.source_schema and StructType(
        [f for f in base.source_schema if f.name != flag]
    )
    active_df = extract(table.spark, source, fallback_schema).rows.withColumn(
        flag, lit(False)
    )
    schema_with_flag = merged_schema(
        base.schema, StructType([StructField(flag, BooleanType())]), evolve=True
    )
    base = base.with_data(replace(base.data, schema=schema_with_flag))
    merge_result = merge_into(
        table, active_df, keys, base=base, set_unmatched={flag: lit(True)}
    )
    report = DeletionReport(
        merge_result, merge_result.version.read().where(column(flag)).count()
    )
    log_merge(table.path, merge_result)
    log.info("%s: %d rows are marked deleted", table.path, report.n_marked_deleted)
    return report


def merge_setting_aside(
    source: Source | DataFrame,
    table: BronzeTable,
    keys: Sequence[str],
    quarantine: BronzeTable,
) -> MergeResult:
    """Upsert the source, quarantining duplicate keys that match the target instead of failing.

    ``quarantine`` is overwritten with all source rows for those keys, and their target rows are left
    unchanged. The quarantine is committed first, so no row is lost if the job stops between commits.
    """
    spark, base = table.spark, table.version()
    with scratch_folder(spark, "source") as source_folder, scratch_folder(
        spark, "keys"
    ) as keys_folder:
        source_df = materialize(
            extract(spark, source, base.source_schema).rows, source_folder
        )
        duplicate_keys_df = materialize(
            find_duplicate_keys(source_df, base.read(), keys), keys_folder
        )
        ambiguous_df, valid_df = split_ambiguous(source_df, duplicate_keys_df, keys)
        quarantine_version = quarantine.overwrite(ambiguous_df.hint("rebalance"))
        merge_result = merge_into(table, valid_df, keys, base=base)
    log_merge(table.path, merge_result)
    log.info(
        "%s holds %d ambiguous rows", quarantine.path, quarantine_version.read().count()
    )
    return merge_result
