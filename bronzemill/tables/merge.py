"""Copy-on-write upsert that rewrites only the folders containing a matched key.

1. Stage the source as data files. All later steps read the staged files, so they see a consistent
   snapshot even if the source keeps changing. A stable source skips this step.
2. Compare the key columns of both sides to find the target folders with matched keys and to
   detect ambiguous matches.
3. Write those folders' unmatched rows alongside the source rows, and swap the folders in one commit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame

from bronzemill.errors import AmbiguousMatch, ConfigurationError
from bronzemill.functions.columns import quote_identifiers
from bronzemill.operators.keys import SourceKeyStats, compute_key_stats
from bronzemill.operators.profile import sample_lines
from bronzemill.operators.schema import common_columns, merged_schema
from bronzemill.operators.upsert import build_upserted_rows, anti_join
from bronzemill.scratch import scratch_folder
from bronzemill.session import run_concurrently
from bronzemill.tables.files import PendingWrite, FileSet
from bronzemill.tables.overlap import KeyOverlap, find_key_overlap
from bronzemill.tables.table import BronzeTable, Version


@dataclass(frozen=True)
class MergeResult:
    """Result of a committed merge. Row counts refer to source rows; null keys count as inserts."""

    version: Version
    n_source_rows: int
    n_updated: int
    n_inserted: int
    n_null_keys: int
    n_folders_rewritten: int
    sample: Sequence[str]


@dataclass(frozen=True)
class _StagedSource:
    """Merge source: ``rows`` has the columns shared with the target, and ``data`` the staged files, if any."""

    draft: PendingWrite
    data: FileSet | None
    rows: DataFrame
    keys: SourceKeyStats
    sample: Sequence[str]


def merge_into(
    table: BronzeTable,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    base: Version | None = None,
    evolve_schema: bool = False,
    collapse_matches: bool = False,
    version_column: str | None = None,
    set_unmatched: Mapping[str, Column] | None = None,
    num_files: int | None = None,
    stable_source: bool = False,
) -> MergeResult:
    """Apply the table's layout to ``source_df`` and upsert it in one atomic commit.

    ``base`` is the version to merge into and defaults to the current one. Duplicate source rows for
    an existing key raise ``AmbiguousMatch``; duplicates for a new key are all inserted.
    Duplicate target rows for a matched key are each updated, or deduplicated with
    ``collapse_matches``. With a ``version_column``, a source row is skipped if a target row with the
    same key has an equal or newer version. ``set_unmatched`` updates columns of target rows not matched
    by the source, and ``num_files`` sets the table's file count; either rewrites the whole table.
    ``stable_source`` declares that every read returns the same rows, as with stored files. Its keys are
    then checked without staging, and its rows are written once, concurrently with the target's.
    """
    base = base or table.version()
    source_df = base.layout.apply(source_df)
    _require_keys(base, source_df, keys)
    schema = merged_schema(base.schema, source_df.schema, evolve=evolve_schema)
    target_files = (
        base.data if schema == base.schema else replace(base.data, schema=schema)
    )
    staged = _stage_source(source_df, target_files, keys, in_place=stable_source)

    with scratch_folder(table.spark, "shared-keys") as temp_folder:
        overlap = find_key_overlap(
            target_files, staged.rows, staged.keys, version_column, temp_folder
        )
        if overlap.n_ambiguous:
            staged.draft.discard()
            raise AmbiguousMatch(
                f"{overlap.n_ambiguous} stored keys ({', '.join(keys)}) have several source rows"
            )
        if collapse_matches:
            overlap = replace(overlap, repeated_in_target=False)
        affected_folders = (
            target_files.folders if set_unmatched or num_files else overlap.folders
        )
        written_files = _rewrite_folders(
            target_files.only(affected_folders),
            staged,
            overlap,
            set_unmatched or {},
            num_files,
        )

    metrics = {
        "n_source_rows": staged.keys.n_rows,
        "n_updated": overlap.n_keys,
        "n_inserted": staged.keys.n_rows - overlap.n_keys - overlap.n_stale,
        "n_null_keys": staged.keys.n_null,
        "n_folders_rewritten": len(affected_folders),
    }
    merged_version = base.with_data(
        target_files.without(affected_folders).plus(written_files)
    )
    return MergeResult(
        table.commit(merged_version, "merge", **metrics),
        sample=staged.sample,
        **metrics,
    )


def _stage_source(
    source_df: DataFrame, target_files: FileSet, keys: Sequence[str], in_place: bool
) -> _StagedSource:
    pending_write = PendingWrite(target_files)
    aligned_df = source_df.to(target_files.schema)
    staged_files = None if in_place else pending_write.write(aligned_df)
    df = (staged_files.read() if staged_files else aligned_df).select(
        *quote_identifiers(common_columns(target_files.schema, source_df.schema))
    )
    key_stats, sample = run_concurrently(
        target_files.spark,
        [partial(compute_key_stats, df, keys), partial(sample_lines, df)],
    )
    return _StagedSource(pending_write, staged_files, df, key_stats, sample)


def _rewrite_folders(
    target_files: FileSet,
    staged: _StagedSource,
    overlap: KeyOverlap,
    set_unmatched: Mapping[str, Column],
    num_files: int | None,
) -> FileSet:
    """Write the folders that replace ``target_files``: its unmatched rows plus the source rows."""
    keys = staged.keys.rows.columns
    target_df = target_files.read()
    unmatched_df = anti_join(target_df, overlap.keys, keys).withColumns(
        dict(set_unmatched)
    )

    # Staged rows can be reused unless some are stale, or need column values or duplicate counts from the target.
    needs_target = (
        len(staged.rows.columns) < len(target_files.schema)
        or overlap.repeated_in_target
    )
    if needs_target or overlap.n_stale or num_files:
        updates_df = (
            anti_join(staged.rows, overlap.stale, keys)
            if overlap.n_stale
            else staged.rows
        )
        upserted_df = (
            build_upserted_rows(target_df, updates_df, keys)
            if needs_target
            else updates_df
        )
        written_files = PendingWrite(target_files).write(
            unmatched_df.unionByName(upserted_df), num_files
        )
        staged.draft.discard()
        return written_files
    if not staged.keys.n_rows and not target_files.folders:
        staged.draft.discard()
        return target_files
    write_source = partial(staged.draft.write, staged.rows)
    if not target_files.folders:
        return staged.data or write_source()

    # A broadcast join preserves the input partitioning, so the rows can be written as is.
    write_unmatched = (
        PendingWrite.write_as_is if staged.keys.is_broadcast else PendingWrite.write
    )
    if staged.data:
        return write_unmatched(staged.draft, unmatched_df)
    source_files, unmatched_files = run_concurrently(
        target_files.spark,
        [
            write_source,
            partial(write_unmatched, PendingWrite(target_files), unmatched_df),
        ],
    )
    return source_files.plus(unmatched_files)


def _require_keys(base: Version, source_df: DataFrame, keys: Sequence[str]) -> None:
    if not keys or isinstance(keys, str):
        raise ConfigurationError("a merge needs a list of key columns")
    base.layout.require_stored(keys)
    shared_columns = {
        name.lower() for name in common_columns(base.schema, source_df.schema)
    }
    missing_keys = [key for key in keys if key.lower() not in shared_columns]
    if missing_keys:
        raise ConfigurationError(
            f"source and table must both have the key {', '.join(missing_keys)}"
        )
