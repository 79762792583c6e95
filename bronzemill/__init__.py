"""Load relational tables and document collections into a lakehouse's bronze layer with PySpark.

This package exports the batch jobs and their input types. Streaming loads are in
``bronzemill.streaming``; data quality checks and other DataFrame operators are in ``bronzemill.operators``.
"""

from bronzemill.errors import (
    AmbiguousMatch,
    ConcurrentCommit,
    ConfigurationError,
    IngestionError,
    SchemaMismatch,
    TableNotFound,
)
from bronzemill.operators.documents import DocumentSchema
from bronzemill.plans.daily import run_loads
from bronzemill.plans.erasure import erase
from bronzemill.plans.flat_tables import load_flat_tables
from bronzemill.plans.full_load import full_load, load_collection, load_relational_table
from bronzemill.plans.incremental import (
    apply_guarded_runs,
    apply_runs,
    incremental_append,
    incremental_load,
)
from bronzemill.plans.live import load_live_collection
from bronzemill.plans.periods import backfill_months, load_in_quarters, repair_months
from bronzemill.plans.snapshots import (
    merge_marking_deleted,
    merge_setting_aside,
    merge_snapshot,
)
from bronzemill.plans.summaries import DailySummary, refresh_summary
from bronzemill.plans.validation import load_with_quarantine
from bronzemill.session import build_session
from bronzemill.sources.collections import Collection
from bronzemill.sources.relational import RelationalTable
from bronzemill.tables.layout import Layout
from bronzemill.tables.maintenance import compact, unused_files
from bronzemill.tables.reads import changes_between, read_period
from bronzemill.tables.sql import run_sql
from bronzemill.tables.table import BronzeTable

__all__ = [
    "AmbiguousMatch",
    "BronzeTable",
    "Collection",
    "ConcurrentCommit",
    "ConfigurationError",
    "DailySummary",
    "DocumentSchema",
    "IngestionError",
    "Layout",
    "RelationalTable",
    "SchemaMismatch",
    "TableNotFound",
    "apply_guarded_runs",
    "apply_runs",
    "backfill_months",
    "build_session",
    "changes_between",
    "compact",
    "erase",
    "full_load",
    "incremental_append",
    "incremental_load",
    "load_collection",
    "load_flat_tables",
    "load_in_quarters",
    "load_live_collection",
    "load_relational_table",
    "load_with_quarantine",
    "merge_marking_deleted",
    "merge_setting_aside",
    "merge_snapshot",
    "read_period",
    "refresh_summary",
    "repair_months",
    "run_loads",
    "run_sql",
    "unused_files",
]
