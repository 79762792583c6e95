"""Helpers to create a Spark session and share it between jobs. The library works with any session."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing each expression's Python call site takes a third of a small job's runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Rebalanced writes produce one file per shuffle partition, so this sets the target file size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Lets large merges use a shuffled hash join instead of sorting full rows for a sort-merge join.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "256m",
    # Unlike legacy INT96, this encoding has the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Standard JSON allows duplicate keys. Without this, such lines fall back to the slow parser.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")

_settings_lock = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override spark-submit config, which overrides the SQL defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block.

    Concurrent jobs may request the same value; the last one to exit restores the original.
    """
    with _settings_lock:
        original_value, ref_count = _active_overrides.get((spark, key)) or (
            spark.conf.get(key, None),
            0,
        )
        _active_overrides[spark, key] = original_value, ref_count + 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            original_value, ref_count = _active_overrides.pop((spark, key))
            if ref_count > 1:
                _active_overrides[spark, key] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?b?", threshold.strip().lower()
    ).groups()
    return int(size) * 1024 ** _BYTE_UNITS.index(unit)


def run_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent jobs concurrently on one session, submitting them and returning results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
