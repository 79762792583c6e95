"""The daily batch of full loads, where one failed load does not stop the others.

Scheduling is left to the external scheduler that calls ``spark-submit``.
"""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import timedelta
from functools import partial
from time import sleep
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import union_all
from bronzemill.plans.full_load import (
    LoadReport,
    load_collection,
    load_relational_table,
)
from bronzemill.plans.reporting import log
from bronzemill.session import run_concurrently
from bronzemill.sources.base import redact
from bronzemill.sources.collections import Collection
from bronzemill.sources.relational import RelationalTable

_LOADERS_BY_KIND = {
    "relational": (load_relational_table, RelationalTable),
    "collection": (load_collection, Collection),
}


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one load: a ``report`` on success, or the last ``error`` on failure."""

    source_name: str
    attempts: int
    report: LoadReport | None = None
    error: str | None = None


@dataclass(frozen=True)
class _LoadTask:
    source_name: str
    table_name: str
    run: Callable[[], LoadReport] = field(repr=False)
    password: str | None = field(repr=False)


def run_loads(
    spark: SparkSession,
    loads: Sequence[Mapping[str, Any]],
    root: str,
    *,
    retries: int = 1,
    retry_wait: timedelta = timedelta(minutes=4),
    max_at_once: int = 1,
) -> list[LoadOutcome]:
    """Start the loads in order, retrying failures and continuing with the remaining loads.

    Each load specifies a ``kind`` (``relational`` or ``collection``) and the parameters of
    ``load_relational_table`` or ``load_collection``. All loads are validated before any starts.
    ``max_at_once`` sets the concurrency, so small tables can load alongside a large one.
    """
    tasks = [
        _validate_load(spark, number, load, root)
        for number, load in enumerate(loads, 1)
    ]
    duplicate_tables = [
        name
        for name, count in Counter(task.table_name for task in tasks).items()
        if count > 1
    ]
    if duplicate_tables:
        raise ConfigurationError(
            f"several loads would write {', '.join(duplicate_tables)}"
        )
    jobs = [partial(_run_with_retries, task, retries, retry_wait) for task in tasks]
    return run_concurrently(spark, jobs, max_at_once)


def outcome_report(spark: SparkSession, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """Return one row per load, with row and column counts read back from its table."""

    def summarize_outcome(outcome: LoadOutcome) -> DataFrame:
        df = outcome.report.version.read() if outcome.report else spark.range(0)
        return df.agg(
            lit(outcome.source_name).alias("source_name"),
            lit("succeeded" if outcome.report else "failed").alias("outcome"),
            lit(outcome.attempts).alias("attempts"),
            (F.count("*") if outcome.report else lit(None))
            .cast("bigint")
            .alias("n_rows"),
            lit(len(df.columns) if outcome.report else None)
            .cast("int")
            .alias("n_columns"),
        )

    return union_all(map(summarize_outcome, outcomes))


def _validate_load(
    spark: SparkSession, number: int, load: Mapping[str, Any], root: str
) -> _LoadTask:
    params = {name: value for name, value in load.items() if value not in (None, "")}
    kind = params.pop("kind", None)
    if kind not in _LOADERS_BY_KIND:
        raise ConfigurationError(
            f"load {number} needs a kind: {' or '.join(_LOADERS_BY_KIND)}"
        )
    loader, source_type = _LOADERS_BY_KIND[kind]
    signature = inspect.signature(loader)
    try:
        read_options = signature.bind(spark, root=root, **params).arguments.get(
            "reading", {}
        )
    except TypeError as error:
        raise ConfigurationError(f"load {number}: {error}") from None
    unknown_params = sorted(
        set(read_options) - {source_field.name for source_field in fields(source_type)}
    )
    if unknown_params:
        raise ConfigurationError(
            f"load {number}: unknown parameter {', '.join(unknown_params)}"
        )
    source_name = params.get("table") or params["collection"]
    run_load = partial(loader, spark, root=root, **params)
    return _LoadTask(
        source_name, params.get("name", source_name), run_load, params.get("password")
    )


def _run_with_retries(
    load: _LoadTask, retries: int, retry_wait: timedelta
) -> LoadOutcome:
    for attempt in range(1, retries + 2):
        try:
            return LoadOutcome(load.source_name, attempt, report=load.run())
        except Exception as error:
            error_message = redact(str(error), load.password)
            log.warning(
                "attempt %d to load %s failed: %s",
                attempt,
                load.source_name,
                error_message,
            )
        if attempt <= retries:
            sleep(retry_wait.total_seconds())
    return LoadOutcome(load.source_name, attempt, error=error_message)
