"""Loading a nested collection into flat bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from bronzemill.operators.flatten import flatten
from bronzemill.session import run_concurrently
from bronzemill.tables.table import BronzeTable, Version


def load_flat_tables(
    collection: DataFrame, keys: Sequence[str], root: str, name: str
) -> dict[str, Version]:
    """Flatten the collection and overwrite ``<root>/bronze/<name>_<part>`` for each resulting table.

    All parts are written before any is committed, so a failed write leaves every table unchanged.
    ``collection`` is read once per part and must not change between reads. Bronze versions are
    immutable, so they are safe inputs.
    """
    spark = collection.sparkSession
    flat_dfs = flatten(collection, keys)
    tables = {
        part: BronzeTable.under(spark, root, f"{name}_{part}") for part in flat_dfs
    }
    staged_versions = run_concurrently(
        spark, [partial(tables[part].replacement, df) for part, df in flat_dfs.items()]
    )
    return {
        part: tables[part].commit(version, "overwrite")
        for part, version in zip(flat_dfs, staged_versions)
    }
