"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import functools
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from bronzemill.errors import ConfigurationError
from bronzemill.storage import UniqueFolder, escape_glob

MAX_LOOKUP_ROWS = 100_000


def scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return UniqueFolder(spark, checkpoint_dir or _create_local_temp_dir(), f"{prefix}-")


def materialize(df: DataFrame, folder: UniqueFolder | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "rows")
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(escape_glob(folder.path))


def materialize_lookup(df: DataFrame, folder: UniqueFolder | None = None) -> DataFrame:
    """Materialize a narrow lookup DataFrame, adding a broadcast hint if it is within ``MAX_LOOKUP_ROWS``."""
    lookup_df = materialize(df, folder)
    return broadcast(lookup_df) if lookup_df.count() <= MAX_LOOKUP_ROWS else lookup_df


@functools.cache
def _create_local_temp_dir() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='bronzemill-')).as_posix()}"
