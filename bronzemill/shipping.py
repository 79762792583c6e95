"""Distribute files to executors, including this package on clusters where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import SparkSession

from bronzemill.scratch import scratch_folder
from bronzemill.storage import join_path, write_bytes_atomic, qualify_path

_PACKAGE_DIR = Path(__file__).parent
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        sc.addPyFile(_write_scratch_file(spark, ".zip", [zip_buffer.getvalue()]))
        _shipped_app_ids.add(sc.applicationId)


def broadcast_file(spark: SparkSession, chunks: Iterable[bytes]) -> str:
    """Distribute a file to each executor for the application's lifetime and return its ``SparkFiles`` name.

    A broadcast variable would be unpickled in every Python worker, whereas all workers can memory-map one file.
    """
    path = _write_scratch_file(spark, ".bin", chunks)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def _write_scratch_file(
    spark: SparkSession, suffix: str, chunks: Iterable[bytes]
) -> str:
    folder = scratch_folder(spark, _PACKAGE_DIR.name)
    path = qualify_path(spark, join_path(folder.path, folder.name + suffix))
    write_bytes_atomic(spark, path, chunks)
    return path
