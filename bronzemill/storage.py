"""Utilities for small files and folders on any file system Spark supports (S3, HDFS, local disk)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from typing import ClassVar

from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Join path segments with single slashes, ignoring any trailing slash on ``root``."""
    return "/".join([str(root).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the lexicographically last name in ``folder`` that matches ``pattern``, or None."""
    fs, glob_path = _get_fs_and_path(spark, join_path(escape_glob(folder), pattern))
    matches = fs.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def glob_uris(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the URIs of all paths under ``folder`` that match ``pattern``."""
    fs, glob_path = _get_fs_and_path(spark, join_path(escape_glob(folder), pattern))
    return [
        match.getPath().toUri().toString() for match in fs.globStatus(glob_path) or ()
    ]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the destination exists."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, destination
    )
    if fs.exists(dst_path):
        raise FileExistsError(destination)
    if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
        raise OSError(f"{source} could not be moved to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a new file using ``write_bytes_atomic``."""
    write_bytes_atomic(spark, path, [text.encode()])


def write_bytes_atomic(spark: SparkSession, path: str, pieces: Iterable[bytes]) -> None:
    """Create a file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        for chunk in pieces:
            stream.write(chunk)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class UniqueFolder:
    """A uniquely named folder that is never shared, so its owner can safely delete it.

    When used as a context manager, the folder is deleted on exit.
    """

    _of_this_run: ClassVar[dict[str, UniqueFolder]] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._of_this_run[self.path] = self

    @classmethod
    def of_this_run(cls, path: str) -> UniqueFolder | None:
        """Return the folder at ``path`` if this process created it, otherwise None."""
        return cls._of_this_run.get(path)

    def __enter__(self) -> UniqueFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self, part: str = "") -> None:
        """Recursively delete the folder, or only the relative path ``part`` within it."""
        if ".." in part.split("/"):
            raise ValueError(f"{part} is not within {self.path}")
        fs, hadoop_path = _get_fs_and_path(self._spark, join_path(self.path, part))
        fs.delete(hadoop_path, True)
        if not part:
            self._of_this_run.pop(self.path, None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
