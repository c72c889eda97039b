"""Helpers for small metadata files on any Hadoop-compatible file system, and for streaming large files in tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_in_task(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for ``uri``, for Python workers, which have no JVM access."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file for random access to its raw bytes."""
    fs, path = resolve_in_task(uri)
    return fs.open_input_file(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def _paths_of(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths of a ``FileStatus`` array, fetched from the JVM as a single string."""
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    joined = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
        if paths
        else ""
    )
    return sorted(joined.split("\0")) if joined else []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (
        path.rpartition("/")[2] for path in _paths_of(spark, fs.listStatus(hadoop_path))
    )
    return [name for name in names if not name.startswith(("_", "."))]


def list_subfolders(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> list[tuple[str, str]]:
    """Return (folder, child name) pairs for ``folders`` under ``root``. Only wildcards require listing ``root``."""
    if not folders:
        return []
    escaped_root = "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in root)
    fs, pattern = resolve(
        spark, f"{escaped_root}/{{{','.join(f'{folder}/*' for folder in folders)}}}"
    )
    return [
        tuple(path.split("/")[-2:]) for path in _paths_of(spark, fs.globStatus(pattern))
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(resolve(spark, source)[1], target_path)
    ):
        raise OSError(f"could not publish {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically by renaming a temporary file. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)
