"""Helpers for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from contextlib import suppress
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way in every process."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the modification time of a file or directory, in seconds since the Unix epoch."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist, raising an error on failure."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {hadoop_path}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset has Hive-style ``column=value`` partition directories."""
    fs, pattern = resolve_path(spark, f"{path}/*=*")
    return bool(fs.globStatus(pattern))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, target_path = resolve_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if not _claim(fs, temp_path, target_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


def _claim(fs: JavaObject, temp_path: JavaObject, target_path: JavaObject) -> bool:
    """Link or rename ``temp_path`` to ``target_path``; return False if the target exists."""
    if fs.getUri().getScheme() == "file":
        # A local rename would overwrite a concurrent writer's file, whereas a hard link fails.
        with suppress(OSError):
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            return True
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return True
    if not fs.exists(target_path):
        raise OSError(f"could not create {target_path}")
    return False
