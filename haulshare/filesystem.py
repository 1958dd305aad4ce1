"""File system operations that DataFrame readers and writers lack. They work on any Hadoop-compatible store."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape the wildcard characters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in ``folder`` that match ``pattern``, sorted by name."""
    file_system, hadoop_pattern = resolve_hadoop_path(
        spark, f"{literal(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_pattern) or []
    )


def entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of the direct children of ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield statuses.next().getPath().getName()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or None for a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports file paths."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
