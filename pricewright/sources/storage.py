"""Path utilities backed by the same Hadoop file systems that Spark reads from."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError, with `description` in the message, if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing {description}: {path}")


def list_subfolders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the names of the immediate subdirectories of `path` that match the glob `pattern`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def has_unexpected_entries(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether `path` is a file or contains anything other than subdirectories matching the glob `pattern`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    return len(list_subfolders(spark, path, pattern)) < len(
        file_system.listStatus(hadoop_path)
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers that accept patterns treat `path` literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a `qualify_path` URI; Python workers cannot use the Hadoop API."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, raising OSError if `new_path` already exists or the rename fails."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
