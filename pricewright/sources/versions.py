"""Versioned output directories, so that reruns never need to delete data.

Each write goes to the next numbered subdirectory (`v1`, `v2`, ...) and gets a commit marker on completion.
Readers use the latest committed version. A failed rerun therefore leaves the last good output in place,
and a successful one does not affect jobs that are still reading it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pricewright.sources import storage

VERSION_GLOB = "v[0-9]*"
COMMIT_MARKER = "_COMMITTED"
COMPLETE_MARKER_CONTENT = b"whole"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version directory under `path` and commit it if the block exits without an error.

    Raise FileExistsError if `path` has unversioned content, because a version would hide it from readers.
    """
    if storage.has_unexpected_entries(spark, path, VERSION_GLOB):
        raise FileExistsError(f"{path} holds something other than earlier output")
    version_dir = f"{path}/v{max(_list_version_numbers(spark, path), default=0) + 1}"
    yield version_dir
    storage.write_bytes(spark, f"{version_dir}/{COMMIT_MARKER}", b"")


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version directory, or `path` if it is unversioned (e.g. written by another tool)."""
    version_dirs = [
        f"{path}/v{version}"
        for version in sorted(_list_version_numbers(spark, path), reverse=True)
    ]
    for version_dir in version_dirs:
        if storage.exists(spark, f"{version_dir}/{COMMIT_MARKER}"):
            return version_dir
    if version_dirs:
        raise FileNotFoundError(f"No write to {path} has finished")
    return path


@contextmanager
def saving_together(
    spark: SparkSession, path: str, artifact_name: str
) -> Iterator[None]:
    """Mark a multi-part artifact under `path` as incomplete until the block that saves it exits without an error."""
    storage.write_bytes(spark, _completion_marker_path(path, artifact_name), b"")
    yield
    storage.write_bytes(
        spark, _completion_marker_path(path, artifact_name), COMPLETE_MARKER_CONTENT
    )


def require_complete_save(spark: SparkSession, path: str, artifact_name: str) -> None:
    """Raise if the artifact's last save is incomplete, since its parts may then come from different saves."""
    if (
        storage.exists(spark, _completion_marker_path(path, artifact_name))
        and storage.read_bytes(spark, _completion_marker_path(path, artifact_name))
        != COMPLETE_MARKER_CONTENT
    ):
        raise RuntimeError(
            f"The last save of the {artifact_name} in {path} has not finished; run it again"
        )


def _completion_marker_path(path: str, artifact_name: str) -> str:
    return f"{path}/_{artifact_name.upper().replace(' ', '_')}"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name[1:])
        for name in storage.list_subfolders(spark, path, VERSION_GLOB)
        if name[1:].isdecimal()
    ]
