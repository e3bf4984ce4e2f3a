"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

# Folders and files created by this process. Nothing else is ever deleted.
_own_paths: set[str] = set()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def list_matching_names(
    spark: SparkSession, folder: str, pattern: str, last: int = 0
) -> list[str]:
    """Return the sorted names in ``folder`` matching a glob, or only the final ``last`` if nonzero."""
    filesystem, path = _get_filesystem_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    statuses = filesystem.globStatus(path) or []
    return [statuses[i].getPath().getName() for i in range(len(statuses))[-last:]]


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, for use by processes with different file system defaults."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, path = _get_filesystem_and_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    filesystem, path = _get_filesystem_and_path(spark, file)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    filesystem, path = _get_filesystem_and_path(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"another writer has created {file}")
    _own_paths.add(file)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if not filesystem.rename(_get_filesystem_and_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def new_folder_path(parent: str, prefix: str) -> str:
    """Generate a unique folder path under ``parent`` and register it as owned by this process."""
    folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _own_paths.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a path if this process owns it, and return whether it was owned.

    Owned paths are those from ``new_folder_path`` or ``publish_text``, and their direct children.
    """
    if not {folder, folder.rpartition("/")[0]} & _own_paths:
        return False
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.delete(path, True)
    _own_paths.discard(folder)
    return True


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = new_folder_path(parent, prefix)
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
