"""File system helpers and atomic directory writes.

Output is staged under a hidden name, which Spark's readers skip, and renamed once complete. Like
Spark's own streaming checkpoints, this requires a file system with atomic directory renames.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clickmill.jvm import hadoop_path

_log = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.isFile(fs_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files in a directory and its subdirectories."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def common_root(spark: SparkSession, source: str) -> str:
    """Return the base directory of a path or glob as a URL-encoded absolute path."""
    prefix = re.split(r"[*?\[{]", source)[0]
    base_dir = (
        posixpath.dirname(prefix)
        if prefix != source or is_file(spark, source)
        else source
    )
    fs, fs_path = hadoop_path(spark, base_dir or ".")
    return fs.makeQualified(fs_path).toUri().getRawPath()


def iterate_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield non-hidden entry names in listing order, or nothing if the directory is missing."""
    fs, fs_path = hadoop_path(spark, path)
    if fs.exists(fs_path):
        entries = fs.listStatusIterator(fs_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden entries. Intended for small directories."""
    return sorted(iterate_names(spark, path))


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has any non-hidden entry, stopping at the first one found."""
    return any(iterate_names(spark, path))


class OwnFolder:
    """A directory created by the current run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = posixpath.join(parent, f"_pending-{uuid.uuid4().hex}")

    def publish(self, target: str) -> None:
        """Rename the directory to ``target``, which must not exist."""
        self._rename(self.path, target)
        self.path = target

    def succeed(self, target: str, archive_path: str) -> None:
        """Replace ``target`` after moving it to ``archive_path``, which must not exist."""
        self._rename(target, archive_path)
        self.publish(target)

    def publish_child(self, name: str, target: str) -> None:
        """Move one entry of the directory to ``target``, which must not exist."""
        self._rename(f"{self.path}/{name}", target)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, fs_path = hadoop_path(self._spark, self.path)
        fs.delete(fs_path, True)

    def _rename(self, source: str, target: str) -> None:
        fs, destination = hadoop_path(self._spark, target)
        if fs.exists(destination):
            raise FileExistsError(target)
        fs.mkdirs(destination.getParent())
        if not fs.rename(hadoop_path(self._spark, source)[1], destination):
            raise OSError(f"could not rename {source} to {target}")
        _log.info("published %s", target)


@contextmanager
def new_folder(spark: SparkSession, target: str) -> Iterator[OwnFolder]:
    """Yield a staging directory and rename it to ``target`` if the block succeeds.

    Raises ``FileExistsError`` instead of overwriting an existing target.
    """
    if exists(spark, target):
        raise FileExistsError(target)
    staging = OwnFolder(spark, posixpath.dirname(target.rstrip("/")))
    try:
        yield staging
        staging.publish(target)
    except Exception:
        staging.remove()
        raise
