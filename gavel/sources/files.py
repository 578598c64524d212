"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, after: str = "") -> list[str]:
    """List the names in ``folder`` that start with ``after``, sorted and with that prefix removed.

    A missing directory gives an empty list. The listing is fetched from the JVM as a single string, because a streaming
    table has an entry for every micro-batch ever run.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    names = [path.rpartition("/")[2] for path in listing.splitlines()]
    return sorted(name.removeprefix(after) for name in names if name.startswith(after))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, atomically if the file system supports it. ``target`` must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    target_path = _get_fs_and_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def as_stream_source(spark: SparkSession, path: str) -> str:
    """Convert a single-file ``path`` to a glob, since file stream sources only accept directories and globs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/{{{name}}}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read the small text file at ``path`` into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file. ``path`` must not exist."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def get_mtime(spark: SparkSession, path: str) -> float:
    """Return the modification time of ``path`` in seconds since the epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def make_mtime_setter(spark: SparkSession, path: str) -> Callable[[float], None]:
    """Return a setter for the modification time (see :func:`get_mtime`) that works even after the session stops."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return lambda mtime: fs.setTimes(hadoop_path, int(mtime * 1000), -1)


@dataclass(frozen=True)
class Journal:
    """A log of numbered JSON files whose latest entry is the current state. Each entry is committed by one rename."""

    spark: SparkSession
    folder: str

    def last_path(self) -> str | None:
        """Return the path of the latest entry, or ``None`` if the journal is empty."""
        names = self._names()
        return f"{self.folder}/{names[-1]}" if names else None

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        path = self.last_path()
        return json.loads(read_text(self.spark, path)) if path else {}

    def add(self, **entry) -> str:
        """Append ``entry`` and return its path."""
        return self.add_after(self.last_path(), **entry)

    def add_after(self, last_path: str | None, /, **entry) -> str:
        """Like :meth:`add`, but raise ``OSError`` if another writer has already appended after ``last_path``."""
        sequence_number = (
            int(last_path.rpartition("/")[2].removesuffix(".json")) + 1
            if last_path
            else 1
        )
        path = f"{self.folder}/{sequence_number:010d}.json"
        write_text(self.spark, path, json.dumps(entry))
        return path

    def _names(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]
