"""File system operations that the DataFrame API lacks, for any storage that Spark can read."""

import re
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in `folder` that match a glob pattern, or return 0 if it doesn't exist."""
    return len(_list_entries(spark, folder, pattern))


def list_entry_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the entry names matching a glob pattern, or an empty list if `folder` is missing."""
    return [
        status.getPath().getName() for status in _list_entries(spark, folder, pattern)
    ]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic on any storage. It must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so it is independent of the working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme and host."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class TemporaryFolder:
    """A newly created directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        path = f"{parent.rstrip('/')}/gustline-{uuid4().hex}"
        self._file_system, self._target = resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._target) or not self._file_system.mkdirs(
            self._target
        ):
            raise OSError(f"cannot make a new folder at {path}")
        self._file_system.deleteOnExit(self._target)
        self.path: str = self._file_system.makeQualified(self._target).toString()

    def remove(self) -> None:
        self._file_system.delete(self._target, True)
        self._file_system.cancelDeleteOnExit(self._target)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = _hadoop_class(spark._jvm, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_entries(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return file_system.listStatus(
        hadoop_path, _hadoop_class(spark._jvm, "GlobFilter")(pattern)
    )


@cache
def _hadoop_class(jvm, name: str):
    """Return a Hadoop class. Cached because the JVM lookup is far slower than the call itself."""
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")
