"""List and read a mounted directory on the executors, without collecting paths on the driver."""

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import isnull, timestamp_millis

from gustline.sources.scratch import materialize

# File names that Spark's readers ignore: markers, checksums and in-progress copies.
_HIDDEN_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
# Modification time and length are null for directories.
_ENTRY_SCHEMA = "name string, modified_millis long, length long"
_CONTENT_SCHEMA = "name string, modified_millis long, content binary"
# The error class that Spark's readers use for an unreadable file.
_READ_FAILED = "[FAILED_READ_FILE]"


def list_mounted_files(spark: SparkSession, root: str) -> DataFrame:
    """List each non-hidden, non-empty file's `name` relative to `root`, `modified_at` and `length`.

    Runs one job per tree level, which scans its directories in parallel and materializes the result.
    """

    def list_entries(directory: Row) -> Iterator[tuple[str, int | None, int | None]]:
        # Skip files and directories that are moved or deleted during the listing.
        with suppress(FileNotFoundError), os.scandir(
            os.path.join(root, directory.name)
        ) as entries:
            for entry in entries:
                if _HIDDEN_NAME_PATTERN.search(entry.name):
                    continue
                name = os.path.join(
                    directory.name, os.fsencode(entry.name).decode(errors="replace")
                )
                with suppress(FileNotFoundError):
                    if entry.is_dir():
                        yield name, None, None
                    elif length := entry.stat().st_size:
                        yield name, entry.stat().st_mtime_ns // 1_000_000, length

    sc, levels = spark.sparkContext, []
    directories = sc.parallelize([Row(name="")], 1)
    while True:
        levels.append(
            materialize(
                spark.createDataFrame(directories.flatMap(list_entries), _ENTRY_SCHEMA)
            )
        )
        subdirectories = levels[-1].filter(isnull("modified_millis"))
        if subdirectories.isEmpty():
            break
        directories = subdirectories.repartition(sc.defaultParallelism).rdd
    files = reduce(DataFrame.union, levels).dropna()
    return files.select("name", _modified_at(), "length")


def read_mounted_files(file_names: DataFrame, root: str, num_tasks: int) -> DataFrame:
    """Read the given small files and return their `name`, `modified_at` and full `content`.

    Files with a checksum sidecar are skipped, because only Spark's readers verify checksums.
    Files that have become empty are also skipped.
    """

    def read_file(row: Row) -> Iterator[tuple[str, int, bytes]]:
        path = Path(root, row.name)
        if os.path.exists(path.with_name(f".{path.name}.crc")):
            return
        try:
            with path.open("rb") as file:
                file_stat = os.fstat(file.fileno())
                content = file.read(file_stat.st_size)
        except OSError as error:
            raise OSError(f"{_READ_FAILED} {error}") from error
        if content:
            yield row.name, file_stat.st_mtime_ns // 1_000_000, content

    # A retried task must read the same files in the same order.
    partitioned = (
        file_names.toDF("name")
        .repartition(num_tasks, "name")
        .sortWithinPartitions("name")
    )
    files = file_names.sparkSession.createDataFrame(
        partitioned.rdd.flatMap(read_file), _CONTENT_SCHEMA
    )
    return files.select("name", _modified_at(), "content")


def _modified_at() -> Column:
    return timestamp_millis("modified_millis").alias("modified_at")
