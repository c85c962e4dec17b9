"""Staged overwrites: replace a table directory or its partitions only after the write succeeds."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from gustline.sources.storage import (
    TemporaryFolder,
    list_entry_names,
    exists,
    move,
    resolve_hadoop_path,
)

# Fingerprints of the leaf directories committed by this application. Each is a hash of the file
# names, which contain the write ID. Only these directories are ever deleted when replaced.
_OWN_FOLDERS: set[int] = set()


class Staging:
    """Two-step commit protocol for replacing a table's files.

    New files are written under `_staging`, next to the table, so a failed write leaves the table
    intact. A single rename marks them as ready. They are then moved into place; if a crash
    interrupts the move, the table's next writer completes it. Replaced files from earlier runs are
    archived under `_replaced` rather than deleted, subject to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        parent, _, name = location.rpartition("/")
        self._spark, self._location = spark, location
        self._attempts = f"{parent}/_staging/{name}"
        self._replaced = f"{parent}/_replaced/{name}"
        self._ready = f"{self._attempts}/ready"

    @contextmanager
    def attempt(self, *, whole: bool) -> Iterator[str]:
        """Yield a staging path for a full or partition overwrite, and mark it ready on success."""
        temp_dir = TemporaryFolder(self._spark, self._attempts)
        try:
            yield f"{temp_dir.path}/{'whole' if whole else 'parts'}"
            move(self._spark, temp_dir.path, self._ready)
        finally:
            temp_dir.remove()

    def is_ready(self) -> bool:
        """Return whether a completed write is waiting to be committed."""
        return exists(self._spark, self._ready)

    @contextmanager
    def moving_in(self, *, is_own: bool) -> Iterator[None]:
        """Move staged files into place. The commit is pending until the `with` block succeeds."""
        archive_path = (
            f"{self._replaced}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        partition_suffixes = [
            f"/{partition}" for partition in self.partitions(f"{self._ready}/parts")
        ]
        suffix_by_source = {
            f"{self._ready}/parts{suffix}": suffix for suffix in partition_suffixes
        }
        if exists(self._spark, f"{self._ready}/whole"):
            suffix_by_source[f"{self._ready}/whole"] = ""
        for source, suffix in suffix_by_source.items():
            target = self._location + suffix
            if exists(self._spark, target):
                fingerprint = self._files_in(target)
                self._retire(
                    target, f"{archive_path}/files{suffix}", fingerprint in _OWN_FOLDERS
                )
                _OWN_FOLDERS.discard(fingerprint)
            move(self._spark, source, target)
            if is_own and (fingerprint := self._files_in(target)):
                _OWN_FOLDERS.add(fingerprint)
        yield
        self._retire(self._ready, f"{archive_path}/staging", is_own)

    def partitions(self, folder: str) -> list[str]:
        """Return the leaf partition paths relative to `folder`, such as `a=1/b=2`."""
        paths = []
        for name in list_entry_names(self._spark, folder, "*=*"):
            paths += [
                f"{name}/{subpath}" for subpath in self.partitions(f"{folder}/{name}")
            ] or [name]
        return paths

    def _files_in(self, folder: str) -> int | None:
        names = list_entry_names(self._spark, folder)
        return (
            hash(frozenset(names))
            if names and not any("=" in name for name in names)
            else None
        )

    def _retire(self, folder: str, archive_path: str, is_own: bool) -> None:
        if is_own:
            file_system, path = resolve_hadoop_path(self._spark, folder)
            file_system.delete(path, True)
        else:
            move(self._spark, folder, archive_path)
