"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, spark_partition_id, struct

from gustline.session import is_local, get_shuffle_partitions
from gustline.sources.storage import TemporaryFolder, create_marker, exists, move

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder on the shared storage that `spark.checkpoint.dir` names."""
    return _new_folder(spark).path


def _new_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = TemporaryFolder(
        spark, checkpoint_dir or Path(tempfile.gettempdir()).as_uri()
    )
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(folder.remove)
    return folder


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register a callback to run before this scope's existing scratch directories are deleted."""
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(callback)
    else:
        atexit.register(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a `with` block or decorated function on exit.

    Outside a scope they last until the application exits, since lazy results may still read them.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `rows` to scratch storage and read them back, truncating their lineage.

    Args:
        spark: Session used to read the result. Defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, spark, create_scratch_folder(spark))


def materialize_scoped(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate scratch data."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(build(), spark, folder)


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Materialize `rows` partitioned by `column`, so that filters on it can prune partitions."""
    spark = rows.sparkSession
    materialized = _write_and_reload(
        rows,
        spark,
        create_scratch_folder(spark),
        partitionBy=column,
        compression="zstd",
    )
    return materialized.select(*rows.columns)


def write_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the persistent Parquet table at `path`, building it unless an earlier run completed it.

    A failed build leaves nothing at `path`. Raises FileExistsError if `path` exists without a
    completion marker.
    """
    marker = f"{path}/_COMPLETE"
    if not exists(spark, marker):
        if exists(spark, path):
            raise FileExistsError(f"{path} exists, but isn't a completed result")
        with scratch_scope():
            staging_dir = TemporaryFolder(spark, f"{path}/../_staging")
            register_cleanup(staging_dir.remove)
            _write_and_reload(build(), spark, staging_dir.path)
            move(spark, f"{staging_dir.path}/rows", path)
            create_marker(spark, marker)
    return spark.read.parquet(path)


class RollingCheckpoint:
    """Checkpoints for iterative state. Each checkpoint is deleted once the next is written."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        return self.store_only(rows.sparkSession, lambda: rows)

    def store_only(
        self, spark: SparkSession, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Checkpoint the result of `build` and delete its intermediate scratch data."""
        previous, self._folder = self._folder, _new_folder(spark)
        with scratch_scope():
            materialized = _write_and_reload(build(), spark, self._folder.path)
        if previous:
            previous.remove()
        return materialized


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, folder: str, **layout: str
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", **layout)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def share_via_shuffle(rows: DataFrame) -> DataFrame:
    """Share `rows` across the branches of a plan through exchange reuse, without triggering a job.

    Spark reuses a shuffle only if all branches read the same rows and columns. Each row is packed
    into a single value to stop their filters and projections from being pushed below the shuffle.
    """
    packed = rows.select(
        array(struct("*")).alias("row"), spark_partition_id().alias("task")
    )
    shuffled = packed.repartitionById(
        get_shuffle_partitions(rows.sparkSession), col("task")
    )
    return shuffled.select(inline("row"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
