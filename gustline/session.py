"""Spark session setup, and the size thresholds that operators read from the session config."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeThreshold:
    """A size above which an operator switches execution strategy. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table, in uncompressed bytes.
BROADCAST_BYTES = SizeThreshold("spark.gustline.broadcastBytes", 64 * 1024 * 1024)
# Keys with at most this many rows are never split across tasks.
HOT_KEY_ROWS = SizeThreshold("spark.gustline.crowdRows", 100_000)
# Target rows per partition for a shuffle that is followed by a sort.
TASK_ROWS = SizeThreshold("spark.gustline.taskRows", 500_000)
# Maximum number of cells in a turbine-by-hour or turbine-by-turbine matrix built by one task.
MATRIX_CELLS = SizeThreshold("spark.gustline.matrixCells", 1_000_000)

_PREFERRED_CONF = {
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logger files are a few KB, and telemetry compresses so well that 4 MB is a million rows.
    "spark.sql.files.openCostInBytes": "256k",
    # Partitioned writes sort each task's rows, which should fit in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Skip the sort when a task writes to only a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Python workers retain the memory of their largest batch, and 10,000 strings make a large batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The status board's state grows with the fleet, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply preferred defaults to unset options."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not hasattr(spark, "sparkContext"):
        return spark
    cores = spark.sparkContext.defaultParallelism
    preferred_conf = {
        **_PREFERRED_CONF,
        # Spark would otherwise start one listing task for every small file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(cores, 16)),
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(200, 4 * cores)
        ),
    }
    for key, value in preferred_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "gustline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `conf` or from spark-submit."""
    default_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # The application has one user, so its queries and streams can share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the call site of every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**default_conf, **(conf or {})}
    )
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes concurrently to make use of idle cores.

    Waits for all writes to finish, then raises the first failure with any others added as notes.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    if failures := [future.exception() for future in futures if future.exception()]:
        for failure in failures[1:]:
            failures[0].add_note(f"Another write failed too: {failure}")
        raise failures[0]
