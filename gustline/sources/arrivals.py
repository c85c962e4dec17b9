"""Streaming source for the file versions that arrive in a landing directory.

A file stream on the directory itself collects the full listing twice at every start, keeps every
path in memory, and ignores overwritten files. This source instead reads a version log written by
the executors, so the driver only ever collects one batch of files.
"""

import math

from pyspark.sql import DataFrame

from gustline.sources import storage
from gustline.sources.landing import FILE_VERSION_KEY
from gustline.sources.scratch import cached


def stream_arrivals(
    versions: DataFrame, log_path: str, files_per_batch: int
) -> DataFrame:
    """Append any new `versions` to the log and return a stream over the whole log.

    Each micro-batch reads one log file, which covers a contiguous range of modification times.
    """
    spark = versions.sparkSession
    storage.create_folder(spark, log_path)
    escaped_path = storage.escape_glob(log_path)
    logged = spark.read.schema(versions.schema).parquet(escaped_path)
    with cached(
        versions.join(logged.hint("merge"), FILE_VERSION_KEY, "left_anti")
    ) as new_versions:
        if num_batches := math.ceil(new_versions.count() / files_per_batch):
            writer = new_versions.repartitionByRange(
                num_batches, *reversed(FILE_VERSION_KEY)
            ).write
            writer.option("maxRecordsPerFile", files_per_batch).parquet(
                log_path, mode="append"
            )
    return (
        spark.readStream.schema(versions.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(escaped_path)
    )
