"""Helpers that measure how many bytes a Spark action shuffles or collects."""

from collections.abc import Callable

from pyspark.sql import SparkSession

# A task sends up to this many bytes of metrics, even if it has no result.
_METRICS_BYTES = 10_000


def bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))


def bytes_collected(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the size of the task results sent to the driver, excluding metrics overhead."""
    return sum(
        max(stage.resultSize() - _METRICS_BYTES * stage.numCompleteTasks(), 0)
        for stage in _collect_stages(spark, action)
    )


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    executed_stages = (
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    )
    return [
        context.statusStore().lastStageAttempt(info.stageId) for info in executed_stages
    ]
