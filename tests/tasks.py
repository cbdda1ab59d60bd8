"""Collect task metrics for Spark jobs from the session's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """A task's shuffle read, shuffle write and output record counts, and peak execution memory."""

    received: int
    sent: int
    written: int
    memory: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with task metrics for jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tasks = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_tasks = status_store.taskList(stage_id, 0, 10_000)
        for metrics_option in (
            stage_tasks.apply(i).taskMetrics() for i in range(stage_tasks.size())
        ):
            if metrics_option.isDefined():
                metrics = metrics_option.get()
                tasks.append(
                    TaskMetrics(
                        metrics.shuffleReadMetrics().recordsRead(),
                        metrics.shuffleWriteMetrics().recordsWritten(),
                        metrics.outputMetrics().recordsWritten(),
                        metrics.peakExecutionMemory(),
                    )
                )
