"""Helpers for collecting Spark input and shuffle metrics."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

JOB_GROUP = "spark.jobGroup.id"


@dataclass
class JobMetrics:
    scans: int = 0
    rows_read: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark):
    """Yield aggregate metrics for jobs started by this thread, populated on exit. Streaming queries are excluded."""
    spark_context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = JobMetrics()
    spark_context.setLocalProperty(JOB_GROUP, job_group_id)
    try:
        yield metrics
    finally:
        spark_context.setLocalProperty(JOB_GROUP, None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    store = spark_context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.scans += stage.inputRecords() > 0
        metrics.rows_read += stage.inputRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
