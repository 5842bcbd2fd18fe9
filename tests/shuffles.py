"""Test helper for collecting Spark shuffle write metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = []
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in sorted(
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    ):
        if tracker.getStageInfo(stage_id):
            counts.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
