"""Collect Spark stage metrics for an action."""

import uuid


def collect_stage_metrics(spark, action):
    """Run `action()` and return its result along with the metrics of each stage it ran."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
    ]
