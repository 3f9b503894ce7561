"""Simulate the shuffle file loss caused by a worker failure in a local Spark session."""

import threading
from contextlib import contextmanager


@contextmanager
def lost_shuffle_files(spark):
    """Discard all shuffle output once per job run inside the block, forcing Spark to recompute it.

    Fails on exit if no stage was retried, since the test would not have exercised recovery.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    scheduler = jvm_context.dagScheduler()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_failures():
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "An outage made up for a test.")

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    stage_ids = (
        stage_id
        for job in filter(None, map(tracker.getJobInfo, affected_job_ids))
        for stage_id in job.stageIds
    )
    assert any(
        stage.currentAttemptId
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )
