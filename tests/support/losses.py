"""Simulate losing shuffle output mid-job, as happens when a cluster loses an executor."""

from contextlib import contextmanager
from threading import Event, Thread


@contextmanager
def losing_workers(context, job_group: str):
    """Repeatedly report the local worker as lost, with exponential backoff so that jobs can finish."""
    scheduler = context._jsc.sc().dagScheduler()
    stop_event = Event()
    host = context._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_failures():
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            scheduler.workerRemoved("worker", host, "lost for the test")
            delay_seconds *= 1.2

    thread = Thread(target=inject_worker_failures)
    context.setLocalProperty("spark.jobGroup.id", job_group)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
        context.setLocalProperty("spark.jobGroup.id", None)


def was_retried(context, job_group: str) -> bool:
    tracker = context.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return any(stage.currentAttemptId > 0 for stage in stages)
