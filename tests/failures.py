"""Fault injection that simulates executor loss during a job in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_jobs: int = 3
) -> Iterator[set[int]]:
    """Unregister all shuffle output every `every_jobs` jobs. Yield a set that is filled with retried stage IDs on exit."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = Event()
    retried_stages = set()

    def inject_failures() -> None:
        job_ids, next_failure_job_id = set(), 0
        while not stop_event.wait(0.003):
            job_ids.update(status_tracker.getActiveJobsIds())
            if max(job_ids, default=-1) >= next_failure_job_id:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                next_failure_job_id = max(job_ids) + every_jobs
        stage_ids = {
            stage_id
            for job in filter(None, map(status_tracker.getJobInfo, job_ids))
            for stage_id in job.stageIds
        }
        retried_stages.update(
            info.stageId
            for info in map(status_tracker.getStageInfo, stage_ids)
            if info and info.currentAttemptId
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield retried_stages
        finally:
            stop_event.set()
            future.result()
