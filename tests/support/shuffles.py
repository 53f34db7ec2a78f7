"""Shuffle and input metrics for Spark jobs."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def shuffles_of(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metrics for the enclosed jobs.

    ``rows`` and ``bytes`` are the shuffle write totals; ``rows_read`` is the number of rows read from files.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()
    sc.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark quickly evicts skipped stages from the status store. They wrote nothing, so ignore them.
        with suppress(Py4JJavaError):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(rows_read=stage.inputRecords())
    assert metrics["rows"], "no shuffle was seen"
