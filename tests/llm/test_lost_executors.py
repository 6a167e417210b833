"""Tests that operators return the same rows when repeated worker failures cause shuffle output loss."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from tapewatch.llm import queries
from tests.llm.made_up import to_multiset


def lose_shuffle_output(spark, finished):
    """Simulate losing the only host during shuffle jobs, at most once per job, and return the affected job IDs."""
    sc, affected_jobs = spark.sparkContext, set()
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    host = jvm_sc.env().blockManager().blockManagerId().host()
    while not finished.wait(0.002):
        active_jobs = set(tracker.getActiveJobsIds())
        if not active_jobs & affected_jobs and any(
            len(tracker.getJobInfo(job_id).stageIds) > 1 for job_id in active_jobs
        ):
            jvm_sc.dagScheduler().workerRemoved("worker", host, "lost on purpose")
            affected_jobs |= active_jobs
    return affected_jobs


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.benchmark_contamination,
        queries.repeated_words,
        queries.near_duplicate_groups,
        queries.repeated_bytes,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_corpus, query):
    expected = query(spark, odd_corpus.path).collect()
    finished = Event()
    with ThreadPoolExecutor(1) as pool:
        fault_injection = pool.submit(lose_shuffle_output, spark, finished)
        try:
            actual = query(spark, odd_corpus.path).collect()
        finally:
            finished.set()
    assert fault_injection.result()
    assert to_multiset(actual) == to_multiset(expected)
