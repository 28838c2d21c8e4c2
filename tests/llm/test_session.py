import threading
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

from clinilake import llm
from clinilake.llm.session import (
    BATCH_BYTES_KEY,
    SHUFFLE_CLEANUP_KEY,
    corpus_job,
    pipeline_stage,
)
from tests.llm.support import make_documents_df


def test_build_session_applies_corpus_defaults_unless_overridden():
    with mock.patch("clinilake.session.build_session") as mock_build:
        llm.build_session("local", {BATCH_BYTES_KEY: "1m"})
    mock_build.assert_called_once_with(
        "local", {BATCH_BYTES_KEY: "1m", SHUFFLE_CLEANUP_KEY: "true"}
    )


def test_operators_do_not_modify_session_config(spark):
    documents = make_documents_df(spark, [(1, "a b c"), (2, "a b c")])
    with mock.patch.object(type(spark.conf), "set") as mock_set:
        assert (
            llm.remove_repeated_passages(documents, window=2)
            .filter("text = ''")
            .count()
            == 1
        )
    mock_set.assert_not_called()


def test_job_preserves_explicit_session_config(spark):
    session = spark.newSession()
    overrides = {BATCH_BYTES_KEY: "1024", SHUFFLE_CLEANUP_KEY: "false"}
    for key, value in overrides.items():
        session.conf.set(key, value)
    assert (
        corpus_job(
            lambda job_session: {key: job_session.conf.get(key) for key in overrides}
        )(session)
        == overrides
    )


def test_shuffle_cleanup_stays_enabled_until_last_concurrent_job_ends(spark):
    session = spark.newSession()
    started = threading.Event()
    can_finish = threading.Event()

    @corpus_job
    def second_job(job_session):
        started.set()
        can_finish.wait(60)
        return job_session.conf.get(SHUFFLE_CLEANUP_KEY)

    @corpus_job
    def first_job(job_session):
        future = pool.submit(second_job, job_session)
        started.wait(60)
        return future

    with ThreadPoolExecutor(1) as pool:
        second_future = first_job(session)
        can_finish.set()
        assert second_future.result() == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_stage_triggers_garbage_collection_before_running(spark):
    def get_gc_count(session) -> int:
        collectors = (
            session._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        )
        return sum(collector.getCollectionCount() for collector in collectors)

    initial_gc_count = get_gc_count(spark)
    assert pipeline_stage(get_gc_count)(spark) > initial_gc_count
