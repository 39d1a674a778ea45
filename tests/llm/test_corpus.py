"""Test that the session config is restored after materializing intermediate tables."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from fleetpulse.llm import corpus

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture(params=["false", "true"])
def setting(request):
    return request.param


@pytest.fixture
def session(spark, setting):
    isolated_session = spark.newSession()
    isolated_session.conf.set(SHUFFLE_CLEANUP_KEY, setting)
    return isolated_session


def test_last_concurrent_write_restores_config(session, setting, monkeypatch):
    first_df = session.range(1)
    second_df = session.range(2)
    first_started, second_started = Event(), Event()

    def fake_materialize(df):
        if df is first_df:
            first_started.set()
            assert second_started.wait(30)
        else:
            second_started.set()
            first_future.result(30)
        return session.conf.get(SHUFFLE_CLEANUP_KEY)

    monkeypatch.setattr(corpus, "materialize", fake_materialize)
    with ThreadPoolExecutor() as pool:
        first_future = pool.submit(corpus.store, first_df)
        assert first_started.wait(30)
        assert corpus.store(second_df) == first_future.result() == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == setting


def test_failed_write_restores_config(session, setting):
    with pytest.raises(Exception, match="COLUMN_ALREADY_EXISTS"):
        corpus.store(session.range(1).select("id", "id"))
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == setting
