from orderflow.llm import memory


def test_memory_is_released_before_each_item_and_after_the_last(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("released"))
    for item in memory.iter_releasing_memory("ab"):
        events.append(item)
    assert events == ["released", "a", "released", "b", "released"]


def test_prefer_small_batches_respects_explicit_session_config(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(memory.BATCH_BYTES_SETTING, "32m")
    for session in (default_session, configured_session):
        memory.prefer_small_batches(session)
    assert default_session.conf.get(memory.BATCH_BYTES_SETTING) == "1m"
    assert configured_session.conf.get(memory.BATCH_BYTES_SETTING) == "32m"
