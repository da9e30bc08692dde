"""Tests for caching values across tasks in a Python worker."""

from __future__ import annotations

import threading
import weakref

from tillhouse.llm import workers


def test_cached_value_is_reused_and_evicted_after_idle_timeout(monkeypatch):
    get_cached = workers.cache_with_idle_timeout(lambda name: {name})
    freed = threading.Event()
    assert get_cached("a") is get_cached("a")
    monkeypatch.setattr(workers, "IDLE_SECONDS", 0.05)
    weakref.finalize(get_cached("a"), freed.set)
    assert freed.wait(30)
