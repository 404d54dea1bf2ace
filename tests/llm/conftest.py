from __future__ import annotations

import pytest

from signalcast.llm import frames
from signalcast.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture
def nothing_broadcast(monkeypatch, setting) -> None:
    """Disable size-based broadcasting so joins are planned as if their tables were large."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
