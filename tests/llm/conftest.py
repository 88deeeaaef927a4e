from __future__ import annotations

import pytest


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Lower the broadcast thresholds so small lookup tables use the large-table join strategy."""
    monkeypatch.setattr("wardcast.operators.lookups.BROADCAST_KEYS", 0)
    monkeypatch.setattr("wardcast.operators.lookups.HOT_KEYS", 10)
    monkeypatch.setattr("wardcast.runtime.BROADCAST_ROWS", 0)
