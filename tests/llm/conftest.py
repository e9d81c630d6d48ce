"""Shared fixtures for the corpus tests."""

import pytest

from riskloom import runtime
from riskloom.llm import spans
from riskloom.llm.support.tiles import BLOCK_ROWS


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable all size-based broadcast joins."""
    for module in (runtime, spans):
        monkeypatch.setattr(module, "BROADCAST_ROWS", -1)
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["as small data", "as large data"])
def block_rows(request):
    """Run a test with the defaults, then with tiny blocks and broadcast joins disabled."""
    if request.param == "as small data":
        return BLOCK_ROWS
    request.getfixturevalue("no_broadcasts")
    return 16
