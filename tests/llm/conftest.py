import pytest

from tests.support import settings
from tillcast.operators import joins


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every lookup uses its large-table fallback."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
