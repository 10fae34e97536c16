import pytest

from milepost.plans import joins


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with few shuffle partitions, enough to test multi-partition behavior on tiny corpora."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Simulate a large corpus by disabling broadcasts in `joins` and lowering the salting threshold for hot keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_SALT", 20)
