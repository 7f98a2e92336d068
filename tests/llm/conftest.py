"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest

from tickflow.llm import joins
from tickflow.session import unless_set


@pytest.fixture
def tiny_broadcasts(monkeypatch) -> None:
    """Lower the broadcast row limit so that lookups split off hot keys, as for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4)


@pytest.fixture
def large_plans(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with unless_set(spark, spark_conf):
        yield
