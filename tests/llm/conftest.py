import pytest


@pytest.fixture
def many_tasks(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to get the plans used for large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)
