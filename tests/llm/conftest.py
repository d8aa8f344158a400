import pytest

from tickbars.session import setting


@pytest.fixture(scope="package", autouse=True)
def uncoalesced_partitions(spark):
    """Disable AQE partition coalescing, which would run small inputs in one task and hide partitioning bugs."""
    with (
        setting(spark, "spark.sql.shuffle.partitions", "2"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
