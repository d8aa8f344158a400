"""SparkSession setup. The library works with any session; these defaults are used by its CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tickbars", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. A streaming query started inside the block keeps the override."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
