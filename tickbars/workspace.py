"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickbars.session import is_local_mode, setting
from tickbars.sources.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Make an empty folder under ``spark.checkpoint.dir``; it is removed when the application ends."""
    temp_dir = (
        Location(spark, _get_shared_root(spark)) / f"tickbars-{purpose}-{uuid4().hex}"
    ).make()
    temp_dir.remove_on_exit()
    return temp_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back.

    This truncates the lineage, keeps the result stable across later actions and gives Spark accurate size
    statistics, so a join broadcasts it only if it is below ``spark.sql.autoBroadcastJoinThreshold``. The upstream
    shuffle files are not needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark, 'step')}/rows"
    with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
