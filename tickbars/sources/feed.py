"""Readers for raw exchange frames that a collector writes to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tickbars.functions.times import from_instant
from tickbars.schemas import FRAME


def text_frames(
    spark: SparkSession, path: str, streaming: bool = True, **options: str
) -> DataFrame:
    """Read text files with one frame per line, using the file modification time as ``received_at``.

    ``frame_id`` is the ``xxhash64`` of the file name and line text, so duplicate lines in a file share an ID.
    """
    reader = spark.readStream if streaming else spark.read
    return (
        reader.options(**options)
        .text(path)
        .select(
            xxhash64("_metadata.file_name", "value").alias("frame_id"),
            from_instant("_metadata.file_modification_time").alias("received_at"),
            "value",
        )
    )


def parquet_frames(
    spark: SparkSession, path: str, streaming: bool = True, **options: str
) -> DataFrame:
    """Recursively read Parquet files with ``frame_id``, ``received_at`` and ``value`` columns."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.options(**options).schema(FRAME).parquet(path, recursiveFileLookup=True)
    )
