"""Readers for a recorded dataset: a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas
from tickbars.sources.tables import ParquetTable

SCHEMAS = {
    "feed_frames": schemas.FRAME,
    "trade_log": schemas.MESSAGE,
    "stored_trades": schemas.TRADE,
    "stored_candles": schemas.CANDLE,
    "markets": schemas.MARKET,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def open_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Open the table as a ``ParquetTable``, for jobs that read it selectively."""
    return ParquetTable(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream that delivers all rows in a single micro-batch."""
    # The file stream source rejects a single-file path, so use a glob that matches only that file.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
