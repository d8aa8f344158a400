"""The three serving tables, registered in Spark's catalog so that SQL can query them by name."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from tickbars import schemas
from tickbars.sources.tables import ParquetTable

SERVING_SCHEMAS = {
    "trades": schemas.TRADE,
    "candles": schemas.CANDLE,
    "price_bars": schemas.PRICE_BAR,
}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(ParquetTable):
    """An external Parquet table ``<database>.<name>``, stored in ``<location>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        name: str,
        schema: StructType,
    ):
        super().__init__(spark, f"{location}/{name}", schema)
        self.database, self.location = database, location
        self.full_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"

    def create(self) -> None:
        super().create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_literal(self.location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({self.schema.toDDL()}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_literal(self.folder.path)}"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.full_name)

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        was_computed = super().append(df, load_id)
        self.spark.catalog.refreshTable(self.full_name)
        return was_computed


def create_serving_tables(
    spark: SparkSession, database: str, location: str
) -> dict[str, CatalogTable]:
    """Create ``trades``, ``candles`` and ``price_bars`` if they do not exist. Existing data is preserved."""
    tables = {
        name: CatalogTable(spark, database, location, name, schema)
        for name, schema in SERVING_SCHEMAS.items()
    }
    for table in tables.values():
        table.create()
    return tables


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(name).alias("table_name"), inline("columns")
    )


def describe_tables(tables: Mapping[str, ParquetTable]) -> DataFrame:
    """Return one row per table and column with its ordinal position, data type, row count and null count."""
    return reduce(
        DataFrame.unionByName,
        [_describe_table(name, table.read()) for name, table in tables.items()],
    )
