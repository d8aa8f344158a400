"""Shared schemas for trade data at every pipeline stage.

Every column is nullable and no table has a primary key. Timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(20, 8)
TOTAL = DecimalType(38, 8)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        [
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        ]
    )


FRAME = build_schema(frame_id=LONG, received_at=TIMESTAMP, value=TEXT)
REJECTED_FRAME = build_schema(FRAME, reason=TEXT, bad_key=TEXT)

LOG_POSITION = build_schema(log_partition=LONG, log_offset=LONG)
MESSAGE = build_schema(LOG_POSITION, appended_at=TIMESTAMP, value=BinaryType())

TRADE = build_schema(
    trade_id=LONG,
    symbol=TEXT,
    price=AMOUNT,
    quantity=AMOUNT,
    event_time_ms=LONG,
    trade_time_ms=LONG,
    event_time=TIMESTAMP,
    trade_time=TIMESTAMP,
    processed_at=TIMESTAMP,
)
TRADE_WITH_LOG_POSITION = build_schema(LOG_POSITION, TRADE)

WINDOW = build_schema(window_start=TIMESTAMP, window_end=TIMESTAMP, symbol=TEXT)
OHLCV = build_schema(
    open_price=AMOUNT,
    high_price=AMOUNT,
    low_price=AMOUNT,
    close_price=AMOUNT,
    total_volume=AMOUNT,
    trade_count=LONG,
)
CANDLE = build_schema(WINDOW, OHLCV, processed_at=TIMESTAMP)
PRICE_BAR = build_schema(
    WINDOW,
    avg_price=AMOUNT,
    total_volume=AMOUNT,
    trade_count=LONG,
    processed_at=TIMESTAMP,
)

# A partial candle stores its first and last trade so that it can be merged with other partial candles.
PRICE_POINT = build_schema(trade_time=TIMESTAMP, trade_id=LONG, price=AMOUNT)
PARTIAL_CANDLE = build_schema(
    WINDOW,
    first_trade=PRICE_POINT,
    last_trade=PRICE_POINT,
    high_price=AMOUNT,
    low_price=AMOUNT,
    total_volume=TOTAL,
    trade_count=LONG,
)

MARKET = build_schema(
    symbol=TEXT, base_asset=TEXT, quote_asset=TEXT, tick_size=AMOUNT, lot_size=AMOUNT
)
