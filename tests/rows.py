"""Builders for synthetic trades, messages and candles. Time offsets are in milliseconds after ``START``."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickbars import schemas
from tickbars.functions.times import EPOCH

START = datetime(2024, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def time_at_offset(offset: float) -> datetime:
    return START + offset * MILLISECOND


def to_offset(timestamp: datetime) -> int:
    return (timestamp - START) // MILLISECOND


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def trade(trade_id, offset, price, quantity=1, symbol="A", stored_after=100) -> dict:
    return {
        "trade_id": trade_id,
        "symbol": symbol,
        "price": to_decimal(price),
        "quantity": to_decimal(quantity),
        "event_time_ms": to_epoch_millis(time_at_offset(offset + 5)),
        "trade_time_ms": to_epoch_millis(time_at_offset(offset)),
        "event_time": time_at_offset(offset + 5),
        "trade_time": time_at_offset(offset),
        "processed_at": time_at_offset(offset + stored_after),
    }


def candle(offset, close, symbol="A", **overrides) -> dict:
    prices = {
        f"{name}_price": to_decimal(overrides.pop(name, close))
        for name in ("open", "high", "low", "close")
    }
    window = {
        "window_start": time_at_offset(offset),
        "window_end": time_at_offset(offset + 5000),
        "symbol": symbol,
    }
    return (
        window
        | prices
        | {
            "total_volume": to_decimal(1),
            "trade_count": 1,
            "processed_at": time_at_offset(offset + 20_000),
        }
        | overrides
    )


def make_payload(trade_id, offset, price, quantity=1, symbol="A") -> bytes:
    fields = {
        "trade_id": trade_id,
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
    }
    return json.dumps(
        fields
        | {
            "event_time_ms": to_epoch_millis(time_at_offset(offset + 5)),
            "trade_time_ms": to_epoch_millis(time_at_offset(offset)),
        }
    ).encode()


def make_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def trades_of(spark, rows) -> DataFrame:
    return make_df(spark, rows, schemas.TRADE)


def candles_of(spark, rows) -> DataFrame:
    return make_df(spark, rows, schemas.CANDLE)


def message_rows(payloads, appended=0, first_offset=0) -> list[dict]:
    return [
        {
            "log_partition": 0,
            "log_offset": offset,
            "appended_at": time_at_offset(appended),
            "value": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_messages_df(spark, payloads) -> DataFrame:
    return make_df(spark, message_rows(payloads), schemas.MESSAGE)


def make_frames_df(spark, payloads) -> DataFrame:
    rows = [
        {"frame_id": frame_id, "received_at": START, "value": payload}
        for frame_id, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.FRAME)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to millisecond offsets."""
    records = [
        tuple(
            to_offset(value) if isinstance(value, datetime) else value for value in row
        )
        for row in rows.select(*(columns or rows.columns)).collect()
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def bars(rows: DataFrame) -> list[tuple]:
    """Collect candles as sorted (start offset, open, high, low, close, trade count) tuples."""
    return collect_sorted_tuples(
        rows,
        "window_start",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "trade_count",
    )
