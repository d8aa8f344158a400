"""Validate log messages and convert them to typed trade rows.

The trade table requires all six fields. Candles do not require ``event_time_ms``, so the two can differ.
Neither validates signs or deduplicates. Everything here supports both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, greatest, struct, when

from tickbars.functions.amounts import AMOUNT_LIMIT
from tickbars.functions.columns import all_not_null
from tickbars.functions.strict_json import DOUBLE
from tickbars.functions.times import (
    MIN_EPOCH_MILLIS,
    MAX_EPOCH_MILLIS,
    MINUTE,
    floor_time,
    from_millis,
    now,
)
from tickbars.operators.messages import (
    AMOUNT_FIELDS,
    MESSAGE_FIELDS,
    decode_messages,
    decoded_trade,
)
from tickbars.schemas import LOG_POSITION

# Tiebreakers are needed: many trades share a millisecond, and a redelivery may have a different price or quantity.
TRADE_ORDER = ("trade_time", "trade_id", "price")
FULL_TRADE_ORDER = (*TRADE_ORDER, "quantity")
TRADE_KEY = ("symbol", "trade_id")


def is_complete() -> Column:
    """Check that all six fields of a decoded message are non-null."""
    return all_not_null(*MESSAGE_FIELDS)


def is_candle_input() -> Column:
    """Check that all fields of a decoded message are non-null, ignoring ``event_time_ms``."""
    return all_not_null("trade_id", "symbol", "price", "quantity", "trade_time_ms")


def is_valid_candle_input() -> Column:
    """Check that a message is candle input with a trade time from 1970 (the initial watermark) to the year 9999."""
    return is_candle_input() & col("trade_time_ms").between(0, MAX_EPOCH_MILLIS)


def is_storable() -> Column:
    """Check that a decoded message is complete and both timestamps fall in the years 1 to 9999."""
    return (
        is_complete()
        & col("event_time_ms").between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
        & col("trade_time_ms").between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    )


def with_timestamps(trades: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add ``event_time``, ``trade_time`` and ``processed_at``, which defaults to the current time."""
    return trades.withColumns(
        {
            "event_time": from_millis("event_time_ms"),
            "trade_time": from_millis("trade_time_ms"),
            "processed_at": now() if processed_at is None else processed_at,
        }
    )


def clean_trades(messages: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Decode storable messages into the nine trade table columns, keeping their log position."""
    return with_timestamps(
        decode_messages(messages).filter(is_storable()), processed_at
    ).drop("value")


def candle_trades(messages: DataFrame) -> DataFrame:
    """Decode messages, keep those valid for candle aggregation and add ``trade_time``."""
    trades = decode_messages(messages).filter(is_valid_candle_input()).drop("value")
    return trades.withColumn("trade_time", from_millis("trade_time_ms"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return each message's fields as sent, with ``is_complete``, ``is_candle_input`` and ``is_storable`` flags."""
    # The largest storable amounts round to the limit as doubles, so fall back to the exact decimal values.
    decimals_fit = exists(
        array(decoded_trade()),
        lambda trade: trade.price.isNotNull() & trade.quantity.isNotNull(),
    )
    amounts_in_range = when(
        greatest(*map(F.abs, AMOUNT_FIELDS)) < AMOUNT_LIMIT, True
    ).otherwise(decimals_fit)
    return decode_messages(messages, DOUBLE).select(
        *LOG_POSITION.names,
        *MESSAGE_FIELDS,
        is_complete().alias("is_complete"),
        is_candle_input().alias("is_candle_input"),
        (is_storable() & amounts_in_range).alias("is_storable"),
    )


def filter_non_null_amounts(trades: DataFrame) -> DataFrame:
    """Keep stored trades with a non-null price and quantity, regardless of sign."""
    return trades.filter(all_not_null("price", "quantity"))


def filter_positive_amounts(trades: DataFrame) -> DataFrame:
    """Keep stored trades with a positive price and quantity, selecting only the columns used by market metrics."""
    return trades.filter("price > 0 AND quantity > 0").select(
        "symbol", *FULL_TRADE_ORDER
    )


def filter_positive_price(trades: DataFrame) -> DataFrame:
    """Keep stored trades with a positive price, regardless of quantity."""
    return trades.filter("price > 0").select("symbol", *TRADE_ORDER)


def traded_value() -> Column:
    """Return price times quantity as a double, since the exact product can exceed the maximum decimal precision."""
    return expr("double(price) * double(quantity)")


def last_trade() -> Column:
    """Return an aggregate expression for the time, ID and price of the group's latest trade."""
    return F.max(struct(*TRADE_ORDER))


def minute_closes(trades: DataFrame) -> DataFrame:
    """Return the last positive price per symbol and traded minute as ``close_price``."""
    trades_by_minute = filter_positive_price(trades).groupBy(
        "symbol", floor_time("trade_time", MINUTE).alias("minute_start")
    )
    return trades_by_minute.agg(last_trade()["price"].alias("close_price"))
