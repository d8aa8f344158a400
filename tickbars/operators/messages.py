"""The trade log's message format: one six-field UTF-8 JSON object per trade, with no message key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from tickbars.functions.strict_json import (
    AMOUNT,
    INTEGER,
    STRING,
    JsonType,
    JsonField,
    parse_object,
    with_struct_fields,
)

MESSAGE_FIELDS = (
    "trade_id",
    "symbol",
    "price",
    "quantity",
    "event_time_ms",
    "trade_time_ms",
)
AMOUNT_FIELDS = ("price", "quantity")


def payload_text() -> Column:
    """Return the message ``value`` cast to a string."""
    return col("value").cast("string")


def decoded_trade(amount_type: JsonType = AMOUNT) -> Column:
    """Parse the message ``value`` into a struct of the six fields; missing, null and mistyped fields are null.

    By default, amounts are rounded directly from their decimal text to the storage precision and are null on
    overflow. With ``amount_type=DOUBLE`` they are parsed as doubles, including ``NaN`` and ``Infinity``.
    """
    field_types = {"symbol": STRING, "price": amount_type, "quantity": amount_type}
    fields = {
        name: JsonField(name, field_types.get(name, INTEGER)) for name in MESSAGE_FIELDS
    }
    return parse_object(payload_text(), fields, allow_nan=True)


def decode_messages(messages: DataFrame, amount_type: JsonType = AMOUNT) -> DataFrame:
    """Add the fields of :func:`decoded_trade` as columns. Never drops rows or fails on malformed messages."""
    return with_struct_fields(messages, decoded_trade(amount_type))


def messages_with_trade_key(messages: DataFrame) -> DataFrame:
    """Return messages that have a ``symbol`` and a ``trade_id``, without validating the other fields."""
    key_fields = {
        "symbol": JsonField("symbol", STRING),
        "trade_id": JsonField("trade_id", INTEGER),
    }
    parsed = with_struct_fields(
        messages, parse_object(payload_text(), key_fields, allow_nan=True)
    )
    return parsed.dropna(subset=list(key_fields)).drop("value")


def encode_trades(trades: DataFrame) -> DataFrame:
    """Serialize each trade as JSON in a binary ``value`` column."""
    return trades.select(to_json(struct(*MESSAGE_FIELDS)).cast("binary").alias("value"))
