"""Intermediate output of each decoding and cleaning stage, for debugging missing trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from tickbars.functions.strict_json import DOUBLE
from tickbars.functions.times import time_window
from tickbars.operators import frames, messages, trades
from tickbars.operators.candles import CANDLE_SECONDS, flatten_window
from tickbars.operators.messages import MESSAGE_FIELDS
from tickbars.plans import sql_parts as sql
from tickbars.schemas import LOG_POSITION, TRADE_WITH_LOG_POSITION
from tickbars.sources.dataset import read_table

_LOG_POSITION_COLUMNS = "log_partition, log_offset"


def frame_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six trade fields from each frame, returning null for missing or invalid values."""
    parsed_df = frames.parse_frames(read_table(spark, data_dir, "feed_frames"))
    return frames.with_double_amounts(parsed_df.select("frame_id", *MESSAGE_FIELDS))


FRAME_FIELDS_SQL = (
    f"WITH {sql.FEED_CTES} SELECT frame_id, {sql.SENT_FIELDS} FROM frames"
)


def normalize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted frames as typed trades, before they are published."""
    return frames.accepted_trades(
        frames.parse_frames(read_table(spark, data_dir, "feed_frames"))
    )


NORMALIZE_FRAMES_SQL = (
    f"WITH {sql.FEED_CTES} SELECT {sql.SENT_FIELDS} FROM accepted_frames"
)


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log message as a string, returning null for invalid UTF-8."""
    text = try_validate_utf8(messages.payload_text())
    return read_table(spark, data_dir, "trade_log").select(
        *LOG_POSITION.names, text.alias("text")
    )


MESSAGE_TEXTS_SQL = (
    f"SELECT {_LOG_POSITION_COLUMNS}, try(decode(value)) AS text FROM trade_log"
)


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six trade fields from each log message as sent, with price and quantity as doubles."""
    decoded_df = messages.decode_messages(
        read_table(spark, data_dir, "trade_log"), DOUBLE
    )
    return decoded_df.select(*LOG_POSITION.names, *MESSAGE_FIELDS)


MESSAGE_FIELDS_SQL = f"WITH {sql.LOG_CTES} SELECT {_LOG_POSITION_COLUMNS}, {sql.SENT_FIELDS} FROM decoded"


def filter_complete_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages in which all six trade fields are non-null."""
    return message_fields(spark, data_dir).filter(trades.is_complete())


FILTER_COMPLETE_TRADES_SQL = (
    f"SELECT * FROM ({MESSAGE_FIELDS_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)


def filter_candle_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that have the five fields required for candle aggregation."""
    return message_fields(spark, data_dir).filter(trades.is_candle_input())


FILTER_CANDLE_TRADES_SQL = f"SELECT * FROM ({MESSAGE_FIELDS_SQL}) WHERE COLUMNS(* EXCLUDE (event_time_ms)) IS NOT NULL"


def storage_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's price and quantity as decimals at storage precision, returning null on overflow."""
    decoded_df = messages.decode_messages(read_table(spark, data_dir, "trade_log"))
    return decoded_df.select(*LOG_POSITION.names, "price", "quantity")


STORAGE_DECIMALS_SQL = (
    f"WITH {sql.LOG_CTES} SELECT {_LOG_POSITION_COLUMNS}, price, quantity FROM decoded"
)


def add_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trades with event, trade and processing times, using ``appended_at`` as the processing time."""
    cleaned_df = trades.clean_trades(
        read_table(spark, data_dir, "trade_log"), processed_at=col("appended_at")
    )
    return cleaned_df.select(TRADE_WITH_LOG_POSITION.names)


ADD_TRADE_TIMES_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT {_LOG_POSITION_COLUMNS}, {", ".join(MESSAGE_FIELDS)}, event_time, trade_time, appended_at AS processed_at
    FROM clean_trades"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored trade to its 5-second tumbling window."""
    trades_df = read_table(spark, data_dir, "stored_trades")
    return flatten_window(
        trades_df.select(
            "symbol",
            "trade_id",
            "trade_time",
            time_window("trade_time", CANDLE_SECONDS),
        )
    )


TUMBLING_WINDOW_SQL = f"SELECT {sql.window()}, trade_id, trade_time FROM stored_trades"
