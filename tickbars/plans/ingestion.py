"""Ingestion queries: raw feed to trade log, and trade log to clean trades."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.strict_json import DOUBLE
from tickbars.functions.times import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS
from tickbars.maintenance.recovery import recover_wrapped_trades
from tickbars.operators.frames import parse_frames, rejects
from tickbars.operators.messages import MESSAGE_FIELDS, decode_messages, encode_trades
from tickbars.operators.trades import validate_messages, filter_non_null_amounts
from tickbars.plans import sql_parts as sql
from tickbars.schemas import MESSAGE, REJECTED_FRAME
from tickbars.sources.dataset import read_table, stream_table
from tickbars.sources.log import FileLog
from tickbars.sources.replay import Replay
from tickbars.sources.tables import (
    ParquetTable,
    open_single_partition_table,
    open_trade_table,
)
from tickbars.streaming.clean import BATCH_AUDIT, start_clean_job
from tickbars.streaming.delivery import PUBLISH_DELAY, start_publish_delay_job
from tickbars.streaming.ingest import start_ingest_job
from tickbars.streaming.runner import await_all, create_temp_run
from tickbars.workspace import create_temp_dir


def _read_decoded_log(log: FileLog) -> DataFrame:
    return decode_messages(log.read(), DOUBLE).select(*MESSAGE_FIELDS)


def published_trades(frames: DataFrame) -> DataFrame:
    """Run the ingest job to completion on a frame stream, writing to a new log, and return the decoded messages."""
    spark = frames.sparkSession
    log = FileLog(spark, create_temp_dir(spark, "log"))
    quarantine = ParquetTable(
        spark, create_temp_dir(spark, "quarantine"), REJECTED_FRAME
    )
    await_all(start_ingest_job(frames, log, quarantine, create_temp_run(spark)))
    return _read_decoded_log(log)


def ingest_feed_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the ingest job and read the published trades back from the log."""
    return published_trades(stream_table(spark, data_dir, "feed_frames"))


INGEST_FEED_TO_LOG_SQL = (
    f"WITH {sql.FEED_CTES} SELECT {sql.SENT_FIELDS} FROM accepted_frames"
)


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid frames and their rejection reasons to a quarantine table and return its contents."""
    quarantine = ParquetTable(
        spark, create_temp_dir(spark, "quarantine"), REJECTED_FRAME
    )
    quarantine.append(rejects(parse_frames(read_table(spark, data_dir, "feed_frames"))))
    return quarantine.read()


REJECTED_FRAMES_SQL = f"""
    WITH {sql.FEED_CTES}, faults AS (
        SELECT *, json_type(body) IS DISTINCT FROM 'OBJECT' AS malformed,
            [key FOR key IN ['t', 's', 'p', 'q', 'E', 'T'] IF json_extract_string(body, '$.' || key) IS NULL][1]
                AS missing,
            CASE WHEN trade_id IS NULL THEN 't' WHEN symbol IS NULL THEN 's' WHEN sent_price IS NULL THEN 'p'
                 WHEN sent_quantity IS NULL THEN 'q' WHEN event_time_ms IS NULL THEN 'E'
                 WHEN trade_time_ms IS NULL THEN 'T' END AS unusable
        FROM frames
    )
    SELECT frame_id, received_at, value,
        CASE WHEN malformed THEN 'malformed' WHEN missing IS NOT NULL THEN 'missing_key' ELSE 'bad_value' END AS reason,
        CASE WHEN NOT malformed THEN coalesce(missing, unusable) END AS bad_key
    FROM faults WHERE unusable IS NOT NULL"""


def recover_quarantined_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the trades that the feed delivered only inside rejected JSON arrays and envelopes."""
    log = FileLog(spark, create_temp_dir(spark, "log"))
    quarantine = open_single_partition_table(
        spark, create_temp_dir(spark, "quarantine"), REJECTED_FRAME
    )
    return recover_wrapped_trades(
        read_table(spark, data_dir, "feed_frames"), log, quarantine
    )


RECOVER_QUARANTINED_TRADES_SQL = f"""
    WITH delivered AS (WITH {sql.FEED_CTES} SELECT * FROM accepted_frames), parts AS (
        SELECT frame_id, received_at, arg_max(part.value, part.id)::VARCHAR AS value
        FROM (FROM feed_frames ANTI JOIN delivered USING (frame_id)) rejected,
            json_each(TRY_CAST(rejected.value AS JSON)) part
        GROUP BY frame_id, received_at, part.key
    ), wrapped AS (WITH feed_frames AS (FROM parts), {sql.FEED_CTES} SELECT * FROM accepted_frames)
    SELECT symbol, trade_id, frame_id, sent_price AS price, sent_quantity AS quantity, event_time_ms, trade_time_ms,
        count(*) OVER trade AS copies
    FROM wrapped ANTI JOIN delivered USING (symbol, trade_id) WINDOW trade AS (PARTITION BY symbol, trade_id)
    QUALIFY row_number() OVER (
        trade ORDER BY received_at, frame_id, trade_time_ms, event_time_ms, sent_price, sent_quantity) = 1"""


def validate_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log message and flag whether it is complete, usable as candle input and storable."""
    return validate_messages(read_table(spark, data_dir, "trade_log"))


VALIDATE_LOG_MESSAGES_SQL = f"""
    WITH {sql.LOG_CTES}, flagged AS (
        SELECT *, trade_id IS NOT NULL AND symbol IS NOT NULL AND sent_price IS NOT NULL
            AND sent_quantity IS NOT NULL AND trade_time_ms IS NOT NULL AS is_candle_input,
            is_candle_input AND event_time_ms IS NOT NULL AS is_complete
        FROM decoded
    )
    SELECT log_partition, log_offset, {sql.SENT_FIELDS}, is_complete, is_candle_input,
        is_complete AND flagged.price IS NOT NULL AND flagged.quantity IS NOT NULL
            AND least(event_time_ms, trade_time_ms) >= {MIN_EPOCH_MILLIS}
            AND greatest(event_time_ms, trade_time_ms) <= {MAX_EPOCH_MILLIS} AS is_storable
    FROM flagged"""


def replay_trades_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored trades to a new log as a backfill for a new consumer, and read them back."""
    log = FileLog(spark, create_temp_dir(spark, "log"))
    log.append(
        encode_trades(
            filter_non_null_amounts(read_table(spark, data_dir, "stored_trades"))
        )
    )
    return _read_decoded_log(log)


REPLAY_TRADES_TO_LOG_SQL = f"""
    SELECT trade_id, symbol, price::VARCHAR::DOUBLE AS price, quantity::VARCHAR::DOUBLE AS quantity,
        event_time_ms, trade_time_ms
    FROM {sql.TRADES_WITH_AMOUNTS}"""


def clean_trades_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log through the clean job and return the trade table."""
    table = open_trade_table(spark, create_temp_dir(spark, "trades"))
    await_all(
        start_clean_job(
            stream_table(spark, data_dir, "trade_log"), table, create_temp_run(spark)
        )
    )
    return table.read()


CLEAN_TRADES_TO_TABLE_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT trade_id, symbol, price, quantity, event_time_ms, trade_time_ms, event_time, trade_time FROM clean_trades"""


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the clean job in hourly micro-batches and return audit records per batch and sink."""
    messages = Replay.hourly(read_table(spark, data_dir, "trade_log")).as_batches()
    trade_table = open_trade_table(spark, create_temp_dir(spark, "trades"))
    reject_table = ParquetTable(spark, create_temp_dir(spark, "rejects"), MESSAGE)
    audit_table = ParquetTable(spark, create_temp_dir(spark, "audit"), BATCH_AUDIT)
    await_all(
        start_clean_job(
            messages, trade_table, create_temp_run(spark), reject_table, audit_table
        )
    )
    return audit_table.read()


STREAM_BATCH_AUDIT_SQL = f"""
    WITH {sql.LOG_CTES}, batches AS (
        SELECT {sql.floor_time("trade_log.appended_at", 3600)} AS batch_hour,
            count(trade_id) AS trades, count(*) - count(trade_id) AS rejects
        FROM trade_log LEFT JOIN clean_trades USING (log_partition, log_offset) GROUP BY ALL
    ), numbered AS (SELECT *, row_number() OVER (ORDER BY batch_hour) - 1 AS batch_id FROM batches)
    SELECT sink, batch_id, batch_hour, row_count, if(row_count = 0, 'no data', 'written') AS status
    FROM numbered UNPIVOT (row_count FOR sink IN (trades, rejects))"""


def stream_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed and log streams, matching each frame to the messages that published it within a minute."""
    table = ParquetTable(spark, create_temp_dir(spark, "publications"), PUBLISH_DELAY)
    frames, messages = (
        stream_table(spark, data_dir, name) for name in ("feed_frames", "trade_log")
    )
    await_all(start_publish_delay_job(frames, messages, table, create_temp_run(spark)))
    return table.read()


STREAM_PUBLISH_DELAY_SQL = f"""
    WITH {sql.FEED_CTES}, {sql.LOG_CTES}
    SELECT frame_id, log_partition, log_offset, symbol, trade_id, {sql.millis_between("received_at", "appended_at")} AS delay_ms
    FROM frames JOIN decoded USING (symbol, trade_id)
    WHERE appended_at BETWEEN received_at AND received_at + INTERVAL 60 SECOND"""
