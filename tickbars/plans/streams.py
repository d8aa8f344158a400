"""Stateful streaming jobs, run over a recorded log until all available data is processed."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickbars.plans import sql_parts as sql
from tickbars.schemas import CANDLE, PRICE_BAR
from tickbars.sources.dataset import read_table, stream_table
from tickbars.sources.replay import Replay
from tickbars.sources.tables import ParquetTable, open_candle_table
from tickbars.streaming import audit, bursts, candles, forming, silence, ticker
from tickbars.streaming.runner import await_all, create_temp_run
from tickbars.workspace import create_temp_dir

REPLAY_BATCHES = 3

logger = logging.getLogger(__name__)


def _run_bar_job(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    schema: StructType = CANDLE,
) -> DataFrame:
    table = open_candle_table(spark, create_temp_dir(spark, "bars"), schema)
    await_all(
        start_job(
            stream_table(spark, data_dir, "trade_log"), table, create_temp_run(spark)
        )
    )
    return table.read()


def _replay_log_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Replay.in_parts(
        read_table(spark, data_dir, "trade_log"), REPLAY_BATCHES
    ).as_batches()


def candles_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log through the candle job and return its finalized 5-second candles."""
    return _run_bar_job(spark, data_dir, candles.start_candle_job)


CANDLES_TO_TABLE_SQL = f"""
    WITH {sql.LOG_CTES} SELECT {sql.window()}, {sql.ohlcv_aggs()} FROM candle_trades {sql.GROUP_BY_FINAL_WINDOWS}"""


def avg_price_bars_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into the average-price table and return its finalized 5-second bars."""
    return _run_bar_job(spark, data_dir, candles.start_price_bar_job, PRICE_BAR)


AVG_PRICE_BARS_TO_TABLE_SQL = f"""
    WITH {sql.LOG_CTES} SELECT {sql.window()}, {sql.PRICE_BAR_AGGS} FROM candle_trades {sql.GROUP_BY_FINAL_WINDOWS}"""


def _replay_hourly_with_audit(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Replay the log in hourly batches, followed by an empty batch, and return the candles and audit records."""
    candle_table = open_candle_table(spark, create_temp_dir(spark, "candles"))
    audit_table = ParquetTable(
        spark, create_temp_dir(spark, "audit"), audit.CANDLE_AUDIT
    )
    messages = Replay.hourly(read_table(spark, data_dir, "trade_log")).as_batches(
        then_empty=True
    )
    await_all(
        audit.start_audited_candle_job(
            messages, candle_table, audit_table, create_temp_run(spark)
        )
    )
    return candle_table.read(), audit_table.read().select(audit.CANDLE_BATCH.names)


def stream_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the candle job in hourly batches, dropping late trades for closed windows.

    Logs the number of dropped trades and registers the per-batch counts as the temp view ``late_trade_report``.
    """
    candles_df, audit_df = _replay_hourly_with_audit(spark, data_dir)
    audit_df.select("batch_id", "dropped_trades").createOrReplaceTempView(
        "late_trade_report"
    )
    if dropped_count := audit_df.agg(F.sum("dropped_trades")).first()[0]:
        logger.warning(
            "dropped %d late trades; see the view late_trade_report", dropped_count
        )
    return candles_df.drop("processed_at")


STREAM_LATE_TRADES_SQL = f"""
    WITH {sql.LOG_CTES}, hourly AS (SELECT *, {sql.floor_time("appended_at", 3600)} AS batch FROM candle_trades),
    marks AS (
        SELECT batch,
            max(max(trade_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS mark
        FROM (SELECT DISTINCT {sql.floor_time("appended_at", 3600)} AS batch FROM trade_log) LEFT JOIN hourly USING (batch)
        GROUP BY batch
    )
    SELECT {sql.window()}, {sql.ohlcv_aggs()} FROM hourly JOIN marks USING (batch)
    WHERE mark IS NULL OR window_end > mark - INTERVAL 10 SECOND {sql.GROUP_BY_FINAL_WINDOWS}"""


def candle_job_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candle job over an hourly replay of the log and return per-batch read, dropped and written counts."""
    return _replay_hourly_with_audit(spark, data_dir)[1]


CANDLE_JOB_AUDIT_SQL = f"""
    WITH {sql.LOG_CTES}, hours AS (
        SELECT {sql.floor_time("appended_at", 3600)} AS hour, count(*) AS message_count FROM trade_log GROUP BY hour
        UNION ALL SELECT 'infinity', 0
    ), trades AS (SELECT {sql.floor_time("appended_at", 3600)} AS hour, {sql.window()}, trade_time FROM candle_trades),
    batches AS (
        SELECT hour, message_count, row_number() OVER in_turn - 1 AS batch_id,
            max(max(trade_time)) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
            max(max(trade_time)) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS previous_mark
        FROM hours LEFT JOIN trades USING (hour) GROUP BY hour, message_count WINDOW in_turn AS (ORDER BY hour)
    ), judged AS (
        SELECT *, window_end + INTERVAL 10 SECOND AS due, coalesce(due <= previous_mark, false) AS dropped
        FROM trades JOIN batches USING (hour)
    ), candles AS (
        SELECT (SELECT min(batch_id) FROM batches WHERE batches.mark >= kept.due) AS written_in, trade_count
        FROM (SELECT due, count(*) AS trade_count FROM judged WHERE NOT dropped GROUP BY symbol, due) kept
    )
    SELECT batch_id, message_count,
        (SELECT count(*) FROM judged WHERE dropped AND judged.batch_id = batches.batch_id) AS dropped_trades,
        count(trade_count) AS candle_rows, coalesce(sum(trade_count), 0)::BIGINT AS candle_trades,
        if(count(trade_count) = 0, 'no data', 'written') AS status
    FROM batches LEFT JOIN candles ON written_in = batch_id GROUP BY batch_id, message_count"""


def stream_deduped_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized 5-second candles from the log after deduplicating redelivered trades."""
    return _run_bar_job(spark, data_dir, candles.start_deduped_candle_job).drop(
        "processed_at"
    )


STREAM_DEDUPED_CANDLES_SQL = f"""
    WITH {sql.LOG_CTES} SELECT {sql.window()}, {sql.ohlcv_aggs()}
    FROM (SELECT DISTINCT symbol, trade_id, trade_time, price, quantity FROM candle_trades)
    {sql.GROUP_BY_FINAL_WINDOWS}"""


def stream_forming_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in several batches and return all candles, both finalized and in progress."""
    table = forming.open_forming_candle_table(spark, create_temp_dir(spark, "forming"))
    await_all(
        forming.start_forming_candle_job(
            _replay_log_in_batches(spark, data_dir), table, create_temp_run(spark)
        )
    )
    return forming.read_forming_candles(table).drop("processed_at")


STREAM_FORMING_CANDLES_SQL = f"WITH {sql.LOG_CTES} SELECT {sql.window()}, {sql.ohlcv_aggs()} FROM candle_trades GROUP BY ALL"


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized one-minute candles, rolled up from 5-second candles within the stream."""
    return _run_bar_job(
        spark, data_dir, candles.start_rollup_job, candles.ROLLUP_CANDLE
    ).drop("processed_at")


STREAM_MINUTE_ROLLUP_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT {sql.window(60)}, {sql.ohlcv_aggs()}, count(DISTINCT {sql.floor_time("trade_time", 5)}) AS candle_count
    FROM candle_trades {sql.GROUP_BY_FINAL_WINDOWS}"""


def stream_sliding_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized candles from the log over one-minute windows that slide every 5 seconds."""
    return _run_bar_job(spark, data_dir, candles.start_sliding_candle_job).drop(
        "processed_at"
    )


STREAM_SLIDING_CANDLES_SQL = f"WITH {sql.LOG_CTES} {sql.select_sliding_candles('candle_trades')} {sql.GROUP_BY_FINAL_WINDOWS}"


def stream_future_time_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the guarded candle job and return trades quarantined for being over a minute ahead of log append time."""
    candle_table = open_candle_table(spark, create_temp_dir(spark, "candles"))
    quarantine_table = ParquetTable(
        spark, create_temp_dir(spark, "quarantine"), candles.FUTURE_TRADE
    )
    messages = stream_table(spark, data_dir, "trade_log")
    await_all(
        *candles.start_guarded_candle_job(
            messages, candle_table, quarantine_table, create_temp_run(spark)
        )
    )
    return quarantine_table.read()


STREAM_FUTURE_TIME_GUARD_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT log_partition, log_offset, symbol, trade_id, trade_time,
        trade_time_ms - {sql.millis_between("TIMESTAMP '1970-01-01'", "appended_at")} AS ahead_ms
    FROM candle_trades WHERE ahead_ms > 60000"""


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's completed trade bursts: sessions separated by gaps of more than 5 seconds."""
    table = ParquetTable(spark, create_temp_dir(spark, "bursts"), bursts.BURST)
    await_all(
        bursts.start_burst_job(
            stream_table(spark, data_dir, "trade_log"), table, create_temp_run(spark)
        )
    )
    return table.read()


STREAM_TRADE_BURSTS_SQL = f"""
    WITH {sql.LOG_CTES}, paused AS (
        SELECT *, trade_time > lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) + INTERVAL 5 SECOND
            AS after_pause
        FROM candle_trades
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst FROM paused
    )
    SELECT symbol, min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time, max(price) AS high_price,
        min(price) AS low_price, sum(quantity) AS total_volume, count(*) AS trade_count
    FROM numbered GROUP BY symbol, burst
    HAVING last_trade_time <= (SELECT max(trade_time) - INTERVAL 15 SECOND FROM candle_trades)"""


def stream_live_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in several batches and return the latest price for each symbol."""
    table = ticker.open_ticker_table(spark, create_temp_dir(spark, "ticker"))
    await_all(
        ticker.start_ticker_job(
            _replay_log_in_batches(spark, data_dir), table, create_temp_run(spark)
        )
    )
    return table.read()


STREAM_LIVE_TICKER_SQL = f"""
    WITH {sql.LOG_CTES} SELECT symbol, trade_id, price AS latest_price, trade_time AS latest_trade_time FROM clean_trades
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {sql.descending(sql.TRADE_ORDER)}) = 1"""


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each logged trade whose price differs from the symbol's previous price by more than 1%."""
    alert_table = ParquetTable(
        spark, create_temp_dir(spark, "alerts"), ticker.PRICE_JUMP
    )
    late_trade_table = ParquetTable(
        spark, create_temp_dir(spark, "too-old"), ticker.PRICED_TRADE
    )
    messages = stream_table(spark, data_dir, "trade_log")
    await_all(
        ticker.start_price_jump_job(
            messages, alert_table, late_trade_table, create_temp_run(spark)
        )
    )
    return alert_table.read()


STREAM_PRICE_JUMP_ALERTS_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT symbol, trade_id, trade_time, price,
        lag(price) OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER}) AS previous_price,
        if(price > previous_price, 'up', 'down') AS direction
    FROM candle_trades WHERE price > 0 QUALIFY abs(price - previous_price) * 100 > previous_price"""


def stream_silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for symbols with at least 10 trades in one minute and none in the next while others stay active."""
    alert_table = ParquetTable(
        spark, create_temp_dir(spark, "alerts"), silence.INACTIVITY_ALERT
    )
    await_all(
        silence.start_inactivity_alert_job(
            stream_table(spark, data_dir, "trade_log"),
            alert_table,
            create_temp_run(spark),
        )
    )
    return alert_table.read()


STREAM_SILENT_SYMBOLS_SQL = f"""
    WITH {sql.LOG_CTES}, panes AS (
        SELECT {sql.window()}, count(*) AS trades, max(trade_time) AS last_trade_time FROM candle_trades GROUP BY ALL
    ), measured AS (
        SELECT *, sum(trades) OVER (in_time RANGE INTERVAL 55 SECOND PRECEDING)::BIGINT AS recent_trades,
            coalesce(lead(window_start) OVER in_time, 'infinity') AS next_start
        FROM panes WINDOW in_time AS ({sql.CANDLE_WINDOW_SPEC})
    )
    SELECT symbol, window_end AS silent_from, last_trade_time, recent_trades FROM measured
    WHERE recent_trades >= 10 AND next_start >= window_end + INTERVAL 60 SECOND
        AND window_end <= (SELECT max(trade_time) - INTERVAL 70 SECOND FROM candle_trades)
        AND EXISTS (
            SELECT * FROM panes other WHERE other.window_start - measured.window_end
                BETWEEN INTERVAL 30 SECOND AND INTERVAL 55 SECOND)"""
