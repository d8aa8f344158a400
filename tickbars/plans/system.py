"""Multi-job plans: both consumers running concurrently, and the end-to-end pipeline from feed to dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import IntegerType

from tickbars.functions.amounts import total
from tickbars.operators.serving import CANDLE_ROWS, held, latest_candles
from tickbars.plans import sql_parts as sql
from tickbars.schemas import OHLCV, REJECTED_FRAME, WINDOW, build_schema
from tickbars.sources.dataset import read_table, stream_table
from tickbars.sources.log import FileLog
from tickbars.sources.replay import Replay
from tickbars.sources.tables import ParquetTable, open_candle_table, open_trade_table
from tickbars.streaming.dashboard import get_latest_prices
from tickbars.streaming.freshness import FRESHNESS, sample_freshness
from tickbars.streaming.runner import await_all, create_temp_run
from tickbars.streaming.system import run_pipeline, start_consumers
from tickbars.workspace import create_temp_dir


def fan_out_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean job and the candle job concurrently on one log and return per-symbol totals for each output."""
    trade_table = open_trade_table(spark, create_temp_dir(spark, "trades"))
    candle_table = open_candle_table(spark, create_temp_dir(spark, "candles"))
    await_all(
        *start_consumers(
            stream_table(spark, data_dir, "trade_log"),
            trade_table,
            candle_table,
            create_temp_run(spark),
        )
    )
    trade_totals_df = (
        trade_table.read()
        .groupBy("symbol")
        .agg(count("*").alias("trade_rows"), total("quantity").alias("trade_volume"))
    )
    candle_totals_df = (
        candle_table.read()
        .groupBy("symbol")
        .agg(
            count("*").alias("candle_rows"),
            F.sum("trade_count").alias("candle_trades"),
            total("total_volume").alias("candle_volume"),
        )
    )
    return trade_totals_df.join(candle_totals_df, "symbol", "full").fillna(0)


FAN_OUT_TRADE_LOG_SQL = f"""
    WITH {sql.LOG_CTES}, candles AS (
        SELECT {sql.window()}, {sql.STORED_VOLUME} AS volume, count(*) AS trades FROM candle_trades
        {sql.GROUP_BY_FINAL_WINDOWS}
    )
    SELECT symbol, count(trade_id) AS trade_rows, coalesce(sum(quantity), 0) AS trade_volume,
        count(window_start) AS candle_rows, coalesce(sum(trades), 0)::BIGINT AS candle_trades,
        coalesce(sum(volume), 0) AS candle_volume
    FROM (FROM clean_trades UNION ALL BY NAME FROM candles) GROUP BY symbol"""


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs over the feed and return the latest candles joined with each symbol's latest price."""
    log = FileLog(spark, create_temp_dir(spark, "log"))
    quarantine_table = ParquetTable(
        spark, create_temp_dir(spark, "quarantine"), REJECTED_FRAME
    )
    trade_table = open_trade_table(spark, create_temp_dir(spark, "trades"))
    candle_table = open_candle_table(spark, create_temp_dir(spark, "candles"))
    run_pipeline(
        stream_table(spark, data_dir, "feed_frames"),
        log,
        quarantine_table,
        trade_table,
        candle_table,
        create_temp_run(spark),
    )
    latest_candles_df = held(latest_candles(candle_table.read_newest(CANDLE_ROWS)))
    enriched_df = latest_candles_df.join(
        get_latest_prices(
            {row.symbol for row in latest_candles_df.collect()}, trade_table
        ),
        "symbol",
        "left",
    )
    return enriched_df.select(*WINDOW.names, *OHLCV.names, "latest_price")


FEED_TO_DASHBOARD_SQL = f"""
    WITH {sql.FEED_TRADES_CTES}, newest AS (
        SELECT {sql.window()}, {sql.ohlcv_aggs()} FROM candle_trades {sql.GROUP_BY_FINAL_WINDOWS}
        ORDER BY window_start DESC, symbol LIMIT 100
    ), prices AS (SELECT symbol, last(price ORDER BY {sql.TRADE_ORDER}) AS latest_price FROM clean_trades GROUP BY ALL)
    SELECT * FROM newest LEFT JOIN prices USING (symbol)"""


def stream_live_freshness(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Replay the log to both consumers running on processing-time triggers, and sample each consumer's lag.

    A sample is taken once each delivery reaches the trade table, and a final one after the candle job catches up.
    The replay is much faster than real time, so a consumer waiting for its trigger lags by one delivery.
    """
    replay = Replay.in_parts(read_table(spark, data_dir, "trade_log"), deliveries)
    run = create_temp_run(spark)._replace(continuous=True)
    trade_table = open_trade_table(spark, create_temp_dir(spark, "trades"))
    candle_table = open_candle_table(spark, create_temp_dir(spark, "candles"))
    freshness_table = ParquetTable(
        spark,
        create_temp_dir(spark, "freshness"),
        build_schema(build_schema(sample_no=IntegerType()), FRESHNESS),
    )

    def record_sample(sample_no: int) -> None:
        freshness_table.append(
            sample_freshness(replay.log, trade_table, candle_table).withColumn(
                "sample_no", lit(sample_no)
            )
        )

    clean_query, candle_query = start_consumers(
        replay.log.subscribe(run.checkpoint), trade_table, candle_table, run
    )
    try:
        for sample_no, delivery in enumerate(replay.deliveries, start=1):
            replay.deliver(delivery)
            clean_query.processAllAvailable()
            record_sample(sample_no)
        candle_query.processAllAvailable()
        clean_query.processAllAvailable()
    finally:
        clean_query.stop()
        candle_query.stop()
    record_sample(len(replay.deliveries) + 1)
    return freshness_table.read()
