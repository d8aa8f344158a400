"""Pipeline orchestration: ingest the feed into the log and run the two consumers that populate the serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickbars.sources.log import TradeLog
from tickbars.sources.tables import Sink
from tickbars.streaming.candles import start_candle_job
from tickbars.streaming.clean import start_clean_job
from tickbars.streaming.ingest import start_ingest_job
from tickbars.streaming.runner import Run, await_all


def start_consumers(
    messages: DataFrame, trade_sink: Sink, candle_sink: Sink, run: Run
) -> list[StreamingQuery]:
    """Start the clean job and the candle job concurrently. Each consumes the log independently."""
    return [
        start_clean_job(messages, trade_sink, run.stage("clean")),
        start_candle_job(messages, candle_sink, run.stage("candles")),
    ]


def run_pipeline(
    frames: DataFrame,
    log: TradeLog,
    quarantine_sink: Sink,
    trade_sink: Sink,
    candle_sink: Sink,
    run: Run,
) -> None:
    """Run all three jobs until they terminate or one fails. A bounded run finishes ingestion before consumers start."""
    ingest_query = start_ingest_job(frames, log, quarantine_sink, run.stage("ingest"))
    try:
        if not run.continuous:
            await_all(ingest_query)
        await_all(
            ingest_query,
            *start_consumers(
                log.subscribe(run.checkpoint, "earliest"), trade_sink, candle_sink, run
            )
        )
    finally:
        ingest_query.stop()
