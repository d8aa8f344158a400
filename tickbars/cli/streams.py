"""Commands that run streaming jobs."""

from tickbars.cli.options import Context
from tickbars.functions.times import MINUTE
from tickbars.operators.candles import CANDLE_SECONDS, DELAY_SECONDS
from tickbars.schemas import CANDLE, MESSAGE, PRICE_BAR, REJECTED_FRAME, TRADE
from tickbars.sources.tables import ParquetTable
from tickbars.streaming import candles as jobs
from tickbars.streaming.audit import CANDLE_AUDIT, start_audited_candle_job
from tickbars.streaming.bursts import BURST, start_burst_job
from tickbars.streaming.clean import BATCH_AUDIT, start_clean_job
from tickbars.streaming.delivery import (
    PUBLISH_DELAY,
    NUM_SALTS,
    start_publish_delay_job,
)
from tickbars.streaming.forming import (
    open_forming_candle_table,
    start_forming_candle_job,
)
from tickbars.streaming.ingest import start_ingest_job
from tickbars.streaming.runner import await_all
from tickbars.streaming.silence import INACTIVITY_ALERT, start_inactivity_alert_job
from tickbars.streaming.system import run_pipeline
from tickbars.streaming.ticker import (
    PRICE_JUMP,
    PRICED_TRADE,
    start_price_jump_job,
    start_ticker_job,
    open_ticker_table,
)


def run_all(
    app: Context,
    feed: str,
    log: str,
    quarantine: str,
    trades: str,
    candles: str,
    feed_format: str = "text",
) -> None:
    """Run the ingest, clean and candles jobs together, from the feed to both serving tables."""
    quarantine_table = ParquetTable(app.spark, quarantine, REJECTED_FRAME)
    tables = app.table(trades, TRADE), app.table(candles, CANDLE)
    run_pipeline(
        app.frames(feed, feed_format), app.log(log), quarantine_table, *tables, app.run
    )


def ingest(
    app: Context, feed: str, log: str, quarantine: str, feed_format: str = "text"
) -> None:
    """Publish raw frames to the trade log and quarantine invalid frames."""
    quarantine_table = ParquetTable(app.spark, quarantine, REJECTED_FRAME)
    await_all(
        start_ingest_job(
            app.frames(feed, feed_format), app.log(log), quarantine_table, app.run
        )
    )


def clean(
    app: Context,
    log: str,
    trades: str,
    quarantine: str | None = None,
    audit: str | None = None,
) -> None:
    """Append complete trades from the log to the trade table."""
    quarantine_table = (
        ParquetTable(app.spark, quarantine, MESSAGE) if quarantine else None
    )
    audit_table = ParquetTable(app.spark, audit, BATCH_AUDIT) if audit else None
    await_all(
        start_clean_job(
            app.messages(log),
            app.table(trades, TRADE),
            app.run,
            quarantine_table,
            audit_table,
        )
    )


def candles(
    app: Context,
    log: str,
    candles: str,
    seconds: int = CANDLE_SECONDS,
    delay: int = DELAY_SECONDS,
    quarantine: str | None = None,
    audit: str | None = None,
) -> None:
    """Append finalized candles to the candle table; optionally audit batches or quarantine future-dated trades."""
    if audit and quarantine:
        raise SystemExit("--audit and --quarantine cannot be combined")
    messages = app.messages(log)
    table = app.table(candles, CANDLE)
    if audit:
        audit_table = ParquetTable(app.spark, audit, CANDLE_AUDIT)
        await_all(
            start_audited_candle_job(
                messages, table, audit_table, app.run, seconds, delay
            )
        )
    elif quarantine:
        quarantine_table = ParquetTable(app.spark, quarantine, jobs.FUTURE_TRADE)
        await_all(
            *jobs.start_guarded_candle_job(
                messages, table, quarantine_table, app.run, seconds, delay
            )
        )
    else:
        await_all(jobs.start_candle_job(messages, table, app.run, seconds, delay))


def deduped_candles(
    app: Context,
    log: str,
    candles: str,
    seconds: int = CANDLE_SECONDS,
    delay: int = DELAY_SECONDS,
) -> None:
    """Deduplicate redelivered trades and append finalized candles."""
    await_all(
        jobs.start_deduped_candle_job(
            app.messages(log), app.table(candles, CANDLE), app.run, seconds, delay
        )
    )


def price_bars(
    app: Context,
    log: str,
    bars: str,
    seconds: int = CANDLE_SECONDS,
    delay: int = DELAY_SECONDS,
) -> None:
    """Append finalized average-price bars."""
    await_all(
        jobs.start_price_bar_job(
            app.messages(log), app.table(bars, PRICE_BAR), app.run, seconds, delay
        )
    )


def minute_candles(
    app: Context, log: str, bars: str, delay: int = DELAY_SECONDS
) -> None:
    """Append finalized one-minute candles, rolled up from 5-second candles."""
    table = app.table(bars, jobs.ROLLUP_CANDLE)
    await_all(
        jobs.start_rollup_job(app.messages(log), table, app.run, delay_seconds=delay)
    )


def sliding_candles(
    app: Context,
    log: str,
    bars: str,
    seconds: int = MINUTE,
    slide: int = CANDLE_SECONDS,
    delay: int = DELAY_SECONDS,
) -> None:
    """Append finalized sliding-window candles."""
    table = app.table(bars, CANDLE)
    await_all(
        jobs.start_sliding_candle_job(
            app.messages(log), table, app.run, seconds, slide, delay
        )
    )


def forming_candles(
    app: Context, log: str, output: str, seconds: int = CANDLE_SECONDS
) -> None:
    """Maintain a table of all candles, including in-progress candles and corrections from late trades."""
    table = open_forming_candle_table(app.spark, output)
    await_all(start_forming_candle_job(app.messages(log), table, app.run, seconds))


def ticker(app: Context, log: str, output: str) -> None:
    """Maintain a table of the latest price per symbol."""
    await_all(
        start_ticker_job(
            app.messages(log), open_ticker_table(app.spark, output), app.run
        )
    )


def price_jumps(app: Context, log: str, output: str, quarantine: str) -> None:
    """Append an alert for each price jump between two trades; quarantine trades that arrive too late to compare."""
    tables = ParquetTable(app.spark, output, PRICE_JUMP), ParquetTable(
        app.spark, quarantine, PRICED_TRADE
    )
    await_all(start_price_jump_job(app.messages(log), *tables, app.run))


def silences(app: Context, log: str, output: str, delay: int = DELAY_SECONDS) -> None:
    """Append an inactivity alert for each actively traded symbol that stops trading while others continue."""
    alert_table = ParquetTable(app.spark, output, INACTIVITY_ALERT)
    await_all(
        start_inactivity_alert_job(
            app.messages(log), alert_table, app.run, delay_seconds=delay
        )
    )


def bursts(app: Context, log: str, output: str, delay: int = DELAY_SECONDS) -> None:
    """Append completed trading bursts for each symbol."""
    await_all(
        start_burst_job(
            app.messages(log),
            ParquetTable(app.spark, output, BURST),
            app.run,
            delay_seconds=delay,
        )
    )


def publish_delay(
    app: Context,
    feed: str,
    log: str,
    output: str,
    feed_format: str = "text",
    salts: int = NUM_SALTS,
) -> None:
    """Append the feed-to-log publish latency of each frame."""
    table = ParquetTable(app.spark, output, PUBLISH_DELAY)
    await_all(
        start_publish_delay_job(
            app.frames(feed, feed_format),
            app.messages(log),
            table,
            app.run,
            salts=salts,
        )
    )


COMMANDS = (
    run_all,
    ingest,
    clean,
    candles,
    deduped_candles,
    price_bars,
    minute_candles,
    sliding_candles,
    forming_candles,
    ticker,
    price_jumps,
    silences,
    bursts,
    publish_delay,
)
