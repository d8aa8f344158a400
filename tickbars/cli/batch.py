"""Commands that serve, maintain and analyse stored data."""

import inspect
from collections.abc import Sequence
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickbars.analytics.backtest import FEE_RATE, LOOKBACKS, breakout_backtest
from tickbars.cli.options import FEED_READERS, Context
from tickbars.functions.times import HOUR
from tickbars.maintenance import candles as candle_upkeep
from tickbars.maintenance import trades as trade_upkeep
from tickbars.maintenance.recovery import recover_wrapped_trades
from tickbars.operators.candles import CANDLE_SECONDS, DELAY_SECONDS
from tickbars.operators.messages import encode_trades
from tickbars.operators.serving import (
    CANDLE_ROWS,
    REFRESH_SECONDS,
    TRADE_ROWS,
    dashboard_panels,
    union_panels,
)
from tickbars.operators.trades import filter_non_null_amounts
from tickbars.plans import all_queries
from tickbars.schemas import CANDLE, REJECTED_FRAME, TRADE
from tickbars.sources.catalog import create_serving_tables, describe_tables
from tickbars.sources.log import FileLog
from tickbars.sources.tables import (
    DailyTable,
    open_single_partition_table,
    open_trade_table,
)
from tickbars.streaming import dashboard
from tickbars.streaming import freshness as lag

SHOWN_ROWS = 50


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(SHOWN_ROWS, truncate=False)


def snapshot(
    app: Context,
    trades: str,
    candles: str,
    trade_rows: int = TRADE_ROWS,
    candle_rows: int = CANDLE_ROWS,
    output: str | None = None,
) -> None:
    """Print a snapshot of the dashboard panels, or write it to a new directory."""
    latest_trades = app.table(trades, TRADE).read_newest(trade_rows)
    latest_candles = app.table(candles, CANDLE).read_newest(candle_rows)
    panels = dashboard_panels(latest_trades, latest_candles, trade_rows, candle_rows)
    if output:
        union_panels(panels).write.parquet(output)
        return
    for name, panel in panels.items():
        print(name)
        panel.orderBy("row_no").show(max(trade_rows, candle_rows), truncate=False)


def refresh(
    app: Context,
    trades: str,
    candles: str,
    output: str,
    trade_rows: int = TRADE_ROWS,
    candle_rows: int = CANDLE_ROWS,
    every: float = REFRESH_SECONDS,
    times: int | None = None,
) -> None:
    """Periodically refresh the dashboard panel table from the trade and candle tables."""
    tables = (
        app.table(trades, TRADE),
        app.table(candles, CANDLE),
        dashboard.open_panel_table(app.spark, output),
    )
    for panels in islice(
        dashboard.refresh_panels(*tables, trade_rows, candle_rows, every), times
    ):
        print(
            *panels.filter("panel = 'ticker'").select("time_text", "price_text").first()
        )


def freshness(app: Context, log: str, trades: str, candles: str) -> None:
    """Print how far file-based trade and candle tables lag behind a file-based log."""
    tables = app.daily(trades, TRADE), app.daily(candles, CANDLE)
    lag.sample_freshness(FileLog(app.spark, log), *tables).show(truncate=False)


def backlog(
    app: Context, log: str, trades: str, candles: str, output: str | None = None
) -> None:
    """Report per-symbol lag of the trade and candle tables behind the log, in time and trade count, on any backend."""
    table_dfs = app.table(trades, TRADE).read(), app.table(candles, CANDLE).read()
    _write_or_show(lag.backlog(app.log(log).read(), *table_dfs), output)


def create_tables(app: Context, database: str, location: str) -> None:
    """Create the three serving tables in the Spark catalog if they do not exist, and describe them."""
    describe_tables(create_serving_tables(app.spark, database, location)).show(
        SHOWN_ROWS, truncate=False
    )


def backfill(
    app: Context,
    trades: str,
    candles: str,
    start: datetime,
    end: datetime,
    seconds: int = CANDLE_SECONDS,
    run_time: datetime | None = None,
) -> None:
    """Rebuild a time range of the candle table from stored trades."""
    candle_upkeep.backfill(
        app.table(trades, TRADE),
        app.rewritable(candles, CANDLE),
        start,
        end,
        seconds,
        run_time,
    )


def repair(
    app: Context,
    trades: str,
    candles: str,
    seconds: int = CANDLE_SECONDS,
    delay: int = DELAY_SECONDS,
    since: datetime | None = None,
    run_time: datetime | None = None,
) -> None:
    """Rebuild only the candles affected by late trades."""
    tables = app.table(trades, TRADE), app.rewritable(candles, CANDLE)
    print(
        f"repaired {candle_upkeep.repair_late_candles(*tables, seconds, delay, since, run_time).count()} candles"
    )


def rollups(app: Context, candles: str, output: str) -> None:
    """Rebuild the one-minute, five-minute, hourly and daily candles."""
    candle_upkeep.write_rollups(
        app.table(candles, CANDLE).read(), candle_upkeep.rollup_table(app.spark, output)
    )


def merge(app: Context, log: str, trades: str) -> None:
    """Upsert the whole log into the trade table."""
    trade_upkeep.merge_log(app.log(log).read(), app.daily(trades, TRADE)).groupBy(
        "outcome"
    ).count().show()


def _open_and_recover_table(app: Context, path: str, schema: StructType) -> DailyTable:
    """Open an output table and complete any interrupted rewrite, since it may also be the input."""
    table = open_trade_table(app.spark, path, schema)
    table.create()
    return table


def dedupe(app: Context, trades: str, output: str) -> None:
    """Write a deduplicated trade table with one row per trade."""
    table = _open_and_recover_table(app, output, trade_upkeep.DEDUPED_TRADE)
    trade_upkeep.overwrite_deduplicated(app.table(trades, TRADE).read(), table)


def archive(app: Context, trades: str, output: str) -> None:
    """Compact the trade table into date partitions, in place or at another location."""
    table = _open_and_recover_table(app, output, TRADE)
    trade_upkeep.archive(app.table(trades, TRADE).read(), table)


def expire(app: Context, trades: str, output: str, keep_hours: int = 24) -> None:
    """Replace trades older than the retention period with one-minute candles."""
    bar_table = trade_upkeep.expired_bar_table(app.spark, output)
    trade_upkeep.expire_trades(app.daily(trades, TRADE), bar_table, keep_hours * HOUR)


def republish(app: Context, trades: str, log: str) -> None:
    """Publish stored trades to a log to bootstrap a new consumer."""
    app.log(log).append(
        encode_trades(filter_non_null_amounts(app.table(trades, TRADE).read()))
    )


def recover(
    app: Context, feed: str, log: str, quarantine: str, feed_format: str = "text"
) -> None:
    """Publish trades found only nested in rejected frames, and quarantine rejected frames that contain none."""
    frames = FEED_READERS[feed_format](app.spark, feed, streaming=False)
    recovered = recover_wrapped_trades(
        frames,
        app.log(log),
        open_single_partition_table(app.spark, quarantine, REJECTED_FRAME),
    )
    print(f"recovered {recovered.count()} trades")


def backtest(
    app: Context,
    candles: str,
    lookbacks: Sequence[int] = LOOKBACKS,
    fee: float = FEE_RATE,
    output: str | None = None,
) -> None:
    """Backtest a breakout strategy on every symbol in the candle table."""
    _write_or_show(
        breakout_backtest(app.table(candles, CANDLE).read(), lookbacks, fee), output
    )


def list_queries(app: Context) -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(app: Context, name: str, data: str, output: str | None = None) -> None:
    """Run a built-in query on a recorded dataset; print the first rows or write the full result to a new directory."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"no query is called {name}; see list-queries")
    _write_or_show(queries[name](app.spark, data), output)


COMMANDS = (
    snapshot,
    refresh,
    freshness,
    backlog,
    create_tables,
    backfill,
    repair,
    rollups,
    merge,
    dedupe,
    archive,
    expire,
    republish,
    recover,
    backtest,
    list_queries,
    query,
)
