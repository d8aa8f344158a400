"""Streaming jobs that track the latest price per symbol: the live ticker and price-jump alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tickbars.analytics.flow import JUMP_FRACTION, with_jumps
from tickbars.functions.times import MINUTE, add_seconds
from tickbars.operators.serving import REFRESH_SECONDS, latest_prices
from tickbars.operators.trades import (
    TRADE_ORDER,
    candle_trades,
    clean_trades,
    last_trade,
    filter_positive_price,
)
from tickbars.schemas import AMOUNT, LONG, TEXT, TIMESTAMP, build_schema
from tickbars.sources.tables import PartitionedTable, Sink, open_single_partition_table
from tickbars.streaming.runner import Batch, Run, cached, start

TICKER = build_schema(
    symbol=TEXT, trade_id=LONG, latest_price=AMOUNT, latest_trade_time=TIMESTAMP
)
PRICED_TRADE = build_schema(
    symbol=TEXT, trade_id=LONG, trade_time=TIMESTAMP, price=AMOUNT
)
PRICE_JUMP = build_schema(PRICED_TRADE, previous_price=AMOUNT, direction=TEXT)
_TRADE_STATE = build_schema(
    PRICED_TRADE, alerted=BooleanType(), is_floor=BooleanType(), batch_id=LONG
)


def open_ticker_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the ticker table, which has one row per symbol."""
    return open_single_partition_table(spark, path, TICKER)


def start_ticker_job(
    messages: DataFrame, table: PartitionedTable, run: Run
) -> StreamingQuery:
    """Upsert the latest price of each symbol in a batch. A late-arriving older trade never overwrites a newer one."""

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as updates:
            table.upsert(updates, ["symbol"])

    table.create()
    return start(
        latest_prices(clean_trades(messages)),
        write_batch,
        run,
        REFRESH_SECONDS,
        output_mode="update",
    )


def _find_new_trades(trades: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return distinct trades not in the state, flagging those before their symbol's lower bound as ``too_old``."""
    sort_key = struct(*TRADE_ORDER)
    lower_bounds = state_df.filter("is_floor").select("symbol", sort_key.alias("floor"))
    new_trades = (
        trades.distinct()
        .join(state_df, PRICED_TRADE.names, "left_anti")
        .join(lower_bounds, "symbol", "left")
    )
    return new_trades.select(
        *PRICED_TRADE.names,
        coalesce(sort_key < col("floor"), lit(False)).alias("too_old"),
    )


def _flag_price_jumps(
    new_trades: DataFrame, state_df: DataFrame, jump_fraction: Decimal
) -> DataFrame:
    """Union the state with new trades, add ``previous_price`` and set ``raises`` for jumps not yet alerted on."""
    trades = state_df.unionByName(new_trades, allowMissingColumns=True).fillna(
        False, ["alerted", "is_floor"]
    )
    is_jump = isnotnull("direction")
    alerted = col("alerted")
    return with_jumps(trades, jump_fraction).withColumns(
        {"raises": is_jump & ~alerted, "alerted": is_jump | alerted}
    )


def _prune_trade_state(trades: DataFrame, retention_seconds: int) -> DataFrame:
    """Keep each symbol's last ``retention_seconds`` of trades, plus the preceding one as a lower bound."""
    cutoffs = trades.groupBy("symbol").agg(
        add_seconds(F.max("trade_time"), -retention_seconds).alias("horizon")
    )
    with_cutoff = trades.select(*PRICED_TRADE.names, "alerted").join(cutoffs, "symbol")
    lower_bounds = (
        with_cutoff.filter("trade_time < horizon")
        .groupBy("symbol")
        .agg(last_trade().alias("last"))
    )
    recent_trades = (
        with_cutoff.filter("trade_time >= horizon")
        .drop("horizon")
        .withColumn("is_floor", lit(False))
    )
    return recent_trades.unionByName(
        lower_bounds.selectExpr(
            "symbol", "last.*", "true AS alerted", "true AS is_floor"
        )
    )


def start_price_jump_job(
    messages: DataFrame,
    alert_sink: Sink,
    late_trade_sink: Sink,
    run: Run,
    jump_fraction: Decimal = JUMP_FRACTION,
    retention_seconds: int = MINUTE,
) -> StreamingQuery:
    """Emit one immediate alert per trade whose price moves more than ``jump_fraction`` from the previous trade's.

    Each symbol's last ``retention_seconds`` of trades are stored in a state table in the checkpoint directory.
    Unlike streaming state keyed by symbol, this lets multiple tasks process a high-volume symbol's batch. A late
    trade is merged into the state in order, and both it and the next trade are checked for jumps. Trades that
    precede the state's lower bound are written to ``late_trade_sink``.
    """
    state_table = open_single_partition_table(
        messages.sparkSession, f"{run.checkpoint}/recent_trades", _TRADE_STATE
    )

    def write_batch(batch: Batch) -> None:
        state_df = state_table.read()
        if not state_df.filter(col("batch_id") == batch.number).isEmpty():
            return
        with cached(_find_new_trades(batch.rows, state_df)) as new_trades:
            late_trade_sink.append(new_trades.filter("too_old"), batch.load_id)
            with cached(
                _flag_price_jumps(
                    new_trades.filter("NOT too_old"), state_df, jump_fraction
                )
            ) as flagged:
                alert_sink.append(flagged.filter("raises"), batch.load_id)
                state_table.replace(
                    _prune_trade_state(flagged, retention_seconds).withColumn(
                        "batch_id", lit(batch.number)
                    )
                )

    for table in (alert_sink, late_trade_sink, state_table):
        table.create()
    return start(filter_positive_price(candle_trades(messages)), write_batch, run)
