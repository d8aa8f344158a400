"""Tick and volume bars, sampled by trading activity instead of time. Only trades with positive amounts are included."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, zeroifnull

from tickbars.functions.amounts import total, exact_quotient, with_precision_headroom
from tickbars.functions.columns import trunc_div
from tickbars.functions.times import to_date
from tickbars.operators.ordered import OrderedSeries, before
from tickbars.operators.trades import FULL_TRADE_ORDER, filter_positive_amounts


def aggregate_bars(trades: DataFrame, *keys: str) -> DataFrame:
    """Compute the time span, OHLCV values and trade count per group. ``position`` must increase with trade order."""
    return trades.groupBy(*keys).agg(
        F.min("trade_time").alias("first_trade_time"),
        F.max("trade_time").alias("last_trade_time"),
        min_by("price", "position").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "position").alias("close_price"),
        total("quantity").alias("total_volume"),
        count("*").alias("trade_count"),
    )


def tick_bars(trades: DataFrame, trades_per_bar: int = 100) -> DataFrame:
    """Aggregate each symbol's full history into bars of equal trade count. The last bar may be partial."""
    indexed_trades = OrderedSeries.numbered(
        filter_positive_amounts(trades), FULL_TRADE_ORDER, "position"
    ).rows
    binned_trades = indexed_trades.withColumn(
        "bar_no", trunc_div(col("position"), lit(trades_per_bar)) + 1
    )
    return aggregate_bars(binned_trades, "symbol", "bar_no")


def _daily_volume_columns(volume: Column, blocks: WindowSpec) -> dict[str, Column]:
    day_window = blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "earlier": with_precision_headroom(
            zeroifnull(F.sum(volume).over(before(blocks)))
        ),
        "day_volume": with_precision_headroom(F.sum(volume).over(day_window)),
    }


def volume_bars(trades: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Aggregate each symbol's daily trades into bars of approximately equal volume.

    Trades are never split across bars, so a large trade can leave gaps in ``bar_no``.
    """
    dated_trades = filter_positive_amounts(trades).withColumn(
        "trade_date", to_date("trade_time")
    )
    series = OrderedSeries.of_events(
        dated_trades, FULL_TRADE_ORDER, keys=("symbol", "trade_date")
    )
    prior_volume_in_block = zeroifnull(
        F.sum("quantity").over(before(series.within_block))
    )
    cumulative_volumes = series.with_carry(
        total("quantity"), _daily_volume_columns
    ).withColumn("position", col("earlier") + prior_volume_in_block)
    bar_no = exact_quotient(col("position") * bars_per_day, col("day_volume")) + 1
    return aggregate_bars(
        cumulative_volumes.withColumn("bar_no", bar_no.cast("int")),
        "symbol",
        "trade_date",
        "bar_no",
    )
