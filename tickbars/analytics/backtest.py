"""Backtest a breakout strategy on each symbol's candles."""

from collections.abc import Sequence
from math import log1p

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from tickbars.functions.amounts import ratio
from tickbars.operators.history import get_close_prices
from tickbars.operators.ordered import BLOCK_COLUMN, OrderedSeries, before, so_far
from tickbars.workspace import materialize

LOOKBACKS = (12, 60, 180, 720)
FEE_RATE = 0.001
# Signal lag, in candles, for the position after a close ("holds") and before it ("held").
_SIGNAL_LAGS = {"holds": 1, "held": 2}


def _compute_signals(candles: DataFrame, lookbacks: Sequence[int]) -> OrderedSeries:
    """Compute each candle's log return (``move``) and lagged signals (``holds_<n>``, ``held_<n>``) per lookback.

    A signal is 1 (buy), 0 (sell) or null. Lookbacks are stored as columns to avoid multiplying the shuffled rows.
    """
    close = col("close_price")
    lagged_signals = {
        f"{name}_{n}": F.lag(f"signal_{n}", lag)
        for name, lag in _SIGNAL_LAGS.items()
        for n in lookbacks
    }

    def add_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Combine two shorter ranges into each rolling high/low; a sliding frame would rescan its rows for every candle.
        prev_close = F.lag(close).over(window)
        window_size = 1
        df = df.withColumns(
            {
                "move": log(ratio(close, prev_close)),
                "high": prev_close,
                "low": prev_close,
            }
        )
        for lookback in lookbacks:
            while step := min(window_size, lookback - window_size):
                lagged_high, lagged_low = (
                    F.lag(name, step).over(window) for name in ("high", "low")
                )
                extrema = {
                    "high": greatest("high", lagged_high),
                    "low": least("low", lagged_low),
                }
                df = df.withColumns(
                    {
                        name: when(lagged_high.isNotNull(), value)
                        for name, value in extrema.items()
                    }
                )
                window_size += step
            df = df.withColumn(
                f"signal_{lookback}",
                when(close > col("high"), 1).when(close < col("low"), 0),
            )
        return df.withColumns(
            {name: signal.over(window) for name, signal in lagged_signals.items()}
        )

    signals = OrderedSeries.of_bars(get_close_prices(candles)).with_lookback(
        max(lookbacks) + max(_SIGNAL_LAGS.values()), add_signals
    )
    return signals.map(
        lambda df: materialize(
            df.select("symbol", "window_start", BLOCK_COLUMN, "move", *lagged_signals)
        )
    )


def _compute_equity_curve(
    positions: OrderedSeries, lookbacks: Sequence[int], fee: float
) -> DataFrame:
    """Compute the equity curve within each block, with one row per candle and ``lookback``.

    ``orders`` is the order count, ``step`` the change in log equity, ``level`` the cumulative log equity within
    the block, and ``top`` its running maximum.
    """
    step_columns = {}
    running_window = so_far(positions.within_block)
    for n in lookbacks:
        position, prev_position = (
            coalesce(f"{name}_{n}", lit(0)) for name in ("holds", "held")
        )
        orders = (position != prev_position).cast("long")
        step_columns |= {
            f"orders_{n}": orders,
            f"step_{n}": prev_position * coalesce("move", lit(0.0))
            + orders * log1p(-fee),
        }

    def build_metrics_struct(n: int) -> Column:
        metrics = [
            col(f"{name}_{n}").alias(name)
            for name in ("orders", "step", "level", "top")
        ]
        return struct(lit(n).alias("lookback"), *metrics)

    return (
        positions.rows.withColumns(step_columns)
        .withColumns(
            {f"level_{n}": F.sum(f"step_{n}").over(running_window) for n in lookbacks}
        )
        .withColumns(
            {f"top_{n}": F.max(f"level_{n}").over(running_window) for n in lookbacks}
        )
        .select(
            *positions.block_keys, inline(array(*map(build_metrics_struct, lookbacks)))
        )
    )


def breakout_backtest(
    candles: DataFrame, lookbacks: Sequence[int] = LOOKBACKS, fee: float = FEE_RATE
) -> DataFrame:
    """Return the ``order_count``, equity ``log_return`` and maximum ``drawdown`` per symbol and lookback.

    A close above all of the previous ``lookback`` closes is a buy signal; a close below all of them is a sell signal.
    Signals execute at the next close using all equity and pay a proportional ``fee``. The position depends only on
    the latest signal, so log equity is a cumulative sum and blocks of a series can be processed in parallel.
    """
    if min(lookbacks) < 1 or not 0 <= fee < 1:
        raise ValueError(
            "lookbacks must be positive, and the fee must be a fraction below 1"
        )

    lookbacks = sorted(set(lookbacks))
    positions = _compute_signals(candles, lookbacks).fill_forward(
        *[f"{name}_{n}" for name in _SIGNAL_LAGS for n in lookbacks]
    )
    equity_curve = _compute_equity_curve(positions, lookbacks, fee)
    block_window = positions.across_blocks.partitionBy("symbol", "lookback")
    block_summaries = equity_curve.groupBy(*positions.block_keys, "lookback").agg(
        F.sum("orders").alias("orders"),
        F.sum("step").alias("gain"),
        F.max("level").alias("top"),
        F.min("level").alias("bottom"),
        F.max(col("top") - col("level")).alias("fall"),
    )
    opening_equity = col("opening")
    prior_peak = F.max(opening_equity + col("top")).over(before(block_window))
    return (
        block_summaries.withColumn(
            "opening", coalesce(F.sum("gain").over(before(block_window)), lit(0.0))
        )
        .withColumn(
            "fall", greatest("fall", prior_peak - opening_equity - col("bottom"))
        )
        .groupBy("symbol", "lookback")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("gain").alias("log_return"),
            F.abs(expm1(-F.max("fall"))).alias("drawdown"),
        )
    )
