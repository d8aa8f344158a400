"""Technical indicators over each symbol's full candle history. Periods count candles; time gaps are ignored."""

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tickbars.functions.amounts import with_precision_headroom
from tickbars.functions.times import HOUR, MICROS_PER_SECOND
from tickbars.operators.candles import CANDLE_KEY
from tickbars.operators.history import (
    OHLC_COLUMNS,
    get_close_prices,
    get_complete_candles,
    get_latest_versions,
)
from tickbars.operators.ordered import (
    BLOCK_COLUMN,
    OrderedSeries,
    WindowFactory,
    with_range_windows,
)
from tickbars.operators.recurrence import Recurrence, with_prior_state


def _trailing_window(periods: int, window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(1 - periods, 0)


def _has_preceding_rows(count: int, window: WindowSpec) -> Column:
    return lag("window_start", count).over(window).isNotNull()


def bollinger_bands(
    candles: DataFrame, periods: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of the close, with bands ``num_stddevs`` population standard deviations away."""

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = _trailing_window(periods, window)
        return df.withColumn("close", col("close_price").cast("double")).withColumns(
            {
                "ready": _has_preceding_rows(periods - 1, window),
                "middle_band": avg("close").over(frame),
                "reach": stddev_pop("close").over(frame) * num_stddevs,
            }
        )

    bands = (
        OrderedSeries.of_bars(get_close_prices(candles))
        .with_lookback(periods - 1, add_rolling_stats)
        .rows.filter("ready")
    )
    return bands.selectExpr(
        *CANDLE_KEY,
        "close_price",
        "middle_band",
        "middle_band + reach AS upper_band",
        "middle_band - reach AS lower_band",
    )


def moving_average_crossovers(
    candles: DataFrame, fast_periods: int = 7, slow_periods: int = 25
) -> DataFrame:
    """Return candles where the fast moving average crosses the slow one. Equal averages are not a crossover."""

    def add_rolling_sums(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "ready": _has_preceding_rows(slow_periods - 1, window),
                "fast_sum": F.sum("close_price").over(
                    _trailing_window(fast_periods, window)
                ),
                "slow_sum": F.sum("close_price").over(
                    _trailing_window(slow_periods, window)
                ),
            }
        )

    scaled_spread = col("fast_sum") * slow_periods - col("slow_sum") * fast_periods
    trends = (
        OrderedSeries.of_bars(get_close_prices(candles))
        .with_lookback(slow_periods - 1, add_rolling_sums)
        .map(lambda df: df.filter(col("ready") & (scaled_spread != 0)))
        .map(
            lambda df: df.withColumn(
                "direction", when(scaled_spread > 0, "up").otherwise("down")
            )
        )
    )
    return (
        trends.with_previous("direction")
        .rows.filter("direction <> previous_direction")
        .select(
            *CANDLE_KEY,
            "direction",
            "close_price",
            (col("fast_sum").cast("double") / fast_periods).alias("fast_mean"),
            (col("slow_sum").cast("double") / slow_periods).alias("slow_mean"),
        )
    )


def volume_spikes(
    candles: DataFrame,
    factor: int = 5,
    min_candles: int = 5,
    baseline_seconds: int = HOUR,
) -> DataFrame:
    """Return candles whose volume exceeds ``factor`` times the symbol's mean over the preceding ``baseline_seconds``."""
    one_microsecond = 1 / MICROS_PER_SECOND

    def build_baseline_columns(window_until: WindowFactory) -> dict[str, Column]:
        before_current = window_until(-one_microsecond)
        before_baseline = window_until(-baseline_seconds - one_microsecond)
        count = F.count("*")
        volume = F.sum("total_volume")
        return {
            "baseline_candles": count.over(before_current)
            - count.over(before_baseline),
            "baseline_sum": volume.over(before_current)
            - coalesce(volume.over(before_baseline), lit(0)),
        }

    volumes = get_latest_versions(candles.filter("total_volume > 0"), ["total_volume"])
    scaled_volume = col("total_volume") * col("baseline_candles").cast("decimal(12,0)")
    return (
        with_range_windows(
            volumes, "window_start", build_baseline_columns, back=baseline_seconds
        )
        .filter(
            (col("baseline_candles") >= min_candles)
            & (scaled_volume > with_precision_headroom("baseline_sum") * factor)
        )
        .withColumn(
            "baseline_volume",
            col("baseline_sum").cast("double") / col("baseline_candles"),
        )
        .drop("baseline_sum")
    )


def ema_macd(
    candles: DataFrame,
    fast_periods: int = 12,
    slow_periods: int = 26,
    signal_periods: int = 9,
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD) and the MACD signal line."""
    fast_alpha, slow_alpha, signal_alpha = (
        2 / (periods + 1) for periods in (fast_periods, slow_periods, signal_periods)
    )
    close = col("close_price")
    recurrence = Recurrence(
        initial={"fast": close, "slow": close, "signal": lit(0.0)},
        transition=np.array(
            [
                [1 - fast_alpha, 0, 0],
                [0, 1 - slow_alpha, 0],
                [
                    signal_alpha * (1 - fast_alpha),
                    -signal_alpha * (1 - slow_alpha),
                    1 - signal_alpha,
                ],
            ]
        ),
        inputs=[
            close * fast_alpha,
            close * slow_alpha,
            close * (signal_alpha * (fast_alpha - slow_alpha)),
        ],
    )

    def update_ema(ema_col: str, value: Column, alpha: float) -> Column:
        return col(ema_col) + (value - col(ema_col)) * alpha

    fast_ema = update_ema("fast", close, fast_alpha)
    slow_ema = update_ema("slow", close, slow_alpha)
    series = OrderedSeries.of_bars(
        get_close_prices(candles).withColumn("close_price", close.cast("double"))
    )
    return with_prior_state(series, recurrence).select(
        *CANDLE_KEY,
        fast_ema.alias(f"ema_{fast_periods}"),
        slow_ema.alias(f"ema_{slow_periods}"),
        (fast_ema - slow_ema).alias("macd"),
        update_ema("signal", fast_ema - slow_ema, signal_alpha).alias("macd_signal"),
    )


def rsi_and_atr(candles: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range after a warm-up of ``periods`` price changes."""
    metric_names = ("gain", "loss", "true_range")
    prior_periods = periods - 1

    def add_change_metrics(df: DataFrame, window: WindowSpec) -> DataFrame:
        high, low, close, previous_close = map(
            col, ("high_price", "low_price", "close_price", "previous")
        )
        metrics = (
            greatest(close - previous_close, lit(0)),
            greatest(previous_close - close, lit(0)),
            greatest(
                high - low, F.abs(high - previous_close), F.abs(low - previous_close)
            ),
        )
        # Seed with the mean of the preceding values so the first smoothing step yields the initial simple average.
        return (
            df.withColumns(
                {
                    "previous": lag(close).over(window),
                    "ready": _has_preceding_rows(periods, window),
                }
            )
            .withColumns(
                {
                    name: metric.cast("double")
                    for name, metric in zip(metric_names, metrics)
                }
            )
            .withColumns(
                {
                    f"seed_{name}": avg(name).over(
                        window.rowsBetween(-prior_periods, -1)
                    )
                    for name in metric_names
                }
            )
        )

    seeds = {f"prior_{name}": col(f"seed_{name}") for name in metric_names}
    series = (
        OrderedSeries.of_bars(get_complete_candles(candles))
        .with_lookback(periods, add_change_metrics)
        .map(
            lambda df: df.filter("ready").select(
                *CANDLE_KEY, BLOCK_COLUMN, *metric_names, *seeds.values()
            )
        )
    )
    recurrence = Recurrence(
        seeds,
        np.eye(len(metric_names)) * prior_periods / periods,
        [col(name) / periods for name in metric_names],
    )
    avg_gain, avg_loss, atr = (
        (col(f"prior_{name}") * prior_periods + col(name)) / periods
        for name in metric_names
    )
    rsi = coalesce(try_divide(avg_gain, avg_gain + avg_loss) * 100, lit(50.0))
    return with_prior_state(series, recurrence).select(
        *CANDLE_KEY, rsi.alias("rsi"), atr.alias("atr")
    )


def heikin_ashi_candles(candles: DataFrame) -> DataFrame:
    """Compute Heikin-Ashi candles: the close is the OHLC mean and the open is the previous smoothed body's midpoint."""
    open_price, high, low, close = map(col, OHLC_COLUMNS)
    prices = get_complete_candles(candles).select(
        *CANDLE_KEY,
        high.cast("double"),
        low.cast("double"),
        ((open_price + close).cast("double") / 2).alias("middle"),
        ((open_price + high + low + close).cast("double") / 4).alias("ha_close"),
    )
    recurrence = Recurrence(
        {"ha_open": col("middle")}, np.array([[0.5]]), [col("ha_close") / 2]
    )
    return with_prior_state(OrderedSeries.of_bars(prices), recurrence).select(
        *CANDLE_KEY,
        "ha_open",
        greatest(high, "ha_open", "ha_close").alias("ha_high"),
        least(low, "ha_open", "ha_close").alias("ha_low"),
        "ha_close",
    )
