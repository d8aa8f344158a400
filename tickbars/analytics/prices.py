"""Benchmark prices and market summaries computed from stored trades."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    timestamp_add,
    when,
    zeroifnull,
)

from tickbars.functions.amounts import (
    exact_add,
    ratio,
    truncate_to_significant_digits,
    total,
)
from tickbars.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_date,
    floor_time,
    micros_between,
    add_seconds,
)
from tickbars.operators.candles import ohlc_columns, partial_candles
from tickbars.operators.ordered import BLOCK_COLUMN, OrderedSeries, so_far
from tickbars.operators.trades import (
    TRADE_ORDER,
    traded_value,
    filter_positive_amounts,
    filter_positive_price,
)
from tickbars.schemas import TOTAL


def vwap_bars(trades: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price per symbol and minute, plus the cumulative VWAP for the UTC day."""
    minute_totals = (
        filter_positive_amounts(trades)
        .groupBy("symbol", floor_time("trade_time", MINUTE).alias("minute_start"))
        .agg(
            total("quantity").alias("total_volume"),
            F.sum(traded_value()).alias("turnover"),
        )
    )
    intraday_window = so_far(
        Window.partitionBy("symbol", to_date("minute_start")).orderBy("minute_start")
    )
    return minute_totals.withColumns(
        {
            "vwap": col("turnover") / col("total_volume"),
            "day_vwap": F.sum("turnover").over(intraday_window)
            / F.sum("total_volume").over(intraday_window),
        }
    )


def _sum_time_weighted_prices(series: OrderedSeries) -> DataFrame:
    """Return each block's first and last trade time, last price and duration-weighted price sum (``inside``)."""
    duration_micros = micros_between(
        "trade_time", lead("trade_time").over(series.within_block)
    )
    trades_with_duration = series.rows.withColumns(
        {"held": duration_micros, "price": col("price").cast("double")}
    )
    return trades_with_duration.groupBy(series.block_keys).agg(
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
        F.max(when(isnull("held"), col("price"))).alias("last_price"),
        F.sum(col("price") * zeroifnull("held")).alias("inside"),
    )


def twap_bars(trades: DataFrame) -> DataFrame:
    """Compute the time-weighted average price per symbol for each hour with trades.

    Each price is forward-filled until the next trade, with no time limit.
    """
    series = OrderedSeries.of_events(
        filter_positive_price(trades), TRADE_ORDER, seconds=HOUR
    )
    blocks = _sum_time_weighted_prices(series).withColumn(
        "hour_start", floor_time("first_time", HOUR)
    )
    # Forward-fill the previous block's last price up to this block's first trade. A symbol's first block has none.
    carried_from = greatest(
        "hour_start",
        coalesce(lag("last_time").over(series.across_blocks), "first_time"),
    )
    filled_blocks = blocks.withColumns(
        {
            "carried_from": carried_from,
            "carried_price": lag("last_price", 1, 0.0).over(series.across_blocks),
        }
    )
    hour_end = add_seconds("hour_start", HOUR)
    sum_until_last_trade = F.sum(
        col("carried_price") * micros_between("carried_from", "first_time")
        + col("inside")
    )
    sum_after_last_trade = max_by("last_price", BLOCK_COLUMN) * micros_between(
        F.max("last_time"), hour_end
    )
    covered_micros = micros_between(F.min("carried_from"), hour_end)
    return filled_blocks.groupBy("symbol", "hour_start").agg(
        ((sum_until_last_trade + sum_after_last_trade) / covered_micros).alias("twap"),
        (covered_micros / MICROS_PER_SECOND).alias("covered_seconds"),
    )


def rolling_day_ticker(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trailing 24-hour candle at the end of every minute in which it traded.

    The window is split into the current day up to this minute and the previous day after it. Both are running
    aggregates, so the cost is linear, whereas a sliding frame would rescan 1,440 minutes for every row.
    """
    minute_candles = partial_candles(filter_positive_amounts(trades), MINUTE)
    # Emit each minute twice: on its own day (age 0) and at the same time on the next day (age 1).
    replicated_candles = minute_candles.withColumn(
        "age", explode(lit([0, 1]))
    ).withColumn("clock", timestamp_add("DAY", "age", "window_start"))
    day_window = Window.partitionBy("symbol", to_date("clock"))
    frames = so_far(day_window.orderBy("clock")), so_far(
        day_window.orderBy(desc("clock"), "age")
    )

    def aggregate_both_days(
        agg_func: Callable[[Column], Column], col_name: str
    ) -> list[Column]:
        return [
            agg_func(when(col("age") == age, col(col_name))).over(frame)
            for age, frame in enumerate(frames)
        ]

    trade_counts = [
        coalesce(partial_count, lit(0))
        for partial_count in aggregate_both_days(F.sum, "trade_count")
    ]
    trailing_candles = replicated_candles.withColumns(
        {
            "first_trade": least(*aggregate_both_days(F.min, "first_trade")),
            "high_price": greatest(*aggregate_both_days(F.max, "high_price")),
            "low_price": least(*aggregate_both_days(F.min, "low_price")),
            "total_volume": exact_add(*aggregate_both_days(F.sum, "total_volume")).cast(
                TOTAL
            ),
            "trade_count": trade_counts[0] + trade_counts[1],
        }
    )
    return trailing_candles.filter("age = 0").select(
        "symbol",
        col("window_end").alias("as_of"),
        *ohlc_columns(),
        "total_volume",
        "trade_count",
        ratio("last_trade.price", "first_trade.price").alias("price_ratio"),
    )


def top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top gainers and losers, ranked by open-to-close return."""
    hourly_candles = partial_candles(filter_positive_amounts(trades), HOUR).select(
        col("window_start").alias("hour_start"),
        "symbol",
        *ohlc_columns(),
        "trade_count",
    )
    is_gainer = col("close_price") > col("open_price")
    moves = hourly_candles.filter("close_price <> open_price").withColumns(
        {
            "direction": when(is_gainer, "up").otherwise("down"),
            "price_ratio": ratio("close_price", "open_price"),
        }
    )
    sort_key = when(is_gainer, -col("price_ratio")).otherwise(col("price_ratio"))
    rank_no = row_number().over(
        Window.partitionBy("hour_start", "direction").orderBy(sort_key, "symbol")
    )
    ranked = moves.withColumn("rank_no", rank_no).filter(col("rank_no") <= top_n)
    return ranked.select(
        "hour_start",
        "direction",
        "rank_no",
        "symbol",
        "open_price",
        "close_price",
        "price_ratio",
        "trade_count",
    )


def volume_profile(trades: DataFrame, digits: int = 3) -> DataFrame:
    """Aggregate each symbol's daily volume by price level and flag the highest-volume level.

    A price level is the price truncated to ``digits`` significant digits.
    """
    levels = (
        filter_positive_amounts(trades)
        .withColumns(
            {
                "trade_date": to_date("trade_time"),
                "price_level": truncate_to_significant_digits("price", digits),
            }
        )
        .groupBy("symbol", "trade_date", "price_level")
        .agg(total("quantity").alias("total_volume"), count("*").alias("trade_count"))
    )
    volume_rank_window = Window.partitionBy("symbol", "trade_date").orderBy(
        desc("total_volume"), "price_level"
    )
    full_day_window = volume_rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return levels.withColumns(
        {
            "volume_share": col("total_volume").cast("double")
            / F.sum("total_volume").over(full_day_window),
            "is_peak": row_number().over(volume_rank_window) == 1,
        }
    )
